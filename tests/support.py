"""Helpers for building test DataFrames and comparing results."""

from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickframe.session import create_local_df
from tickframe.sources.dataset import TABLES


def make_dataframe(spark, schema, records):
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    rows = [tuple(record.get(name) for name in schema.names) for record in records]
    return create_local_df(spark, rows, schema)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def to_pandas(df):
    """Convert from Spark to pandas with naive UTC timestamps, asserting no NaN or infinity."""
    if not isinstance(df, DataFrame):
        return df
    table = df.toArrow()
    for index, field in enumerate(table.schema):
        if pa.types.is_floating(field.type):
            assert pc.all(pc.is_finite(table[index]), min_count=0).as_py(), field.name
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                index, field.name, table[index].cast(pa.timestamp("us"))
            )
    return table.to_pandas()


def assert_same_rows(actual, expected, key, rtol=1e-9, atol=1e-9):
    """Assert that both DataFrames match on the columns of ``expected``, ignoring row order."""
    actual, expected = (
        to_pandas(df).sort_values(key).reset_index(drop=True)
        for df in (actual, expected)
    )
    assert len(actual) == len(expected) > 0
    for name in expected.columns:
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind):
            actual_col = actual[name].astype(float)
            expected_col = expected[name].astype(float)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=rtol, atol=atol, err_msg=name
            )
        else:
            pd.testing.assert_series_equal(
                actual[name], expected[name], check_dtype=False
            )


def apply_per_symbol(df, order_by, func):
    """Apply ``func`` to each symbol's sorted rows and concatenate the results."""
    results = []
    for symbol, group in df.sort_values(order_by).groupby("symbol"):
        result = func(group.reset_index(drop=True))
        if result is not None and len(result):
            results.append(result.assign(symbol=symbol))
    return pd.concat(results, ignore_index=True)


@contextmanager
def setting(spark, key, value):
    """Temporarily set a Spark session config. The key must not already be set."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
