"""Spark session and dataset fixtures shared by all tests."""

import os
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tests.odd_rows import write_dataset
from tests.support import connect_duckdb, to_pandas
from tickframe.plans.sql import build_statement
from tickframe.session import RECOMMENDED_SETTINGS


def sample_folder(scale_factor):
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "6g")
        # Test jobs are too short to justify the overhead of the optimizing JIT, TCP or checksums.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Write the sample tables plus handwritten edge-case rows and return their directory."""
    dataset_dir = tmp_path_factory.mktemp("dataset")
    write_dataset(sample_folder("sf0.01"), dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def result(spark, data_dir):
    """Return a function that runs a Spark query on the dataset, caching results per session."""
    run_cached = cache(lambda query: to_pandas(query(spark, data_dir)))
    return lambda query: run_cached(query).copy()


@pytest.fixture(scope="session")
def stated(data_dir):
    """Return a function that runs a named SQL statement on the dataset in DuckDB."""
    connection = connect_duckdb(data_dir)
    run_cached = cache(
        lambda name: connection.sql(build_statement(name)).to_arrow_table().to_pandas()
    )
    return lambda name: run_cached(name).copy()
