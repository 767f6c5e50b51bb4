"""Readers for live data: recorded feed messages and the collector's CSV bars and JSON dumps."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    raise_error,
    when,
)

from tickframe.functions.numeric import finite, nan_to_null
from tickframe.operators.skew import join_lookup
from tickframe.schemas import DOUBLE, FEED_MESSAGES, LIVE_BARS, ONE_SYMBOL_BARS
from tickframe.session import materialize
from tickframe.sources.csv_files import read_by_name
from tickframe.sources.folders import Folder, escape_glob
from tickframe.sources.listing import BatchLimit, list_files
from tickframe.sources.tables import CSV_READ_OPTIONS

logger = logging.getLogger(__name__)

_BAR_COLUMN_TYPES = {
    field.name: field.dataType for field in (*LIVE_BARS, *ONE_SYMBOL_BARS)
}
_TEMPORARY_PATH_PATTERN = "(?<![^/])_temporary/"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def stream_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream feed messages from Parquet files that land under ``input_dir`` in arrival order."""
    reader = spark.readStream.schema(FEED_MESSAGES)
    return reader.parquet(escape_glob(input_dir), recursiveFileLookup=True)


def read_bar_files(
    spark: SparkSession, input_dir: str, limit: BatchLimit = BatchLimit()
) -> tuple[DataFrame, DataFrame]:
    """Return the CSV bar records under ``input_dir``, and the rejected files with a ``reason``.

    Each record has a ``file_path``, a 1-based ``record_no`` and all ``LIVE_BARS`` and
    ``ONE_SYMBOL_BARS`` columns. Columns are matched by name in any order, and extra columns are
    ignored. Files without ``open_price`` are rejected. Missing or empty values are read as null,
    as are numeric fields that are not finite decimal numbers.
    """

    def parse_double(cell: Column) -> Column:
        return finite(when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast(DOUBLE)))

    root = Folder(spark, input_dir)
    path = col("file_path")
    files = list_files(root).filter(
        path.endswith(".csv") & ~path.rlike(_TEMPORARY_PATH_PATTERN)
    )
    records = read_by_name(root, files, list(_BAR_COLUMN_TYPES), limit)
    headers = files.join(records.filter("record_no = 0"), "file_path", "left")
    reason = when(isnull("record_no"), "no header").otherwise("no column open_price")
    invalid_files = headers.filter(isnull("open_price")).select(
        "file_path", reason.alias("reason")
    )
    rejected_files = materialize(invalid_files)
    for row in (
        rejected_files.groupBy("reason").agg(count("*"), F.min("file_path")).collect()
    ):
        logger.warning("%s: %d file(s), such as %s", *row)

    flagged_df = join_lookup(
        records.filter("record_no > 0"), rejected_files, ["file_path"], "left"
    )
    casts = {
        name: parse_double(col(name))
        for name, dtype in _BAR_COLUMN_TYPES.items()
        if dtype == DOUBLE
    }
    return (
        flagged_df.filter(isnull("reason")).drop("reason").withColumns(casts),
        rejected_files,
    )


def read_live_bars(
    spark: SparkSession, input_dir: str, symbol: str | None = None
) -> DataFrame:
    """Read CSV bars with the ``LIVE_BARS`` schema. ``symbol`` is required if a record has none."""
    bars, _ = read_bar_files(spark, input_dir)
    missing_symbol_error = raise_error(
        concat(lit("No symbol in CSV header or row of "), "file_path")
    )
    coalesced_columns = {
        "symbol": coalesce("symbol", lit(symbol), missing_symbol_error),
        "epoch_seconds": coalesce("epoch_seconds", "timestamp"),
    }
    return bars.withColumns(coalesced_columns).select(LIVE_BARS.names)


def stream_live_bars(
    spark: SparkSession, input_dir: str, symbol: str | None = None
) -> DataFrame:
    """Stream bars from a running collector. A truncated line yields null measures.

    Files must match the ``LIVE_BARS`` schema, or ``ONE_SYMBOL_BARS`` if ``symbol`` is given.
    A file with any other header fails the streaming query.
    """
    reader = spark.readStream.schema(LIVE_BARS if symbol is None else ONE_SYMBOL_BARS)
    validating_reader = reader.options(**CSV_READ_OPTIONS, enforceSchema="false")
    bars = validating_reader.csv(escape_glob(input_dir), recursiveFileLookup=True)
    if symbol is not None:
        bars = bars.select(lit(symbol), "*").toDF(*LIVE_BARS.names)
    return nan_to_null(bars)


def read_json_dumps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``file_path`` and ``body`` of every JSON file under ``input_dir``."""
    root = Folder(spark, input_dir)
    raw_df = spark.read.text(
        root.roots(), wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    bodies = raw_df.select(
        root.relative_path(col("_metadata.file_path")).alias("file_path"),
        col("value").alias("body"),
    )
    json_files = (
        list_files(root).select("file_path").filter(col("file_path").endswith(".json"))
    )
    return json_files.join(bodies, "file_path", "left").fillna({"body": ""})
