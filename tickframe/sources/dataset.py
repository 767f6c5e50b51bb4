"""Readers for a market dataset: a directory with one ``<name>.parquet`` table per input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickframe import schemas
from tickframe.functions.numeric import nan_to_null
from tickframe.sources.folders import escape_glob

TABLES = {
    "trades": schemas.TICKS,
    "stored_bars": schemas.MINUTE_BARS,
    "bucket_files": schemas.FILE_LISTING,
    "tick_lines": schemas.FILE_LINES,
    "reuploaded_files": schemas.FILE_LISTING,
    "reuploaded_lines": schemas.FILE_LINES,
    "processed_files": schemas.LEDGER,
    "feed_messages": schemas.FEED_MESSAGES,
    "live_bars": schemas.LIVE_BARS,
    "json_files": schemas.FILE_BODIES,
    "predict_requests": schemas.FORECAST_REQUESTS,
    "market_events": schemas.MARKET_EVENTS,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with ``schema``, replacing NaN and infinity with null."""
    df = spark.read.schema(schema).parquet(escape_glob(path))
    return nan_to_null(df.selectExpr(*schema.names))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table by name."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a streaming DataFrame.

    All files available at a trigger go into one micro-batch, so file order does not matter.
    """
    # A streaming source accepts a single file only as a glob, which also matches a directory.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return nan_to_null(spark.readStream.schema(TABLES[name]).parquet(pattern))
