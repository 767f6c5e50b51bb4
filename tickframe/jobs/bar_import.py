"""Import single-instrument bar files, resolving columns from each file's header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, split, try_element_at, when

from tickframe.functions.clock import from_float_seconds
from tickframe.schemas import DOUBLE, INT, STRING, TIMESTAMP, struct_of
from tickframe.session import materialize
from tickframe.sources.collector_files import read_bar_files
from tickframe.sources.tables import BatchLog

IMPORTED_BARS_SCHEMA = struct_of(
    file_path=STRING,
    record_no=INT,
    symbol=STRING,
    epoch_seconds=DOUBLE,
    bar_time=TIMESTAMP,
    human_time=STRING,
    total_volume=DOUBLE,
    max_price=DOUBLE,
    open_price=DOUBLE,
)

# Valid timestamp range in epoch seconds: year 1 (inclusive) to year 10000 (exclusive).
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def imported_bars_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the imported bars table at ``path``."""
    return BatchLog(spark, path, IMPORTED_BARS_SCHEMA)


def import_bar_files(
    folder: str, table: BatchLog, symbol: str | None = None
) -> DataFrame:
    """Append records from the CSV files under ``folder`` and return the rejected files.

    ``symbol`` defaults to each file's parent folder name. Columns may be in any order and extra
    columns are allowed; a file without ``open_price`` is not a bar file. Records are keyed by file
    path and record number, so a rerun appends only new records.
    """
    records_df, rejected_df = read_bar_files(table.spark, folder)
    bars_df = _records_to_bars(records_df, symbol)
    new_bars_df = materialize(
        bars_df.join(table.read(), ["file_path", "record_no"], "left_anti")
    )
    if not new_bars_df.isEmpty():
        table.append(table.last_batch() + 1, new_bars_df)
    return rejected_df


def parent_folder_name(file_path: Column) -> Column:
    """Return the name of a path's parent folder, or null if it has none."""
    return try_element_at(split(file_path, "/"), lit(-2))


def _records_to_bars(records_df: DataFrame, symbol: str | None) -> DataFrame:
    seconds = col("timestamp")
    in_valid_range = (seconds >= _FIRST_SECOND) & (seconds < _END_SECOND)
    return records_df.withColumns(
        {
            "symbol": coalesce(lit(symbol), parent_folder_name(col("file_path"))),
            "epoch_seconds": seconds,
            "bar_time": from_float_seconds(when(in_valid_range, seconds)),
            "total_volume": col("volume_sum"),
        }
    ).select(IMPORTED_BARS_SCHEMA.names)
