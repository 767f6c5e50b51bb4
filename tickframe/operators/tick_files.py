"""Tick file name filtering and line parsing.

Tick files are named ``SYMBOL-trades-*.csv``. They have no header, and each line contains the seven
comma-separated fields of ``schemas.TICK_FIELDS``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    from_csv,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from tickframe.schemas import BOOLEAN, DOUBLE, LONG, STRING, TICK_FIELDS, struct_of

# Months covered by the historical backfill, in load order.
HISTORY_MONTHS = tuple(
    f"{year}-{month:02}"
    for year in (2022, 2021)
    for month in range(1, 13)
    if (year, month) != (2021, 8)
)

_TICK_FILE_NAME = r"(?s)\A[A-Z0-9]+-trades-.*\.csv\z"
_MONTHLY_FILE_NAME = r"\A[A-Z0-9]+-trades-(\d{4}-\d\d)\.csv\z"
_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "columnNameOfCorruptRecord": "unparsed",
}
# The CSV parser alone would also accept quotes, NaN, hexadecimal numbers and non-ASCII digits.
_FIELD_PATTERNS = {
    LONG: r"[+-]?\d++",
    DOUBLE: r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?",
    BOOLEAN: "true|false",
}
_LINE_PATTERN = r"(?i)\A{}\z".format(
    ",".join(f" *+(?:{_FIELD_PATTERNS[field.dataType]})? *+" for field in TICK_FIELDS)
)


def extract_file_symbol() -> Column:
    """Extract the symbol from the file name in ``file_path``, or null if it is not a tick file."""
    return when(
        _base_name().rlike(_TICK_FILE_NAME), substring_index(_base_name(), "-", 1)
    )


def filter_tick_files(files: DataFrame) -> DataFrame:
    """Keep rows whose ``file_path`` is a tick file and add the ``symbol`` from the file name."""
    symbol = substring_index(_base_name(), "-", 1)
    return files.filter(_base_name().rlike(_TICK_FILE_NAME)).withColumn(
        "symbol", symbol
    )


def find_new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed tick files whose full path is not in the ledger."""
    return filter_tick_files(listing).join(
        ledger.select("file_path"), "file_path", "left_anti"
    )


def select_monthly_files(
    listing: DataFrame, months: Sequence[str] = HISTORY_MONTHS
) -> DataFrame:
    """Return the monthly file paths for ``months`` (``yyyy-MM``), in the given order."""
    month = regexp_extract(_base_name(), _MONTHLY_FILE_NAME, 1)
    return (
        listing.withColumn("month_no", array_position(lit(list(months)), month))
        .filter(col("month_no") > 0)
        .orderBy("month_no", "file_path")
        .select("file_path")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, replacing ``line_text`` with ``symbol``, ``is_valid`` and the tick fields.

    Empty lines and lines from non-tick files are dropped. Empty fields become null, but
    ``trade_id`` is required. All seven fields are null for an invalid line.
    """
    passthrough_cols = [name for name in lines.columns if name != "line_text"] + [
        "symbol"
    ]
    text, tick = col("line_text"), col("tick")
    fields = from_csv(
        text, struct_of(TICK_FIELDS, unparsed=STRING).toDDL(), _CSV_OPTIONS
    )
    parsed = filter_tick_files(lines.filter(text != "")).select(
        *passthrough_cols, when(text.rlike(_LINE_PATTERN), fields).alias("tick")
    )

    # A value that passes the syntax check can still overflow its data type.
    is_valid = tick["trade_id"].isNotNull() & tick["unparsed"].isNull()
    for field in TICK_FIELDS:
        if field.dataType == DOUBLE:
            is_valid &= ~F.abs(tick[field.name]).eqNullSafe(math.inf)
    return parsed.withColumn("is_valid", is_valid).select(
        *passthrough_cols,
        "is_valid",
        *[when(col("is_valid"), tick[name]).alias(name) for name in TICK_FIELDS.names],
    )


def _base_name() -> Column:
    return substring_index("file_path", "/", -1)
