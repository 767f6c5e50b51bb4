"""Split minute series into overlapping blocks so that window functions run in parallel.

``Window.partitionBy("symbol")`` is skewed: one task gets the busiest symbol's whole history.
Instead, each series is split at day boundaries into blocks of roughly equal size. Each block also
gets a copy of the adjacent rows that its windows need; these overlap rows are dropped afterwards.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, floor, lit

from tickframe.functions.clock import MINUTES_PER_DAY, floor_div
from tickframe.functions.frames import expanding_window, whole
from tickframe.operators.skew import join_lookup

BLOCK_ROWS = 50_000
BLOCK_KEY = ["symbol", "block"]
_DAY_KEY = ["symbol", "day"]


@dataclass(frozen=True)
class Overlap:
    """The minimum lookback and lookahead that a block needs from adjacent blocks."""

    rows_before: int = 0
    closes_before: int = 0
    rows_after: int = 0


def block_window() -> WindowSpec:
    """Return a window partitioned by symbol and block, and ordered by time."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("timestamp_min")


def split_series(
    bars: DataFrame,
    overlap: Overlap,
    start: Column | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign rows to blocks. Rows must be unique on (symbol, timestamp_min).

    Adds ``block``, ``is_own`` (false for overlap rows), ``block_offset`` (the symbol's row count
    before the block) and ``series_rows``. A day has at most 1,440 rows, so no block exceeds
    ``block_rows`` plus the overlap by more than a few days. With ``start``, a symbol's blocks begin
    on the first day that has a row meeting this condition, and earlier rows serve as overlap only.

    ``bars`` is read twice, so pass a stored or materialised table.
    """
    dated_bars = bars.withColumn(
        "day", floor_div(col("timestamp_min"), MINUTES_PER_DAY)
    )
    day = col("day")
    is_needed = day >= col("rows_from")
    if overlap.closes_before:
        is_needed |= (day >= col("closes_from")) & col("close_price").isNotNull()
    is_own = day.between(col("first_day"), col("last_day"))
    # The join compares each row with every block of its symbol, about ten per year of minute bars.
    return (
        join_lookup(
            dated_bars, _plan_blocks(dated_bars, overlap, start, block_rows), ["symbol"]
        )
        .filter(is_needed & (day <= col("rows_until")))
        .select(
            *bars.columns,
            "block",
            is_own.alias("is_own"),
            "block_offset",
            "series_rows",
        )
    )


def series_row_no() -> Column:
    """Return the 1-based row number of a non-overlap row within its full series."""
    return col("block_offset") + count_if("is_own").over(
        expanding_window(block_window())
    )


def drop_overlap(blocks: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns of ``split_series``, keeping columns added since."""
    return blocks.filter("is_own").drop(
        "block", "is_own", "block_offset", "series_rows"
    )


def _plan_blocks(
    dated_bars: DataFrame, overlap: Overlap, start: Column | None, block_rows: int
) -> DataFrame:
    """Return one row per block with its day range and the bounds of its row and close overlaps."""
    window = Window.partitionBy("symbol").orderBy("day")
    cumulative_rows = F.sum("rows").over(expanding_window(window))
    series_rows = F.sum("rows").over(whole(window))
    daily_counts = dated_bars.groupBy(*_DAY_KEY).agg(
        F.count("*").alias("rows"),
        F.count("close_price" if overlap.closes_before else "*").alias("closes"),
        bool_or(lit(True) if start is None else start).alias("starts"),
    )
    daily_offsets = daily_counts.select(
        *_DAY_KEY,
        series_rows.alias("series_rows"),
        (cumulative_rows - col("rows")).alias("rows_before"),
        (series_rows - cumulative_rows).alias("rows_after"),
        (F.sum("closes").over(expanding_window(window)) - col("closes")).alias(
            "closes_before"
        ),
        bool_or("starts").over(expanding_window(window)).alias("started"),
        F.min("day").over(whole(window)).alias("series_start"),
        F.max("day").over(whole(window)).alias("series_end"),
    )

    def find_bound(
        offset_col: str, count: int, nearest_day: Column, fallback_col: str
    ) -> Column:
        """Return the nearest day with ``offset_col`` at least ``count`` lower, or the fallback."""
        if count == 0:
            return col("day")
        frame = window.orderBy(offset_col).rangeBetween(
            Window.unboundedPreceding, -count
        )
        return coalesce(nearest_day.over(frame), fallback_col)

    overlap_bounds = {
        "rows_from": find_bound(
            "rows_before", overlap.rows_before, F.max("day"), "series_start"
        ),
        "closes_from": find_bound(
            "closes_before", overlap.closes_before, F.max("day"), "series_start"
        ),
        "rows_until": find_bound(
            "rows_after", overlap.rows_after, F.min("day"), "series_end"
        ),
    }
    return (
        daily_offsets.withColumns(overlap_bounds)
        .filter("started")
        .groupBy(
            "symbol",
            "series_rows",
            floor(col("rows_before") / block_rows).alias("block"),
        )
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min("rows_before").alias("block_offset"),
            F.min("rows_from").alias("rows_from"),
            F.min("closes_from").alias("closes_from"),
            F.max("rows_until").alias("rows_until"),
        )
    )
