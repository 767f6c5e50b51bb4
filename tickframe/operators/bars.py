"""Aggregate ticks into minute bars, upsert them and filter them by time range."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tickframe.functions.clock import (
    NANOS_PER_MINUTE,
    minute_start,
    minutes_since_epoch,
)
from tickframe.functions.numeric import finite, percent_of
from tickframe.operators.ticks import Rounding, assign_minutes
from tickframe.schemas import BAR_KEY, MINUTE_BARS

# The nanosecond offset within a minute takes 36 bits of a positive long, leaving 27 for the id.
_PACKED_ID_BITS = 27


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of bar start times; a ``start`` or ``end`` of None is unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def select(self, bars: DataFrame) -> DataFrame:
        """Filter on the stored ``timestamp_min`` column to allow predicate pushdown."""
        if self.start is not None:
            bars = bars.filter(
                col("timestamp_min") >= math.ceil(minutes_since_epoch(self.start))
            )
        if self.end is not None:
            bars = bars.filter(
                col("timestamp_min") <= math.floor(minutes_since_epoch(self.end))
            )
        return bars


ANALYSIS_RANGE = TimeRange(datetime(2021, 1, 1), datetime(2025, 3, 6))


def minute_bars(
    ticks: DataFrame, rounding: Rounding = "floor", minutes: int = 1
) -> DataFrame:
    """Aggregate ticks into one bar per symbol and non-empty period of ``minutes``.

    Ticks with a null trade time are dropped.
    Open and close are the prices of the first and last tick by (time, trade_id), even if null.
    ``quote_volume`` sums price times volume and ignores the value reported by the venue.
    """
    return mergeable_bars(ticks, rounding, minutes).select(MINUTE_BARS.names)


def mergeable_bars(
    ticks: DataFrame, rounding: Rounding = "floor", minutes: int = 1
) -> DataFrame:
    """Build ``minute_bars`` with the ``first_tick`` and ``last_tick`` that ``upsert_bars`` needs.

    Ordering by a struct would make Spark sort all ticks. To avoid this, ticks are pre-aggregated
    in a hash aggregate per minute and id range, within which time and id pack into one long.
    """
    id_offset = pmod("trade_id", 1 << _PACKED_ID_BITS)
    partial_bars = (
        assign_minutes(ticks.filter(col("trade_time").isNotNull()), rounding)
        .withColumn("place", shiftleft("nanos", _PACKED_ID_BITS) + id_offset)
        .groupBy(*BAR_KEY, (col("trade_id") - id_offset).alias("id_base"))
        .agg(
            min_by("price", "place").alias("open_price"),
            max_by("price", "place").alias("close_price"),
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
            F.sum("volume").alias("total_volume"),
            F.sum(col("price") * col("volume")).alias("quote_volume"),
            count("*").alias("trade_count"),
            F.min("place").alias("first_tick"),
            F.max("place").alias("last_tick"),
        )
    )
    minute_offset = pmod("timestamp_min", minutes)

    def unpack_position(packed_col: str) -> Column:
        nanos = (
            shiftright(packed_col, _PACKED_ID_BITS) + minute_offset * NANOS_PER_MINUTE
        )
        trade_id = col("id_base") + pmod(packed_col, 1 << _PACKED_ID_BITS)
        return struct(nanos.alias("nanos"), trade_id.alias("trade_id"))

    positions = {name: unpack_position(name) for name in ("first_tick", "last_tick")}
    period_start = col("timestamp_min") - minute_offset
    return combine_bars(
        partial_bars.withColumns({"timestamp_min": period_start, **positions})
    )


def combine_bars(partial_bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Combine partial bars built from disjoint sets of ticks into one bar per symbol and minute.

    ``extra_aggs`` are additional aggregate expressions over the partial bars.
    """
    bars = partial_bars.groupBy(*BAR_KEY).agg(
        min_by("open_price", "first_tick").alias("open_price"),
        max_by("close_price", "last_tick").alias("close_price"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        finite(F.sum("total_volume")).alias("total_volume"),
        finite(F.sum("quote_volume")).alias("quote_volume"),
        F.sum("trade_count").alias("trade_count"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        *extra_aggs,
    )
    return bars.withColumns(_range_measures(col("max_price"), col("min_price")))


def upsert_bars(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Upsert the ``mergeable_bars`` of any number of loads into rows of the bar table.

    A bar gets the ``load_id`` and ``delta_no`` of the last load that modified it, and the
    ``merge_action`` 'inserted' or 'updated'. Open and close are updated only from a tick known to
    be earlier or later, so a stored bar without tick positions keeps both.
    """
    incoming = combine_bars(
        deltas,
        max_by("load_id", "delta_no").alias("load_id"),
        F.max("delta_no").alias("delta_no"),
        count("*").alias("load_count"),
    )
    # Spark broadcasts the keys if their files are small, so only matched stored bars are shuffled.
    keys = deltas.select(BAR_KEY)
    matched, unchanged = (
        stored.join(keys, BAR_KEY, how) for how in ("left_semi", "left_anti")
    )
    joined = matched.select(*BAR_KEY, struct("*").alias("old")).join(
        incoming.select(*BAR_KEY, struct("*").alias("new")), BAR_KEY, "right"
    )
    old, new = col("old"), col("new")
    use_new_open = old.isNull() | (new["first_tick"] < old["first_tick"])
    use_new_close = old.isNull() | (new["last_tick"] > old["last_tick"])
    is_insert = old.isNull() & (new["load_count"] == 1)
    high = greatest(old["max_price"], new["max_price"])
    low = least(old["min_price"], new["min_price"])

    def update_if(condition: Column, name: str) -> Column:
        return when(condition, new[name]).otherwise(old[name])

    def sum_non_null(name: str) -> Column:
        return coalesce(old[name] + new[name], old[name], new[name])

    merged = {
        "open_price": update_if(use_new_open, "open_price"),
        "close_price": update_if(use_new_close, "close_price"),
        "max_price": high,
        "min_price": low,
        "total_volume": finite(sum_non_null("total_volume")),
        "quote_volume": finite(sum_non_null("quote_volume")),
        "trade_count": sum_non_null("trade_count"),
        **_range_measures(high, low),
        "first_tick": update_if(use_new_open, "first_tick"),
        "last_tick": update_if(use_new_close, "last_tick"),
        "load_id": new["load_id"],
        "delta_no": new["delta_no"],
        "merge_action": when(is_insert, "inserted").otherwise("updated"),
    }
    return unchanged.unionByName(
        joined.select(*BAR_KEY, *[merged[name].alias(name) for name in merged])
    )


def load_bars(bars: DataFrame, time_range: TimeRange = ANALYSIS_RANGE) -> DataFrame:
    """Filter bars to a time range and add the start of each bar's minute as ``bar_time``."""
    return time_range.select(bars).withColumn(
        "bar_time", minute_start(col("timestamp_min"))
    )


def preview_bars(bars: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the earliest ``limit`` bars across all symbols, numbered in time order."""
    sort_cols = ["timestamp_min", "symbol"]
    earliest = bars.orderBy(*sort_cols).limit(limit)
    return earliest.withColumn("row_no", row_number().over(Window.orderBy(*sort_cols)))


def _range_measures(high: Column, low: Column) -> dict[str, Column]:
    return {
        "price_range": finite(high - low),
        "volatility_pct": percent_of(high - low, low),
    }
