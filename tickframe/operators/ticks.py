"""Normalize tick timestamps and rank ticks within each minute."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    first,
    last,
    max_by,
    min_by,
    pmod,
    row_number,
    timestamp_micros,
)

from tickframe.functions.clock import (
    MICROS_PER_SECOND,
    NANOS_PER_MINUTE,
    format_timestamp,
    epoch_units_per_minute,
    floor_div,
)
from tickframe.functions.frames import whole
from tickframe.operators.skew import join_lookup, with_row_numbers
from tickframe.schemas import BAR_KEY
from tickframe.session import materialize

Rounding = Literal["floor", "nearest"]

SKEWED_MINUTE_TICKS = 200_000
_TICK_ORDER = ["nanos", "trade_id"]


def assign_minutes(ticks: DataFrame, rounding: Rounding = "floor") -> DataFrame:
    """Split ``trade_time`` into ``timestamp_min`` and a ``nanos`` offset from the bar's start.

    With ``"nearest"``, a bar covers 30 seconds on either side of its minute, and ties round to
    the even minute.
    """
    if rounding not in ("floor", "nearest"):
        raise ValueError(f"rounding must be 'floor' or 'nearest', not {rounding!r}")
    epoch, units = col("trade_time"), col("units")
    floored = ticks.withColumn("units", epoch_units_per_minute(epoch)).select(
        *ticks.columns,
        floor_div(epoch, units).alias("timestamp_min"),
        (pmod(epoch, units) * (NANOS_PER_MINUTE / units).cast("long")).alias("nanos"),
    )
    return floored if rounding == "floor" else _round_to_nearest_minute(floored)


def normalize_times(ticks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Add each tick's timestamp, floored minute, nearest minute and formatted time."""
    floored = assign_minutes(ticks)
    micros = col("timestamp_min") * (60 * MICROS_PER_SECOND) + floor_div(
        col("nanos"), 1000
    )
    timestamped = floored.withColumns(
        {"trade_ts": timestamp_micros(micros), "floor_min": col("timestamp_min")}
    )
    return _round_to_nearest_minute(timestamped).select(
        *ticks.columns,
        "trade_ts",
        col("floor_min").alias("timestamp_min"),
        col("timestamp_min").alias("nearest_min"),
        format_timestamp(col("trade_ts"), timezone).alias("human_time"),
    )


def rank_in_minute(
    ticks: DataFrame, skew_threshold: int = SKEWED_MINUTE_TICKS
) -> DataFrame:
    """Rank ticks in both directions within each minute and add the minute's open and close.

    Ticks with a null ``trade_time`` are dropped. Minutes with more than ``skew_threshold`` ticks
    are ranked across multiple tasks; all others use a single window partition each.
    """
    bucketed = assign_minutes(ticks.filter(col("trade_time").isNotNull()))
    bucketed = bucketed.select(*BAR_KEY, *_TICK_ORDER, "price")
    skewed_minutes = materialize(
        bucketed.groupBy(*BAR_KEY).count().filter(col("count") > skew_threshold)
    )
    if skewed_minutes.isEmpty():
        ranked = _rank_by_window(bucketed)
    else:
        joined = join_lookup(bucketed, skewed_minutes, BAR_KEY, "left")
        ranked = _rank_by_window(joined.filter(col("count").isNull())).unionByName(
            _rank_across_partitions(joined.filter(col("count").isNotNull()))
        )
    return ranked.select(
        "symbol",
        "trade_id",
        "timestamp_min",
        "price",
        col("row_no").alias("rank_first"),
        (col("tick_count") - col("row_no") + 1).alias("rank_last"),
        "open_price",
        "close_price",
    )


def _round_to_nearest_minute(floored: DataFrame) -> DataFrame:
    minute = col("timestamp_min")
    nanos = col("nanos")
    half = NANOS_PER_MINUTE // 2
    rounds_up = ((nanos > half) | ((nanos == half) & (minute % 2 != 0))).cast("long")
    return floored.withColumns(
        {
            "timestamp_min": minute + rounds_up,
            "nanos": nanos + half - rounds_up * NANOS_PER_MINUTE,
        }
    )


def _rank_by_window(ticks: DataFrame) -> DataFrame:
    minute_window = Window.partitionBy(*BAR_KEY).orderBy(*_TICK_ORDER)
    return ticks.withColumns(
        {
            "row_no": row_number().over(minute_window).cast("long"),
            "tick_count": count("*").over(whole(minute_window)),
            "open_price": first("price").over(whole(minute_window)),
            "close_price": last("price").over(whole(minute_window)),
        }
    )


def _rank_across_partitions(ticks: DataFrame) -> DataFrame:
    numbered = with_row_numbers(ticks, BAR_KEY, _TICK_ORDER)
    minute_stats = numbered.groupBy(*BAR_KEY).agg(
        count("*").alias("tick_count"),
        min_by("price", "row_no").alias("open_price"),
        max_by("price", "row_no").alias("close_price"),
    )
    return join_lookup(numbered, minute_stats, BAR_KEY)
