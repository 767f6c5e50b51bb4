"""Resample to gap-filled daily, weekly and monthly bars, and compute daily returns.

Resampling bounds the data size: regardless of tick skew, a symbol has at most 366 daily rows per
year. All daily operators can therefore process each symbol as a single group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lag,
    last,
    last_day,
    lead,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    stack,
    when,
    year,
)

from tickframe.functions.clock import MINUTES_PER_DAY, floor_div, minute_date
from tickframe.functions.frames import expanding_window
from tickframe.functions.numeric import nan_to_null, percent_change, safe_divide
from tickframe.operators.skew import repartition_by_keys
from tickframe.schemas import BAR_MEASURES

_SUM_COLUMNS = ("total_volume", "quote_volume", "trade_count")
# Epoch day 0 is a Thursday: three days after Monday and three days before Sunday.
_THURSDAY = 3


def daily_window_spec() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("bar_date")


def unpivot_series(daily_bars: DataFrame, *column_names: str) -> DataFrame:
    """Unpivot the given columns into (symbol, bar_date, series, value) rows, dropping nulls."""
    # The ``stack`` generator preserves partitioning by symbol, which ``unpivot`` would lose.
    stack_args = [column for name in column_names for column in (lit(name), col(name))]
    stacked = stack(lit(len(column_names)), *stack_args).alias("series", "value")
    return daily_bars.select("symbol", "bar_date", stacked).dropna(subset="value")


def daily_bars(bars: DataFrame) -> DataFrame:
    """Resample to one row per symbol and UTC day (``bar_date``) and add returns.

    Covers every day from a symbol's first to its last. ``daily_return`` is a percentage based on
    forward-filled closes, so it is 0 on empty days. ``log_return`` requires a positive close on
    both days.
    """
    day_no = floor_div(col("timestamp_min"), MINUTES_PER_DAY)
    daily_bars = _resample(bars, day_no, "bar_date", date_from_unix_date)

    close = col("close_price")
    window = daily_window_spec()
    last_close = last(close, ignorenulls=True)
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_close = lag(close).over(window)
    return daily_bars.withColumns(
        {
            "daily_return": percent_change(
                last_close.over(expanding_window(window)), last_close.over(prior_window)
            ),
            "log_return": when(
                (close > 0) & (prev_close > 0), log(safe_divide(close, prev_close))
            ),
        }
    )


def resample_weekly(bars: DataFrame) -> DataFrame:
    """Resample to one row per symbol and Monday-to-Sunday week; ``week_end`` is the Sunday."""
    week_no = floor_div(
        col("timestamp_min") + _THURSDAY * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY
    )
    return _resample(
        bars,
        week_no,
        "week_end",
        lambda week: date_from_unix_date(week * 7 + _THURSDAY),
    )


def resample_monthly(bars: DataFrame) -> DataFrame:
    """Resample to one row per symbol and calendar month; ``month_end`` is the month's last day."""
    bar_date = minute_date(col("timestamp_min"))
    epoch_date = date_from_unix_date(lit(0))
    month_no = (year(bar_date) - year(epoch_date)) * 12 + F.month(bar_date) - 1
    return _resample(
        bars,
        month_no,
        "month_end",
        lambda month: last_day(add_months(epoch_date, month)),
    )


def _resample(
    bars: DataFrame,
    period_no: Column,
    date_col: str,
    period_to_date: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate by consecutive period numbers, filling gaps with 0 for sums and null otherwise."""

    def minute_if_not_null(price_col: str) -> Column:
        return when(col(price_col).isNotNull(), col("timestamp_min"))

    periods = bars.groupBy("symbol", period_no.cast("int").alias("period_no")).agg(
        min_by("open_price", minute_if_not_null("open_price")).alias("open_price"),
        max_by("close_price", minute_if_not_null("close_price")).alias("close_price"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in _SUM_COLUMNS],
        avg("price_range").alias("price_range"),
        avg("volatility_pct").alias("volatility_pct"),
    )

    # Each period also emits the empty periods that follow it, avoiding a calendar table join.
    next_period_no = lead("period_no").over(
        Window.partitionBy("symbol").orderBy("period_no")
    )
    gap = coalesce(next_period_no - col("period_no") - 1, lit(0))
    gap_filled = (
        repartition_by_keys(nan_to_null(periods), "symbol")
        .withColumn("gap", gap)
        .withColumn("step", explode(sequence(lit(0), "gap")))
    )
    has_bars = col("step") == 0
    return gap_filled.select(
        "symbol",
        period_to_date(col("period_no") + col("step")).alias(date_col),
        *[
            when(has_bars, col(name))
            .otherwise(0 if name in _SUM_COLUMNS else None)
            .alias(name)
            for name in BAR_MEASURES.names
        ],
    )
