"""Calendar effects, event studies and cycle analysis on ``resample.daily_bars`` output."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    stddev_samp,
    weekday,
    when,
    year,
)
from pyspark.sql.types import ArrayType

from tickframe.functions.frames import cumulative_return, whole
from tickframe.functions.numeric import finite, nan_to_null
from tickframe.kernels.cycles import morlet_magnitudes, power_spectrum, stl
from tickframe.operators.grouped import extend_groups, summarize_groups
from tickframe.operators.resample import daily_window_spec
from tickframe.operators.volatility import CALENDAR_DAYS
from tickframe.schemas import DATE, DOUBLE, INT


def pivot_monthly_returns(daily: DataFrame) -> DataFrame:
    """Pivot mean daily returns into ``month_01`` to ``month_12``, one row per symbol and year."""

    def month_mean(month: int) -> Column:
        return avg(when(F.month("bar_date") == month, col("daily_return")))

    return (
        daily.dropna(subset="daily_return")
        .groupBy("symbol", year("bar_date").alias("year"))
        .agg(
            *[
                finite(month_mean(month)).alias(f"month_{month:02}")
                for month in range(1, 13)
            ]
        )
    )


def summarize_returns_by_weekday(
    daily: DataFrame, days_per_year: int = CALENDAR_DAYS
) -> DataFrame:
    """Compute the mean, stddev and annualised volatility of returns per weekday (Monday = 0)."""
    by_weekday = _summarize_returns_by(daily, weekday("bar_date").alias("day_of_week"))
    annual_volatility = col("std_return") * math.sqrt(days_per_year)
    return by_weekday.withColumn("annual_volatility", annual_volatility)


def summarize_returns_by_month(daily: DataFrame) -> DataFrame:
    """Compute the mean and stddev of returns per calendar month across all years."""
    return _summarize_returns_by(daily, F.month("bar_date").alias("month"))


def build_event_windows(
    daily: DataFrame, events: DataFrame, max_offset: int = 30
) -> DataFrame:
    """Select each symbol's returns within ``max_offset`` days before and after each event date.

    An event is included for a symbol only if the symbol's date range covers the full window.
    """
    event_date = col("event_date")
    event_days = (
        events.select(event_date)
        .dropna()
        .distinct()
        .withColumn("day_offset", explode(sequence(lit(-max_offset), lit(max_offset))))
        .withColumn("bar_date", date_add(event_date, "day_offset"))
    )
    earliest = date_add(F.min("bar_date").over(whole(daily_window_spec())), max_offset)
    latest = date_sub(F.max("bar_date").over(whole(daily_window_spec())), max_offset)
    return (
        daily.withColumns({"earliest": earliest, "latest": latest})
        .join(event_days, "bar_date")
        .filter(event_date.between(col("earliest"), col("latest")))
        .select("symbol", event_date, "day_offset", "bar_date", "daily_return")
    )


def compute_event_study(event_windows: DataFrame) -> DataFrame:
    """Average the ``build_event_windows`` returns per day offset and compound the means."""
    means = event_windows.groupBy("symbol", "day_offset").agg(
        count("daily_return").alias("event_count"),
        finite(avg("daily_return")).alias("mean_return"),
    )
    by_offset = Window.partitionBy("symbol").orderBy("day_offset")
    return means.withColumn(
        "cumulative_return", cumulative_return(col("mean_return"), by_offset)
    )


def compute_seasonal_decomposition(
    daily: DataFrame,
    period: int = CALENDAR_DAYS,
    seasonal_span: int = 7,
    iterations: int = 5,
) -> DataFrame:
    """Decompose non-null close prices into ``trend``, ``seasonal`` and ``residual`` using STL.

    Prices are treated as evenly spaced. Symbols with fewer than two full periods are dropped.
    """

    def decompose(close: np.ndarray) -> dict[str, np.ndarray]:
        trend, seasonal = stl(close, period, seasonal_span, iterations)
        return {
            "trend": trend,
            "seasonal": seasonal,
            "residual": close - trend - seasonal,
        }

    closes = (
        daily.withColumn(
            "close_count", count("close_price").over(whole(daily_window_spec()))
        )
        .filter(col("close_price").isNotNull() & (col("close_count") >= 2 * period))
        .select("symbol", "bar_date", "close_price")
    )
    output_cols = ["trend", "seasonal", "residual"]
    return extend_groups(
        closes, ["symbol"], "bar_date", ["close_price"], decompose, output_cols
    )


def compute_periodogram(daily: DataFrame) -> DataFrame:
    """Compute the power spectrum of each symbol's returns at the positive Fourier frequencies."""

    def compute_spectrum(returns: np.ndarray) -> dict[str, np.ndarray]:
        power = power_spectrum(returns)
        frequency = np.arange(1, len(power) + 1)
        return {
            "frequency_no": frequency,
            "period_days": len(returns) / frequency,
            "power": power,
        }

    return summarize_groups(
        daily.dropna(subset="daily_return"),
        ["symbol"],
        "bar_date",
        ["daily_return"],
        compute_spectrum,
        frequency_no=INT,
        period_days=DOUBLE,
        power=DOUBLE,
    ).transform(nan_to_null)


def find_dominant_periods(spectrum: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each symbol's top local maxima from ``compute_periodogram``, excluding endpoints."""
    power = col("power")
    window = Window.partitionBy("symbol")
    by_frequency = window.orderBy("frequency_no")
    is_peak = (power > lag(power).over(by_frequency)) & (
        power > lead(power).over(by_frequency)
    )
    return (
        spectrum.withColumn("is_peak", is_peak)
        .filter("is_peak")
        .withColumn(
            "peak_rank", row_number().over(window.orderBy(power.desc(), "frequency_no"))
        )
        .filter(col("peak_rank") <= top_n)
        .select("symbol", "peak_rank", "frequency_no", "period_days", power)
    )


def compute_wavelet_scalogram(daily: DataFrame, max_scale: int = 127) -> DataFrame:
    """Compute Morlet wavelet magnitudes of returns by day and scale.

    Scales are limited to less than half the series length.
    """

    def compute_magnitudes(dates: np.ndarray, returns: np.ndarray) -> dict[str, object]:
        scale_count = min(max_scale, len(returns) // 2 - 1)
        if scale_count < 1:
            return {}
        return {
            "bar_date": dates,
            "magnitudes": list(morlet_magnitudes(returns, scale_count)),
        }

    scalogram = summarize_groups(
        daily.dropna(subset="daily_return"),
        ["symbol"],
        "bar_date",
        ["bar_date", "daily_return"],
        compute_magnitudes,
        bar_date=DATE,
        magnitudes=ArrayType(DOUBLE),
    )
    return scalogram.select(
        "*", posexplode("magnitudes").alias("index", "magnitude")
    ).select(
        "symbol",
        "bar_date",
        (col("index") + 1).alias("scale"),
        finite(col("magnitude")).alias("magnitude"),
    )


def _summarize_returns_by(daily: DataFrame, calendar_field: Column) -> DataFrame:
    return daily.groupBy("symbol", calendar_field).agg(
        count("daily_return").alias("return_count"),
        finite(avg("daily_return")).alias("mean_return"),
        finite(stddev_samp("daily_return")).alias("std_return"),
    )
