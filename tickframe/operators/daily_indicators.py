"""Technical indicators and trend regimes, added as columns to ``resample.daily_bars`` output."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lag, lit, signum, when

from tickframe.functions.calendar import calendar_features, cyclical_features
from tickframe.functions.frames import (
    change,
    cumulative_return,
    expanding_window,
    trailing_mean,
    whole,
)
from tickframe.functions.numeric import (
    ROUNDING_TOLERANCE,
    exceeds,
    finite,
    percent_of,
    safe_divide,
)
from tickframe.kernels import smoothing
from tickframe.operators.grouped import Kernel, extend_groups
from tickframe.operators.resample import daily_window_spec

# Periods of the daily indicators, in days.
RSI_DAYS = 14
ADX_DAYS = 14
MACD_SPANS = (12, 26, 9)
EMA_SPANS = (5, 10, 20, 50, 100, 200)
KAMA_PERIODS = (10, 2, 30)
VOLUME_DAYS = (5, 10, 20)

_MACD_COLUMNS = ("macd", "macd_signal", "macd_hist")


def with_calendar(daily: DataFrame) -> DataFrame:
    """Add calendar fields, period-end flags and their cyclical encodings."""
    day = col("bar_date")
    return daily.withColumns({**calendar_features(day), **cyclical_features(day)})


def with_cumulative_return(daily: DataFrame) -> DataFrame:
    """Add ``cumulative_return``: the compounded daily returns to date, as a fraction."""
    return daily.withColumn(
        "cumulative_return", cumulative_return(col("daily_return"), daily_window_spec())
    )


def with_rsi(daily: DataFrame, days: int = RSI_DAYS) -> DataFrame:
    """Add ``rsi`` from simple moving averages of gains and losses; a null change counts as zero."""
    window = daily_window_spec()
    with_change = daily.withColumn("move", change(col("close_price"), window))
    avg_gain = trailing_mean(greatest("move", lit(0.0)), window, days)
    avg_loss = trailing_mean(greatest(-col("move"), lit(0.0)), window, days)
    return with_change.select(
        *daily.columns, percent_of(avg_gain, avg_gain + avg_loss).alias("rsi")
    )


def with_macd(daily: DataFrame, spans: tuple[int, int, int] = MACD_SPANS) -> DataFrame:
    """Add ``macd``, ``macd_signal`` and ``macd_hist`` for the fast, slow and signal spans."""
    return _extend(daily, partial(_macd, spans=spans), _MACD_COLUMNS)


def with_adjusted_emas(daily: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """Add ``ema_<span>``: weight-normalised EMAs of the close, which need no warm-up."""
    return _extend(
        daily, partial(_emas, spans=spans), [f"ema_{span}" for span in spans]
    )


def with_kama(
    daily: DataFrame, periods: tuple[int, int, int] = KAMA_PERIODS
) -> DataFrame:
    """Add Kaufman's adaptive moving average ``kama`` for the efficiency, fast and slow periods."""
    return _extend(daily, partial(_kama, periods=periods), ["kama"])


def with_volume_indicators(
    daily: DataFrame, lengths: Sequence[int] = VOLUME_DAYS
) -> DataFrame:
    """Add ``volume_ratio_<days>``, the on-balance volume ``obv`` and ``obv_normalized``.

    ``obv_normalized`` is scaled by the symbol's maximum ``obv``, so it has look-ahead bias.
    """
    window = daily_window_spec()
    volume = col("total_volume")
    signed_volume = col("flow")
    ratios = {
        f"volume_ratio_{n}": safe_divide(volume, trailing_mean(volume, window, n))
        for n in lengths
    }
    obv = when(
        signed_volume.isNotNull(),
        finite(F.sum(signed_volume).over(expanding_window(window))),
    )
    return (
        daily.withColumn("flow", volume * signum(change(col("close_price"), window)))
        .withColumns({**ratios, "obv": obv})
        .withColumn(
            "obv_normalized", safe_divide("obv", F.max("obv").over(whole(window)))
        )
        .drop("flow")
    )


def with_adx(daily: DataFrame, days: int = ADX_DAYS) -> DataFrame:
    """Add ``true_range``, ``atr``, ``plus_di``, ``minus_di`` and the trend strength ``adx``.

    All averages are simple moving averages, and a day's +DM and -DM are counted independently.
    """
    window = daily_window_spec()
    high = col("max_price")
    low = col("min_price")
    prev_close = lag("close_price").over(window)
    true_range = greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
    moves = {"up": change(high, window), "down": -change(low, window)}
    atr = trailing_mean(col("true_range"), window, days)

    def compute_di(name: str) -> Column:
        move = when(col(name) < 0, 0.0).otherwise(col(name))
        return percent_of(trailing_mean(move, window, days), atr)

    plus_di = col("plus_di")
    minus_di = col("minus_di")
    dx = percent_of(F.abs(plus_di - minus_di), plus_di + minus_di)
    return (
        daily.withColumns({"true_range": finite(true_range), **moves})
        .withColumns(
            {"atr": atr, "plus_di": compute_di("up"), "minus_di": compute_di("down")}
        )
        .withColumn("adx", trailing_mean(dx, window, days))
        .drop(*moves)
    )


def daily_features(daily: DataFrame) -> DataFrame:
    """Build the daily feature table. No feature depends on future data."""
    average_cols = [*_MACD_COLUMNS, *[f"ema_{span}" for span in EMA_SPANS], "kama"]

    def compute_averages(close: np.ndarray) -> dict[str, np.ndarray]:
        return (
            _macd(close, MACD_SPANS)
            | _emas(close, EMA_SPANS)
            | _kama(close, KAMA_PERIODS)
        )

    # Apply window functions first so that they share one partitioning with the single Arrow pass.
    windowed = (
        daily.transform(with_rsi).transform(with_volume_indicators).transform(with_adx)
    )
    return with_calendar(_extend(windowed, compute_averages, average_cols)).select(
        *daily.columns,
        "rsi",
        *average_cols,
        *[f"volume_ratio_{days}" for days in VOLUME_DAYS],
        "obv",
        *(
            "day_of_week",
            "month",
            "quarter",
            "day_sin",
            "day_cos",
            "month_sin",
            "month_cos",
        ),
        *("adx", "plus_di", "minus_di"),
    )


def trend_regimes(daily: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Label each day 'bull', 'bear' or 'neutral' by comparing fast and slow SMAs of the close."""
    close = col("close_price")
    fast_sma = col(f"sma_{fast}")
    slow_sma = col(f"sma_{slow}")
    smas = [
        trailing_mean(close, daily_window_spec(), days).alias(f"sma_{days}")
        for days in (fast, slow)
    ]
    regime = (
        when(exceeds(fast_sma, slow_sma, ROUNDING_TOLERANCE), "bull")
        .when(exceeds(slow_sma, fast_sma, ROUNDING_TOLERANCE), "bear")
        .otherwise("neutral")
    )
    return daily.select("symbol", "bar_date", close, *smas).withColumn("regime", regime)


def regime_spans(regimes: DataFrame, min_days: int = 2) -> DataFrame:
    """Return the runs of consecutive bull or bear days in ``trend_regimes`` output."""
    window = daily_window_spec()
    return (
        regimes.withColumn("switches", col("regime") != lag("regime").over(window))
        .withColumn("run_no", count_if("switches").over(expanding_window(window)))
        .filter(col("regime") != "neutral")
        .groupBy("symbol", "run_no", "regime")
        .agg(
            F.min("bar_date").alias("start_date"),
            F.max("bar_date").alias("end_date"),
            count("*").alias("day_count"),
        )
        .filter(col("day_count") >= min_days)
        .select("symbol", "start_date", "end_date", "regime", "day_count")
    )


def _extend(daily: DataFrame, kernel: Kernel, output_cols: Sequence[str]) -> DataFrame:
    return extend_groups(
        daily, ["symbol"], "bar_date", ["close_price"], kernel, output_cols
    )


def _macd(close: np.ndarray, spans: tuple[int, int, int]) -> dict[str, np.ndarray]:
    macd_line, signal_line = smoothing.macd(close, *spans)
    return dict(zip(_MACD_COLUMNS, (macd_line, signal_line, macd_line - signal_line)))


def _emas(close: np.ndarray, spans: Sequence[int]) -> dict[str, np.ndarray]:
    return {f"ema_{span}": smoothing.adjusted_ema(close, span) for span in spans}


def _kama(close: np.ndarray, periods: tuple[int, int, int]) -> dict[str, np.ndarray]:
    return {"kama": smoothing.kama(close, *periods)}
