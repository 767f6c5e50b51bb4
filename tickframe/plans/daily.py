"""Queries for daily, weekly and monthly bars of the analysis range, and daily indicators."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import daily_indicators, resample, volatility
from tickframe.operators.bars import ANALYSIS_RANGE
from tickframe.sources.dataset import read_table


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily bars with simple and log returns."""
    return resample.daily_bars(_read_bars_in_range(spark, data_dir))


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly bars, with weeks ending on Sunday."""
    return resample.resample_weekly(_read_bars_in_range(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled bars per calendar month."""
    return resample.resample_monthly(_read_bars_in_range(spark, data_dir))


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar fields, period-end flags and cyclical encodings for each day."""
    return _select_added_columns(
        daily_indicators.with_calendar, daily_bars(spark, data_dir)
    )


def daily_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day RSI and the MACD with spans 12, 26 and 9."""
    rsi_df = daily_indicators.with_rsi(daily_bars(spark, data_dir))
    return _select_added_columns(daily_indicators.with_macd, rsi_df, "rsi")


def daily_adjusted_emas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted (weight-normalised) EMAs of the close price for six spans."""
    return daily_indicators.with_adjusted_emas(_load_daily_closes(spark, data_dir))


def daily_kama(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaufman's adaptive moving average (KAMA) of the close price."""
    return daily_indicators.with_kama(_load_daily_closes(spark, data_dir))


def daily_volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative volume over 5, 10 and 20 days, and on-balance volume."""
    return _select_added_columns(
        daily_indicators.with_volume_indicators, daily_bars(spark, data_dir)
    )


def daily_adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and the 14-day ATR, directional indicators and ADX."""
    return _select_added_columns(daily_indicators.with_adx, daily_bars(spark, data_dir))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full daily feature table."""
    return daily_indicators.daily_features(daily_bars(spark, data_dir))


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound daily returns into a cumulative return per symbol."""
    daily_df = daily_bars(spark, data_dir)
    return _select_added_columns(
        daily_indicators.with_cumulative_return, daily_df, "daily_return"
    )


def trend_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day as bull, bear or neutral by comparing its 50-day and 200-day close SMAs."""
    return daily_indicators.trend_regimes(daily_bars(spark, data_dir))


def regime_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous bull and bear periods of at least two days."""
    return daily_indicators.regime_spans(trend_regimes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over the trailing 7, 30 and 90 days."""
    return _select_added_columns(
        volatility.with_rolling_volatility, daily_bars(spark, data_dir)
    )


def volatility_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's high-low spread and classify its volatility as high, normal or low."""
    return _select_added_columns(
        volatility.with_market_condition, daily_bars(spark, data_dir)
    )


def _read_bars_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ANALYSIS_RANGE.select(read_table(spark, data_dir, "stored_bars"))


def _load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_bars(spark, data_dir).select("symbol", "bar_date", "close_price")


def _select_added_columns(
    transform: Callable[[DataFrame], DataFrame], daily_df: DataFrame, *keep_columns: str
) -> DataFrame:
    """Apply ``transform`` and return the key columns, ``keep_columns`` and any added columns."""
    drop_columns = set(daily_df.columns) - {"symbol", "bar_date", *keep_columns}
    return transform(daily_df).drop(*drop_columns)
