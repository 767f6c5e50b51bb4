"""Statistical queries and reports over the daily bars in the analysis date range."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.jobs import reports
from tickframe.operators import (
    correlation,
    distribution,
    seasonality,
    significance,
    volatility,
)
from tickframe.plans.daily import daily_bars
from tickframe.session import new_scratch_folder
from tickframe.sources.dataset import read_table


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, quartiles, skewness and kurtosis of each symbol's returns."""
    return distribution.return_summary(daily_bars(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of simple and log returns."""
    return distribution.return_histogram(daily_bars(spark, data_dir))


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of simple and log returns."""
    return distribution.return_density(daily_bars(spark, data_dir))


def return_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for returns, with a fitted line."""
    return distribution.qq_points(daily_bars(spark, data_dir))


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Jarque-Bera and Shapiro-Wilk tests on each symbol's returns."""
    return significance.normality_tests(daily_bars(spark, data_dir))


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run augmented Dickey-Fuller tests on each symbol's close prices and returns."""
    return significance.run_stationarity_tests(daily_bars(spark, data_dir))


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distribution report and return its summary."""
    bars = read_table(spark, data_dir, "stored_bars")
    return reports.write_distribution_report(
        bars, new_scratch_folder(spark, "distribution")
    )


def monthly_return_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean daily returns to one row per symbol and year, with one column per month."""
    return seasonality.pivot_monthly_returns(daily_bars(spark, data_dir))


def weekday_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev and annualised volatility of returns per weekday."""
    return seasonality.summarize_returns_by_weekday(daily_bars(spark, data_dir))


def month_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stddev of returns per calendar month."""
    return seasonality.summarize_returns_by_month(daily_bars(spark, data_dir))


def event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select returns from 30 days before to 30 days after each market event."""
    events = read_table(spark, data_dir, "market_events")
    return seasonality.build_event_windows(daily_bars(spark, data_dir), events)


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and cumulative returns by day offset from market events."""
    return seasonality.compute_event_study(event_windows(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily close prices into trend, annual seasonality and residual."""
    return seasonality.compute_seasonal_decomposition(daily_bars(spark, data_dir))


def return_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power spectrum of each symbol's returns."""
    return seasonality.compute_periodogram(daily_bars(spark, data_dir))


def dominant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five strongest cycles in each symbol's returns."""
    return seasonality.find_dominant_periods(return_periodogram(spark, data_dir))


def wavelet_scalogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Morlet wavelet magnitudes of returns by day and scale."""
    return seasonality.compute_wavelet_scalogram(daily_bars(spark, data_dir))


def seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seasonality report and return its summary."""
    bars = read_table(spark, data_dir, "stored_bars")
    events = read_table(spark, data_dir, "market_events")
    return reports.write_seasonality_report(
        bars, events, new_scratch_folder(spark, "seasonality")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between ten daily market variables."""
    return correlation.correlation_matrix(daily_bars(spark, data_dir))


def cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-correlations for four variable pairs at lags from -30 to 30 days."""
    return correlation.cross_correlation(daily_bars(spark, data_dir))


def peak_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lead or lag with the strongest correlation for each variable pair."""
    return correlation.peak_lags(cross_correlation(spark, data_dir))


def granger_causality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Granger causality tests between variables using seven daily lags."""
    return correlation.granger_causality(daily_bars(spark, data_dir))


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information between ten daily market variables."""
    return correlation.mutual_information(daily_bars(spark, data_dir))


def conditional_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pairwise linear regressions separately for low, normal and high volatility days."""
    return correlation.conditional_regression(daily_bars(spark, data_dir))


def rolling_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-, 90- and 180-day correlations between volume and volatility."""
    return correlation.rolling_correlation(daily_bars(spark, data_dir))


def spread_decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily volume for each decile of the relative high-low spread."""
    return correlation.spread_profile(daily_bars(spark, data_dir))


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the correlation report and return its summary."""
    bars = read_table(spark, data_dir, "stored_bars")
    return reports.write_correlation_report(
        bars, new_scratch_folder(spark, "correlation")
    )


def volatility_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised mean absolute return following up days and down days."""
    return volatility.compute_volatility_asymmetry(daily_bars(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's annualised conditional volatility from a per-symbol GARCH(1,1) fit."""
    return volatility.compute_garch_volatility(daily_bars(spark, data_dir))


def volatility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group days into three clusters by conditional volatility and absolute return."""
    clustered = volatility.with_volatility_clusters(garch_volatility(spark, data_dir))
    return clustered.drop("return_fraction", *volatility.GARCH_FIT_COLUMNS)


def volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the volatility report and return its summary."""
    bars = read_table(spark, data_dir, "stored_bars")
    return reports.write_volatility_report(
        bars, new_scratch_folder(spark, "volatility")
    )
