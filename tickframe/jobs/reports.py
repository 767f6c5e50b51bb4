"""Distribution, seasonality, correlation and volatility reports on daily bars.

Each report writes its chart data and a ``summary`` as Parquet tables under ``output_folder``, and
returns the summary.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, first, lit, max_by, when

from tickframe.operators import (
    correlation,
    distribution,
    seasonality,
    significance,
    volatility,
)
from tickframe.operators.bars import ANALYSIS_RANGE, TimeRange
from tickframe.operators.daily_indicators import regime_spans, trend_regimes
from tickframe.operators.resample import daily_bars, resample_monthly, resample_weekly
from tickframe.session import cached, map_concurrently
from tickframe.sources.tables import export_table

_CLUSTER_COUNT = 3


def write_distribution_report(
    bars: DataFrame, output_folder: str, time_range: TimeRange = ANALYSIS_RANGE
) -> DataFrame:
    """Write return statistics and normality and stationarity tests, one summary row per symbol."""
    with _cached_daily_bars(bars, time_range) as daily_df:
        regimes_df = trend_regimes(daily_df)
        summary_df = (
            distribution.return_summary(daily_df)
            .drop("missing_count")
            .join(
                significance.normality_tests(daily_df).drop("return_count"),
                "symbol",
                "left",
            )
            .join(
                _pivot_unit_root_tests(significance.run_stationarity_tests(daily_df)),
                "symbol",
                "left",
            )
        )
        tables = {
            "daily_bars": daily_df,
            "weekly_bars": resample_weekly(time_range.select(bars)),
            "monthly_bars": resample_monthly(time_range.select(bars)),
            "return_histogram": distribution.return_histogram(daily_df),
            "return_density": distribution.return_density(daily_df),
            "return_qq_points": distribution.qq_points(daily_df),
            "rolling_volatility": volatility.with_rolling_volatility(
                daily_df.select("symbol", "bar_date", "daily_return")
            ),
            "trend_regimes": regimes_df,
            "regime_spans": regime_spans(regimes_df),
        }
        return _write_report(summary_df, tables, output_folder)


def write_seasonality_report(
    bars: DataFrame,
    events: DataFrame,
    output_folder: str,
    time_range: TimeRange = ANALYSIS_RANGE,
) -> DataFrame:
    """Write cycle, calendar and event effects, one ``figure`` per symbol, ``section`` and ``item``."""
    with _cached_daily_bars(bars, time_range) as daily_df:
        spectrum_df = seasonality.compute_periodogram(daily_df)
        weekday_df = seasonality.summarize_returns_by_weekday(daily_df)
        month_df = seasonality.summarize_returns_by_month(daily_df)
        event_study_df = seasonality.compute_event_study(
            seasonality.build_event_windows(daily_df, events)
        )
        summary_df = _union_sections(
            ["item", "figure"],
            dominant_period=(
                seasonality.find_dominant_periods(spectrum_df),
                "peak_rank",
                "period_days",
            ),
            weekday_mean=(weekday_df, "day_of_week", "mean_return"),
            weekday_std=(weekday_df, "day_of_week", "std_return"),
            weekday_volatility=(weekday_df, "day_of_week", "annual_volatility"),
            month_mean=(month_df, "month", "mean_return"),
            month_std=(month_df, "month", "std_return"),
            event_cumulative=(event_study_df, "day_offset", "cumulative_return"),
        )
        tables = {
            "seasonal_decomposition": seasonality.compute_seasonal_decomposition(
                daily_df
            ),
            "periodogram": spectrum_df,
            "monthly_return_pivot": seasonality.pivot_monthly_returns(daily_df),
            "wavelet_scalogram": seasonality.compute_wavelet_scalogram(daily_df),
        }
        return _write_report(summary_df, tables, output_folder)


def write_correlation_report(
    bars: DataFrame, output_folder: str, time_range: TimeRange = ANALYSIS_RANGE
) -> DataFrame:
    """Write correlations, peak lags and causality, one ``figure`` per symbol, ``section`` and pair."""
    with (
        _cached_daily_bars(bars, time_range) as daily_df,
        cached(correlation.cross_correlation(daily_df)) as cross_corr_df,
    ):
        matrix_df = correlation.correlation_matrix(daily_df)
        granger_df = correlation.granger_causality(daily_df)
        summary_df = _union_sections(
            ["x_name", "y_name", "lag_days", "figure"],
            correlation=(matrix_df, "x_name", "y_name", lit(0), "correlation"),
            peak_lag=(
                correlation.peak_lags(cross_corr_df),
                "x_name",
                "y_name",
                "lag_days",
                "correlation",
            ),
            granger=(granger_df, "cause", "effect", "best_lag", "min_p_value"),
        )
        tables = {
            "cross_correlation": cross_corr_df,
            "mutual_information": correlation.mutual_information(daily_df),
            "conditional_regression": correlation.conditional_regression(daily_df),
            "rolling_correlation": correlation.rolling_correlation(daily_df),
            "spread_profile": correlation.spread_profile(daily_df),
        }
        return _write_report(summary_df, tables, output_folder)


def write_volatility_report(
    bars: DataFrame, output_folder: str, time_range: TimeRange = ANALYSIS_RANGE
) -> DataFrame:
    """Write GARCH parameters, asymmetry and days per cluster, one summary row per fitted symbol."""
    with _cached_daily_bars(bars, time_range) as daily_df:
        volatility_df = volatility.with_volatility_clusters(
            volatility.compute_garch_volatility(daily_df), _CLUSTER_COUNT
        )
        cluster_filters = {
            f"cluster_{i}_days": col("cluster_id") == i for i in range(_CLUSTER_COUNT)
        }
        fits_df = volatility_df.groupBy("symbol").agg(
            count("*").alias("return_count"),
            *[first(name).alias(name) for name in volatility.GARCH_FIT_COLUMNS],
            F.max("bar_date").alias("last_date"),
            max_by("conditional_volatility", "bar_date").alias("last_volatility"),
            avg("conditional_volatility").alias("mean_volatility"),
            *[
                count_if(in_cluster).alias(name)
                for name, in_cluster in cluster_filters.items()
            ],
        )
        summary_df = fits_df.join(
            volatility.compute_volatility_asymmetry(daily_df), "symbol"
        ).select(
            *fits_df.drop(*cluster_filters).columns,
            "after_up",
            "after_down",
            *cluster_filters,
        )
        return _write_report(
            summary_df, {"daily_volatility": volatility_df}, output_folder
        )


@contextmanager
def _cached_daily_bars(bars: DataFrame, time_range: TimeRange) -> Iterator[DataFrame]:
    """Yield cached daily bars so that all tables in a report share one scan and partitioning."""
    with cached(daily_bars(time_range.select(bars))) as daily_df:
        daily_df.count()
        yield daily_df


def _write_report(
    summary_df: DataFrame, tables: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    all_tables = {"summary": summary_df, **tables}

    def write_table(name: str) -> DataFrame:
        return export_table(all_tables[name], f"{folder}/{name}")

    return map_concurrently(summary_df.sparkSession, write_table, all_tables)[0]


def _union_sections(
    output_cols: list[str], **sections: tuple[DataFrame, *tuple[Column | str, ...]]
) -> DataFrame:
    """Union the sections, tagging each with its name and mapping its columns to ``output_cols``."""
    section_dfs = [
        df.select("symbol", lit(name), *source_cols).toDF(
            "symbol", "section", *output_cols
        )
        for name, (df, *source_cols) in sections.items()
    ]
    return reduce(DataFrame.union, section_dfs)


def _pivot_unit_root_tests(tests_df: DataFrame) -> DataFrame:
    def pivot_metric(series: str, metric_col: str) -> Column:
        return F.max(when(col("series") == series, col(metric_col)))

    return tests_df.groupBy("symbol").agg(
        pivot_metric("close_price", "statistic").alias("adf_price"),
        pivot_metric("close_price", "p_value").alias("adf_price_p"),
        pivot_metric("daily_return", "statistic").alias("adf_return"),
        pivot_metric("daily_return", "p_value").alias("adf_return_p"),
    )
