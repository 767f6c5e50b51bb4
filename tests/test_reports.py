"""Test that each report writes its tables and that its summary matches the source queries."""

import pandas as pd
import pytest

from tests.support import assert_same_rows
from tickframe.cli import main
from tickframe.plans import analysis, daily


@pytest.fixture
def report(spark, data_dir, tmp_path):
    def run_report(*args):
        bars_path = f"{data_dir}/stored_bars.parquet"
        main(["report", *args, "--bars", bars_path, "--output", str(tmp_path)], spark)
        return {folder.name: pd.read_parquet(folder) for folder in tmp_path.iterdir()}

    return run_report


def assert_section(summary, section, source, key, **columns):
    expected = source[["symbol", *columns.values()]].set_axis(
        ["symbol", *columns], axis=1
    )
    assert_same_rows(summary[summary.section == section], expected, ["symbol", *key])


def assert_row_counts(tables, run_query, **queries):
    assert {name: len(df) for name, df in tables.items() if name != "summary"} == {
        name: len(run_query(query)) for name, query in queries.items()
    }


def test_distribution_report(report, result):
    tables = report("distribution")
    stationarity = result(analysis.stationarity_test).set_index(["series", "symbol"])
    expected = (
        result(analysis.return_summary)
        .drop(columns="missing_count")
        .set_index("symbol")
    )
    normality = (
        result(analysis.normality_tests)
        .drop(columns="return_count")
        .set_index("symbol")
    )
    expected = expected.join(normality).assign(
        adf_price=stationarity.statistic["close_price"],
        adf_price_p=stationarity.p_value["close_price"],
        adf_return=stationarity.statistic["daily_return"],
        adf_return_p=stationarity.p_value["daily_return"],
    )
    assert_same_rows(tables["summary"], expected.reset_index(), "symbol")
    assert_row_counts(
        tables,
        result,
        daily_bars=daily.daily_bars,
        weekly_bars=daily.weekly_bars,
        monthly_bars=daily.monthly_bars,
        return_histogram=analysis.return_histogram,
        return_density=analysis.return_density,
        return_qq_points=analysis.return_qq_points,
        rolling_volatility=daily.rolling_volatility,
        trend_regimes=daily.trend_regimes,
        regime_spans=daily.regime_spans,
    )


def test_seasonality_report(report, result, data_dir):
    event_dates = pd.read_parquet(
        f"{data_dir}/market_events.parquet"
    ).event_date.dropna()
    tables = report("seasonality", "--events", *map(str, event_dates))
    sections = {
        "dominant_period": (analysis.dominant_periods, "peak_rank", "period_days"),
        "weekday_mean": (analysis.weekday_returns, "day_of_week", "mean_return"),
        "weekday_std": (analysis.weekday_returns, "day_of_week", "std_return"),
        "weekday_volatility": (
            analysis.weekday_returns,
            "day_of_week",
            "annual_volatility",
        ),
        "month_mean": (analysis.month_returns, "month", "mean_return"),
        "month_std": (analysis.month_returns, "month", "std_return"),
        "event_cumulative": (analysis.event_study, "day_offset", "cumulative_return"),
    }
    summary = tables["summary"]
    assert set(summary.section) == set(sections)
    for section, (query, key_col, metric_col) in sections.items():
        assert_section(
            summary, section, result(query), ["item"], item=key_col, figure=metric_col
        )
    assert_row_counts(
        tables,
        result,
        seasonal_decomposition=analysis.seasonal_decomposition,
        periodogram=analysis.return_periodogram,
        monthly_return_pivot=analysis.monthly_return_pivot,
        wavelet_scalogram=analysis.wavelet_scalogram,
    )


def test_correlation_report(report, result):
    tables = report("correlation")
    pair_cols = {"x_name": "x_name", "y_name": "y_name"}
    sections = {
        "correlation": (
            analysis.correlation_matrix,
            {**pair_cols, "figure": "correlation"},
        ),
        "peak_lag": (
            analysis.peak_lags,
            {**pair_cols, "lag_days": "lag_days", "figure": "correlation"},
        ),
        "granger": (
            analysis.granger_causality,
            dict(
                x_name="cause",
                y_name="effect",
                lag_days="best_lag",
                figure="min_p_value",
            ),
        ),
    }
    for section, (query, columns) in sections.items():
        assert_section(
            tables["summary"], section, result(query), list(pair_cols), **columns
        )
    assert_row_counts(
        tables,
        result,
        cross_correlation=analysis.cross_correlation,
        mutual_information=analysis.mutual_information,
        conditional_regression=analysis.conditional_regression,
        rolling_correlation=analysis.rolling_volume_correlation,
        spread_profile=analysis.spread_decile_profile,
    )


def test_volatility_report(report, result):
    tables = report("volatility")
    daily_df = tables["daily_volatility"].sort_values("bar_date")
    assert_same_rows(
        daily_df, result(analysis.garch_volatility), ["symbol", "bar_date"]
    )
    expected = daily_df.groupby("symbol").agg(
        return_count=("bar_date", "size"),
        alpha=("alpha", "first"),
        last_date=("bar_date", "last"),
        last_volatility=("conditional_volatility", "last"),
        mean_volatility=("conditional_volatility", "mean"),
    )
    cluster_counts = pd.crosstab(daily_df.symbol, daily_df.cluster_id).rename(
        columns="cluster_{}_days".format
    )
    asymmetry = result(analysis.volatility_asymmetry).set_index("symbol")
    expected = expected.join(cluster_counts).join(asymmetry[["after_up", "after_down"]])
    assert_same_rows(tables["summary"], expected.reset_index(), "symbol")


def test_date_range_without_bars_produces_empty_tables(report):
    tables = report("volatility", "--start", "1999-01-01", "--end", "1999-12-31")
    assert [len(df) for df in tables.values()] == [0, 0]
