"""Check statistical tests and estimators against textbook reference implementations."""

import math
from contextlib import suppress
from datetime import date, timedelta
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests.plain import least_squares
from tests.support import assert_same_rows, to_pandas
from tickframe.kernels.autoregression import chi_squared_tail
from tickframe.operators.correlation import LEAD_PAIRS, VARIABLES
from tickframe.operators.significance import normality_tests
from tickframe.plans import analysis
from tickframe.schemas import DATE, DOUBLE, STRING, struct_of
from tickframe.session import create_local_df

NORMAL = NormalDist()


@pytest.fixture(scope="module")
def complete_days(stated):
    values = stated("complete_day_values")
    return values.pivot(index=["symbol", "t"], columns="name", values="x").reset_index()


def run_normality_tests(spark, samples):
    rows = [
        (symbol, date(2024, 1, 1) + timedelta(day), float(value))
        for symbol, values in samples.items()
        for day, value in enumerate(values)
    ]
    daily_df = create_local_df(
        spark, rows, struct_of(symbol=STRING, bar_date=DATE, daily_return=DOUBLE)
    )
    return to_pandas(normality_tests(daily_df)).set_index("symbol")


def test_qq_points(result, stated):
    def compute_qq_points(df):
        values, count = np.sort(df.x), len(df)
        positions = (np.arange(1, count + 1) - 0.3175) / (count + 0.365)
        positions[[0, -1]] = 1 - 0.5 ** (1 / count), 0.5 ** (1 / count)
        quantiles = np.array([NORMAL.inv_cdf(position) for position in positions])
        return df[["symbol", "series"]].assign(
            value_rank=np.arange(1, count + 1),
            sample_value=values,
            normal_quantile=quantiles,
            fitted_value=np.polyval(np.polyfit(quantiles, values, 1), quantiles),
        )

    groups = stated("stacked_returns").groupby(["symbol", "series"])
    expected = pd.concat([compute_qq_points(df) for _, df in groups if len(df) >= 2])
    assert_same_rows(
        result(analysis.return_qq_points), expected, ["symbol", "series", "value_rank"]
    )


def test_jarque_bera(result, stated):
    moments = (
        stated("return_summary").query("return_count >= 3").dropna(subset="skewness")
    )
    statistic = (
        moments.return_count / 6 * (moments.skewness**2 + moments["kurtosis"] ** 2 / 4)
    )
    expected = moments[["symbol", "return_count"]].assign(
        jarque_bera=statistic, jarque_bera_p=np.exp(-statistic / 2)
    )
    actual = result(analysis.normality_tests)
    assert_same_rows(actual, expected, "symbol")
    assert actual.shapiro_w.between(0, 1).all() and actual.shapiro_p.between(0, 1).all()


def test_shapiro_wilk_on_known_samples(spark):
    # The first sample is the eleven body weights from Shapiro and Wilk (1965).
    samples = {
        "weights": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
        "one to ten": range(1, 11),
        "one to five": range(1, 6),
        "even triple": [1, 2, 3],
        "tied triple": [1, 1, 2],
        "constant": [2, 2, 2, 2],
    }
    actual = run_normality_tests(spark, samples)[["shapiro_w", "shapiro_p"]]
    assert actual.loc["weights"].tolist() == pytest.approx(
        [0.78881, 0.006704], abs=1e-5
    )
    assert actual.loc["one to ten"].tolist() == pytest.approx(
        [0.97016, 0.8924], abs=1e-4
    )
    assert actual.loc["one to five"].tolist() == pytest.approx(
        [0.98676, 0.9672], abs=1e-4
    )
    assert actual.loc["even triple"].tolist() == pytest.approx([1, 1], abs=1e-6)
    assert actual.loc["tied triple"].tolist() == pytest.approx([0.75, 0], abs=1e-6)
    assert "constant" not in actual.index


def test_shapiro_p_values_of_normal_samples_are_uniform(spark):
    rng = np.random.default_rng(21)
    sizes = [4, 5, 6, 11, 12, 200] * 200
    actual = run_normality_tests(
        spark, {str(i): rng.normal(size=n) for i, n in enumerate(sizes)}
    )
    assert (
        np.abs(np.sort(actual.shapiro_p) - np.linspace(0, 1, len(sizes))).max() < 0.045
    )


def unit_root_test(x):
    diffs = np.diff(x)

    def fit(lags, start):
        lagged_diffs = [
            diffs[start - lag : len(diffs) - lag] for lag in range(1, lags + 1)
        ]
        return least_squares([x[start:-1], *lagged_diffs], diffs[start:])

    max_lags = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)
    aic_values = [
        (len(diffs) - max_lags) * math.log(fit(p, max_lags)[1]) + 2 * p
        for p in range(max_lags + 1)
    ]
    lags = int(np.argmin(aic_values))
    coefficients, rss, design = fit(lags, lags)
    variance = rss / (len(design) - lags - 2) * np.sum(np.linalg.pinv(design)[1] ** 2)
    t_stat = coefficients[1] / math.sqrt(variance)
    if t_stat <= -1.61:
        p_value = NORMAL.cdf(2.1659 + 1.4412 * t_stat + 0.038269 * t_stat**2) * (
            t_stat >= -18.83
        )
    else:
        p_value = NORMAL.cdf(
            1.7339 + 0.93202 * t_stat - 0.12745 * t_stat**2 - 0.010368 * t_stat**3
        )
    return lags, len(design), t_stat, 1.0 if t_stat > 2.74 else p_value


def test_stationarity(result, stated):
    rows = []
    for symbol, daily_df in (
        stated("daily_bars").sort_values("bar_date").groupby("symbol")
    ):
        for series in ("close_price", "daily_return"):
            values = daily_df[series].dropna().to_numpy()
            with suppress(np.linalg.LinAlgError):
                if len(values) >= 4:
                    rows.append((symbol, series, *unit_root_test(values)))
    actual = result(analysis.stationarity_test)
    assert_same_rows(
        actual,
        pd.DataFrame(rows, columns=actual.columns),
        ["symbol", "series"],
        rtol=1e-7,
    )


def granger_test(cause, effect):
    p_values = []
    for lags in range(1, 8):
        effect_lags, cause_lags = (
            [x[lags - k : -k] for k in range(1, lags + 1)] for x in (effect, cause)
        )
        restricted_rss = least_squares(effect_lags, effect[lags:])[1]
        full_rss = least_squares(effect_lags + cause_lags, effect[lags:])[1]
        p_values.append(
            chi_squared_tail(
                (len(effect) - lags) * (restricted_rss - full_rss) / full_rss, lags
            )
        )
    p_values = [p if p >= 1e-300 else 0 for p in p_values]
    return int(np.argmin(p_values)) + 1, min(p_values), min(p_values) < 0.05


def test_granger_causality(result, complete_days):
    rows = []
    for symbol, daily_df in complete_days.groupby("symbol"):
        for pair in [*LEAD_PAIRS, *(pair[::-1] for pair in LEAD_PAIRS)]:
            with suppress(np.linalg.LinAlgError):
                if len(daily_df) >= 23:
                    rows.append(
                        (
                            symbol,
                            *pair,
                            *granger_test(*daily_df[list(pair)].to_numpy().T),
                        )
                    )
    actual = result(analysis.granger_causality)
    expected = pd.DataFrame(rows, columns=actual.columns)
    assert_same_rows(actual, expected, ["symbol", "cause", "effect"], rtol=1e-6, atol=0)


def brute_force_mutual_information(x, y):
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return 0.0
    distances = [np.abs(np.subtract.outer(v / v.std(), v / v.std())) for v in (x, y)]
    for matrix in distances:
        np.fill_diagonal(matrix, np.inf)
    radius = np.partition(np.maximum(*distances), 2)[:, [2]]
    digamma = (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(x)))])
        - np.euler_gamma
    )
    marginals = sum(
        digamma[(matrix < radius - 1e-9).sum(axis=1) + 1].mean() for matrix in distances
    )
    return max(digamma[len(x)] + digamma[3] - marginals, 0)


def test_mutual_information(result, complete_days):
    actual = result(analysis.mutual_information).set_index(
        ["symbol", "x_name", "y_name"]
    )
    actual = actual.mutual_information.to_dict()
    groups = [
        (symbol, daily_df)
        for symbol, daily_df in complete_days.groupby("symbol")
        if len(daily_df) >= 4
    ]
    assert len(actual) == 100 * len(groups)
    for symbol, daily_df in groups:
        # Comparing all pairs of days is slow, so long series are checked on four variable pairs.
        for x, y in combinations(VARIABLES, 2) if len(daily_df) < 700 else LEAD_PAIRS:
            expected = brute_force_mutual_information(
                daily_df[x].to_numpy(), daily_df[y].to_numpy()
            )
            assert (
                actual[symbol, x, y]
                == actual[symbol, y, x]
                == pytest.approx(expected, abs=1e-9)
            )
            assert actual[symbol, x, x] == 0
