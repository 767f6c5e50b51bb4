"""Test the NumPy kernels against their mathematical definitions using generated arrays."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from tickframe.kernels import (
    autoregression,
    cycles,
    garch,
    information,
    moving,
    smoothing,
)

prices = st.lists(st.floats(0, 1e5) | st.just(math.nan), min_size=1, max_size=120).map(
    np.array
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(prices, st.integers(1, 200))
def test_exponential_moving_averages_skip_missing_values(values, span):
    series = pd.Series(values)
    expected_adjusted = series.ewm(span=span, ignore_na=True).mean()
    np.testing.assert_allclose(
        smoothing.ema(values, span), plain.ema(series, span), atol=1e-8
    )
    np.testing.assert_allclose(
        smoothing.adjusted_ema(values, span), expected_adjusted, atol=1e-8
    )


@deterministic_settings
@given(prices, st.integers(2, 12))
def test_trailing_moments_match_per_window_statistics(values, window_size):
    mean, std = moving.trailing_moments(values, window_size)
    for actual, statistic in ((mean, np.mean), (std, plain.sample_deviation)):
        expected = plain.trailing(pd.Series(values), window_size, statistic)
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_constant_window_after_large_values_has_exactly_zero_std():
    values = np.concatenate(
        [np.random.default_rng(1).uniform(0, 1e9, 77), np.full(60, 83_000.1)]
    )
    mean, std = moving.trailing_moments(values, 50)
    assert (mean[-11:] == 83_000.1).all() and (std[-11:] == 0).all()


def test_moving_averages_preserve_constant_series():
    constant_values = np.full(300, 0.1)
    assert (smoothing.kama(constant_values, 10, 2, 30) == 0.1).all()
    assert (smoothing.adjusted_ema(constant_values, 20) == 0.1).all()
    assert not np.any(smoothing.macd(constant_values, 12, 26, 9))


@pytest.mark.parametrize(
    ("critical", "degrees"),
    [
        (3.841458821, 1),
        (5.991464547, 2),
        (7.814727903, 3),
        (12.59158724, 6),
        (14.06714045, 7),
    ],
)
def test_chi_squared_tail_at_five_percent_critical_values(critical, degrees):
    assert autoregression.chi_squared_tail(critical, degrees) == pytest.approx(
        0.05, abs=1e-9
    )


def test_dickey_fuller_distinguishes_white_noise_from_random_walk():
    noise = np.random.default_rng(2).normal(size=800)
    assert autoregression.dickey_fuller(noise)[2] < -10
    assert autoregression.dickey_fuller(np.cumsum(noise))[2] > -2.86


@pytest.mark.parametrize(
    "values", [np.ones(50), np.arange(50.0), np.array([1.0, 3.0, 2.0])]
)
def test_dickey_fuller_raises_on_degenerate_series(values):
    with pytest.raises(autoregression.DegenerateFitError):
        autoregression.dickey_fuller(values)


def test_granger_detects_causal_direction_in_lagged_series():
    cause, noise = np.random.default_rng(3).normal(size=(2, 600))
    effect = np.roll(cause, 3) + noise
    assert autoregression.granger_p_value(cause, effect, 3) < 1e-20
    assert autoregression.granger_p_value(effect, cause, 3) > 0.01


def test_garch_recovers_parameters_from_simulated_returns():
    returns, variance = [], 1e-4
    for shock in np.random.default_rng(4).normal(size=8000):
        returns.append(0.001 + math.sqrt(variance) * shock)
        variance = 5e-6 + 0.12 * variance * shock**2 + 0.83 * variance
    fit, _ = garch.fit_garch(np.array(returns))
    assert (fit["alpha"], fit["beta"]) == pytest.approx((0.12, 0.83), abs=0.03)
    assert fit["mu"] == pytest.approx(0.001, abs=3e-4)


def test_stl_separates_linear_trend_from_annual_seasonality():
    days = np.arange(1200)
    expected_trend = 10 + 0.01 * days
    expected_seasonal = np.sin(math.tau * days / 365)
    trend, seasonal = cycles.stl(expected_trend + expected_seasonal, 365, 7, 5)
    np.testing.assert_allclose(trend, expected_trend, atol=1e-8)
    np.testing.assert_allclose(seasonal, expected_seasonal, atol=1e-8)


def test_mutual_information_of_correlated_normals_approximates_analytic_value():
    x, noise = np.random.default_rng(5).normal(size=(2, 4000))
    actual = information.knn_mutual_information(x, 0.8 * x + 0.6 * noise, 3)
    assert actual == pytest.approx(-math.log(0.6), abs=0.04)
