"""Tests comparing spectra, wavelets and seasonal decomposition with their defining formulas."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, apply_per_symbol
from tickframe.plans import analysis


@pytest.fixture(scope="module")
def returns(stated):
    return stated("daily_bars").dropna(subset="daily_return")


@pytest.fixture(scope="module")
def spectrum(returns):
    def compute_periodogram(bars):
        x = (bars.daily_return - bars.daily_return.mean()).to_numpy()
        n = len(bars)
        k = np.arange(1, n // 2 + 1)
        dft = np.exp(-1j * math.tau * np.outer(k, np.arange(n)) / n) @ x
        power = np.where(2 * k == n, 1, 2) * np.abs(dft) ** 2 / n
        return pd.DataFrame({"frequency_no": k, "period_days": n / k, "power": power})

    return apply_per_symbol(returns, "bar_date", compute_periodogram)


def test_periodogram(result, spectrum):
    assert_same_rows(
        result(analysis.return_periodogram), spectrum, ["symbol", "frequency_no"]
    )


def test_dominant_periods(result, spectrum):
    def find_top_peaks(df):
        peaks = df[(df.power > df.power.shift()) & (df.power > df.power.shift(-1))]
        return peaks.nlargest(5, "power").assign(
            peak_rank=lambda top: np.arange(len(top)) + 1
        )

    expected = apply_per_symbol(spectrum, "frequency_no", find_top_peaks)
    assert_same_rows(
        result(analysis.dominant_periods), expected, ["symbol", "peak_rank"]
    )


def test_wavelet_scalogram(result, returns):
    def compute_scalogram(bars):
        n, scale_dfs = len(bars), []
        for scale in range(1, min(128, n // 2)):
            u = np.arange(1 - n, n) / scale
            convolved = np.convolve(
                np.exp(-(u**2) / 2) * np.cos(5 * u), bars.daily_return, "valid"
            )
            magnitude = np.abs(convolved) / math.sqrt(scale)
            scale_dfs.append(
                bars[["bar_date"]].assign(scale=scale, magnitude=magnitude)
            )
        return pd.concat(scale_dfs) if scale_dfs else None

    expected = apply_per_symbol(returns, "bar_date", compute_scalogram)
    assert_same_rows(
        result(analysis.wavelet_scalogram), expected, ["symbol", "scale", "bar_date"]
    )


def loess(values, span, eval_points):
    times, fitted = np.arange(len(values)), []
    for point in eval_points:
        distance = np.abs(times - point)
        bandwidth = np.sort(distance)[:span][-1] + max(span - len(values), 0) // 2
        weights = np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3
        fitted.append(np.polyfit(times - point, values, 1, w=np.sqrt(weights))[1])
    return np.array(fitted)


def test_seasonal_decomposition(result, stated):
    actual = result(analysis.seasonal_decomposition)
    closes = stated("daily_bars")[["symbol", "bar_date", "close_price"]].dropna()
    eligible_closes = closes.groupby("symbol").filter(lambda bars: len(bars) >= 730)
    assert_same_rows(actual, eligible_closes, ["symbol", "bar_date"])
    np.testing.assert_allclose(
        actual.trend + actual.seasonal + actual.residual, actual.close_price
    )

    bars = actual[actual.symbol == actual.symbol.value_counts().idxmin()].sort_values(
        "bar_date"
    )
    close = bars.close_price.to_numpy()
    n = len(bars)
    trend = 0
    for _ in range(5):
        cycle = np.empty(n + 730)
        for phase in range(365):
            subseries = (close - trend)[phase::365]
            cycle[phase::365] = loess(subseries, 7, range(-1, len(subseries) + 1))
        low_pass = (
            pd.Series(cycle).rolling(365).mean().rolling(365).mean().rolling(3).mean()
        )
        seasonal = cycle[365:-365] - loess(low_pass.dropna().to_numpy(), 367, range(n))
        trend = loess(close - seasonal, 697, range(n))
    np.testing.assert_allclose(bars.trend, trend, atol=1e-7)
    np.testing.assert_allclose(bars.seasonal, seasonal, atol=1e-7)
