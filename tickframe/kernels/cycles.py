"""Seasonal, spectral and wavelet transforms of one evenly spaced series."""

from collections.abc import Callable

import numpy as np

_MORLET_FREQUENCY = 5


def power_spectrum(values: np.ndarray) -> np.ndarray:
    """Compute the one-sided periodogram for bins 1 to n/2. It sums to the total sum of squares."""
    # A constant offset only affects frequency 0; using the median makes a flat series exactly zero.
    power = 2 * np.abs(np.fft.rfft(values - np.median(values))[1:]) ** 2 / len(values)
    if len(values) % 2 == 0:
        power[-1] /= 2
    return power


def morlet_magnitudes(values: np.ndarray, scale_count: int) -> np.ndarray:
    """Compute real Morlet transform magnitudes: one row per value, one column per scale from 1."""
    # Zero-pad to at least twice the length so that the circular convolution does not wrap around.
    n_fft = 1 << (2 * len(values)).bit_length()
    scales = np.arange(1, scale_count + 1)[:, None]
    distance = np.minimum(np.arange(n_fft), n_fft - np.arange(n_fft)) / scales
    wavelets = np.exp(-(distance**2) / 2) * np.cos(_MORLET_FREQUENCY * distance)
    coefficients = np.fft.irfft(np.fft.rfft(wavelets) * np.fft.rfft(values, n_fft))
    return (np.abs(coefficients[:, : len(values)]) / np.sqrt(scales)).T


def stl(
    values: np.ndarray, period: int, seasonal_span: int, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components from non-robust STL (Cleveland et al. 1990).

    The trend and low-pass spans are the smallest odd values that the paper recommends.
    """
    n_obs = len(values)
    smooth_trend = _make_loess_smoother(
        n_obs, int(np.ceil(1.5 * period / (1 - 1.5 / seasonal_span))) | 1
    )
    smooth_low_pass = _make_loess_smoother(n_obs, (period + 1) | 1)
    subseries_smoothers = {
        length: _make_loess_smoother(length, seasonal_span, beyond=1)
        for length in (n_obs // period, n_obs // period + 1)
    }
    trend = seasonal = np.zeros(n_obs)
    for _ in range(iterations):
        detrended = values - trend
        cycle = np.empty(n_obs + 2 * period)
        for phase in range(period):
            subseries = detrended[phase::period]
            cycle[phase::period] = subseries_smoothers[len(subseries)](subseries)
        low_pass = cycle
        for length in (period, period, 3):
            low_pass = np.convolve(low_pass, np.full(length, 1 / length), "valid")
        seasonal = cycle[period:-period] - smooth_low_pass(low_pass)
        trend = smooth_trend(values - seasonal)
    return trend, seasonal


def _make_loess_smoother(
    n_obs: int, span: int, beyond: int = 0
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a linear LOESS smoother for ``n_obs`` values, extrapolating ``beyond`` points per end."""
    eval_points = np.arange(-beyond, n_obs + beyond)[:, None]
    width = min(span, n_obs)
    neighbours = np.clip(eval_points - span // 2, 0, n_obs - width) + np.arange(width)
    offsets = neighbours - eval_points
    bandwidth = np.abs(offsets).max(axis=1, keepdims=True) + (span - width) // 2
    weights = (1 - (np.abs(offsets) / bandwidth) ** 3) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    mean_offset = (weights * offsets).sum(axis=1, keepdims=True)
    variance = (weights * (offsets - mean_offset) ** 2).sum(axis=1, keepdims=True)
    slope_factor = np.divide(
        mean_offset, variance, out=np.zeros_like(mean_offset), where=variance > 0
    )
    weights *= 1 - slope_factor * (offsets - mean_offset)
    return lambda values: np.einsum("ij,ij->i", weights, values[neighbours])
