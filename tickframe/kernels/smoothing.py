"""Exponential moving averages over an ordered array. NaN marks a missing value."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def linear_recurrence(decay: np.ndarray | float, impulse: np.ndarray) -> np.ndarray:
    """Solve ``y[t] = decay[t] * y[t-1] + impulse[t]`` along the last axis, starting from zero."""
    length = impulse.shape[-1]
    result = impulse.astype(float)
    cumulative_decay = np.full(length, decay, dtype=float)
    step = 1
    while step < length:
        result[..., step:] += cumulative_decay[step:] * result[..., :-step]
        cumulative_decay[step:] *= cumulative_decay[:-step]
        step *= 2
    return result


def ema(values: np.ndarray, span: int) -> np.ndarray:
    """Return the EMA with smoothing factor ``2 / (span + 1)``, seeded with the first value."""
    return _exponential_smooth(values, lambda observed: 2 / (span + 1))


def adjusted_ema(values: np.ndarray, span: int) -> np.ndarray:
    """Return the expanding exponentially weighted mean, with weights normalised to sum to one."""
    alpha = 2 / (span + 1)
    return _exponential_smooth(
        values,
        lambda observed: alpha / (1 - (1 - alpha) ** (np.arange(len(observed)) + 1)),
    )


def kama(values: np.ndarray, period: int, fast: int, slow: int) -> np.ndarray:
    """Return Kaufman's adaptive moving average, whose smoothing factor grows with the efficiency ratio."""
    fast_alpha = 2 / (fast + 1)
    slow_alpha = 2 / (slow + 1)

    def compute_alpha(observed: np.ndarray) -> np.ndarray | float:
        if len(observed) <= period:
            return 1.0
        change = np.abs(observed[period:] - observed[:-period])
        volatility = sliding_window_view(np.abs(np.diff(observed)), period).sum(axis=1)
        efficiency = np.divide(
            change, volatility, out=np.zeros_like(change), where=volatility > 0
        )
        return np.concatenate(
            [
                np.ones(period),
                (slow_alpha + efficiency * (fast_alpha - slow_alpha)) ** 2,
            ]
        )

    return _exponential_smooth(values, compute_alpha)


def macd(
    values: np.ndarray, fast: int, slow: int, signal: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MACD line (fast EMA minus slow EMA) and its signal line."""
    macd_line = ema(values, fast) - ema(values, slow)
    return macd_line, ema(np.where(np.isnan(values), np.nan, macd_line), signal)


def _exponential_smooth(
    values: np.ndarray, alpha_fn: Callable[[np.ndarray], np.ndarray | float]
) -> np.ndarray:
    """Smooth with the factors from ``alpha_fn``, forward-filling the average over missing values."""
    is_observed = ~np.isnan(values)
    observed = values[is_observed]
    decay = 1 - alpha_fn(observed)
    # Solving for the residual (price minus average) keeps the average of a constant price exact.
    residual = linear_recurrence(decay, decay * np.diff(observed, prepend=observed[:1]))
    return np.concatenate([[np.nan], observed - residual])[np.cumsum(is_observed)]
