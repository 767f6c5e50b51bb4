"""Rolling statistics for large windows in O(1) per row. A NaN propagates to all its windows.

Spark re-aggregates the whole window frame for every row. Here the array is split into segments of
the window size, so each window is a suffix of one segment plus a prefix of the next, both computed
from cumulative sums. Values are centred on the first value of the later segment. That value is in
the window, which avoids catastrophic cancellation and gives constant windows exactly zero variance.
"""

import numpy as np


def trailing_moments(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling mean and sample standard deviation of the last ``window_size`` values."""
    origin, centered = _center_segments(values, window_size)
    mean = origin + _window_sums(centered) / window_size
    variance = np.maximum(_co_moment(centered, centered), 0) / (window_size - 1)
    return mean.ravel()[: len(values)], np.sqrt(variance).ravel()[: len(values)]


def trailing_correlation(
    x: np.ndarray, y: np.ndarray, window_size: int, rtol: float
) -> np.ndarray:
    """Return the rolling Pearson correlation of the last ``window_size`` pairs.

    The result is NaN where either input's standard deviation is at most ``rtol`` times its magnitude.
    """

    def std_or_nan(origin: np.ndarray, centered: np.ndarray) -> np.ndarray:
        std = np.sqrt(_co_moment(centered, centered) / window_size)
        return np.where(std > rtol * np.abs(origin), std, np.nan)

    (x_origin, x_centered), (y_origin, y_centered) = _center_segments(
        x, window_size
    ), _center_segments(y, window_size)
    scale = (
        window_size
        * std_or_nan(x_origin, x_centered)
        * std_or_nan(y_origin, y_centered)
    )
    return np.clip(_co_moment(x_centered, y_centered) / scale, -1, 1).ravel()[: len(x)]


def _center_segments(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's first value, and the previous and current segments centred on it."""
    padded = np.pad(
        values.astype(float),
        (window_size, -len(values) % window_size),
        constant_values=np.nan,
    )
    segments = padded.reshape(-1, window_size)
    origin = segments[1:, :1]
    return origin, np.stack([segments[:-1], segments[1:]]) - origin


def _window_sums(segment_pairs: np.ndarray) -> np.ndarray:
    previous, current = segment_pairs
    sums = np.cumsum(current, axis=1)
    sums[:, :-1] += np.cumsum(previous[:, :0:-1], axis=1)[:, ::-1]
    return sums


def _co_moment(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return _window_sums(x * y) - _window_sums(x) * _window_sums(y) / x.shape[-1]
