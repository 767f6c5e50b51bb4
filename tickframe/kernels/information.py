"""Nearest-neighbour estimate of mutual information (Kraskov et al. 2004)."""

import numpy as np

# Points within this tolerance of the k-th neighbour distance are ties and are not counted.
_TIE_TOLERANCE = 1e-9


def knn_mutual_information(x: np.ndarray, y: np.ndarray, k: int) -> float:
    """Estimate the mutual information, in nats, between two unit-variance variables."""
    radius = _kth_neighbour_distance(x, y, k) - _TIE_TOLERANCE
    # digamma(m + 1) is the m-th harmonic number minus a constant, which cancels.
    harmonic = np.append(0, np.cumsum(1 / np.arange(1, len(x))))
    marginals = sum(
        harmonic[_count_neighbours_within(values, radius)].mean() for values in (x, y)
    )
    return max(harmonic[-1] + harmonic[k - 1] - marginals, 0.0)


def _kth_neighbour_distance(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    """Return each point's Chebyshev distance to its ``k``-th nearest neighbour, excluding itself.

    The search window expands over points sorted by x, and stops for a point once the x distance
    alone rules out all remaining candidates. The result is exact without comparing all pairs.
    """
    order = np.argsort(x)
    xs = np.concatenate([[-np.inf], x[order], [np.inf]])
    ys = np.pad(y[order], 1)
    kth_distance = np.empty(len(x))
    active = np.arange(1, len(x) + 1)
    nearest = np.full((len(x), k), np.inf)
    last_offset = 0
    while len(active):
        offsets = np.arange(
            last_offset + 1, last_offset + max(16, last_offset // 2) + 1
        )
        candidates = active[:, None] + np.concatenate([-offsets[::-1], offsets])
        x_distances = np.abs(xs.take(candidates, mode="clip") - xs[active, None])
        distances = np.maximum(
            x_distances, np.abs(ys.take(candidates, mode="clip") - ys[active, None])
        )
        nearest = np.sort(np.hstack([nearest, distances]), axis=1)[:, :k]
        kth_distance[order[active - 1]] = nearest[:, -1]
        unresolved = np.minimum(x_distances[:, 0], x_distances[:, -1]) < nearest[:, -1]
        active = active[unresolved]
        nearest = nearest[unresolved]
        last_offset = offsets[-1]
    return kth_distance


def _count_neighbours_within(values: np.ndarray, radius: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    upper_index = np.searchsorted(sorted_values, values + radius, "left")
    lower_index = np.searchsorted(sorted_values, values - radius, "right")
    return np.maximum(upper_index - lower_index - 1, 0)
