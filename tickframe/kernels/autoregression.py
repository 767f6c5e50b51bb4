"""Least-squares tests on lagged values of a daily series or a pair of series."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A column is collinear with the preceding ones if its relative residual norm is at most this value.
_COLLINEARITY_TOLERANCE = 1e-11
_MIN_P_VALUE = 1e-300


class DegenerateFitError(ValueError):
    """Raised when a regression has too few rows, collinear regressors or zero residual."""


def dickey_fuller(values: np.ndarray) -> tuple[int, int, float]:
    """Return the augmented Dickey-Fuller lag order (by AIC), observation count and t-statistic."""
    max_lags = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    if max_lags < 0:
        raise DegenerateFitError("the series is too short")
    diffs = np.diff(values)

    # One QR factorisation gives the residual sum of squares for every lag order on the same rows.
    r_factor = _qr_factorise(
        values[max_lags:-1], _lag_matrix(diffs, max_lags), diffs[max_lags:]
    )
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    aic = (len(diffs) - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1)
    lags = int(np.argmin(aic))

    r_factor = _qr_factorise(_lag_matrix(diffs, lags), values[lags:-1], diffs[lags:])
    n_obs = len(diffs) - lags
    return (
        lags,
        n_obs,
        r_factor[-2, -1] / r_factor[-1, -1] * math.sqrt(n_obs - lags - 2),
    )


def granger_p_value(cause: np.ndarray, effect: np.ndarray, lags: int) -> float:
    """Return the p-value of a chi-squared test of whether ``cause`` Granger-causes ``effect``."""
    r_factor = _qr_factorise(
        _lag_matrix(effect, lags), _lag_matrix(cause, lags), effect[lags:]
    )
    rss_reduction = np.sum(r_factor[lags + 1 : -1, -1] ** 2)
    rss = r_factor[-1, -1] ** 2
    p_value = chi_squared_tail((len(effect) - lags) * rss_reduction / rss, lags)
    return p_value if p_value >= _MIN_P_VALUE else 0.0


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the upper tail probability using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    powers = np.arange(dof % 2, dof, 2) / 2
    series_sum = sum(
        math.exp(k * math.log(half_stat) - half_stat - math.lgamma(k + 1))
        for k in powers
    )
    return min(1.0, series_sum + dof % 2 * math.erfc(math.sqrt(half_stat)))


def _lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build a matrix with columns for lags 1 to ``lags`` and a row per value from index ``lags``."""
    return sliding_window_view(values[:-1], lags)[:, ::-1]


def _qr_factorise(*columns: np.ndarray) -> np.ndarray:
    """Return the R factor of ``[intercept, regressors, response]``, with a positive diagonal."""
    matrix = np.column_stack([np.ones(len(columns[-1])), *columns])
    if len(matrix) < matrix.shape[1]:
        raise DegenerateFitError("there are too few rows")
    r_factor = np.linalg.qr(matrix, mode="r")
    diagonal = np.diagonal(r_factor)
    if not np.all(
        np.abs(diagonal) > _COLLINEARITY_TOLERANCE * np.linalg.norm(matrix, axis=0)
    ):
        raise DegenerateFitError("the fit is singular or perfect")
    return r_factor * np.sign(diagonal)[:, None]
