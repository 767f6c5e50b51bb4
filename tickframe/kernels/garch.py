"""Maximum-likelihood GARCH(1,1) with a constant mean and normal errors (Bollerslev 1986)."""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np

from tickframe.kernels.smoothing import linear_recurrence

# The pre-sample variance is an exponentially weighted mean of the first squared deviations.
_BACKCAST_DAYS = 75
_BACKCAST_DECAY = 0.94

# Omega needs a floor: if the returns end in repeated values, the likelihood diverges as omega -> 0.
MIN_OMEGA = 1e-150
# Starting values of (alpha, alpha + beta); the likelihood can have several local maxima.
_INITIAL_GUESSES = ((0.1, 0.9), (0.02, 0.99), (0.3, 0.5))
_MAX_STEPS = 500
_CONVERGENCE_TOLERANCE = 1e-7
_PERTURBATION_FACTORS = (0.99, 1.01)
_MIN_REFINEMENT_GAIN = 1e-3


def fit_garch(returns: np.ndarray) -> tuple[dict[str, float], np.ndarray]:
    """Return the fitted parameters with their log-likelihood, and the daily conditional variance.

    The optimiser runs on returns scaled to roughly unit variance, over (mu, ln omega, alpha + beta,
    alpha / (alpha + beta)). This parameterisation needs only box constraints.
    """
    # Scaling by a power of two adds no rounding error, so mu can equal a return exactly.
    scale = 2.0 ** round(math.log2(returns.std()))
    scaled = returns / scale
    lower = np.array([-np.inf, math.log(MIN_OMEGA) - 2 * math.log(scale), 0, 0])
    upper = np.array([np.inf, 10, 1, 1])
    starts = [
        np.array(
            [
                scaled.mean(),
                math.log(scaled.var() * (1 - persistence)),
                persistence,
                alpha / persistence,
            ]
        )
        for alpha, persistence in _INITIAL_GUESSES
    ]

    def objective(point: np.ndarray) -> float:
        return _evaluate_likelihood(scaled, _point_to_parameters(point))[0]

    best = max(
        (_run_fisher_scoring(scaled, start, lower, upper) for start in starts),
        key=objective,
    )
    if returns[-1] == returns[-2]:
        # Fix mu at the final return: the likelihood peak there is too narrow for the optimiser to find.
        lower[0] = upper[0] = scaled[-1]
        best = max(
            best,
            _run_fisher_scoring(scaled, np.clip(best, lower, upper), lower, upper),
            key=objective,
        )
    parameters = _refine_by_coordinate_search(
        returns, np.array(_point_to_parameters(best)) * [scale, scale**2, 1, 1]
    )
    likelihood, variance = _evaluate_likelihood(returns, parameters)
    fit = dict(zip(("mu", "omega", "alpha", "beta"), parameters.tolist()))
    return fit | {"log_likelihood": likelihood}, variance


def _refine_by_coordinate_search(
    returns: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Rescale one parameter at a time until convergence; Fisher scoring can stall near ``MIN_OMEGA``."""
    parameters[1] = max(parameters[1], MIN_OMEGA)
    likelihood = _evaluate_likelihood(returns, parameters)[0]
    converged = False
    while not converged:
        converged = True
        for index, factor in product(range(len(parameters)), _PERTURBATION_FACTORS):
            while True:
                trial = parameters.copy()
                trial[index] *= factor
                trial[1] = max(trial[1], MIN_OMEGA)
                trial_likelihood = _evaluate_likelihood(returns, trial)[0]
                if (
                    trial[2] + trial[3] > 1
                    or not trial_likelihood > likelihood + _MIN_REFINEMENT_GAIN
                ):
                    break
                parameters = trial
                likelihood = trial_likelihood
                factor = factor * factor
                converged = False
    return parameters


def _point_to_parameters(point: np.ndarray) -> tuple[float, float, float, float]:
    mu, log_omega, persistence, alpha_share = point
    return (
        mu,
        math.exp(log_omega),
        persistence * alpha_share,
        persistence - persistence * alpha_share,
    )


def _backcast(returns: np.ndarray) -> float:
    squared_deviations = (returns[:_BACKCAST_DAYS] - returns.mean()) ** 2
    return np.average(
        squared_deviations,
        weights=_BACKCAST_DECAY ** np.arange(len(squared_deviations)),
    )


def _evaluate_likelihood(
    returns: np.ndarray, parameters: Sequence[float]
) -> tuple[float, np.ndarray]:
    """Return the log-likelihood and conditional variance series for the given parameters."""
    mu, omega, alpha, beta = parameters
    squared_residuals = (returns - mu) ** 2
    arch_terms = np.append(
        (alpha + beta) * _backcast(returns), alpha * squared_residuals[:-1]
    )
    variance = linear_recurrence(beta, omega + arch_terms)
    return (
        -np.sum(np.log(math.tau * variance) + squared_residuals / variance) / 2,
        variance,
    )


def _gradient_and_information(
    returns: np.ndarray, point: np.ndarray, variance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient and the Fisher information matrix at ``point``."""
    mu, omega, alpha, beta = _point_to_parameters(point)
    persistence, alpha_share = point[2:]
    residuals = returns - mu
    backcast = _backcast(returns)
    lagged_squares = np.append(backcast, residuals[:-1] ** 2)
    lagged_variance = np.append(backcast, variance[:-1])
    partial_derivatives = [
        np.append(0, -2 * alpha * residuals[:-1]),
        np.full(len(returns), omega),
        alpha_share * lagged_squares + (1 - alpha_share) * lagged_variance,
        persistence * (lagged_squares - lagged_variance),
    ]
    log_variance_grad = (
        linear_recurrence(beta, np.array(partial_derivatives)) / variance
    )
    gradient = log_variance_grad @ (residuals**2 / variance - 1) / 2
    gradient[0] += np.sum(residuals / variance)
    information = log_variance_grad @ log_variance_grad.T / 2
    information[0, 0] += np.sum(1 / variance)
    return gradient, information


def _run_fisher_scoring(
    returns: np.ndarray, point: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Run damped Fisher scoring within the bounds until no step improves the likelihood."""
    likelihood, variance = _evaluate_likelihood(returns, _point_to_parameters(point))
    damping = 1.0
    for _ in range(_MAX_STEPS):
        gradient, information = _gradient_and_information(returns, point, variance)
        free_mask = np.where(gradient < 0, point > lower, point < upper)
        curvature = information * np.outer(free_mask, free_mask)
        ridge = np.diag(1 + 1e-6 * np.diagonal(curvature))
        while damping < 1e14:
            step = np.linalg.solve(curvature + damping * ridge, gradient * free_mask)
            trial = np.clip(point + step, lower, upper)
            trial_likelihood, trial_variance = _evaluate_likelihood(
                returns, _point_to_parameters(trial)
            )
            if trial_likelihood - likelihood > max(gradient @ (trial - point) / 4, 0):
                break
            damping *= 4
        else:
            break
        gain = trial_likelihood - likelihood
        point = trial
        likelihood = trial_likelihood
        variance = trial_variance
        damping = max(damping / 8, 1e-6)
        if gain < _CONVERGENCE_TOLERANCE:
            break
    return point
