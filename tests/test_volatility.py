"""GARCH fits must maximise the likelihood, and k-means clusters must have converged."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support import assert_same_rows
from tickframe.kernels.garch import MIN_OMEGA, fit_garch
from tickframe.operators.volatility import with_volatility_clusters
from tickframe.plans import analysis

PARAMETERS = ("mu", "omega", "alpha", "beta")


def likelihood_and_variances(returns, mu, omega, alpha, beta):
    initial_sq_residuals = (returns[:75] - returns.mean()) ** 2
    sq_residual = variance = np.average(
        initial_sq_residuals, weights=0.94 ** np.arange(len(initial_sq_residuals))
    )
    log_likelihood, variances = 0.0, []
    for value in returns.tolist():
        variance = omega + alpha * sq_residual + beta * variance
        sq_residual = (value - mu) ** 2
        log_likelihood -= (math.log(math.tau * variance) + sq_residual / variance) / 2
        variances.append(variance)
    return log_likelihood, np.array(variances)


def assert_is_maximum(returns, fit):
    params = {name: fit[name] for name in PARAMETERS}
    assert params["omega"] >= MIN_OMEGA and params["alpha"] >= 0 and params["beta"] >= 0
    assert params["alpha"] + params["beta"] <= 1
    log_likelihood, variances = likelihood_and_variances(returns, **params)
    assert fit["log_likelihood"] == pytest.approx(log_likelihood, rel=1e-9)

    baseline_params = (returns.mean(), returns.var() / 10, 0.1, 0.8)
    assert log_likelihood >= likelihood_and_variances(returns, *baseline_params)[0]
    for name, factor in product(PARAMETERS, (0.99, 1.01)):
        perturbed = {**params, name: params[name] * factor}
        if (
            perturbed["alpha"] + perturbed["beta"] <= 1
            and perturbed["omega"] >= MIN_OMEGA
        ):
            assert (
                likelihood_and_variances(returns, **perturbed)[0]
                < log_likelihood + 0.01
            ), name
    return variances


def test_garch_fits_maximise_likelihood(result, stated):
    actual = result(analysis.garch_volatility)
    returns = stated("daily_bars").dropna(subset="daily_return").groupby("symbol")
    eligible = returns.filter(
        lambda group: len(group) >= 30 and group.daily_return.nunique() > 1
    )
    expected = eligible[["symbol", "bar_date"]].assign(
        return_fraction=eligible.daily_return / 100
    )
    assert_same_rows(actual, expected, ["symbol", "bar_date"])
    for _, group in actual.sort_values("bar_date").groupby("symbol"):
        variances = assert_is_maximum(group.return_fraction.to_numpy(), group.iloc[0])
        np.testing.assert_allclose(
            group.conditional_volatility, 100 * np.sqrt(252 * variances)
        )


@pytest.mark.parametrize("size", [30, 45, 200, 1500])
@pytest.mark.parametrize("seed", range(5))
def test_garch_converges_on_pathological_series(seed, size):
    rng = np.random.default_rng([seed, size])
    noise = rng.normal(0, 0.02, size)
    zero_mask = np.append(rng.random(size - 1) < 0.8, False)
    crash_returns = np.where(np.arange(size) == rng.integers(size), -1, noise)
    pathological_series = [
        noise,
        crash_returns,
        noise * 1e-5 + 0.01,
        np.where(zero_mask, 0, noise),
        rng.standard_cauchy(size) / 100,
        noise * np.geomspace(1, 300, size),
        noise * np.geomspace(300, 1, size),
    ]
    for returns in pathological_series:
        assert_is_maximum(returns, fit_garch(returns)[0])


@pytest.mark.parametrize("last_return", [0, 0.0123])
@pytest.mark.parametrize("tail", [2, 10, 45, 60, 90, 200, 1000])
def test_garch_converges_with_constant_trailing_returns(tail, last_return):
    for size in (1, 30, 200):
        noise = np.random.default_rng([tail, size]).normal(0, 0.02, size)
        returns = np.append(noise, np.full(max(tail, 30 - size), last_return))
        assert_is_maximum(returns, fit_garch(returns)[0])


def test_volatility_clusters_converge(result):
    actual = result(analysis.volatility_clusters)
    fits = result(analysis.garch_volatility)
    expected = fits[["symbol", "bar_date", "conditional_volatility"]]
    expected = expected.assign(abs_return=fits.return_fraction.abs())
    assert_same_rows(actual, expected, ["symbol", "bar_date"])

    feature_cols = ["conditional_volatility", "abs_return"]
    by_cluster = actual.groupby("cluster_id")
    centroids = by_cluster[["center_volatility", "center_abs_return"]].first()
    assert (
        centroids.index.tolist() == [0, 1, 2]
        and centroids.center_volatility.is_monotonic_increasing
    )
    np.testing.assert_allclose(centroids, by_cluster[feature_cols].mean(), rtol=1e-4)
    offsets = actual[feature_cols].to_numpy()[:, None] - centroids.to_numpy()
    assert (np.linalg.norm(offsets, axis=2).argmin(axis=1) == actual.cluster_id).all()


@pytest.mark.parametrize("distinct", [0, 1, 2])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    daily_df = spark.range(3 * distinct).select(
        floor(col("id") / 3).cast("double").alias("conditional_volatility"),
        lit(-0.5).alias("return_fraction"),
    )
    clustered = with_volatility_clusters(daily_df).collect()
    assert sorted(row.cluster_id for row in clustered) == sorted(
        list(range(distinct)) * 3
    )
