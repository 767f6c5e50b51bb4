"""Normality and stationarity tests on ``resample.daily_bars`` output."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count,
    exp,
    kurtosis,
    least,
    lit,
    log,
    row_number,
    signum,
    skewness,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tickframe.functions.frames import whole
from tickframe.functions.normal import normal_quantile, normal_upper_tail
from tickframe.functions.numeric import clamp, nan_to_null, polynomial, is_non_constant
from tickframe.kernels.autoregression import DegenerateFitError, dickey_fuller
from tickframe.operators.grouped import summarize_groups
from tickframe.operators.resample import unpivot_series
from tickframe.schemas import DOUBLE, INT, LONG

# Shapiro-Wilk polynomial coefficients, in ascending order of degree (Royston 1995, AS R94).
# Corrections to the outermost and second weights, as polynomials in 1 / sqrt(n):
_SHAPIRO_OUTER_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
_SHAPIRO_SECOND_WEIGHT_COEFFS = (
    0.0,
    0.042981,
    -0.293762,
    -1.752461,
    5.682633,
    -3.582633,
)
# Normalising transformation for n <= 11, as polynomials in n:
_SHAPIRO_SMALL_N_BOUND_COEFFS = (-2.273, 0.459)
_SHAPIRO_SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -0.0006714)
_SHAPIRO_SMALL_N_LOG_STDDEV_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
# Normalising transformation for n > 11, as polynomials in ln n:
_SHAPIRO_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SHAPIRO_LARGE_N_LOG_STDDEV_COEFFS = (-0.4803, -0.082676, 0.0030302)

# Z-score approximation for the Dickey-Fuller statistic with a constant (MacKinnon 1994): one
# polynomial up to the cutoff, one above it, and the range in which they are valid.
_ADF_SMALL_P_COEFFS = (2.1659, 1.4412, 0.038269)
_ADF_LARGE_P_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)
_ADF_STATISTIC_CUTOFF = -1.61
_ADF_STATISTIC_RANGE = (-18.83, 2.74)


def normality_tests(daily: DataFrame) -> DataFrame:
    """Run Jarque-Bera and Shapiro-Wilk tests on each symbol's returns.

    Symbols with fewer than three returns or with constant returns are dropped.
    """
    n = col("return_count")
    jarque_bera = n / 6 * (col("skewness") ** 2 + col("kurtosis") ** 2 / 4)
    scored = (
        _compute_ordered_sums(daily)
        .withColumn("shapiro_w", _shapiro_statistic(n))
        .withColumn("score", _shapiro_z_score(col("shapiro_w"), n))
    )
    shapiro_p = (
        when(n == 3, clamp(6 / math.pi * asin(sqrt("shapiro_w")) - 2, 0.0, 1.0))
        .when(col("shapiro_w") == 1, 1.0)
        .otherwise(normal_upper_tail(col("score")))
    )
    return scored.select(
        "symbol",
        n,
        jarque_bera.alias("jarque_bera"),
        exp(-jarque_bera / 2).alias("jarque_bera_p"),
        "shapiro_w",
        shapiro_p.alias("shapiro_p"),
    ).transform(nan_to_null)


def run_stationarity_tests(daily: DataFrame) -> DataFrame:
    """Run augmented Dickey-Fuller tests on close prices and returns, skipping degenerate series."""
    results = summarize_groups(
        unpivot_series(daily, "close_price", "daily_return"),
        ["symbol", "series"],
        "bar_date",
        ["value"],
        _run_adf_test,
        used_lag=INT,
        observation_count=LONG,
        statistic=DOUBLE,
    )
    statistic = col("statistic")
    score = when(
        statistic <= _ADF_STATISTIC_CUTOFF, polynomial(statistic, _ADF_SMALL_P_COEFFS)
    )
    p_value = (
        when(statistic < _ADF_STATISTIC_RANGE[0], 0.0)
        .when(statistic > _ADF_STATISTIC_RANGE[1], 1.0)
        .otherwise(normal_upper_tail(-col("score")))
    )
    scored = results.withColumn(
        "score", score.otherwise(polynomial(statistic, _ADF_LARGE_P_COEFFS))
    )
    return scored.select(*results.columns, p_value.alias("p_value"))


def _run_adf_test(values: np.ndarray) -> dict[str, list]:
    try:
        used_lag, num_obs, statistic = dickey_fuller(values)
    except DegenerateFitError:
        return {}
    return {
        "used_lag": [used_lag],
        "observation_count": [num_obs],
        "statistic": [statistic],
    }


def _compute_ordered_sums(daily: DataFrame) -> DataFrame:
    """Compute the per-symbol moments and order-statistic sums used by the normality tests.

    Shapiro-Wilk uses separate weights for the outermost pair of values and, if n > 5, the second
    pair. The remaining weights are proportional to the normal scores.
    """
    by_return = Window.partitionBy("symbol").orderBy("daily_return")
    rank, n, value, score = map(col, ("rank", "return_count", "daily_return", "score"))
    depth = least(rank, n + 1 - rank)
    is_outer = depth == 1
    is_second = (depth == 2) & (n > 5)

    def sum_if(condition: Column, term: Column) -> Column:
        return F.sum(when(condition, term).otherwise(0.0))

    return (
        daily.dropna(subset="daily_return")
        .select(
            "symbol",
            value,
            row_number().over(by_return).alias("rank"),
            count("*").over(whole(by_return)).alias("return_count"),
            is_non_constant(value, whole(by_return)).alias("varies"),
        )
        .filter((n >= 3) & col("varies"))
        .withColumn("position", (rank - 0.375) / (n + 0.25))
        .withColumn("score", normal_quantile(col("position")))
        .groupBy("symbol", n)
        .agg(
            skewness(value).alias("skewness"),
            kurtosis(value).alias("kurtosis"),
            var_pop(value).alias("variance"),
            sqrt(F.sum(score * score)).alias("score_norm"),
            F.max(score).alias("outer_score"),
            F.max(when(is_second, score)).alias("second_score"),
            sum_if(is_outer, signum(score) * value).alias("outer_gap"),
            sum_if(is_second, signum(score) * value).alias("second_gap"),
            sum_if(~is_outer & ~is_second, score * value).alias("inner_product"),
            sum_if(~is_outer & ~is_second, score * score).alias("inner_squares"),
        )
    )


def _shapiro_statistic(n: Column) -> Column:
    def weight(score_col: str, correction: tuple[float, ...]) -> Column:
        return col(score_col) / col("score_norm") + polynomial(n**-0.5, correction)

    outer = weight("outer_score", _SHAPIRO_OUTER_WEIGHT_COEFFS)
    second = coalesce(weight("second_score", _SHAPIRO_SECOND_WEIGHT_COEFFS), lit(0.0))
    inner = sqrt(try_divide(1 - 2 * outer**2 - 2 * second**2, "inner_squares"))
    weighted_sum = when(n == 3, math.sqrt(0.5) * col("outer_gap")).otherwise(
        outer * col("outer_gap")
        + second * col("second_gap")
        + inner * col("inner_product")
    )
    return least(try_divide(weighted_sum**2, n * col("variance")), lit(1.0))


def _shapiro_z_score(statistic: Column, n: Column) -> Column:
    """Convert the Shapiro-Wilk statistic to a standard normal z-score. Requires n > 3."""
    log_complement = log(1 - statistic)
    log_n = log(n)
    small_n_centered = -log(
        polynomial(n, _SHAPIRO_SMALL_N_BOUND_COEFFS) - log_complement
    ) - polynomial(n, _SHAPIRO_SMALL_N_MEAN_COEFFS)
    large_n_centered = log_complement - polynomial(log_n, _SHAPIRO_LARGE_N_MEAN_COEFFS)
    return when(
        n <= 11,
        small_n_centered / exp(polynomial(n, _SHAPIRO_SMALL_N_LOG_STDDEV_COEFFS)),
    ).otherwise(
        large_n_centered / exp(polynomial(log_n, _SHAPIRO_LARGE_N_LOG_STDDEV_COEFFS))
    )
