"""Realised and conditional volatility computed from ``resample.daily_bars`` output."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lead, lit, percentile, when

from tickframe.functions.frames import trailing_stddev, whole
from tickframe.functions.numeric import exceeds, finite, percent_of, is_non_constant
from tickframe.kernels.garch import fit_garch
from tickframe.operators.grouped import extend_groups
from tickframe.operators.resample import daily_window_spec
from tickframe.session import materialize

# Realised volatility is annualised over calendar days, conditional volatility over trading days.
CALENDAR_DAYS = 365
TRADING_DAYS = 252
# Relative tolerance within which a value is treated as equal to a quantile.
QUANTILE_TOLERANCE = 1e-9
GARCH_FIT_COLUMNS = ("mu", "omega", "alpha", "beta", "log_likelihood")

_MIN_GARCH_RETURNS = 30
_MAX_KMEANS_ITERATIONS = 300


def with_spread(daily: DataFrame) -> DataFrame:
    """Add ``spread`` (daily high minus low) and ``spread_pct`` (as a percentage of the close)."""
    spread = col("max_price") - col("min_price")
    return daily.withColumns(
        {"spread": finite(spread), "spread_pct": percent_of(spread, "close_price")}
    )


def with_rolling_volatility(
    daily: DataFrame,
    lengths: Sequence[int] = (7, 30, 90),
    days_per_year: int = CALENDAR_DAYS,
) -> DataFrame:
    """Add ``volatility_<days>d``, the annualised rolling standard deviation of returns."""

    def volatility(days: int) -> Column:
        stddev = trailing_stddev(col("daily_return"), daily_window_spec(), days)
        return stddev * math.sqrt(days_per_year)

    return daily.withColumns(
        {f"volatility_{days}d": volatility(days) for days in lengths}
    )


def with_market_condition(
    daily: DataFrame, low: float = 0.25, high: float = 0.75
) -> DataFrame:
    """Add the spread, ``volatility_7d`` and a ``market_condition`` of 'low', 'normal' or 'high'.

    A day is 'low' if its volatility is strictly below the symbol's ``low`` quantile, and 'high'
    if it is strictly above the ``high`` quantile.
    """
    volatility = col("volatility_7d")
    thresholds = col("limits")
    condition = (
        when(exceeds(volatility, thresholds[1], QUANTILE_TOLERANCE), "high")
        .when(exceeds(thresholds[0], volatility, QUANTILE_TOLERANCE), "low")
        .otherwise("normal")
    )
    return (
        with_rolling_volatility(with_spread(daily), [7])
        .withColumn(
            "limits",
            percentile(volatility, [low, high]).over(whole(daily_window_spec())),
        )
        .withColumn("market_condition", condition)
        .drop("limits")
    )


def compute_volatility_asymmetry(
    daily: DataFrame, days_per_year: int = TRADING_DAYS
) -> DataFrame:
    """Compute each symbol's annualised mean absolute return following up days and down days."""
    next_abs_return = col("next_move")
    after_up = when(col("daily_return") > 0, next_abs_return)
    after_down = when(col("daily_return") < 0, next_abs_return)
    # Put null returns in a separate window partition so that lead() skips them.
    return_window = daily_window_spec().partitionBy(
        "symbol", col("daily_return").isNull()
    )
    return (
        daily.withColumn("next_move", F.abs(lead("daily_return").over(return_window)))
        .groupBy("symbol")
        .agg(
            count(after_up).alias("up_days"),
            count(after_down).alias("down_days"),
            finite(avg(after_up) * math.sqrt(days_per_year)).alias("after_up"),
            finite(avg(after_down) * math.sqrt(days_per_year)).alias("after_down"),
        )
    )


def compute_garch_volatility(
    daily: DataFrame, days_per_year: int = TRADING_DAYS
) -> DataFrame:
    """Fit GARCH(1,1) per symbol and return each day's annualised volatility as a percentage.

    Symbols with fewer than 30 returns or with constant returns are dropped. The fitted parameters
    are repeated on each of a symbol's rows.
    """

    def fit(returns: np.ndarray) -> dict[str, object]:
        parameters, variance = fit_garch(returns)
        return {
            "conditional_volatility": 100 * np.sqrt(days_per_year * variance),
            **parameters,
        }

    value = col("daily_return")
    window = whole(daily_window_spec())
    can_fit = (count(value).over(window) >= _MIN_GARCH_RETURNS) & is_non_constant(
        value, window
    )
    returns = (
        daily.withColumn("can_fit", can_fit)
        .filter(col("can_fit") & value.isNotNull())
        .select("symbol", "bar_date", (value / 100).alias("return_fraction"))
    )
    output_cols = ["conditional_volatility", *GARCH_FIT_COLUMNS]
    return extend_groups(
        returns, ["symbol"], "bar_date", ["return_fraction"], fit, output_cols
    )


def with_volatility_clusters(
    garch: DataFrame, num_clusters: int = 3, seed: int = 42
) -> DataFrame:
    """Cluster ``compute_garch_volatility`` rows across all symbols using k-means.

    The features (conditional volatility, absolute return) are not scaled. Adds ``abs_return``, a
    ``cluster_id`` ordered by increasing volatility, and the cluster centroid.
    """
    daily = materialize(garch.withColumn("abs_return", F.abs("return_fraction")))
    feature_cols = ["conditional_volatility", "abs_return"]
    features = daily.dropna(subset=feature_cols).withColumn(
        "features", array_to_vector(array(*feature_cols))
    )
    if features.isEmpty():
        centroids, predictions = [(0.0, 0.0)], features.withColumn("prediction", lit(0))
    else:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_KMEANS_ITERATIONS, tol=1e-6
        ).fit(features)
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
        predictions = model.transform(features)

    by_label = {
        "cluster_id": [sorted(centroids).index(centroid) for centroid in centroids],
        "center_volatility": [volatility for volatility, _ in centroids],
        "center_abs_return": [abs_return for _, abs_return in centroids],
    }
    return predictions.select(
        *daily.columns,
        *[
            lit(values)[col("prediction")].alias(name)
            for name, values in by_label.items()
        ],
    )
