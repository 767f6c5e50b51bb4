"""Forecast error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, var_pop, when

from tickframe.functions.numeric import (
    nan_to_null,
    percent_of,
    safe_divide,
    is_non_constant,
)


def regression_metrics(
    df: DataFrame, group_keys: Sequence[str], prediction: str = "predicted_close"
) -> DataFrame:
    """Compute RMSE, MAE, MAPE (over non-zero targets) and R-squared of ``prediction`` per group."""
    error = col("target") - col(prediction)
    variance = var_pop("target")
    metrics = df.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        when(is_non_constant("target"), variance)
        .otherwise(0.0)
        .alias("target_variance"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(F.abs(percent_of(error, "target"))).alias("mape"),
        when(
            is_non_constant("target"), 1 - safe_divide(avg(error * error), variance)
        ).alias("r2"),
    )
    return nan_to_null(metrics)
