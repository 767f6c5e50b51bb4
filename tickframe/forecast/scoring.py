"""Score feature DataFrames with a fitted forecaster."""

from datetime import timedelta
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, when

from tickframe.forecast.datasets import FEATURES
from tickframe.forecast.model import Forecaster
from tickframe.functions.clock import (
    format_timestamp,
    minute_start,
    shift_timestamp_string,
)
from tickframe.functions.numeric import finite
from tickframe.operators.skew import last_per_key
from tickframe.schemas import BAR_KEY, DOUBLE

# Offset from the input timestamp to the forecast's, although the model predicts one bar ahead.
FORECAST_OFFSET = timedelta(hours=1)


def predict(df: DataFrame, model: Forecaster) -> DataFrame:
    """Add ``predicted_close``, which is null where a feature is missing or not finite."""

    def predict_batch(*features: pa.Array) -> pa.Array:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in features], float
        )
        return pa.array(model.predict(values), mask=~np.isfinite(values).all(axis=0))

    return df.withColumn("predicted_close", arrow_udf(predict_batch, DOUBLE)(*FEATURES))


def score_requests(
    requests: DataFrame, model: Forecaster, offset: timedelta = FORECAST_OFFSET
) -> DataFrame:
    """Add ``is_valid`` and, for valid rows, ``forecast_time`` and ``predicted_close``.

    A valid row has all five features and a ``human_time`` of the form ``yyyy-MM-dd HH:mm:ss``.
    """
    forecast_time = shift_timestamp_string(col("human_time"), offset)
    is_valid = col("forecast_time").isNotNull()
    return (
        predict(requests, model)
        .withColumn("forecast_time", when(_has_features(), forecast_time))
        .withColumns(
            {
                "is_valid": is_valid,
                "predicted_close": when(is_valid, col("predicted_close")),
            }
        )
    )


def forecast_latest(
    indicators: DataFrame, model: Forecaster, offset: timedelta = FORECAST_OFFSET
) -> DataFrame:
    """Return one forecast per symbol, from its latest indicator row that has all features."""
    complete_df = indicators.select(*BAR_KEY, *FEATURES).filter(_has_features())
    bar_time = minute_start(col("timestamp_min"))
    latest_df = last_per_key(complete_df, ["symbol"], ["timestamp_min"]).select(
        "symbol",
        bar_time.alias("bar_time"),
        *FEATURES,
        shift_timestamp_string(format_timestamp(bar_time), offset).alias(
            "forecast_time"
        ),
    )
    return predict(latest_df, model)


def build_timeline_points(forecasts: DataFrame) -> DataFrame:
    """Return two timestamped chart points per scored window: the observed open and the forecast."""
    is_observed = col("kind") == "observed"
    point_time = when(is_observed, col("human_time")).otherwise(col("forecast_time"))
    return forecasts.withColumn("kind", explode(lit(["observed", "forecast"]))).select(
        "symbol",
        "batch_id",
        "kind",
        point_time.alias("point_time"),
        when(is_observed, col("open_price")).alias("observed_open"),
        when(~is_observed, col("predicted_close")).alias("predicted_close"),
    )


def _has_features() -> Column:
    return reduce(and_, [finite(col(name)).isNotNull() for name in FEATURES])
