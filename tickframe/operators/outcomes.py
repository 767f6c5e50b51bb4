"""Evaluate forecasts against the first open price observed at or after their due time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, isnull, struct

from tickframe.functions.frames import expanding_window
from tickframe.functions.numeric import finite

_BUCKET_SECONDS = 3600


def with_outcomes(forecasts: DataFrame, live_bars: DataFrame) -> DataFrame:
    """As-of join each forecast to its symbol's first bar with an open at or after ``due_seconds``.

    Adds ``observed_open``, ``delay_seconds``, ``forecast_error`` and ``no_change_error``, which are
    null if no bar matches. Rows are bucketed by hour, and each bucket gets a copy of the first bar
    after it. This limits each window partition to one hour of a symbol's data, or to one row per
    hour for that symbol.
    """
    epoch_seconds = col("epoch_seconds")
    bar_events = live_bars.dropna(subset="open_price").select(
        "symbol",
        epoch_seconds.alias("moment"),
        struct(epoch_seconds, "open_price").alias("bar"),
    )
    forecast_events = forecasts.select(
        "symbol", col("due_seconds").alias("moment"), struct("*").alias("forecast")
    )
    events = forecast_events.unionByName(
        bar_events.distinct(), allowMissingColumns=True
    )
    events = events.withColumn("slot", floor(col("moment") / _BUCKET_SECONDS))

    symbol_window_desc = Window.partitionBy("symbol").orderBy(desc("slot"))
    next_bar = F.min("bar").over(
        symbol_window_desc.rowsBetween(Window.unboundedPreceding, -1)
    )
    lookahead_bars = (
        events.groupBy("symbol", "slot")
        .agg(F.min("bar").alias("bar"))
        .withColumn("bar", next_bar)
        .withColumn("moment", col("bar.epoch_seconds"))
    )
    bucket_window_desc = Window.partitionBy("symbol", "slot").orderBy(
        desc("moment"), isnull("bar")
    )
    observed_open = col("outcome.open_price")
    return (
        events.unionByName(lookahead_bars, allowMissingColumns=True)
        .withColumn("outcome", F.min("bar").over(expanding_window(bucket_window_desc)))
        .filter(col("forecast").isNotNull())
        .select(
            "forecast.*",
            observed_open.alias("observed_open"),
            (col("outcome.epoch_seconds") - col("moment")).alias("delay_seconds"),
            finite(observed_open - col("forecast.predicted_close")).alias(
                "forecast_error"
            ),
            finite(observed_open - col("forecast.open_price")).alias("no_change_error"),
        )
    )
