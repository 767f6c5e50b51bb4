"""Group live bars into count-based tumbling windows and compute model features per window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tickframe.functions.clock import floor_div, from_float_seconds
from tickframe.functions.numeric import nan_to_null
from tickframe.operators.minute_indicators import BAND_DEVIATIONS, BAND_ROWS, EMA_SPAN
from tickframe.operators.skew import with_row_numbers
from tickframe.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct_of

WINDOW_ROWS = BAND_ROWS

WINDOW_KEY_SCHEMA = struct_of(symbol=STRING, batch_id=LONG)
_BAR_SCHEMA = struct_of(
    bar_time=TIMESTAMP,
    human_time=STRING,
    total_volume=DOUBLE,
    max_price=DOUBLE,
    open_price=DOUBLE,
)
_POSITIONED_BAR = struct_of(struct_of(position=INT), _BAR_SCHEMA, epoch_seconds=DOUBLE)
WINDOW_BARS = struct_of(WINDOW_KEY_SCHEMA, struct_of(position=INT), _BAR_SCHEMA)
FEATURE_VALUES = struct_of(
    _BAR_SCHEMA,
    min_price=DOUBLE,
    sma_50=DOUBLE,
    ema_50=DOUBLE,
    bb_middle=DOUBLE,
    bb_upper=DOUBLE,
)
WINDOW_FEATURES = struct_of(WINDOW_KEY_SCHEMA, FEATURE_VALUES)
WINDOW_PROGRESS = struct_of(
    symbol=STRING,
    rows_seen=LONG,
    processed_batches=LONG,
    waiting_rows=LONG,
    last_bar_time=TIMESTAMP,
)
WINDOW_STATE = struct_of(
    symbol=STRING,
    rows_seen=LONG,
    last_bar_time=TIMESTAMP,
    waiting=ArrayType(_POSITIONED_BAR),
)


def with_bar_time(live_bars: DataFrame) -> DataFrame:
    """Add the close time as ``bar_time`` and rename the volume column to match other bar tables."""
    timestamped_bars = live_bars.withColumn(
        "bar_time", from_float_seconds(col("epoch_seconds"))
    )
    return timestamped_bars.withColumnRenamed("volume_sum", "total_volume")


def build_count_windows(
    live_bars: DataFrame, state: DataFrame | None = None, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Group each symbol's bars, in time order, into tumbling windows of ``window_size`` rows.

    Returns one row per window with a 1-based ``batch_id``, the ordered ``bars`` and an ``is_full``
    flag. If ``state`` is given (the previous batch's ``build_window_state`` output), its buffered
    bars come first.
    """
    index = col("row_no") - 1
    position = (index % window_size + 1).cast("int").alias("position")
    numbered_bars = with_bar_time(
        with_row_numbers(live_bars, ["symbol"], ["epoch_seconds"], seen=state)
    )
    windowed_bars = numbered_bars.select(
        "symbol",
        (floor_div(index, window_size) + 1).alias("batch_id"),
        struct(position, *_BAR_SCHEMA.names, "epoch_seconds").alias("bar"),
    )
    if state is not None:
        pending_batch_id = floor_div(col("rows_seen"), window_size) + 1
        windowed_bars = windowed_bars.union(
            state.select("symbol", pending_batch_id, explode("waiting"))
        )
    return windowed_bars.groupBy("symbol", "batch_id").agg(
        sort_array(collect_list("bar")).alias("bars"),
        (count("*") == window_size).alias("is_full"),
    )


def build_window_state(
    windows: DataFrame, state: DataFrame | None = None, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Build per-symbol state: rows seen, end time of the last full window and buffered bars."""
    is_full = col("is_full")
    state_rows = windows.select(
        "symbol",
        ((col("batch_id") - 1) * window_size + size("bars")).alias("rows_seen"),
        when(is_full, element_at("bars", -1)["bar_time"]).alias("last_bar_time"),
        when(~is_full, col("bars")).alias("waiting"),
    )
    if state is not None:
        state_rows = state_rows.unionByName(state)
    completion_order = when(col("last_bar_time").isNotNull(), col("rows_seen"))
    return state_rows.groupBy("symbol").agg(
        F.max("rows_seen").alias("rows_seen"),
        max_by("last_bar_time", completion_order).alias("last_bar_time"),
        max_by("waiting", "rows_seen").alias("waiting"),
    )


def window_progress(state: DataFrame, window_size: int = WINDOW_ROWS) -> DataFrame:
    """Derive monitoring counters from the output of ``build_window_state``."""
    return state.select(
        "symbol",
        "rows_seen",
        floor_div(col("rows_seen"), window_size).alias("processed_batches"),
        (col("rows_seen") % window_size).alias("waiting_rows"),
        "last_bar_time",
    )


def explode_window_bars(windows: DataFrame) -> DataFrame:
    """Explode each full window into one row per bar."""
    return windows.filter("is_full").select("symbol", "batch_id", inline("bars"))


def window_features(windows: DataFrame) -> DataFrame:
    """Return the last bar of each full window, with indicators over the window's open prices.

    Live bars have no close or low, so open prices are a proxy for both. The EMA resets in each
    window and skips nulls; the SMA and Bollinger band require the last 50 opens to be non-null.
    """
    opens = col("bars.open_price")
    mean = col("sma_50")
    recent_opens = when(size(opens) >= BAND_ROWS, F.slice(opens, -BAND_ROWS, BAND_ROWS))
    non_null_opens = array_compact(opens)
    alpha = 2 / (EMA_SPAN + 1)
    zero = lit(0.0)
    ema = aggregate(
        non_null_opens, get(non_null_opens, 0), lambda acc, x: acc + alpha * (x - acc)
    )
    sum_of_squares = aggregate(recent_opens, zero, lambda acc, x: acc + (x - mean) ** 2)
    features = (
        windows.filter("is_full")
        .withColumn("last_bar", element_at("bars", -1))
        .withColumn(
            "sma_50", aggregate(recent_opens, zero, lambda acc, x: acc + x) / BAND_ROWS
        )
        .select(
            *WINDOW_KEY_SCHEMA.names,
            "last_bar.*",
            array_min(opens).alias("min_price"),
            mean,
            ema.alias("ema_50"),
            mean.alias("bb_middle"),
            (mean + BAND_DEVIATIONS * sqrt(sum_of_squares / (BAND_ROWS - 1))).alias(
                "bb_upper"
            ),
        )
    )
    return nan_to_null(features.select(WINDOW_FEATURES.names))
