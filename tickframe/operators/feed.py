"""Decode the live feed and aggregate its trades into bars and samples.

Each operator processes one batch of trades. State from earlier batches is passed in as a small
DataFrame, so the same code handles both a recorded feed and streaming micro-batches.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    row_number,
    struct,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, MapType, VariantType

from tickframe.functions.clock import (
    MICROS_PER_SECOND,
    MILLIS_PER_MINUTE,
    format_timestamp,
    floor_div,
)
from tickframe.functions.numeric import finite
from tickframe.functions.text import parse_strict_json
from tickframe.operators.bars import combine_bars
from tickframe.operators.skew import first_per_key, join_lookup, last_per_key
from tickframe.operators.throttle import ARRIVAL_ORDER, throttle
from tickframe.schemas import (
    DOUBLE,
    FEED_PAYLOAD,
    INT,
    LIVE_BARS,
    LONG,
    MINUTE_BARS,
    STRING,
    TIMESTAMP,
    struct_of,
)
from tickframe.session import materialize

BAR_INTERVAL = timedelta(seconds=60)
SAMPLE_INTERVAL = timedelta(hours=1)
ALLOWED_DELAY = timedelta(seconds=120)

_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

_ORIGIN_SCHEMA = struct_of(message_id=LONG, position=INT, received_at=TIMESTAMP)
_TRADE_SCHEMA = struct_of(
    struct_of(symbol=STRING),
    _ORIGIN_SCHEMA,
    price=DOUBLE,
    volume=DOUBLE,
    trade_time=LONG,
)
_SORT_KEY_SCHEMA = struct_of(
    trade_time=LONG, received_at=TIMESTAMP, message_id=LONG, position=INT
)
FEED_TRADES = struct_of(_TRADE_SCHEMA, conditions=ArrayType(STRING))
LATEST_TRADES = struct_of(FEED_TRADES, human_time=STRING)
LATEST_TRADES_AS_TEXT = struct_of(_TRADE_SCHEMA, conditions=STRING, human_time=STRING)
OPENING_PRICES = struct_of(
    struct_of(symbol=STRING, opening_price=DOUBLE), _ORIGIN_SCHEMA
)
DROPPED_MESSAGES = struct_of(message_id=LONG, received_at=TIMESTAMP, reason=STRING)
TRADE_SAMPLES = struct_of(_TRADE_SCHEMA, sample_no=LONG)
TRADE_TIME_BARS = struct_of(
    MINUTE_BARS, first_tick=_SORT_KEY_SCHEMA, last_tick=_SORT_KEY_SCHEMA
)
ELAPSED_BARS = struct_of(
    symbol=STRING,
    opened_at=TIMESTAMP,
    closed_at=TIMESTAMP,
    volume_sum=DOUBLE,
    max_price=DOUBLE,
    open_price=DOUBLE,
)


def decode_trades(messages: DataFrame) -> DataFrame:
    """Return one row per trade in 'trade' messages, skipping malformed and non-trade messages.

    A missing price or volume defaults to 0; ``has_price`` distinguishes a zero price from a
    missing one. Use ``dropped_messages`` to list the malformed messages.
    """
    message, trade = col("message"), col("trade")
    trades = messages.withColumn(
        "message", parse_strict_json(col("payload"), FEED_PAYLOAD)
    ).select(
        "message_id",
        "received_at",
        posexplode(when(message["type"] == "trade", message["data"])).alias(
            "index", "trade"
        ),
    )
    return trades.select(
        trade["s"].alias("symbol"),
        "message_id",
        (col("index") + 1).alias("position"),
        "received_at",
        coalesce(finite(trade["p"]), lit(0.0)).alias("price"),
        coalesce(finite(trade["v"]), lit(0.0)).alias("volume"),
        trade["t"].alias("trade_time"),
        trade["c"].alias("conditions"),
        finite(trade["p"]).isNotNull().alias("has_price"),
    )


def dropped_messages(messages: DataFrame) -> DataFrame:
    """Return messages that may contain trades but that ``decode_trades`` cannot parse.

    ``reason`` is 'not_an_object' if the payload is not a single complete JSON object, or
    'wrong_type' for a trade message with a field whose type does not match the feed schema.
    """
    payload = col("payload")
    fields = col("fields")
    reason = when(fields.isNull(), "not_an_object").when(
        fields["type"].try_cast("string") == "trade", "wrong_type"
    )
    return (
        messages.filter(parse_strict_json(payload, FEED_PAYLOAD).isNull())
        .withColumn(
            "fields", parse_strict_json(payload, MapType(STRING, VariantType()))
        )
        .select("message_id", "received_at", reason.alias("reason"))
        .dropna(subset="reason")
    )


def instrument_trades(messages: DataFrame) -> DataFrame:
    """Return decoded trades with a non-null symbol, the input expected by the operators below."""
    return decode_trades(messages).filter(col("symbol").isNotNull())


def latest_trades(trades: DataFrame) -> DataFrame:
    """Return the most recently received trade for each symbol, regardless of event time."""
    return last_per_key(trades, ["symbol"], ARRIVAL_ORDER)


def with_human_time(trades: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``human_time``: the trade's event time formatted in ``time_zone``."""
    millis = col("trade_time")
    valid_millis = when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    return trades.withColumn(
        "human_time", format_timestamp(timestamp_millis(valid_millis), time_zone)
    )


def opening_prices(trades: DataFrame) -> DataFrame:
    """Return the first price received for each symbol."""
    priced_trades = trades.filter("has_price").select(
        "symbol",
        col("price").alias("opening_price"),
        "message_id",
        "position",
        "received_at",
    )
    return first_per_key(priced_trades, ["symbol"], ARRIVAL_ORDER)


def sample_trades(
    trades: DataFrame,
    last_samples: DataFrame | None = None,
    interval: timedelta = SAMPLE_INTERVAL,
) -> DataFrame:
    """Downsample trades to at most one per ``interval`` for each symbol.

    Keeps the first trade, then the first received at least ``interval`` after the last sample.
    ``sample_no`` continues from ``last_samples``, each symbol's latest sample from earlier batches.
    """
    if last_samples is None:
        candidates = trades.withColumn("sample_no", lit(0))
    else:
        due_micros = _due_after("received_at", interval).alias("due")
        sample_state = last_samples.select("symbol", "sample_no", due_micros)
        candidates = join_lookup(trades, sample_state, ["symbol"], "left").filter(
            _is_due()
        )
    # Skew is not a concern here: even a hot symbol has at most one sample per interval.
    batch_row_no = row_number().over(
        Window.partitionBy("symbol").orderBy("received_at")
    )
    sample_no = coalesce("sample_no", lit(0)) + batch_row_no.cast("long")
    return throttle(candidates, interval).select(
        *trades.columns, sample_no.alias("sample_no")
    )


def elapsed_bars(
    trades: DataFrame,
    open_bars: DataFrame | None = None,
    interval: timedelta = BAR_INTERVAL,
) -> DataFrame:
    """Build bars that close on the first trade received at least ``interval`` after the last close.

    The closing trade belongs to the bar it closes and sets the next bar's open price, so the open
    can exceed the high. A symbol's first trade closes a single-trade bar. Each symbol's last bar
    has a null ``closed_at``; pass those rows as ``open_bars`` with the next batch.
    """
    trades = trades.select("symbol", *ARRIVAL_ORDER, "price", "volume")
    if open_bars is None:
        trades = trades.withColumn("due", lit(None).cast("long"))
    else:
        due_times = open_bars.select(
            "symbol", _due_after("opened_at", interval).alias("due")
        )
        trades = join_lookup(trades, due_times, ["symbol"], "left")
    closing_trades = materialize(throttle(trades.filter(_is_due()), interval))
    return _assemble_bars(trades, closing_trades, open_bars, interval)


def as_live_bars(bars: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Convert the closed bars from ``elapsed_bars`` to the collector's bar file schema."""
    closed_at = col("closed_at")
    time_columns = {
        "epoch_seconds": unix_micros(closed_at) / MICROS_PER_SECOND,
        "human_time": format_timestamp(closed_at, time_zone),
    }
    return (
        bars.filter(closed_at.isNotNull())
        .withColumns(time_columns)
        .select(LIVE_BARS.names)
    )


def min_on_time_millis(
    received_at: Column, allowed_delay: timedelta = ALLOWED_DELAY
) -> Column:
    """Return the earliest trade time (epoch milliseconds) that is not late at ``received_at``."""
    return floor_div(unix_micros(received_at) - _to_micros(allowed_delay) + 999, 1000)


def is_on_time(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check that a trade's event time is non-null and at most ``allowed_delay`` before arrival."""
    trade_time = col("trade_time")
    return trade_time.isNotNull() & (
        trade_time >= min_on_time_millis(col("received_at"), allowed_delay)
    )


def trade_time_bars(trades: DataFrame, open_bars: DataFrame | None = None) -> DataFrame:
    """Aggregate trades into event-time minute bars and merge them with ``open_bars``.

    Ties in event time are broken by arrival order.
    """
    price = col("price")
    sort_key = struct("trade_time", *ARRIVAL_ORDER)
    partial_bars = trades.select(
        "symbol",
        floor_div(col("trade_time"), MILLIS_PER_MINUTE).alias("timestamp_min"),
        *[
            price.alias(name)
            for name in ("open_price", "close_price", "max_price", "min_price")
        ],
        col("volume").alias("total_volume"),
        (price * col("volume")).alias("quote_volume"),
        lit(1).alias("trade_count"),
        sort_key.alias("first_tick"),
        sort_key.alias("last_tick"),
    )
    if open_bars is not None:
        partial_bars = partial_bars.unionByName(open_bars.select(partial_bars.columns))
    return combine_bars(partial_bars)


def _assemble_bars(
    trades: DataFrame,
    closing_trades: DataFrame,
    open_bars: DataFrame | None,
    interval: timedelta,
) -> DataFrame:
    """Aggregate trades into bars delimited by ``closing_trades``.

    Time is split into buckets of one interval. A bucket contains at most one closing trade, so each
    bar is keyed by the bucket in which it opened. A non-closing trade belongs to the bar opened in
    either its own bucket or the previous one.
    """

    def get_bucket(timestamp_col: str) -> Column:
        return floor_div(unix_micros(timestamp_col), _to_micros(interval))

    bucket = col("slot")
    arrival_key = struct(*ARRIVAL_ORDER)
    closing_key = col("closer")
    open_bar_bucket = floor_div(col("due"), _to_micros(interval)) - 1
    measures = [col("volume").alias("volume_sum"), col("price").alias("max_price")]

    boundaries = closing_trades.select(
        "symbol", get_bucket("received_at").alias("slot"), arrival_key.alias("closer")
    )
    bar_id = (
        when(~_is_due(), open_bar_bucket)
        .when(arrival_key > closing_key, bucket)
        .otherwise(bucket - 1)
    )
    closed_bar_id = coalesce(get_bucket("previous_at"), open_bar_bucket)
    opening_rows = closing_trades.select(
        "symbol",
        col("received_at").alias("opened_at"),
        col("price").alias("open_price"),
    )
    if open_bars is not None:
        opening_rows = opening_rows.unionByName(open_bars, allowMissingColumns=True)
    # Nothing downstream relies on this join's partitioning, so AQE can split a skewed bucket.
    intrabar_rows = (
        trades.withColumn("slot", get_bucket("received_at"))
        .join(boundaries, ["symbol", "slot"], "left")
        .filter(~closing_key.eqNullSafe(arrival_key))
        .select("symbol", bar_id.alias("bar"), *measures)
    )
    closing_rows = closing_trades.select(
        "symbol",
        closed_bar_id.alias("bar"),
        *measures,
        col("received_at").alias("closed_at"),
        when(closed_bar_id.isNull(), col("price")).alias("open_price"),
    )
    return (
        opening_rows.withColumn("bar", get_bucket("opened_at"))
        .unionByName(intrabar_rows, allowMissingColumns=True)
        .unionByName(closing_rows, allowMissingColumns=True)
        .groupBy("symbol", "bar")
        .agg(
            F.max("opened_at").alias("opened_at"),
            F.max("closed_at").alias("closed_at"),
            finite(F.sum("volume_sum")).alias("volume_sum"),
            greatest(F.max("max_price"), lit(0.0)).alias("max_price"),
            F.max("open_price").alias("open_price"),
        )
        .drop("bar")
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _due_after(timestamp_col: str, interval: timedelta) -> Column:
    return unix_micros(timestamp_col) + _to_micros(interval)


def _is_due() -> Column:
    return col("due").isNull() | (unix_micros("received_at") >= col("due"))
