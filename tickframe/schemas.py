"""Schemas of the input tables and of the tables that jobs maintain. All times are in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def lag_columns(num_lags: int) -> list[tuple[str, int]]:
    """Return (column name, row offset) pairs for close price lags 1 to ``num_lags``."""
    return [(f"close_price_lag_{lag}", lag) for lag in range(1, num_lags + 1)]


# The seven fields of a tick file, in file order.
TICK_FIELDS = struct_of(
    trade_id=LONG,
    price=DOUBLE,
    volume=DOUBLE,
    quote_volume=DOUBLE,
    trade_time=LONG,
    is_buyer_maker=BOOLEAN,
    is_best_match=BOOLEAN,
)
TICK_KEY = ["symbol", "trade_id"]
TICKS = struct_of(struct_of(symbol=STRING), TICK_FIELDS)
LOADED_TICKS = struct_of(TICKS, file_path=STRING)

FILE_LISTING = struct_of(file_path=STRING, modified_at=TIMESTAMP, size_bytes=LONG)
FILE_LINES = struct_of(file_path=STRING, line_no=LONG, line_text=STRING)
FILE_BODIES = struct_of(file_path=STRING, body=STRING)
LEDGER = struct_of(file_path=STRING, processed_at=TIMESTAMP)

BAR_MEASURES = struct_of(
    open_price=DOUBLE,
    close_price=DOUBLE,
    max_price=DOUBLE,
    min_price=DOUBLE,
    total_volume=DOUBLE,
    quote_volume=DOUBLE,
    trade_count=LONG,
    price_range=DOUBLE,
    volatility_pct=DOUBLE,
)
BAR_KEY = ["symbol", "timestamp_min"]
MINUTE_BARS = struct_of(struct_of(symbol=STRING, timestamp_min=LONG), BAR_MEASURES)

# Sort key of a tick within its bar. Stored so that late-arriving ticks can correct open and close.
TICK_POSITION = struct_of(nanos=LONG, trade_id=LONG)
BAR_TABLE = struct_of(
    MINUTE_BARS,
    first_tick=TICK_POSITION,
    last_tick=TICK_POSITION,
    load_id=STRING,
    delta_no=LONG,
    merge_action=STRING,
)

MINUTE_INDICATORS = struct_of(
    sma_50=DOUBLE,
    ema_50=DOUBLE,
    bb_middle=DOUBLE,
    bb_upper=DOUBLE,
    bb_lower=DOUBLE,
    rsi=DOUBLE,
    macd=DOUBLE,
    macd_signal=DOUBLE,
    macd_histogram=DOUBLE,
    volatility_7h=DOUBLE,
    volatility_30h=DOUBLE,
)
CLOSE_LAGS = 5
INDICATOR_TABLE = struct_of(
    struct_of(MINUTE_BARS, bar_time=TIMESTAMP, hour=INT, day_of_week=INT, month=INT),
    struct_of(**{name: DOUBLE for name, _ in lag_columns(CLOSE_LAGS)}),
    MINUTE_INDICATORS,
)

FEED_MESSAGES = struct_of(message_id=LONG, received_at=TIMESTAMP, payload=STRING)
# The feed's field names: conditions, price, symbol, epoch milliseconds and volume.
FEED_PAYLOAD = struct_of(
    type=STRING,
    data=ArrayType(
        struct_of(c=ArrayType(STRING), p=DOUBLE, s=STRING, t=LONG, v=DOUBLE)
    ),
)
LIVE_BARS = struct_of(
    symbol=STRING,
    epoch_seconds=DOUBLE,
    human_time=STRING,
    volume_sum=DOUBLE,
    max_price=DOUBLE,
    open_price=DOUBLE,
)
# Schema of legacy bar files, each of which contains a single symbol.
ONE_SYMBOL_BARS = struct_of(
    timestamp=DOUBLE,
    human_time=STRING,
    volume_sum=DOUBLE,
    max_price=DOUBLE,
    open_price=DOUBLE,
)

FORECAST_REQUESTS = struct_of(
    request_id=LONG,
    symbol=STRING,
    open_price=DOUBLE,
    max_price=DOUBLE,
    min_price=DOUBLE,
    ema_50=DOUBLE,
    bb_upper=DOUBLE,
    human_time=STRING,
)
MARKET_EVENTS = struct_of(event_date=DATE, event_name=STRING)
