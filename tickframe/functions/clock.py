"""Conversions between epochs, epoch minutes, dates, timestamps and formatted strings."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    rint,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_MINUTE = 60_000
NANOS_PER_MINUTE = 60_000_000_000
MINUTES_PER_DAY = 1_440

_MILLISECOND_DIGITS = 13
_NANOSECOND_DIGITS = 19
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers and round down. The result is exact over the full 64-bit range."""
    truncated = call_function("div", dividend, lit(divisor))
    return truncated - (dividend % divisor < 0).cast("long")


def epoch_units_per_minute(epoch: Column) -> Column:
    """Return the number of epoch units per minute, inferring precision from the digit count.

    The first 13 digits are milliseconds and any further digits are a decimal fraction. Shorter
    values are also treated as milliseconds, so an epoch in seconds maps to January 1970.
    """
    units = when(epoch.isNull(), None)
    for digits in range(_MILLISECOND_DIGITS, _NANOSECOND_DIGITS):
        in_range = epoch.between(1 - 10**digits, 10**digits - 1)
        units = units.when(
            in_range, MILLIS_PER_MINUTE * 10 ** (digits - _MILLISECOND_DIGITS)
        )
    return units.otherwise(NANOS_PER_MINUTE)


def epoch_minute(epoch: Column) -> Column:
    """Convert an epoch of any supported precision to whole minutes since the Unix epoch."""
    return floor_div(epoch, epoch_units_per_minute(epoch))


def minutes_since_epoch(dt: datetime) -> float:
    """Return fractional minutes since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - datetime.fromtimestamp(0, timezone.utc)) / timedelta(minutes=1)


def minute_start(minute: Column) -> Column:
    """Return the start timestamp of an epoch minute."""
    return timestamp_seconds(minute * 60)


def minute_date(minute: Column) -> Column:
    """Return the UTC date of an epoch minute."""
    return date_from_unix_date(floor_div(minute, MINUTES_PER_DAY).cast("int"))


def from_float_seconds(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounded to the nearest microsecond."""
    whole_seconds = floor(seconds)
    micros = rint((seconds - whole_seconds) * MICROS_PER_SECOND).cast("long")
    return timestamp_micros(whole_seconds * MICROS_PER_SECOND + micros)


def format_timestamp(timestamp: Column, tz: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in time zone ``tz``, truncated to seconds."""
    epoch_start = lit("1970-01-01").cast("timestamp_ntz")
    local_time = timestamp_add("SECOND", unix_seconds(timestamp), epoch_start)
    if tz != "UTC":
        local_time = convert_timezone(lit("UTC"), lit(tz), local_time)
    return local_time.cast("string")


def shift_timestamp_string(text: Column, offset: timedelta) -> Column:
    """Add ``offset`` to a ``yyyy-MM-dd HH:mm:ss`` string. Malformed or invalid times yield null."""
    parsed = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return timestamp_add("SECOND", lit(int(offset.total_seconds())), parsed).cast(
        "string"
    )
