"""Calendar features for minute bars and daily bars."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    dayofweek,
    last_day,
    month,
    pmod,
    quarter,
    sin,
    weekday,
    year,
)

from tickframe.functions.clock import MINUTES_PER_DAY, minute_date, minute_start


def time_features(minute: Column) -> dict[str, Column]:
    """Return the start time, hour, weekday (Sunday = 0) and month of a minute bar."""
    day = minute_date(minute)
    return {
        "bar_time": minute_start(minute),
        "hour": (pmod(minute, MINUTES_PER_DAY) / 60).cast("int"),
        "day_of_week": dayofweek(day) - 1,
        "month": month(day),
    }


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the calendar fields and 0/1 period flags of a date. Weekdays count from Monday = 0."""
    is_month_end = day == last_day(day)
    return {
        "year": year(day),
        "month": month(day),
        "quarter": quarter(day),
        "day_of_week": weekday(day),
        "is_weekend": (weekday(day) >= 5).cast("int"),
        "is_month_end": is_month_end.cast("int"),
        "is_quarter_end": (is_month_end & (month(day) % 3 == 0)).cast("int"),
    }


def cyclical_features(day: Column) -> dict[str, Column]:
    """Encode weekday and month as sine/cosine pairs, so that each cycle wraps around smoothly."""
    week_angle = weekday(day) * math.tau / 7
    year_angle = month(day) * math.tau / 12
    return {
        "day_sin": sin(week_angle),
        "day_cos": cos(week_angle),
        "month_sin": sin(year_angle),
        "month_cos": cos(year_angle),
    }
