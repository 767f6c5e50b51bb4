"""Edge-case tests for column expressions."""

import math
from datetime import timedelta
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from tickframe.functions import clock, normal, numeric
from tickframe.schemas import DOUBLE, LONG, STRING, struct_of
from tickframe.session import create_local_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(func, data_type, values):
        df = create_local_df(
            spark, [(value,) for value in values], struct_of(x=data_type)
        )
        return [value for (value,) in df.select(func(col("x"))).collect()]

    return evaluate_expression


def test_finite_preserves_only_finite_values(evaluate):
    finite_values = [0.0, -1.5, 5e-324, 1.7e308, -1.7e308]
    actual = evaluate(
        numeric.finite, DOUBLE, [*finite_values, math.nan, math.inf, -math.inf, None]
    )
    assert actual == finite_values + [None] * 4


def test_floor_div_rounds_down_across_int64_range(evaluate):
    values = [-(2**63), -61, -60, -1, 0, 59, 60, 2**63 - 1]
    assert evaluate(lambda x: clock.floor_div(x, 60), LONG, values) == [
        x // 60 for x in values
    ]


def test_normal_quantile_has_double_precision(evaluate):
    probs = [1e-10, 1e-4, 0.074, 0.076, 0.3, 0.5, 0.9, 0.999999]
    expected = [NormalDist().inv_cdf(p) for p in probs]
    assert evaluate(normal.normal_quantile, DOUBLE, probs) == pytest.approx(
        expected, rel=1e-13
    )


def test_normal_upper_tail_is_accurate_for_small_and_extreme_z_scores(evaluate):
    z_scores = [-9.0, -1.0, 0.0, 0.3, 1.96, 5.0, 12.0]
    actual = evaluate(normal.normal_upper_tail, DOUBLE, z_scores)
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    assert actual == pytest.approx(expected, abs=1e-14)
    assert actual == pytest.approx(expected, rel=1e-6, abs=0)


def test_format_timestamp_uses_given_time_zone(evaluate):
    def format_in_zone(zone):
        seconds = [-1, 1_710_037_800, 1_720_000_000]
        return evaluate(
            lambda x: clock.format_timestamp(timestamp_seconds(x), zone), LONG, seconds
        )

    assert format_in_zone("UTC") == [
        "1969-12-31 23:59:59",
        "2024-03-10 02:30:00",
        "2024-07-03 09:46:40",
    ]
    assert format_in_zone("Europe/Paris")[1:] == [
        "2024-03-10 03:30:00",
        "2024-07-03 11:46:40",
    ]


def test_shift_timestamp_string_shifts_only_valid_timestamps(evaluate):
    expected = {
        "2024-02-29 23:30:00": "2024-03-01 00:30:00",
        "2024-03-10 01:30:00": "2024-03-10 02:30:00",
        "2025-02-29 10:00:00": None,
        "2025-01-01 24:00:00": None,
        "2025-01-01 10:00:60": None,
        "2025-1-1 10:00:00": None,
        "2025-01-01T10:00:00": None,
        "2025-01-01 10:00:00\n": None,
        "0000-01-01 10:00:00": None,
        "": None,
        None: None,
    }
    actual = evaluate(
        lambda x: clock.shift_timestamp_string(x, timedelta(hours=1)), STRING, expected
    )
    assert actual == list(expected.values())
