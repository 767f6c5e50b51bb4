"""Tests for tick-to-bar aggregation and the physical plans of bar queries."""

import pandas as pd
import pytest

from tests.odd_rows import NEW_YEAR_MILLIS, NEW_YEAR_MINUTE
from tests.support import assert_same_rows, make_dataframe, physical_plan, setting
from tickframe.operators.bars import minute_bars
from tickframe.plans import analysis, daily
from tickframe.schemas import TICKS

TICK_ROWS = [
    {
        "symbol": "A",
        "trade_id": trade_id,
        "price": price,
        "volume": volume,
        "trade_time": time,
    }
    for trade_id, price, volume, time in [
        (1, 100.0, 1.0, NEW_YEAR_MILLIS + 1_000),
        (2, 102.0, 2.0, NEW_YEAR_MILLIS + 1_000),
        (3, 99.0, 1.0, (NEW_YEAR_MILLIS + 29_000) * 1000),
        (4, 101.0, 3.0, NEW_YEAR_MILLIS + 45_000),
        (5, 104.0, 1.0, NEW_YEAR_MILLIS + 60_000),
        (6, 0.0, 2.0, NEW_YEAR_MILLIS + 180_000),
    ]
]
CHECKED_COLUMNS = [
    "timestamp_min",
    "open_price",
    "close_price",
    "quote_volume",
    "volatility_pct",
]


@pytest.mark.parametrize(
    ("options", "bars"),
    [
        ({}, [(0, 100, 101, 706, 300 / 99), (1, 104, 104, 104, 0), (3, 0, 0, 0, None)]),
        (
            {"rounding": "nearest"},
            [
                (0, 100, 99, 403, 300 / 99),
                (1, 101, 104, 407, 300 / 101),
                (3, 0, 0, 0, None),
            ],
        ),
        ({"minutes": 2}, [(0, 100, 104, 810, 500 / 99), (2, 0, 0, 0, None)]),
    ],
)
def test_aggregates_ticks_into_minute_bars(spark, options, bars):
    expected = pd.DataFrame(bars, columns=CHECKED_COLUMNS)
    expected["timestamp_min"] += NEW_YEAR_MINUTE
    assert_same_rows(
        minute_bars(make_dataframe(spark, TICKS, TICK_ROWS), **options),
        expected,
        "timestamp_min",
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = physical_plan(analysis.weekday_returns(spark, data_dir))
    assert "GreaterThanOrEqual(timestamp_min,26824320)" in plan
    assert (
        "ReadSchema: struct<symbol:string,timestamp_min:bigint,close_price:double>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        daily.daily_features,
        daily.regime_spans,
        analysis.return_density,
        analysis.peak_lags,
    ],
    ids=lambda query: query.__name__,
)
def test_daily_queries_reuse_resampling_partitioning(spark, data_dir, query):
    assert physical_plan(query(spark, data_dir)).count("Exchange") == 2
