"""Test the indicator table and derived features against full-series pandas computations."""

import math

import numpy as np
import pytest

from tests import plain
from tests.odd_rows import NEW_YEAR_MINUTE, make_bar
from tests.support import (
    assert_same_rows,
    make_dataframe,
    apply_per_symbol,
    physical_plan,
    to_pandas,
)
from tickframe.operators import minute_indicators
from tickframe.operators.minute_indicators import (
    build_indicator_rows,
    with_bollinger_bands,
)
from tickframe.schemas import BAR_KEY, MINUTE_BARS
from tickframe.session import materialize
from tickframe.sources.tables import Table


@pytest.fixture(scope="module")
def long_series():
    """Generate 14,000 bars over three months with gaps, a constant run and a long run of null closes."""
    rng = np.random.default_rng(11)
    closes = (80_000 + np.cumsum(rng.normal(0, 30, 14_000))).tolist()
    closes[300:420] = [80_000.1] * 120
    closes[5_000:9_500] = [None] * 4_500
    minutes = NEW_YEAR_MINUTE + np.cumsum(rng.choice([2, 4, 20], len(closes)))
    return [
        make_bar("LONG", int(minute), close) for minute, close in zip(minutes, closes)
    ]


@pytest.fixture
def written(monkeypatch):
    """Record the physical plan of every DataFrame written to a table."""
    plans, original_writer = [], Table._writer

    def spy_writer(table, df, *args):
        plans.append(physical_plan(df))
        return original_writer(table, df, *args)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    return plans


def reference_indicators(bars):
    return apply_per_symbol(to_pandas(bars), "timestamp_min", plain.minute_indicators)


def assert_near_rank(actual, values, quantile):
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = max(math.floor((quantile - 0.001) * count), 1)
    max_rank = min(math.ceil((quantile + 0.001) * count) + 1, count)
    assert sorted_values[min_rank - 1] <= actual <= sorted_values[max_rank - 1]


def test_bars_are_shuffled_once_regardless_of_day_count(spark):
    bars = spark.range(260_000).selectExpr(
        "string(id % 260) AS symbol",
        "id div 260 * 1440 AS timestamp_min",
        "1D AS close_price",
    )
    plan = physical_plan(minute_indicators.with_indicators(bars))
    assert plan.count("Exchange hashpartitioning") == 1


def test_latest_indicators_send_only_warm_up_rows_to_python(
    spark, long_series, monkeypatch
):
    input_row_counts = []
    original_extend_groups = minute_indicators.extend_groups

    def spy_extend_groups(blocks, *args):
        input_row_counts.append(to_pandas(blocks).symbol.value_counts())
        return original_extend_groups(blocks, *args)

    # In its final days, TORN never has 50 consecutive non-null closes.
    bars_with_nulls = [{**row, "symbol": "TORN"} for row in long_series]
    for row in bars_with_nulls[-1000::30]:
        row["close_price"] = None
    bars = materialize(
        make_dataframe(
            spark,
            MINUTE_BARS,
            [*long_series, *bars_with_nulls, make_bar("NEW", 5, 1.0)],
        )
    )
    monkeypatch.setattr(minute_indicators, "extend_groups", spy_extend_groups)
    latest = minute_indicators.compute_latest_indicators(
        bars, minute_indicators.find_last_minutes_with_bands(bars)
    )
    expected = (
        reference_indicators(bars).dropna(subset="bb_upper").groupby("symbol").tail(1)
    )
    assert_same_rows(latest, expected, "symbol")
    assert input_row_counts[0].max() < 4100


def test_refresh_reads_only_changed_symbols_and_warm_up_rows(spark):
    bars = spark.range(300_000).selectExpr(
        "if(id % 1000 = 0, 'THIN', concat('S', id % 2)) AS symbol",
        "id AS timestamp_min",
        "1D AS close_price",
    )
    changes = minute_indicators.get_first_changed_days(
        bars.where("timestamp_min IN (299000, 299001)")
    )
    start_minutes = (
        minute_indicators.select_bars_with_warm_up(bars, changes)
        .groupBy("symbol")
        .min("timestamp_min")
    )
    assert dict(start_minutes.collect()) == {
        "THIN": 0,
        "S1": (299_000 // 1440 - 30) * 1440 + 1,
    }


def test_small_blocks_match_full_series_computation(spark, long_series):
    bars = make_dataframe(spark, MINUTE_BARS, long_series)
    expected = reference_indicators(bars)
    assert_same_rows(build_indicator_rows(bars, block_rows=700), expected, BAR_KEY)
    expected_bands = expected[[*BAR_KEY, "bb_middle", "bb_upper", "bb_lower"]]
    assert_same_rows(with_bollinger_bands(bars, block_rows=40), expected_bands, BAR_KEY)
