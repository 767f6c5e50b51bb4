"""Test that splitting a hot key preserves results and bounds the work per task."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import expr, row_number, spark_partition_id

from tests.support import assert_same_rows, physical_plan, setting, to_pandas
from tickframe.operators import skew
from tickframe.operators.blocks import (
    Overlap,
    drop_overlap,
    series_row_no,
    split_series,
)
from tickframe.operators.throttle import split_into_bands, throttle
from tickframe.schemas import INT, LONG, STRING, TIMESTAMP, struct_of
from tickframe.session import create_local_df
from tickframe.sources.dataset import read_table


@pytest.fixture
def lopsided(spark):
    """Generate 9,000 skewed minute rows, half for one symbol, with a long run of null closes."""
    return spark.range(9000).selectExpr(
        "if(id % 2 = 0, 'BUSY', concat('S', id % 9)) AS symbol",
        "id * 37 - 5000 AS timestamp_min",
        "if(id BETWEEN 1000 AND 8000, NULL, id * 0.5D) AS close_price",
    )


def test_large_lookup_is_salted_instead_of_broadcast(spark, lopsided):
    lookup_df = lopsided.where("symbol != 'S1'").groupBy("symbol").count()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        salted_df = skew.join_lookup(
            lopsided, lookup_df, ["symbol"], "left", broadcast_rows=3
        )
        assert "Broadcast" not in physical_plan(salted_df) and "salt" in physical_plan(
            salted_df
        )
        assert_same_rows(
            salted_df, lopsided.join(lookup_df, "symbol", "left"), ["timestamp_min"]
        )


def test_row_numbers_match_window_function_and_resume_from_offsets(spark, lopsided):
    offsets_df = create_local_df(
        spark, [("BUSY", 70), ("GONE", 1)], struct_of(symbol=STRING, rows_seen=LONG)
    )
    numbered_df = skew.with_row_numbers(
        lopsided, ["symbol"], ["timestamp_min"], offsets_df
    )
    row_no = row_number().over(Window.partitionBy("symbol").orderBy("timestamp_min"))
    expected = lopsided.withColumn(
        "row_no", row_no + expr("if(symbol = 'BUSY', 70, 0)")
    )
    assert_same_rows(numbered_df, expected, ["timestamp_min"])


def test_duplicate_rows_are_numbered_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).selectExpr(
        "'BUSY' AS symbol", "1 AS time"
    )
    numbered_df = skew.with_row_numbers(duplicates_df, ["symbol"], ["time"])
    actual = to_pandas(numbered_df.withColumn("task", spark_partition_id()))
    assert sorted(actual.row_no) == list(range(1, 8001))
    assert actual.task.value_counts().max() <= 2000


def test_last_n_per_key_returns_latest_rows(lopsided):
    expected = (
        to_pandas(lopsided).sort_values("timestamp_min").groupby("symbol").tail(600)
    )
    actual = skew.last_n_per_key(lopsided, ["symbol"], "timestamp_min", 600)
    assert_same_rows(actual, expected, ["timestamp_min"])


def test_block_size_is_bounded_across_long_null_runs(lopsided):
    overlap = Overlap(rows_before=30, closes_before=100, rows_after=5)
    blocks = split_series(lopsided, overlap, block_rows=300)
    rows_per_day = 20
    assert (
        to_pandas(blocks).groupby(["symbol", "block"]).size().max()
        <= 435 + 4 * rows_per_day
    )

    expected = to_pandas(lopsided).sort_values("timestamp_min")
    expected["row_no"] = expected.groupby("symbol").cumcount() + 1
    restored_df = drop_overlap(blocks.withColumn("row_no", series_row_no()))
    assert_same_rows(restored_df, expected, ["timestamp_min"])


@pytest.mark.parametrize("band_rows", [100_000, 1000, 60])
def test_throttle_matches_sequential_reference(spark, band_rows):
    rng = random.Random(band_rows)
    interval = timedelta(seconds=60)
    start = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
    offsets_by_symbol = {
        "DENSE": [rng.uniform(0, 3600) for _ in range(6000)],
        "SPARSE": [rng.uniform(0, 36_000) for _ in range(400)],
        "TIED": [rng.randrange(0, 3600, 20) for _ in range(900)],
        "BURST": [0, *(rng.uniform(59.9, 60.1) for _ in range(3000)), 120, 120.05],
        "ONCE": [5],
    }
    trades = sorted(
        (symbol, start + timedelta(seconds=offset), rng.randrange(50), position)
        for symbol in offsets_by_symbol
        for position, offset in enumerate(offsets_by_symbol[symbol])
    )
    expected_rows, last_emitted_at = [], {}
    for trade in trades:
        symbol, received_at = trade[:2]
        if (
            symbol not in last_emitted_at
            or received_at - last_emitted_at[symbol] >= interval
        ):
            expected_rows.append((*trade, last_emitted_at.get(symbol)))
            last_emitted_at[symbol] = received_at

    schema = struct_of(
        symbol=STRING, received_at=TIMESTAMP, message_id=LONG, position=INT
    )
    actual = throttle(create_local_df(spark, trades[::-1], schema), interval, band_rows)
    expected = create_local_df(
        spark, expected_rows, struct_of(schema, previous_at=TIMESTAMP)
    )
    assert_same_rows(actual, expected, ["symbol", "received_at"])


def test_only_skewed_symbols_are_split_into_bands(spark):
    trades = spark.range(15_000).selectExpr(
        "if(id < 9000, concat('S', id % 3000), 'BUSY') AS symbol",
        "id * 777777 AS instant",
    )
    non_skewed_df, skewed_df = split_into_bands(trades, gap=60_000_000, band_rows=500)
    assert non_skewed_df.select("symbol", "band").distinct().count() == 3000
    band_sizes = to_pandas(skewed_df).groupby(["symbol", "band"]).size()
    assert len(band_sizes["BUSY"]) == len(band_sizes) == 12 and band_sizes.max() < 1000
