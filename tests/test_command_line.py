"""CLI tests for commands not covered elsewhere, chained through their output directories."""

import shutil

import pandas as pd
import pytest

from tests import plain
from tests.support import assert_same_rows, apply_per_symbol
from tickframe.cli import main
from tickframe.plans import daily
from tickframe.schemas import BAR_KEY
from tickframe.streaming.collector import MinuteBarBuilder
from tickframe.streaming.monitor import FeatureLog


@pytest.fixture
def follow(spark, tmp_path):
    def run_job(job, *args):
        path_args = [
            f"--output={tmp_path}/{job}",
            f"--checkpoint={tmp_path}/progress/{job}",
        ]
        main([job, *args, *path_args, "--once"], spark)
        return f"{tmp_path}/{job}"

    return run_job


@pytest.fixture
def messages(data_dir, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{data_dir}/feed_messages.parquet", tmp_path / "feed")
    return f"--messages={tmp_path}/feed"


def test_monitor_reads_collector_output_with_custom_window_size(
    spark, follow, messages, stated
):
    def compute_features(bars):
        complete_windows = bars[: len(bars) // 70 * 70]
        opens = complete_windows.open_price.groupby(
            (complete_windows.index // 70 + 1).rename("batch_id")
        )
        return opens.agg(
            min_price="min",
            ema_50=lambda window: plain.ema(window, 50).iloc[-1],
            bb_upper=lambda window: window.tail(50).mean() + 2 * window.tail(50).std(),
        ).reset_index()

    collector_dir = follow("collect", messages)
    monitor_dir = follow(
        "monitor-bars", f"--live-bars={collector_dir}/bars", "--window=70"
    )
    expected = apply_per_symbol(
        stated("collect_live_feed"), "closed_at", compute_features
    )
    assert_same_rows(
        FeatureLog(spark, f"{monitor_dir}/features").read(),
        expected,
        ["symbol", "batch_id"],
    )


def test_feed_bars(spark, follow, messages, stated):
    bars = MinuteBarBuilder(spark, follow("feed-bars", messages)).read()
    assert_same_rows(bars, stated("stream_minute_bars"), BAR_KEY)


def test_track_feed(spark, follow, messages, stated):
    actual = spark.read.parquet(follow("track-feed", "opening", messages))
    assert_same_rows(actual, stated("opening_price"), "symbol")


def test_daily_features_with_end_date_match_full_run(spark, data_dir, tmp_path, result):
    bars_arg = f"--bars={data_dir}/stored_bars.parquet"
    main(
        ["daily-features", bars_arg, f"--output={tmp_path}", "--end=2022-06-30T23:59"],
        spark,
    )
    all_features = result(daily.daily_features)
    expected = all_features[all_features.bar_date.astype(str) <= "2022-06-30"]
    assert_same_rows(pd.read_parquet(tmp_path), expected, ["symbol", "bar_date"])
