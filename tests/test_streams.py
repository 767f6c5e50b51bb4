"""Streaming results match batch results across micro-batches, restarts and a replayed batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import FEED_START
from tests.support import assert_same_rows, make_dataframe, to_pandas
from tickframe.operators import feed
from tickframe.plans import live
from tickframe.schemas import BAR_KEY, FEED_MESSAGES, LIVE_BARS
from tickframe.sources.collector_files import (
    read_live_bars,
    stream_live_bars,
    stream_messages,
)
from tickframe.sources.dataset import stream_table
from tickframe.sources.tables import BatchLog, Snapshot
from tickframe.streaming import collector, monitor
from tickframe.streaming.runner import StreamRun


@dataclass(frozen=True)
class FailBeforeCommitRun(StreamRun):
    """A run that fails after a batch's writes but before its commit, which forces a replay."""

    def start(self, stream, process_batch, mode="append"):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return super().start(stream, process_and_fail, mode)


@pytest.fixture
def in_waves(tmp_path):
    """Write a table in three chunks, restarting the stream for each and replaying the second."""

    def run(table, split_points, write_chunk, start_query):
        checkpoint = str(tmp_path / "checkpoint")
        bounds = [0, *split_points, table.num_rows]
        for chunk_id, (start, end) in enumerate(zip(bounds, bounds[1:])):
            write_chunk(chunk_id, table[start:end])
            if chunk_id == 1:
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    start_query(FailBeforeCommitRun(checkpoint)).awaitTermination()
            else:
                start_query(StreamRun(checkpoint)).awaitTermination()

    return run


@pytest.fixture
def replay_feed(spark, data_dir, tmp_path, in_waves):
    messages = pq.read_table(f"{data_dir}/feed_messages.parquet")
    messages = messages.sort_by(
        [("received_at", "ascending"), ("message_id", "ascending")]
    )
    tie_indices = np.flatnonzero(
        np.diff(messages["received_at"].to_numpy()).astype(int) == 0
    )
    input_dir = tmp_path / "messages"
    input_dir.mkdir()

    def write_chunk(chunk_id, chunk):
        pq.write_table(chunk, input_dir / f"{chunk_id}.parquet")

    def replay(start_query):
        # The first chunk is shorter than a bar; the second ends between two simultaneous messages.
        split_points = [3, tie_indices[len(tie_indices) // 2] + 1]
        stream = stream_messages(spark, str(input_dir))
        in_waves(
            messages, split_points, write_chunk, lambda run: start_query(stream, run)
        )

    return replay


def test_live_collector_matches_batch(spark, tmp_path, replay_feed, stated):
    job = collector.LiveCollector(spark, f"{tmp_path}/out")
    progress = monitor.ProgressTable(spark, f"{tmp_path}/progress")
    replay_feed(lambda messages, run: job.start(messages, run, [progress]))

    expected_bars = stated("collect_live_feed")[LIVE_BARS.names]
    assert_same_rows(
        read_live_bars(spark, job.bars.path),
        expected_bars,
        ["symbol", "epoch_seconds"],
        rtol=1e-15,
    )
    expected_latest = stated("latest_trade").drop(columns="conditions")
    assert_same_rows(job.latest_trades.read(), expected_latest, "symbol")
    bar_counts = expected_bars.groupby("symbol").size().reset_index(name="rows_seen")
    assert_same_rows(progress.read(), bar_counts, "symbol")


def test_streaming_minute_bars_match_batch(spark, tmp_path, replay_feed, stated):
    job = collector.MinuteBarBuilder(spark, f"{tmp_path}/out")
    replay_feed(job.start)

    expected_bars = stated("stream_minute_bars")
    assert_same_rows(job.read(), expected_bars, BAR_KEY)
    assert to_pandas(job.unfinished.read()).groupby("symbol").size().max() <= 3
    late_trade_count = len(stated("arrived_trades")) - expected_bars.trade_count.sum()
    assert to_pandas(job.set_aside.read())["count"].sum() == late_trade_count > 0


@pytest.mark.parametrize(
    ("name", "start", "kind", "schema"),
    [
        ("decode_feed_trades", collector.log_trades, BatchLog, feed.FEED_TRADES),
        (
            "hourly_trade_sample",
            collector.log_hourly_samples,
            BatchLog,
            feed.TRADE_SAMPLES,
        ),
        ("latest_trade", collector.track_latest_trades, Snapshot, feed.LATEST_TRADES),
        (
            "opening_price",
            collector.track_opening_prices,
            Snapshot,
            feed.OPENING_PRICES,
        ),
    ],
    ids=["trades", "samples", "latest trades", "opening prices"],
)
def test_feed_tables_match_batch(
    spark, tmp_path, replay_feed, stated, name, start, kind, schema
):
    table = kind(spark, f"{tmp_path}/out", schema)
    replay_feed(lambda messages, run: start(messages, table, run))
    assert_same_rows(table.read(), stated(name), ["message_id", "position"])


def test_monitor_sinks_match_batch(spark, data_dir, tmp_path, in_waves, stated):
    bar_files = BatchLog(spark, f"{tmp_path}/bars", LIVE_BARS, "csv")
    windows = monitor.WindowBarLog(spark, f"{tmp_path}/windows")
    features = monitor.FeatureLog(spark, f"{tmp_path}/features")
    progress = monitor.ProgressTable(spark, f"{tmp_path}/progress")
    latest = monitor.LatestFeatures(spark, f"{tmp_path}/latest")

    def write_chunk(chunk_id, chunk):
        bar_files.append(chunk_id, spark.createDataFrame(chunk))

    def start_query(run):
        bars = stream_live_bars(spark, bar_files.path)
        return monitor.monitor_live_bars(
            bars, [windows, features, progress, latest], run
        )

    recorded_bars = pq.read_table(f"{data_dir}/live_bars.parquet").sort_by(
        "epoch_seconds"
    )
    in_waves(
        recorded_bars, [20, recorded_bars.num_rows - 300], write_chunk, start_query
    )
    assert_same_rows(
        windows.read(), stated("live_bar_windows"), ["symbol", "batch_id", "position"]
    )
    assert_same_rows(features.read(), stated("window_features"), ["symbol", "batch_id"])
    assert_same_rows(progress.read(), stated("window_progress"), "symbol")
    assert_same_rows(latest.read(), stated("latest_live_features"), "symbol")


def test_bar_file_without_symbol_column_requires_symbol_argument(spark, tmp_path):
    header = "timestamp,human_time,volume_sum,max_price,open_price"
    (tmp_path / "bars.csv").write_text(f"{header}\n1741300000.5,noon,2,4,3\n")
    bars = read_live_bars(spark, str(tmp_path), symbol="ABC")
    assert bars.columns == LIVE_BARS.names
    assert bars.collect() == [("ABC", 1741300000.5, "noon", 2, 4, 3)]
    with pytest.raises(Exception, match="CSV header"):
        read_live_bars(spark, str(tmp_path)).collect()


def test_malformed_messages_are_recorded_as_dropped(spark, tmp_path):
    # Synthetic payloads: valid trade, non-trade message, truncated JSON and non-numeric price.
    payloads = ['{"type":"trade","data":[{"s":"A","p":1}]}', '{"type":"ping","data":1}']
    payloads += [payloads[0][:-1], payloads[0].replace("1", '"one"')]
    rows = [
        {"message_id": message_id, "received_at": FEED_START, "payload": payload}
        for message_id, payload in enumerate(payloads)
    ]
    make_dataframe(spark, FEED_MESSAGES, rows).write.parquet(
        f"{tmp_path}/feed_messages.parquet"
    )
    job = collector.LiveCollector(spark, f"{tmp_path}/out")
    messages = stream_table(spark, str(tmp_path), "feed_messages")
    job.start(messages, StreamRun(f"{tmp_path}/progress")).awaitTermination()
    for dropped_df in (
        job.dropped.read(),
        live.dropped_feed_messages(spark, str(tmp_path)),
    ):
        assert dict(dropped_df.drop("received_at").collect()) == {
            2: "not_an_object",
            3: "wrong_type",
        }
