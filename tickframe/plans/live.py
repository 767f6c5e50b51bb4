"""Queries on the recorded feed, live bars and JSON dumps. Streams run to the end of their input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.clock import from_float_seconds
from tickframe.jobs import bar_import
from tickframe.jobs.json_export import convert_json_dumps, dump_path
from tickframe.operators import feed
from tickframe.operators.live_windows import with_bar_time
from tickframe.session import new_scratch_folder
from tickframe.sources.dataset import read_table, stream_table
from tickframe.sources.tables import BatchLog, Snapshot, Table
from tickframe.streaming import collector, monitor
from tickframe.streaming.runner import StreamRun


def decode_feed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode feed messages into one row per trade."""
    sink = BatchLog(spark, new_scratch_folder(spark, "trades"), feed.FEED_TRADES)
    return _run_feed_stream(spark, data_dir, collector.log_trades, sink)


def dropped_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed messages that could not be decoded, with the failure reason."""
    sink = BatchLog(spark, new_scratch_folder(spark, "dropped"), feed.DROPPED_MESSAGES)
    return _run_feed_stream(spark, data_dir, collector.log_dropped_messages, sink)


def latest_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received trade for each symbol."""
    sink = Snapshot(
        spark, new_scratch_folder(spark, "latest_trades"), feed.LATEST_TRADES
    )
    return _run_feed_stream(spark, data_dir, collector.track_latest_trades, sink)


def opening_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first price received for each symbol."""
    sink = Snapshot(
        spark, new_scratch_folder(spark, "opening_prices"), feed.OPENING_PRICES
    )
    return _run_feed_stream(spark, data_dir, collector.track_opening_prices, sink)


def hourly_trade_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each symbol's first trade, then one trade each time an hour has elapsed."""
    sink = BatchLog(spark, new_scratch_folder(spark, "samples"), feed.TRADE_SAMPLES)
    return _run_feed_stream(spark, data_dir, collector.log_hourly_samples, sink)


def collect_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return its bars. A bar closes once 60 seconds have elapsed."""
    job = collector.LiveCollector(spark, new_scratch_folder(spark, "collector"))
    job.start(
        stream_table(spark, data_dir, "feed_messages"), create_stream_run(spark)
    ).awaitTermination()
    bars = job.bars.read()
    closed_at = from_float_seconds(col("epoch_seconds")).alias("closed_at")
    return bars.select("symbol", closed_at, *bars.drop("symbol").columns)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into event-time minute bars, dropping trades over two minutes late."""
    job = collector.MinuteBarBuilder(spark, new_scratch_folder(spark, "feed_bars"))
    job.start(
        stream_table(spark, data_dir, "feed_messages"), create_stream_run(spark)
    ).awaitTermination()
    return job.read()


def load_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recorded live bars with their close times as timestamps."""
    return with_bar_time(read_table(spark, data_dir, "live_bars"))


def live_bar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's live bars into numbered windows of exactly 50 bars."""
    sink = monitor.WindowBarLog(spark, new_scratch_folder(spark, "windows"))
    return run_live_bar_monitor(spark, data_dir, sink)


def window_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's progress counters for each symbol."""
    sink = monitor.ProgressTable(spark, new_scratch_folder(spark, "progress"))
    return run_live_bar_monitor(spark, data_dir, sink)


def latest_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of each symbol's latest window of live bars."""
    sink = monitor.LatestFeatures(spark, new_scratch_folder(spark, "latest_features"))
    return run_live_bar_monitor(spark, data_dir, sink)


def convert_json_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the collector's JSON dumps to CSV files and return their cells."""
    dumps = read_table(spark, data_dir, "json_files")
    return convert_json_dumps(dumps, new_scratch_folder(spark, "csv"))


def import_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import bars from JSON dumps via CSV, with each dump's path and its folder name as symbol."""
    output_dir = new_scratch_folder(spark, "bar_files")
    convert_json_dumps(read_table(spark, data_dir, "json_files"), output_dir)
    table = bar_import.imported_bars_table(spark, f"{output_dir}/bars")
    bar_import.import_bar_files(f"{output_dir}/csv", table)
    json_path = dump_path(col("file_path"))
    return table.read().withColumns(
        {"file_path": json_path, "symbol": bar_import.parent_folder_name(json_path)}
    )


def create_stream_run(spark: SparkSession) -> StreamRun:
    """Create a run with a fresh checkpoint that processes all available input and then stops."""
    return StreamRun(new_scratch_folder(spark, "checkpoint"))


def run_live_bar_monitor(
    spark: SparkSession, data_dir: str, sink: monitor.WindowSink
) -> DataFrame:
    """Run the monitor over all recorded live bars and return the contents of ``sink``."""
    bars = stream_table(spark, data_dir, "live_bars")
    monitor.monitor_live_bars(bars, [sink], create_stream_run(spark)).awaitTermination()
    return sink.read()


def _run_feed_stream(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    sink: Table,
) -> DataFrame:
    messages = stream_table(spark, data_dir, "feed_messages")
    start_query(messages, sink, create_stream_run(spark)).awaitTermination()
    return sink.read()
