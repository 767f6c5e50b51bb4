"""Streaming jobs on the live feed. Messages must be in arrival order across micro-batches."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_json
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.clock import MILLIS_PER_MINUTE, floor_div
from tickframe.operators import feed
from tickframe.operators.skew import last_per_key, repartition_by_keys
from tickframe.schemas import LIVE_BARS, LONG, MINUTE_BARS, STRING, struct_of
from tickframe.session import cached, materialize
from tickframe.sources.tables import BatchLog, Snapshot, StateTable
from tickframe.streaming.monitor import WindowSink, make_window_handler
from tickframe.streaming.runner import StreamRun

logger = logging.getLogger(__name__)

_SYMBOL_COUNTS = struct_of(symbol=STRING, count=LONG)


class LiveCollector:
    """Closes a bar per symbol whenever 60 seconds of arrival time have elapsed.

    Under ``output_dir`` it appends closed bars to ``bars`` and keeps ``latest_trades`` up to date,
    both as CSV with a header. Undecodable messages go to the dead-letter table ``dropped``.
    """

    def __init__(self, spark: SparkSession, output_dir: str, zone: str = "UTC") -> None:
        self.bars = BatchLog(spark, f"{output_dir}/bars", LIVE_BARS, "csv")
        self.latest_trades = Snapshot(
            spark, f"{output_dir}/latest_trades", feed.LATEST_TRADES_AS_TEXT, "csv"
        )
        self.dropped = BatchLog(spark, f"{output_dir}/dropped", feed.DROPPED_MESSAGES)
        self.zone = zone

    def start(
        self, messages: DataFrame, run: StreamRun, sinks: Sequence[WindowSink] = ()
    ) -> StreamingQuery:
        """Start the streaming query. With ``sinks``, closed bars also go to the window monitor."""
        spark = messages.sparkSession
        bar_state = run.state(spark, "open_bars", feed.ELAPSED_BARS)
        trade_state = run.state(spark, "latest_trades", feed.FEED_TRADES)
        window_handler = make_window_handler(spark, sinks, run)

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            with cached(batch), cached(feed.instrument_trades(batch)) as trades:
                _record_dropped(self.dropped, feed.dropped_messages(batch), batch_no)
                bars = materialize(
                    feed.elapsed_bars(trades, bar_state.before(batch_no))
                )
                latest = trade_state.merge(batch_no, trades, feed.latest_trades)
            closed_bars = self.bars.append(batch_no, feed.as_live_bars(bars, self.zone))
            bar_state.store(batch_no, bars.filter(col("closed_at").isNull()))
            formatted = feed.with_human_time(latest, self.zone)
            self.latest_trades.replace(
                formatted.withColumn("conditions", to_json("conditions"))
            )
            if sinks:
                window_handler(closed_bars, batch_no)

        return run.start(_repartition_messages(messages), process_batch)


class MinuteBarBuilder:
    """Builds full minute bars by event (trade) time, excluding trades that arrive too late.

    A bar is finalized and appended to the CSV table ``finished`` once the latest arrival time rules
    out further trades for it. An event-time watermark is unsuitable: a single future-dated trade
    would make it drop valid ones. ``set_aside`` holds the late-trade counts of each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        allowed_delay: timedelta = feed.ALLOWED_DELAY,
    ) -> None:
        self.allowed_delay = allowed_delay
        self.finished = BatchLog(spark, f"{output_dir}/finished", MINUTE_BARS, "csv")
        self.unfinished = StateTable(
            spark, f"{output_dir}/unfinished", feed.TRADE_TIME_BARS
        )
        self.set_aside = BatchLog(spark, f"{output_dir}/set_aside", _SYMBOL_COUNTS)

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start the streaming query."""
        return run.start(_decode_trades(messages), self._build)

    def read(self) -> DataFrame:
        """Return all bars so far, including those not yet finalized."""
        return self.finished.read().union(
            self.unfinished.read().select(MINUTE_BARS.names)
        )

    def _build(self, batch: DataFrame, batch_no: int) -> None:
        is_on_time = feed.is_on_time(self.allowed_delay)
        cutoff_millis = feed.min_on_time_millis(
            F.max("received_at"), self.allowed_delay
        )
        with cached(batch) as trades:
            first_open_minute, late_count = trades.agg(
                floor_div(cutoff_millis, MILLIS_PER_MINUTE), count_if(~is_on_time)
            ).first()
            if late_count:
                logger.warning("Batch %d: set aside %d trades", batch_no, late_count)
                self.set_aside.append(
                    batch_no, trades.filter(~is_on_time).groupBy("symbol").count()
                )
            previous_state = self.unfinished.before(batch_no)
            bars = materialize(
                feed.trade_time_bars(trades.filter(is_on_time), previous_state)
            )

        # A batch without trades has a null cutoff, so it finalizes no bars.
        is_finished = (col("timestamp_min") < lit(first_open_minute)).eqNullSafe(True)
        self.finished.append(batch_no, bars.filter(is_finished))
        self.unfinished.store(batch_no, bars.filter(~is_finished))


def log_trades(messages: DataFrame, log: BatchLog, run: StreamRun) -> StreamingQuery:
    """Append every decoded trade to ``log``, a table of ``feed.FEED_TRADES``."""
    trades = feed.decode_trades(_repartition_messages(messages))
    return run.start(trades, lambda batch, batch_no: log.append(batch_no, batch))


def log_dropped_messages(
    messages: DataFrame, log: BatchLog, run: StreamRun
) -> StreamingQuery:
    """Append every message that could not be decoded to a table of ``feed.DROPPED_MESSAGES``."""
    dropped = feed.dropped_messages(_repartition_messages(messages))
    return run.start(
        dropped, lambda batch, batch_no: _record_dropped(log, batch, batch_no)
    )


def track_latest_trades(
    messages: DataFrame, table: Snapshot, run: StreamRun
) -> StreamingQuery:
    """Keep each symbol's most recently received trade in a table of ``feed.LATEST_TRADES``."""
    latest = feed.with_human_time(feed.latest_trades(_decode_trades(messages)))
    return run.start(latest, lambda batch, _: table.replace(batch), mode="complete")


def track_opening_prices(
    messages: DataFrame, table: Snapshot, run: StreamRun
) -> StreamingQuery:
    """Keep each symbol's first price in a table of ``feed.OPENING_PRICES``."""
    opening_prices = feed.opening_prices(_decode_trades(messages))
    return run.start(
        opening_prices, lambda batch, _: table.replace(batch), mode="complete"
    )


def log_hourly_samples(
    messages: DataFrame, log: BatchLog, run: StreamRun
) -> StreamingQuery:
    """Append one trade per symbol and elapsed hour to a table of ``feed.TRADE_SAMPLES``."""
    sample_state = run.state(messages.sparkSession, "last_samples", feed.TRADE_SAMPLES)

    def get_latest_samples(samples: DataFrame) -> DataFrame:
        return last_per_key(samples, ["symbol"], ["sample_no"])

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(batch) as trades:
            samples = feed.sample_trades(trades, sample_state.before(batch_no))
            sample_state.merge(
                batch_no, log.append(batch_no, samples), get_latest_samples
            )

    return run.start(_decode_trades(messages), process_batch)


def _record_dropped(log: BatchLog, dropped: DataFrame, batch_no: int) -> None:
    with cached(dropped):
        if count := dropped.count():
            logger.warning("Batch %d: dropped %d unreadable messages", batch_no, count)
            log.append(batch_no, dropped)


def _decode_trades(messages: DataFrame) -> DataFrame:
    return feed.instrument_trades(_repartition_messages(messages))


def _repartition_messages(messages: DataFrame) -> DataFrame:
    """Repartition messages so that they are parsed in parallel.

    A micro-batch is often a single file, and parsing a payload costs more than shuffling it.
    """
    return repartition_by_keys(messages, "message_id")
