"""Streaming ingestion of tick files and ticks into the minute-bar table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickframe.jobs.loader import RECHECK_AFTER, REJECTIONS_SCHEMA, ingest_changed_files
from tickframe.jobs.warehouse import BarTable, Warehouse
from tickframe.sources.tick_store import TickStore
from tickframe.sources.versioned import BacklogLimit, VersionedTable
from tickframe.streaming.runner import StreamRun


def watch_tick_files(
    store: TickStore,
    warehouse: Warehouse,
    run: StreamRun,
    recheck_after: timedelta = RECHECK_AFTER,
) -> StreamingQuery:
    """Ingest each new tick file once, using ``loader.ingest_changed_files``.

    Each trigger lists the store on the executors and loads new files in batches of ``store.limit``;
    the ledger tracks progress. Spark's file source would list the whole store on the driver, and
    never picks up corrected files, empty files or files in hidden directories.
    """
    rejections = VersionedTable(
        store.spark, f"{run.checkpoint}/carried/rejections", REJECTIONS_SCHEMA
    )

    def poll(_trigger: DataFrame, _batch_no: int) -> None:
        ingest_changed_files(store, warehouse, rejections, recheck_after)

    triggers = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return run.start(triggers, poll)


def upsert_tick_stream(
    ticks: DataFrame,
    bars: BarTable,
    run: StreamRun,
    backlog_limit: BacklogLimit = BacklogLimit(),
) -> StreamingQuery:
    """Upsert streamed ticks into a bar table. They may be out of order and arbitrarily late."""

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        # The query ID persists in the checkpoint, so replays are deduplicated by batch number.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        bars.upsert(batch, f"stream-{query_id}", batch_no)
        if bars.exceeds(backlog_limit):
            bars.maintain()

    return run.start(ticks, upsert_batch)
