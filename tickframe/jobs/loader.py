"""Load tick files, either incrementally from the store or as a backfill of specified files.

Files are validated and loaded in batches sized by the store's ``limit``. Each batch is a separate
load, so an interruption loses at most one batch of work, and file statuses do not depend on batch
boundaries. Each batch's file list and statuses are kept in Spark DataFrames.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, current_timestamp, lit

from tickframe.jobs.warehouse import TickTable, Warehouse
from tickframe.operators.admission import (
    LOADED,
    validate_files,
    stop_at_first_rejection,
)
from tickframe.operators.skew import BROADCAST_ROWS
from tickframe.operators.tick_files import (
    find_new_files,
    parse_lines,
    filter_tick_files,
)
from tickframe.schemas import FILE_LISTING, LONG, STRING, TIMESTAMP, struct_of
from tickframe.session import cached, create_empty_df, create_local_df, materialize
from tickframe.sources.listing import FileLoad, split_into_loads
from tickframe.sources.tick_store import TickStore
from tickframe.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

FILE_STATUS_SCHEMA = struct_of(
    file_path=STRING, symbol=STRING, status=STRING, tick_count=LONG, minute_count=LONG
)
REJECTIONS_SCHEMA = struct_of(FILE_LISTING, status=STRING, judged_at=TIMESTAMP)
RECHECK_AFTER = timedelta(hours=6)


def ingest_new_files(store: TickStore, warehouse: Warehouse) -> DataFrame:
    """Load tick files that are not yet in the ledger, oldest first, and return their statuses.

    Rejected files are not recorded in the ledger, so they are retried on every run.
    """
    return _load_files(store, _list_pending_files(store, warehouse), warehouse)


def ingest_changed_files(
    store: TickStore,
    warehouse: Warehouse,
    rejections: VersionedTable,
    recheck_after: timedelta = RECHECK_AFTER,
) -> DataFrame:
    """Load pending files, skipping rejected ones whose size and modification time are unchanged.

    Intended for frequent runs. ``rejections`` (see ``REJECTIONS_SCHEMA``) tracks which files are
    still rejected and why. Ticks are never deleted, so only new content can change a file's status.
    A file replaced with the same size and modification time is revalidated once its rejection is
    older than ``recheck_after``. Returns the statuses of the files that were read.
    """
    pending_df = _list_pending_files(store, warehouse)
    previous_df = rejections.read()
    is_recent = col("judged_at") > current_timestamp() - lit(recheck_after)
    skipped_df = materialize(
        previous_df.filter(is_recent).join(pending_df, FILE_LISTING.names, "left_semi")
    )
    changed_df = materialize(pending_df.join(skipped_df, "file_path", "left_anti"))
    status_df = _load_files(store, changed_df, warehouse)
    rejected_df = status_df.filter(col("status") != LOADED)
    if skipped_df.count() < previous_df.count() or not rejected_df.isEmpty():
        timestamped_df = rejected_df.join(changed_df, "file_path").withColumn(
            "judged_at", current_timestamp()
        )
        rejections.replace(
            timestamped_df.select(REJECTIONS_SCHEMA.names).unionByName(skipped_df)
        )
        rejections.reclaim()
    return status_df


def backfill(
    store: TickStore, file_paths: Sequence[str], table: TickTable
) -> DataFrame:
    """Append the given files in order to a tick table, organized by date, and return their statuses.

    Loading stops for each symbol at its first rejected file, whose status gives the reason; later
    files are marked 'not_reached'. The next loader run on the same table updates bars and ledger.
    """
    spark, file_paths = store.spark, list(dict.fromkeys(file_paths))
    paths_df = create_local_df(
        spark, [(path,) for path in file_paths], struct_of(file_path=STRING)
    )
    if filter_tick_files(paths_df).count() < len(file_paths):
        raise ValueError("Every file of a backfill must be named SYMBOL-trades-*.csv")
    file_rows = [
        (path, store.folder.extent(path)[1], order)
        for order, path in enumerate(file_paths)
    ]
    files_df = create_local_df(
        spark, file_rows, struct_of(file_path=STRING, size_bytes=LONG, turn=LONG)
    )
    failed_symbols: set[str] = set()

    def load_batch(batch: FileLoad) -> DataFrame:
        with _validate_batch(store, batch, table) as (lines_df, validation_df):
            status_df, counts = _log_status_counts(
                stop_at_first_rejection(validation_df, "turn", failed_symbols)
            )
            if LOADED in counts:
                table.append_load(_filter_loaded_lines(lines_df, status_df, counts))
                table.maintain()
        rejected_symbols_df = (
            status_df.filter(col("status") != LOADED).select("symbol").distinct()
        )
        failed_symbols.update(symbol for (symbol,) in rejected_symbols_df.collect())
        return status_df

    return _union_statuses(
        spark, map(load_batch, split_into_loads(files_df, store.limit))
    )


def backfill_bars(
    store: TickStore, file_paths: Sequence[str], warehouse: Warehouse
) -> DataFrame:
    """Run ``backfill``, then merge its ticks into the bars and record its files in the ledger."""
    status_df = backfill(store, file_paths, warehouse.ticks)
    warehouse.maintain()
    return status_df


def build_retry_report(
    first_run_df: DataFrame, second_run_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Report each file's status in two runs, its presence in the ledger, and tick and minute totals."""
    dfs = [
        first_run_df.withColumnRenamed("status", "first_status"),
        second_run_df.withColumnRenamed("status", "second_status"),
        ledger_df.select("file_path", lit(True).alias("in_ledger")),
    ]
    combined_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return combined_df.groupBy("file_path").agg(
        *[F.max(name).alias(name) for name in ("first_status", "second_status")],
        (F.count("in_ledger") > 0).alias("in_ledger"),
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("tick_count", "minute_count")
        ],
    )


def _list_pending_files(store: TickStore, warehouse: Warehouse) -> DataFrame:
    warehouse.finish_interrupted()
    return materialize(find_new_files(store.listing(), warehouse.ledger.read()))


def _load_files(
    store: TickStore, files_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    def load_batch(batch: FileLoad) -> DataFrame:
        with _validate_batch(store, batch, warehouse.ticks) as (
            lines_df,
            validation_df,
        ):
            status_df, counts = _log_status_counts(validation_df)
            if LOADED in counts:
                accepted_df = status_df.filter(col("status") == LOADED).select(
                    "file_path"
                )
                warehouse.load(
                    _filter_loaded_lines(lines_df, status_df, counts), accepted_df
                )
        return status_df

    load_order_df = files_df.select(
        "file_path", "size_bytes", col("arrival").alias("turn")
    )
    return _union_statuses(
        store.spark, map(load_batch, split_into_loads(load_order_df, store.limit))
    )


@contextmanager
def _validate_batch(
    store: TickStore, batch: FileLoad, table: TickTable
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Validate a batch in load order and yield its cached parsed lines and file statuses."""
    with cached(parse_lines(store.read_lines(batch))) as lines_df:
        validation_df = validate_files(
            lines_df, table.read_overlapping, turn="turn"
        ).drop("symbol", "turn")
        status_df = materialize(
            filter_tick_files(batch.files).join(validation_df, "file_path", "left")
        )
        # Empty files have no validation result, so mark them as loaded with zero counts.
        yield lines_df, status_df.fillna(
            {"status": LOADED, "tick_count": 0, "minute_count": 0}
        )


def _log_status_counts(status_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Log a batch's file count per status, and return the file statuses and those counts."""
    count_rows = sorted(
        status_df.groupBy("status").agg(F.count("*"), F.min("file_path")).collect()
    )
    for status, count, example_path in count_rows:
        level = logging.INFO if status == LOADED else logging.WARNING
        logger.log(level, "%s: %d file(s), such as %s", status, count, example_path)
    return status_df.select(FILE_STATUS_SCHEMA.names), {
        status: count for status, count, _ in count_rows
    }


def _filter_loaded_lines(
    lines_df: DataFrame, status_df: DataFrame, counts: dict[str, int]
) -> DataFrame:
    """Drop rejected files' lines. Rejections are usually few enough to broadcast, avoiding a shuffle."""
    rejected_df = status_df.filter(col("status") != LOADED).select("file_path")
    can_broadcast = sum(counts.values()) - counts[LOADED] <= BROADCAST_ROWS
    return lines_df.join(
        broadcast(rejected_df) if can_broadcast else rejected_df,
        "file_path",
        "left_anti",
    )


def _union_statuses(spark: SparkSession, status_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the file statuses of all batches."""
    return reduce(
        DataFrame.union, status_dfs, create_empty_df(spark, FILE_STATUS_SCHEMA)
    )
