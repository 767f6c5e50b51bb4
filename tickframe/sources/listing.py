"""Distributed file listing, and splitting of listings into size-limited batches."""

import logging
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    timestamp_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickframe.functions.frames import expanding_window
from tickframe.operators.skew import repartition_by_keys
from tickframe.schemas import FILE_LISTING, STRING, struct_of
from tickframe.session import create_local_df, materialize
from tickframe.sources.folders import Folder

logger = logging.getLogger(__name__)

# A task lists at most this many folders beyond its input and returns the rest for redistribution.
FOLDERS_PER_TASK = 256
_ROWS_PER_BATCH = 10_000
_LOAD_ORDER = ("turn", "file_path")

# An ordered mapping of file path to size in bytes.
Batch = dict[str, int]


@dataclass(frozen=True)
class BatchLimit:
    """Maximum file count and bytes per batch. An oversized file gets its own batch.

    ``files`` caps the length of a path list. It can be None if the listing stays in a Spark table.
    """

    files: int | None = 10_000
    size_bytes: int = 64 << 30

    def __post_init__(self) -> None:
        if self.size_bytes < 1 or (self.files is not None and self.files < 1):
            raise ValueError(
                "A batch must have room for at least one file and one byte"
            )

    def cut(self, file_sizes: Iterable[tuple[str, int]]) -> Iterator[Batch]:
        """Split distinct paths into batches within this limit, preserving their order."""
        batch, batch_bytes = {}, 0
        for path, size in file_sizes:
            if batch and (
                len(batch) == self.files or batch_bytes + size > self.size_bytes
            ):
                yield batch
                batch, batch_bytes = {}, 0
            batch[path] = size
            batch_bytes += size
        if batch:
            yield batch


@dataclass(frozen=True)
class FileLoad:
    """Files that are loaded together, as rows of ``file_path``, ``size_bytes`` and ``turn``."""

    files: DataFrame

    def __iter__(self) -> Iterator[str]:
        """Iterate over the paths in ``turn`` order, collecting one page at a time."""
        return chain.from_iterable(
            split_into_batches(self.files, ["turn"], BatchLimit())
        )


def resolve_executor_location(folder: Folder) -> tuple[FileSystem, str] | None:
    """Return the folder's Arrow location, or warn and return None if Arrow cannot open it."""
    try:
        fs, root = folder.arrow_location()
        if fs.get_file_info(root).type == FileType.NotFound and folder.has():
            raise FileNotFoundError(root)
    except (OSError, pa.ArrowException) as exc:
        logger.warning(
            "Tasks cannot list %s, so one machine does: %s", folder.path, exc
        )
        return None
    return fs, root


def list_files(folder: Folder, prefix: str = "") -> DataFrame:
    """List ``file_path``, ``modified_at`` and ``size_bytes`` for files matching the path prefix.

    The listing is recursive and includes empty files and files in folders whose names start with
    ``_`` or ``.``. It runs on the executors, so no entries pass through the driver. If Arrow cannot
    open the file system, it logs a warning and falls back to listing in the driver JVM.
    """
    if (location := resolve_executor_location(folder)) is None:
        return _list_through_hadoop(folder, prefix)

    walk = partial(_walk, *location, prefix, FOLDERS_PER_TASK)
    base_dir = "".join(prefix.rpartition("/")[:2])
    pending = create_local_df(folder.spark, [(base_dir,)], struct_of(file_path=STRING))
    results = []
    while True:
        results.append(materialize(pending.mapInArrow(walk, FILE_LISTING)))
        pending = results[-1].where(isnull("size_bytes")).select("file_path")
        if pending.isEmpty():
            return reduce(DataFrame.union, results).where(isnotnull("size_bytes"))
        pending = repartition_by_keys(pending, "file_path")


def split_into_batches(
    files: DataFrame, order: Sequence[str], limit: BatchLimit
) -> Iterator[Batch]:
    """Batch a materialized listing, sorted by the non-null ``order`` columns and then by path.

    Spark needs a list of paths to plan a scan, so they are collected to the driver in pages of
    ``limit.files``.
    """
    sort_keys = [*order, "file_path"]

    def iter_file_sizes() -> Iterator[tuple[str, int]]:
        df = files
        while True:
            page = (
                df.select(*sort_keys, "size_bytes")
                .orderBy(*sort_keys)
                .limit(limit.files)
                .collect()
            )
            yield from ((row.file_path, row.size_bytes) for row in page)
            if len(page) < limit.files:
                return
            cursor = struct(*[lit(page[-1][key]) for key in sort_keys])
            df = files.where(
                struct(*sort_keys) > cursor.cast(files.select(sort_keys).schema)
            )

    return limit.cut(iter_file_sizes())


def split_into_loads(files: DataFrame, limit: BatchLimit) -> Iterator[FileLoad]:
    """Split a materialized listing into loads, ordered by ``turn`` and path.

    Uses the same boundaries as ``limit.cut`` without collecting any paths to the driver.
    """
    total_files, total_bytes = files.agg(count("*"), F.sum("size_bytes")).first()
    max_files = limit.files or total_files
    if not total_files:
        return
    if total_files <= max_files and total_bytes <= limit.size_bytes:
        yield FileLoad(files)
        return
    totals_df = _with_running_totals(files)
    cum_files = col("files")
    cum_bytes = col("bytes")
    file_offset = byte_offset = 0
    while file_offset < total_files:
        fits_in_load = (cum_files == file_offset + 1) | (
            cum_bytes - byte_offset <= limit.size_bytes
        )
        load_df = totals_df.where(
            (cum_files - file_offset).between(1, max_files) & fits_in_load
        )
        file_offset, byte_offset = load_df.agg(
            F.max(cum_files), F.max(cum_bytes)
        ).first()
        yield FileLoad(load_df.select(files.columns))


def _with_running_totals(files: DataFrame) -> DataFrame:
    """Add running ``files`` and ``bytes`` totals from per-partition running sums plus offsets."""
    partitioned = materialize(
        files.repartitionByRange(*_LOAD_ORDER).withColumn(
            "range_no", spark_partition_id()
        )
    )
    aggs = {"files": count("*"), "bytes": F.sum("size_bytes")}
    global_window = expanding_window(Window.orderBy("range_no"))
    partition_window = expanding_window(
        Window.partitionBy("range_no").orderBy(*_LOAD_ORDER)
    )
    subtotals = partitioned.groupBy("range_no").agg(*[aggs[c].alias(c) for c in aggs])
    offsets = subtotals.withColumns(
        {c: F.sum(c).over(global_window) - col(c) for c in aggs}
    )
    totals = {c: col(c) + aggs[c].over(partition_window) for c in aggs}
    return materialize(
        partitioned.join(broadcast(offsets), "range_no").withColumns(totals)
    )


def _walk(
    system: FileSystem,
    root: str,
    prefix: str,
    extra: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """List files breadth-first in the input folders and up to ``extra`` subfolders.

    Unvisited folders are emitted last, with a null modification time and size.
    """

    def iter_entries() -> Iterator[tuple]:
        queue = deque(
            name for batch in batches for name in batch["file_path"].to_pylist()
        )
        for _ in range(len(queue) + extra):
            if not queue:
                break
            parent = queue.popleft()
            selector = FileSelector(f"{root}/{parent}", allow_not_found=True)
            for entry in system.get_file_info(selector):
                path = parent + entry.base_name
                if entry.type == FileType.Directory and f"{path}/".startswith(prefix):
                    queue.append(f"{path}/")
                elif entry.is_file and path.startswith(prefix):
                    yield path, (entry.mtime_ns or 0) // 1000, entry.size
        yield from ((name, None, None) for name in queue)

    entries = iter_entries()
    schema = to_arrow_schema(FILE_LISTING)
    while chunk := list(islice(entries, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _list_through_hadoop(folder: Folder, prefix: str) -> DataFrame:
    """List files via Hadoop, taking sizes and modification times from Spark's reader.

    The reader skips empty files, so their modification time defaults to the Unix epoch.
    """
    scan = folder.spark.read.load(
        folder.roots(), "binaryFile", recursiveFileLookup=True
    )
    metadata_df = scan.select(
        folder.relative_path(col("_metadata.file_path")).alias("file_path"),
        "modificationTime",
        "length",
    )
    return (
        folder.file_paths(prefix)
        .join(metadata_df.distinct(), "file_path", "left")
        .select(
            "file_path",
            coalesce("modificationTime", timestamp_seconds(lit(0))).alias(
                "modified_at"
            ),
            coalesce("length", lit(0)).alias("size_bytes"),
        )
    )
