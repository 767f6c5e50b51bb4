"""Helpers for running Arrow batch transforms on text with bounded memory."""

import gc
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tickframe.operators.skew import repartition_by_keys
from tickframe.session import set_default_conf

Tool = TypeVar("Tool")

_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures it.

    Processing a batch takes many times its size in memory.
    """
    set_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: Any
) -> Callable[[], Tool]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker.

    ``args`` are broadcast, so they must be plain values of bounded size.
    """
    limit_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            # Workers are reused and would otherwise retain the peak memory of earlier tasks.
            _release_unused_memory()
            cache["tool"] = factory(*cache["arguments"])
            _release_unused_memory()
        return cache["tool"]

    return get_resource


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType, values: Column
) -> Column:
    """Apply ``func`` to Arrow batches of one column. No other column is sent to Python."""

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    # Nondeterministic so the optimizer does not re-evaluate the UDF in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
    batch_rows: int = 4096,
) -> DataFrame:
    """Call ``func(key, rows)`` for each group and return the tuples it yields as a DataFrame.

    Rows are named tuples sorted by ``order_by``, streamed from a sort that can spill to disk.
    Results are emitted in batches of up to ``batch_rows``.
    """
    column_names = [*keys, *(name for name in df.columns if name not in keys)]
    key_count = len(keys)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", column_names)
        columns = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        records = (row for batch in columns for row in map(record_type, *batch))
        groups = groupby(records, lambda row: row[:key_count])
        results = (result for key, group in groups for result in func(key, group))
        while chunk := list(islice(results, batch_rows)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    sorted_df = repartition_by_keys(
        df.select(column_names), *keys
    ).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(process_partition, schema)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split the array into slices of about ``target_bytes`` without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1),
        len(texts),
    ]
    return (texts[start:stop] for start, stop in zip(bounds, bounds[1:]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` into one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and pack each segment as little-endian uint32 bytes."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype("i8")),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return every code point as a single-character string, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("<U1")


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def _release_unused_memory() -> None:
    """Release freed memory to the OS and switch Arrow to the system allocator that NumPy uses."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
