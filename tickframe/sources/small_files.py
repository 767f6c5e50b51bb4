"""Read many small files on the executors, directly from a file listing.

Spark's readers plan a scan on the driver, which fetches and caches the status of every file. For
files of a few kilobytes, that costs far more than reading them.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickframe.operators.skew import estimate_task_count
from tickframe.schemas import struct_of
from tickframe.session import create_empty_df
from tickframe.sources.folders import Folder
from tickframe.sources.listing import resolve_executor_location

SMALL_BYTES = 4 << 20

# Estimated cost of opening a file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 1 << 10
_LEAST_TASK_BYTES = 256 << 10
_MOST_TASK_BYTES = 32 << 20


def read_small_files(
    folder: Folder, files: DataFrame, parse: Callable[[bytes], Any], kind: DataType
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized listing into small files, with their ``content``, and unread files.

    ``parse`` converts a file's bytes to a ``content`` value of type ``kind``. Files larger than
    ``SMALL_BYTES``, or all files if Arrow cannot open the folder, are left for Spark's readers.
    """
    schema = struct_of(files.schema, content=kind)
    arrow_type = to_arrow_type(kind)
    if (location := resolve_executor_location(folder)) is None:
        return create_empty_df(folder.spark, schema), files
    fs, root = location

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
                with fs.open_input_file(f"{root}/{path}") as file:
                    data = file.read()
                contents.append(parse(data))
                buffered_bytes += len(data)
                if buffered_bytes >= SMALL_BYTES or end == len(batch):
                    batch_slice = batch[end - len(contents) : end]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, arrow_type)
                    )
                    contents, buffered_bytes = [], 0

    is_small = col("size_bytes") <= SMALL_BYTES
    small_df = files.where(is_small)
    (cost_bytes,) = small_df.agg(
        F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES)
    ).first()
    tasks = estimate_task_count(
        folder.spark, cost_bytes or 0, _LEAST_TASK_BYTES, _MOST_TASK_BYTES
    )
    return small_df.repartition(tasks, "file_path").mapInArrow(
        read, schema
    ), files.where(~is_small)
