"""The landing folder for tick files, on a local file system or in an object store."""

from codecs import BOM_UTF8
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, unix_micros
from pyspark.sql.types import ArrayType, BinaryType

from tickframe.operators.skew import join_lookup
from tickframe.schemas import STRING
from tickframe.sources.folders import Folder
from tickframe.sources.listing import (
    Batch,
    BatchLimit,
    FileLoad,
    split_into_batches,
    list_files,
)
from tickframe.sources.small_files import read_small_files

# Every load checks its keys against the stored ticks, so avoid splitting small files into many
# loads.
LOAD_LIMIT = BatchLimit(files=None)

_BYTES_PER_TASK = 32 << 20


class TickStore:
    """Tick files at any depth under ``root``, identified by their relative path.

    Files are read as lines, in loads bounded by ``limit``. ``filter_tick_files``' sibling
    ``tick_files.parse_lines`` validates and parses the lines as headerless CSV with the tick schema.
    Only paths that start with ``prefix`` are included. Copying a store resets its modification
    times; an ``inventory`` of ``file_path`` and ``modified_at`` supplies the original ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        inventory: DataFrame | None = None,
        limit: BatchLimit = LOAD_LIMIT,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.prefix = prefix
        self.inventory = inventory
        self.limit = limit

    def listing(self) -> DataFrame:
        """Return the ``list_files`` output with an ``arrival`` column in epoch microseconds."""
        files = list_files(self.folder, self.prefix)
        if self.inventory is None:
            return files.withColumn("arrival", unix_micros("modified_at"))
        arrivals = self.inventory.groupBy("file_path").agg(
            F.max("modified_at").alias("arrival")
        )
        joined_df = files.join(arrivals, "file_path", "left")
        return joined_df.withColumn(
            "arrival", unix_micros(coalesce("arrival", "modified_at"))
        )

    def read_lines(self, load: FileLoad) -> DataFrame:
        """Read a load as rows of ``file_path``, ``turn`` and ``line_text``.

        Large files are split across tasks; small files are grouped into shared tasks.
        """
        small, unread = read_small_files(
            self.folder, load.files, _split_lines, ArrayType(BinaryType())
        )
        line_text = explode(col("content").cast(ArrayType(STRING)))
        lines = small.select("file_path", "turn", line_text.alias("line_text"))
        scans = [
            self._scan(batch) for batch in split_into_batches(unread, [], BatchLimit())
        ]
        if not scans:
            return lines
        lookup = unread.select("file_path", "turn")
        return lines.unionByName(
            join_lookup(reduce(DataFrame.union, scans), lookup, ["file_path"])
        )

    def _scan(self, files: Batch) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        text_df = self.spark.read.text(self.folder.scan_paths(files))
        return text_df.coalesce(
            max(cores, sum(files.values()) // _BYTES_PER_TASK)
        ).select(
            self.folder.relative_path(col("_metadata.file_path")).alias("file_path"),
            col("value").alias("line_text"),
        )


def _split_lines(data: bytes) -> list[bytes]:
    """Split a file's bytes into lines the same way as Spark's text reader."""
    return data.removeprefix(BOM_UTF8).splitlines()
