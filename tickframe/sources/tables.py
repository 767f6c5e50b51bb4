"""File-based output tables that let a job be interrupted and rerun safely.

Each table expects one writer at a time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickframe.schemas import DOUBLE, LONG, struct_of
from tickframe.session import create_empty_df, materialize
from tickframe.sources.folders import Folder, escape_glob

# Options for CSV with a header, chosen so that all strings and timestamps round-trip losslessly.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# With a nullValue that never occurs, an unquoted empty field is null and a quoted one stays empty.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": "true", "nullValue": "\0"}

_READ_OPTIONS = {"parquet": {}, "csv": CSV_READ_OPTIONS}
# Snappy, the default codec, compresses price columns poorly.
_PARQUET_CODEC = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_SUCCESS_MARKER = "_SUCCESS"
_LATEST_MARKER = "_LATEST"


class Table:
    """A fixed-schema table stored in a folder. A table that was never written reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema
        self.file_format = file_format

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self.schema)

    def _require_only(self, entry_prefix: str | None) -> None:
        """Raise if the folder has unrelated files, so a mistyped path cannot erase or hide them."""
        if not self.folder.holds_only(entry_prefix):
            raise FileExistsError(f"{self.path} holds files that are not of this table")

    def _scan(self, schema: StructType) -> DataFrame:
        return self._load([self.path] if self.folder.has() else [], schema)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.options(**_READ_OPTIONS[self.file_format])
        return reader.load(
            [escape_glob(path) for path in paths], self.file_format, schema
        )

    def _writer(
        self, rows: DataFrame, partition_mode: str = "static"
    ) -> DataFrameWriter:
        # Prices rarely repeat, and attempting to dictionary-encode them doubles the write time.
        double_cols = [field.name for field in self.schema if field.dataType == DOUBLE]
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in double_cols
        }
        options = (
            _CSV_DIALECT
            if self.file_format == "csv"
            else _PARQUET_CODEC | encoding_options
        )
        return (
            rows.write.format(self.file_format)
            .mode("overwrite")
            .options(**options)
            .option("partitionOverwriteMode", partition_mode)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        )


class Snapshot(Table):
    """A table of plain files, readable by any tool, that is fully overwritten on each write."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table, keeping the existing data if computing ``rows`` fails."""
        return self.overwrite(
            materialize(rows) if self.folder.has(_SUCCESS_MARKER) else rows
        )

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. Existing data is not preserved on failure."""
        self._require_only("part-")
        self._writer(rows.select(self.schema.names)).save(self.path)
        return self.read()


def export_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as plain Parquet files and read them back."""
    return Snapshot(rows.sparkSession, path, rows.schema).replace(rows)


class BatchLog(Table):
    """An append-only table partitioned by batch number."""

    partition_column = "batch_no"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, path, schema, file_format)
        self._require_only(f"{self.partition_column}=")

    def read(self) -> DataFrame:
        """Read all committed batches. Only the last batch can be uncommitted."""
        df = self._scan(struct_of(self.schema, **{self.partition_column: LONG}))
        is_committed = col(self.partition_column) <= self.last_batch()
        return df.filter(is_committed).select(self.schema.names)

    def append(self, batch_no: int, rows: DataFrame) -> DataFrame:
        """Write a batch, unless it is already committed, and read it back."""
        if not self.has_batch(batch_no):
            self.folder.write_note(_LATEST_MARKER, f"{self.last_batch()} {batch_no}")
            path = f"{self.path}/{self.partition_column}={batch_no}"
            self._writer(rows.select(self.schema.names)).save(path)
        return self.read_batches(batch_no)

    def has_batch(self, batch_no: int) -> bool:
        """Return whether a batch is committed."""
        return self.folder.has(f"{self.partition_column}={batch_no}/{_SUCCESS_MARKER}")

    def last_batch(self) -> int:
        """Return the last committed batch number, or -1 if there is none, in constant time.

        Each append first records the last committed batch number and its own in a marker file.
        Partitions are listed only if that marker is missing or incomplete.
        """
        marker = self.folder.read_note(_LATEST_MARKER)
        if marker is None:
            return max(self.batch_numbers(), default=-1)
        committed, started = map(int, marker.split())
        return max(committed, started) if self.has_batch(started) else committed

    def read_batches(self, *batch_numbers: int) -> DataFrame:
        """Read the given batches without listing other partitions."""
        paths = [
            f"{self.path}/{self.partition_column}={batch_no}"
            for batch_no in batch_numbers
        ]
        return self._load(paths, self.schema)

    def batch_numbers(self) -> set[int]:
        """Return the numbers of all committed batches."""
        names = self.folder.folders_with(f"{self.partition_column}=*", _SUCCESS_MARKER)
        return {int(name.partition("=")[2]) for name in names}


class StateTable:
    """Streaming state that each micro-batch derives from the previous batch's state.

    Writes alternate between two folders. The previous version therefore stays intact, for readers
    and for a replay, until the stream has moved past the batch that superseded it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.folder = Folder(spark, path)
        self._slots = [
            Snapshot(spark, f"{self.folder.path}/slot-{i}", schema) for i in (0, 1)
        ]

    def before(self, batch_no: int) -> DataFrame | None:
        """Return the previous batch's state, or None for a stream's first batch."""
        if batch_no == 0:
            return None
        if batch_no - 1 not in self._versions():
            raise RuntimeError(
                f"{self.folder.path} lacks the state of batch {batch_no - 1}"
            )
        return self._slots[(batch_no - 1) % 2].read()

    def store(self, batch_no: int, rows: DataFrame) -> DataFrame:
        """Write this batch's state and read it back."""
        state_df = self._slots[batch_no % 2].overwrite(rows)
        self.folder.touch(f"slot-{batch_no % 2}/_batch-{batch_no}/{_SUCCESS_MARKER}")
        return state_df

    def merge(
        self, batch_no: int, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union ``rows`` with the previous state, apply ``merge_fn`` and store the result."""
        rows = rows.select(self._slots[0].schema.names)
        prev_state = self.before(batch_no)
        return self.store(
            batch_no, merge_fn(rows if prev_state is None else rows.union(prev_state))
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._slots[max(self._versions(), default=1) % 2].read()

    def _versions(self) -> list[int]:
        names = self.folder.folders_with("slot-?/_batch-*", _SUCCESS_MARKER)
        return [int(name.removeprefix("_batch-")) for name in names]
