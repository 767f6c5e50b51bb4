"""Versioned Parquet tables, updated by writing new directories and then committing a manifest.

Data is stored in ``_data/copy_no=<n>/<period>=<number>``. Writes only target directories that are
not active in the manifest, so an interrupted or failed job leaves the table unchanged. Superseded
directories are reused by later writes, which keeps their number bounded.

Each table expects one writer at a time. Read it through these classes or through its view.
"""

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dayofmonth, lit, when, year
from pyspark.sql.types import StructType

from tickframe.functions.clock import minute_date
from tickframe.sources.folders import Folder
from tickframe.sources.tables import Table

Period = Literal["month", "day"]

# Sentinel partition values for rows without a timestamp and for deltas pending compaction.
UNDATED, WAITING = 0, -1

# ``fold_beside`` skips a segment that reaches both this size and this ratio to the rest of its
# period.
SETTLED_BYTES, SETTLED_RATIO = 256 << 10, 4

_PERIOD_COLUMNS = {"month": "year_month", "day": "year_month_day", None: "part_no"}
_MANIFEST_NAME = "_table"


@dataclass(frozen=True)
class BacklogLimit:
    """Maximum count and total size of pending deltas before maintenance compacts them."""

    deltas: int = 8
    size_bytes: int = 1 << 30


NO_BACKLOG = BacklogLimit(0, 0)


@dataclass(frozen=True)
class Segment:
    """A data directory and its write ID. A delta also records its sequence number and periods."""

    copy_no: int
    period: int
    write_id: str
    number: int = 0
    holds: Sequence[int] = ()


@dataclass
class Manifest:
    """Table metadata. ``marks`` holds each source's high-water mark (last delta number)."""

    period: Period | None
    schema: dict
    table_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    deltas_ever: int = 0
    base: list[Segment] = field(default_factory=list)
    deltas: list[Segment] = field(default_factory=list)
    superseded: list[Segment] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    views: list[str] = field(default_factory=list)


class VersionedTable(Table):
    """A merge-on-read table, partitioned by month or day if a ``period`` is given.

    Each delta is written once, as received, and merged with the base data on read until ``fold``
    compacts it into its periods. An existing table keeps its stored ``period``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: Period | None = None,
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self._require_only(None)
        self.period, self.order = period, order
        self.period = self.contents().period
        self.partition_column = _PERIOD_COLUMNS[self.period]

    @property
    def catalog_name(self) -> str:
        """The table's name in the catalog: its directory name and a hash of its path."""
        stem = re.sub(r"[^a-z0-9]+", "_", self.path.rsplit("/", 1)[-1].lower())
        return f"{stem}_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"

    def contents(self) -> Manifest:
        """Load the current manifest. The cost does not grow with the table's history."""
        metadata = self.folder.read_record(_MANIFEST_NAME)
        if metadata is None:
            return Manifest(self.period, self.schema.jsonValue())
        for key in ("base", "deltas", "superseded"):
            metadata[key] = [Segment(**entry) for entry in metadata[key]]
        return Manifest(**metadata)

    def mark(self, source: str) -> int:
        """Return the high-water mark (last delta number) of ``source``, or -1 if it has none."""
        return self.contents().marks.get(source, -1)

    def set_mark(self, source: str, delta_no: int) -> None:
        """Record that the table has all rows of ``source`` up to ``delta_no``."""
        manifest = self.contents()
        manifest.marks[source] = delta_no
        self.folder.write_record(_MANIFEST_NAME, asdict(manifest))

    def read(self) -> DataFrame:
        manifest = self.contents()
        return self._read_merged(manifest.base, manifest.deltas, lit(True))

    def read_periods(self, periods: Iterable[int]) -> DataFrame:
        """Read ``periods`` (``yyyyMM`` or ``yyyyMMdd``) without listing any other partition."""
        manifest = self.contents()
        requested = set(periods)
        base = [seg for seg in manifest.base if seg.period in requested]
        deltas = [seg for seg in manifest.deltas if requested.intersection(seg.holds)]
        return self._read_merged(base, deltas, self.period_number().isin(requested))

    def period_number(self) -> Column:
        """Return an expression for a row's period, which is its partition value."""
        if self.period is None:
            return lit(UNDATED)
        day = minute_date(self._minute())
        month = year(day).cast("long") * 100 + F.month(day)
        period_no = month if self.period == "month" else month * 100 + dayofmonth(day)
        return coalesce(period_no, lit(UNDATED))

    def periods_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct periods in ``rows``; bounded by the calendar, not the row count."""
        if self.period is None:
            return [UNDATED]
        # Inside collect_set, Spark would interpret the date arithmetic instead of using codegen.
        periods = rows.select(self.period_number()).distinct()
        return sorted(period for (period,) in periods.collect())

    def replace(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table with ``rows``, which may be derived from this table.

        Without ``rebalance`` there is no shuffle: each partition writes a file per period.
        """
        manifest = self.contents()
        write_id = uuid.uuid4().hex
        copy_no = _first_unused_copy_no(manifest.base + manifest.deltas)
        if self.period is None:
            written = self._write_periods(rows, [UNDATED], manifest, rebalance)
        else:
            writer = self._writer(self._arranged(rows, rebalance))
            writer.partitionBy(self.partition_column).save(
                f"{self.path}/_data/copy_no={copy_no}"
            )
            manifest.superseded = [
                seg for seg in manifest.superseded if seg.copy_no != copy_no
            ]
            names = self.folder.names(
                f"_data/copy_no={copy_no}/{self.partition_column}=*"
            )
            written = [
                Segment(copy_no, int(name.partition("=")[2]), write_id)
                for name in names
            ]
        manifest.schema = self.schema.jsonValue()
        self._switch(manifest, written, manifest.base + manifest.deltas)

    def rewrite_periods(
        self, rows: DataFrame, periods: Collection[int], rebalance: bool = True
    ) -> None:
        """Overwrite ``periods`` with ``rows``, which must cover exactly those periods.

        The rows may be derived from this table. They also replace all pending deltas, so the
        periods must include those of every delta. See ``replace`` for ``rebalance``.
        """
        manifest, periods = self.contents(), set(periods)
        if not periods.issuperset(_get_delta_periods(manifest.deltas)):
            raise ValueError(
                f"{self.path} has deltas in other periods; fold them in first"
            )
        outdated = [
            seg for seg in manifest.base if seg.period in periods
        ] + manifest.deltas
        written = (
            self._write_periods(rows, periods, manifest, rebalance) if periods else []
        )
        self._switch(manifest, written, outdated)

    def append(self, rows: DataFrame, source: str, delta_no: int) -> None:
        """Append ``rows`` as a delta if ``delta_no`` exceeds the high-water mark of ``source``."""
        manifest = self.contents()
        if delta_no <= manifest.marks.get(source, -1):
            return
        segment_key = _first_unused_copy_no(manifest.deltas), WAITING, uuid.uuid4().hex
        self._writer(rows.select(self.schema.names)).save(
            self._path_of(Segment(*segment_key))
        )
        delta_periods = self.periods_of(self._read_pieces([Segment(*segment_key)]))
        manifest.marks[source] = delta_no
        manifest.deltas_ever += 1
        self._switch(manifest, [Segment(*segment_key, delta_no, delta_periods)], [])

    def fold(self) -> None:
        """Compact the deltas into their periods. No other period is read or written."""
        if deltas := self.contents().deltas:
            self.rewrite_periods(
                self.read_periods(_get_delta_periods(deltas)),
                _get_delta_periods(deltas),
            )

    def fold_beside(self) -> None:
        """Compact the deltas of an append-only table without rewriting its large segments.

        Late rows accumulate in a second segment of their period, and the two are merged once it is
        large enough. A period has at most two segments, and the cost scales with the new rows
        rather than the existing ones.
        """
        manifest = self.contents()
        if not manifest.deltas:
            return
        periods = _get_delta_periods(manifest.deltas)
        by_period = _group_by_period(manifest.base)
        outdated = [
            seg for period in periods for seg in self._unsettled(by_period[period])
        ]
        rows = self._read_pieces(outdated).unionByName(
            self._read_pieces(manifest.deltas)
        )
        written = self._write_periods(rows, periods, manifest) if periods else []
        self._switch(manifest, written, outdated + manifest.deltas)

    def exceeds(self, backlog_limit: BacklogLimit) -> bool:
        """Return whether the pending deltas exceed ``backlog_limit`` in count or total size."""
        deltas = self.contents().deltas
        sizes = (self.folder.extent(self._name_of(seg))[1] for seg in deltas)
        return (
            len(deltas) > backlog_limit.deltas or sum(sizes) > backlog_limit.size_bytes
        )

    def maintain(self, backlog_limit: BacklogLimit = NO_BACKLOG) -> list[str]:
        """Compact if the deltas exceed ``backlog_limit``, refresh statistics and ``reclaim``."""
        if self.exceeds(backlog_limit):
            self.fold()
        self.refresh_statistics()
        return self.reclaim()

    def reclaim(self) -> list[str]:
        """Vacuum the superseded segments that this process wrote; return the paths of the rest.

        The rest remain until the next write to their period overwrites them, and may be deleted
        while no job is writing. This invalidates DataFrames that were read before the last commit.
        """
        manifest = self.contents()
        remaining = [
            seg
            for seg in manifest.superseded
            if not self.folder.remove_own(self._name_of(seg), seg.write_id)
        ]
        if remaining != manifest.superseded:
            manifest.superseded = remaining
            self.folder.write_record(_MANIFEST_NAME, asdict(manifest))
        return [self._path_of(seg) for seg in remaining]

    def refresh_statistics(self) -> None:
        """Register the active segments as an external table and compute its statistics."""
        self._register(self.contents())
        self.spark.sql(f"ANALYZE TABLE {self.catalog_name} COMPUTE STATISTICS NOSCAN")

    def publish_view(self, view: str) -> DataFrame:
        """Create or replace a catalog view that is updated on every commit; return its rows."""
        manifest = self.contents()
        if view not in manifest.views:
            manifest.views.append(view)
            self.folder.write_record(_MANIFEST_NAME, asdict(manifest))
        self.refresh_statistics()
        return self.spark.table(view)

    def _minute(self) -> Column:
        """Return the minute timestamp column that determines a row's period."""
        return F.col("timestamp_min")

    def _merge(self, base: DataFrame, deltas: DataFrame) -> DataFrame:
        """Apply ``deltas`` to ``base`` and return the merged rows."""
        return base.unionByName(deltas)

    def _listed(self, manifest: Manifest) -> list[Segment]:
        """Return the segments that are visible through the catalog."""
        return manifest.base + manifest.deltas

    def _name_of(self, segment: Segment) -> str:
        return (
            f"_data/copy_no={segment.copy_no}/{self.partition_column}={segment.period}"
        )

    def _path_of(self, segment: Segment) -> str:
        return f"{self.path}/{self._name_of(segment)}"

    def _unsettled(self, segments: list[Segment]) -> list[Segment]:
        """Return the segments of one period that are small enough to compact with new rows."""
        sizes = [self.folder.extent(self._name_of(seg))[1] for seg in segments]
        return [
            seg
            for seg, size in zip(segments, sizes)
            if size < max(SETTLED_BYTES, SETTLED_RATIO * (sum(sizes) - size))
        ]

    def _read_pieces(self, segments: Iterable[Segment]) -> DataFrame:
        return self._load([self._path_of(seg) for seg in segments], self.schema)

    def _read_merged(
        self, base: list[Segment], deltas: list[Segment], delta_filter: Column
    ) -> DataFrame:
        """Merge deltas on read. Periods without deltas are scanned directly."""
        periods = _get_delta_periods(deltas)
        unaffected = self._read_pieces(seg for seg in base if seg.period not in periods)
        if not periods:
            return unaffected
        affected = self._read_pieces(seg for seg in base if seg.period in periods)
        return unaffected.unionByName(
            self._merge(affected, self._read_pieces(deltas).filter(delta_filter))
        )

    def _arranged(self, rows: DataFrame, rebalance: bool) -> DataFrame:
        df = rows.select(
            *self.schema.names, self.period_number().alias(self.partition_column)
        )
        if rebalance:
            # Rebalancing coalesces small periods and splits large ones across several tasks.
            df = df.hint("rebalance", self.partition_column)
        return df.sortWithinPartitions(self.partition_column, *self.order)

    def _write_periods(
        self,
        rows: DataFrame,
        periods: Collection[int],
        manifest: Manifest,
        rebalance: bool = True,
    ) -> list[Segment]:
        """Write all periods in one job, each under a ``copy_no`` that it is not using."""
        by_period = _group_by_period(manifest.base)
        write_id = uuid.uuid4().hex
        written = [
            Segment(_first_unused_copy_no(by_period[period]), period, write_id)
            for period in sorted(periods)
        ]
        if self.period is None:
            if self.order:
                rows = rows.hint("rebalance") if rebalance else rows
                rows = rows.sortWithinPartitions(*self.order)
            self._writer(rows.select(self.schema.names)).save(self._path_of(written[0]))
            return written
        copy_col = lit(0)
        for copy_no in {seg.copy_no for seg in written} - {0}:
            copy_periods = [seg.period for seg in written if seg.copy_no == copy_no]
            copy_col = when(
                F.col(self.partition_column).isin(copy_periods), copy_no
            ).otherwise(copy_col)
        df = self._arranged(rows, rebalance).withColumn("copy_no", copy_col)
        partition_cols = "copy_no", self.partition_column
        writer = self._writer(
            df.sortWithinPartitions(*partition_cols, *self.order), "dynamic"
        )
        writer.partitionBy(*partition_cols).save(f"{self.path}/_data")
        return written

    def _switch(
        self, manifest: Manifest, written: list[Segment], outdated: list[Segment]
    ) -> None:
        """Atomically commit the ``written`` segments in place of the ``outdated`` ones."""
        removed, added = (
            {self._name_of(seg) for seg in group} for group in (outdated, written)
        )
        active = [
            seg
            for seg in manifest.base + manifest.deltas
            if self._name_of(seg) not in removed
        ]
        manifest.base = [seg for seg in active + written if seg.period != WAITING]
        manifest.deltas = [seg for seg in active + written if seg.period == WAITING]
        manifest.superseded = [
            seg for seg in manifest.superseded if self._name_of(seg) not in added
        ]
        manifest.superseded += outdated
        self.folder.write_record(_MANIFEST_NAME, asdict(manifest))
        for seg in written:
            self.folder.note_own(self._name_of(seg), seg.write_id)
        if manifest.views:
            self._register(manifest)

    def _register(self, manifest: Manifest) -> None:
        """Add new partitions to the catalog, repoint the views, then drop stale partitions.

        The catalog table is external, so dropping it or its partitions deletes no files.
        """
        sql = self.spark.sql
        name = self.catalog_name
        column = self.partition_column
        dtypes = [(col.name, col.dataType.simpleString()) for col in self.schema]
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.table(name).dtypes[:-2] != dtypes
        ):
            sql(f"DROP TABLE {name}")
        sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING parquet "
            f"OPTIONS (path {_quote_sql_string(f'{self.path}/_data')}) "
            f"PARTITIONED BY (copy_no INT, {column} BIGINT)"
        )
        partitions = sql(f"SHOW PARTITIONS {name}").collect()
        registered = {
            tuple(map(int, re.findall(r"=(-?\d+)", spec))) for (spec,) in partitions
        }
        active = {(seg.copy_no, seg.period) for seg in self._listed(manifest)}
        to_add, to_drop = (
            [
                f"PARTITION (copy_no={copy_no}, {column}='{period}')"
                for copy_no, period in group
            ]
            for group in (active - registered, registered - active)
        )
        if to_add:
            sql(f"ALTER TABLE {name} ADD {' '.join(to_add)}")
        fields = ", ".join(f"`{col}`" for col in self.schema.names)
        keys = (
            ", ".join(f"'{copy_no}/{period}'" for copy_no, period in sorted(active))
            or "NULL"
        )
        query = f"SELECT {fields} FROM {name} WHERE concat(copy_no, '/', {column}) IN ({keys})"
        for view in manifest.views:
            sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        if to_drop:
            sql(f"ALTER TABLE {name} DROP {', '.join(to_drop)}")
        self.spark.catalog.refreshTable(name)


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a versioned table rather than plain Parquet files."""
    return Folder(spark, path).read_record(_MANIFEST_NAME) is not None


def save_table(rows: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Write ``rows`` as a new table version, update its ``view`` and return the stored rows.

    Until the write commits, ``open_table`` and the view return the previous version.
    """
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read() if view is None else table.publish_view(view)


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written by ``save_table``."""
    metadata = Folder(spark, path).read_record(_MANIFEST_NAME)
    if metadata is None:
        raise FileNotFoundError(f"{path} holds no saved table")
    return VersionedTable(spark, path, StructType.fromJson(metadata["schema"])).read()


def _first_unused_copy_no(segments: list[Segment]) -> int:
    used = {seg.copy_no for seg in segments}
    return next(copy_no for copy_no in count() if copy_no not in used)


def _group_by_period(segments: Iterable[Segment]) -> defaultdict[int, list[Segment]]:
    by_period = defaultdict(list)
    for seg in segments:
        by_period[seg.period].append(seg)
    return by_period


def _get_delta_periods(deltas: Iterable[Segment]) -> set[int]:
    return {period for seg in deltas for period in seg.holds}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
