"""Throttle trades: keep each symbol's first, then each next trade at least one interval later.

Each selection depends on the previous one, so a low-volume symbol is processed as a single group.
A skewed symbol can still be split across tasks. The next selection is due at the same phase (time
modulo the interval) as the previous one, so the chain of selected trades stays within a narrow
phase range for many steps. Skewed symbols are therefore partitioned into equally sized phase bands:

1. Within each band, compute the chain segment from every possible entry point to its exit point.
2. Link the segments (at most one per band and interval) to find those on the actual chain.
3. Within each band, emit the trades on those segments.
"""

import math
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, spark_partition_id, unix_micros

from tickframe.operators.grouped import conform_to_schema, summarize_groups
from tickframe.operators.skew import first_per_key, join_lookup
from tickframe.schemas import LONG, TIMESTAMP, struct_of
from tickframe.session import materialize

ARRIVAL_ORDER = ["received_at", "message_id", "position"]
ROWS_PER_BAND = 50_000
WHOLE_SYMBOL_BAND = -1

_BAND_KEY = ["symbol", "band"]
_NO_PICK = np.iinfo(np.int64).min


def throttle(
    trades: DataFrame, interval: timedelta, band_rows: int = ROWS_PER_BAND
) -> DataFrame:
    """Throttle trades by arrival time, adding the prior selected arrival as ``previous_at``."""
    gap = interval // timedelta(microseconds=1)
    if gap <= 0:
        raise ValueError("The interval must be positive")

    # Deduplicate by symbol and arrival time, since only the first such trade can be selected.
    deduplicated = materialize(
        first_per_key(trades, ["symbol", "received_at"], ARRIVAL_ORDER)
    )
    timestamped = deduplicated.withColumn("instant", unix_micros("received_at"))
    unskewed, skewed = split_into_bands(timestamped, gap, band_rows)
    schema = struct_of(unskewed.schema, previous_at=TIMESTAMP)

    def throttle_symbol(series: pa.Table) -> pa.Table:
        start = series["instant"].to_numpy().min(keepdims=True)
        return conform_to_schema(
            _select_chain_rows(series, start, np.array([_NO_PICK]), gap), schema
        )

    def throttle_band(band: pa.Table, entry_points: pa.Table) -> pa.Table:
        entry_arrays = (
            entry_points[name].to_numpy() for name in ("enters_at", "previous_at")
        )
        return conform_to_schema(
            _select_chain_rows(band, *entry_arrays, gap, same_interval=True), schema
        )

    selected = unskewed.groupBy("symbol").applyInArrow(throttle_symbol, schema)
    if skewed is not None:
        cogrouped = skewed.groupBy(*_BAND_KEY).cogroup(
            _find_band_entry_points(skewed, gap).groupBy(*_BAND_KEY)
        )
        selected = selected.union(cogrouped.applyInArrow(throttle_band, schema))
    return selected.select(*trades.columns, "previous_at")


def split_into_bands(
    df: DataFrame, gap: int, band_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into unskewed and skewed symbols, adding a ``band`` column to both.

    A symbol is skewed if it has more than ``band_rows`` rows; if none is, the second result is
    ``None``. Bands are ranges of ``instant`` modulo ``gap``. Their boundaries do not affect which
    trades are selected.
    """
    unsplit = df.withColumn("band", lit(WHOLE_SYMBOL_BAND).cast("long"))
    row_counts = df.groupBy("symbol").agg(count("*").alias("crowd"))
    skewed_symbols = row_counts.filter(col("crowd") > band_rows)
    (skewed_row_count,) = skewed_symbols.agg(F.sum("crowd")).first()
    if not skewed_row_count:
        return unsplit, None
    joined = join_lookup(unsplit, skewed_symbols, ["symbol"], "left")
    num_bands = math.ceil(skewed_row_count / band_rows)
    order_by = ["symbol", pmod("instant", gap), "instant"]
    partitioned = joined.dropna(subset="crowd").repartitionByRange(num_bands, *order_by)
    banded = partitioned.withColumn("band", spark_partition_id().cast("long"))
    unskewed = joined.filter(col("crowd").isNull())
    return unskewed.select(unsplit.columns), materialize(banded.select(unsplit.columns))


def _find_band_entry_points(skewed: DataFrame, gap: int) -> DataFrame:
    """Find the chain's entry times into each band and the selected arrival preceding each entry."""

    def link_segments(
        band: np.ndarray, enters_at: np.ndarray, leaves_at: np.ndarray
    ) -> dict:
        successors = np.searchsorted(enters_at, leaves_at + gap)
        is_last = successors == len(successors)
        path = _find_reachable_indices(
            np.where(is_last, np.arange(len(successors)), successors), np.array([0])
        )
        previous_at = np.append(_NO_PICK, leaves_at[path[:-1]])
        return {
            "band": band[path],
            "enters_at": enters_at[path],
            "previous_at": previous_at,
        }

    compute_exits = partial(_compute_band_exits, gap)
    segment_fields = {"enters_at": LONG, "leaves_at": LONG}
    segments = summarize_groups(
        skewed, _BAND_KEY, "instant", ["instant"], compute_exits, **segment_fields
    )
    input_cols = ["band", "enters_at", "leaves_at"]
    output_cols = ["band", "enters_at", "previous_at"]
    return summarize_groups(
        segments,
        ["symbol"],
        "enters_at",
        input_cols,
        link_segments,
        **dict.fromkeys(output_cols, LONG),
    )


def _compute_band_exits(gap: int, instants: np.ndarray) -> dict[str, np.ndarray]:
    """Map the band's first timestamp in each interval to its chain's last timestamp in the band."""
    exit_indices = _find_next_pick_indices(instants, gap, same_interval=True)
    for _ in range(len(instants).bit_length()):
        exit_indices = exit_indices[exit_indices]
    _, entry_indices = np.unique(instants // gap, return_index=True)
    return {
        "enters_at": instants[entry_indices],
        "leaves_at": instants[exit_indices[entry_indices]],
    }


def _select_chain_rows(
    table: pa.Table,
    enters_at: np.ndarray,
    entry_previous_at: np.ndarray,
    gap: int,
    same_interval: bool = False,
) -> pa.Table:
    """Select the rows on the chains starting at ``enters_at`` and add ``previous_at``.

    ``entry_previous_at`` supplies that value for the first row of each chain.
    """
    table = table.sort_by("instant")
    instants = table["instant"].to_numpy()
    entry_indices = np.searchsorted(instants, enters_at)
    selected = _find_reachable_indices(
        _find_next_pick_indices(instants, gap, same_interval), entry_indices
    )
    previous = np.roll(instants[selected], 1)
    previous[np.searchsorted(selected, entry_indices)] = entry_previous_at
    previous_at = pa.array(previous, mask=previous == _NO_PICK)
    return table.take(selected).append_column("previous_at", previous_at)


def _find_reachable_indices(
    successors: np.ndarray, start_indices: np.ndarray
) -> np.ndarray:
    """Return the sorted indices reachable from ``start_indices``, using pointer doubling."""
    reached = np.sort(start_indices)
    while len(expanded := np.union1d(reached, successors[reached])) > len(reached):
        reached = expanded
        successors = successors[successors]
    return reached


def _find_next_pick_indices(
    instants: np.ndarray, gap: int, same_interval: bool
) -> np.ndarray:
    """Map each timestamp to the index of the first one at least ``gap`` later, or its own if none.

    With ``same_interval``, the successor must fall in the interval in which it was due. Beyond
    that interval, another band could contain an earlier candidate.
    """
    due_at = instants + gap
    candidates = np.minimum(np.searchsorted(instants, due_at), len(instants) - 1)
    has_successor = instants[candidates] >= due_at
    if same_interval:
        has_successor &= instants[candidates] // gap == due_at // gap
    return np.where(has_successor, candidates, np.arange(len(instants)))
