"""Validate tick files before loading. (symbol, trade_id) is the tick table's primary key."""

from collections.abc import Callable, Collection, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    bool_and,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from tickframe.operators.grouped import filter_groups_statefully
from tickframe.operators.skew import BROADCAST_ROWS
from tickframe.operators.ticks import assign_minutes
from tickframe.schemas import TICK_KEY
from tickframe.session import materialize

LOADED = "loaded"
MALFORMED = "malformed"
REPEATED_ID = "repeated_id"
NOT_REACHED = "not_reached"

# Maximum number of incoming trade id ranges per symbol that a stored key is checked against.
RANGES_PER_SYMBOL = 16

# Bloom filter sizing: one 64-bit word for every few keys, capped at 8 MB.
_KEYS_PER_WORD, _MOST_WORDS = 4, 1 << 20
_COUNT_COLUMNS = ("tick_count", "minute_count")


def id_ranges(ticks: DataFrame, *keys: str) -> DataFrame:
    """Return the min (``low``) and max (``high``) trade id, grouped by symbol and ``keys``."""
    bounds = [F.min("trade_id").alias("low"), F.max("trade_id").alias("high")]
    return ticks.groupBy("symbol", *keys).agg(*bounds)


def covering_ranges(
    ranges: DataFrame, max_ranges: int = RANGES_PER_SYMBOL
) -> DataFrame:
    """Merge each symbol's id ranges into at most ``max_ranges`` disjoint ranges that cover them.

    Ranges are merged across all but the largest gaps, so an old file resent alongside a new one
    does not pull in all the history between them.
    """
    by_symbol = Window.partitionBy("symbol")
    by_low = by_symbol.orderBy("low")
    by_gap_desc = by_symbol.orderBy(desc("gap"), "low")
    prev_max_high = F.max("high").over(
        by_low.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_range = (col("gap") > 1) & (row_number().over(by_gap_desc) < max_ranges)
    return (
        ranges.select("symbol", "low", "high")
        .withColumn("gap", col("low").cast("decimal(20, 0)") - prev_max_high)
        .withColumn("stays_open", starts_new_range)
        .withColumn("range_no", count_if("stays_open").over(by_low))
        .groupBy("symbol", "range_no")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .drop("range_no")
    )


def find_duplicate_ids(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys of valid parsed ``lines`` that are duplicated or already in ``stored``."""
    ticks = materialize(lines.select(*TICK_KEY, "file_path")).dropna(subset="trade_id")
    return (
        _repeats_per_file(ticks, _stored_keys_in_ranges(id_ranges(ticks), stored))
        .groupBy(*TICK_KEY)
        .agg(
            F.sum("count").alias("line_count"),
            count("*").alias("file_count"),
            bool_or("is_stored").alias("is_stored"),
            F.min("file_path").alias("first_file"),
        )
    )


def validate_files(
    lines: DataFrame, read_stored: Callable[[DataFrame], DataFrame], turn: str
) -> DataFrame:
    """Return the ``status`` and the tick and minute counts added by each file in ``lines``.

    Files are processed in order of the ``turn`` column, then path, and each is accepted or
    rejected as a whole. A file is malformed if any parsed line is invalid. It has a repeated id if
    one of its keys is duplicated within it, is already stored or is in a file loaded before it.
    Later files may reuse a rejected file's ids.
    ``read_stored`` takes id ranges and must return at least the stored ticks within them.
    """
    files = materialize(_profile_files(lines, turn))
    well_formed = files.filter("is_well_formed")
    ranges = materialize(covering_ranges(well_formed))
    ticks, (tick_count,) = (
        lines.filter("is_valid"),
        files.agg(F.sum("tick_count")).first(),
    )
    stored_keys = _stored_keys_in_ranges(ranges, read_stored(ranges))
    # A single outlier id can widen a file's range to the symbol's whole history, so the range
    # filter alone may match most of the tick table.
    conflicts = _find_key_conflicts(
        ticks, _bloom_filter_keys(stored_keys, ticks, tick_count or 0)
    )
    conflicts = conflicts.join(well_formed.select("file_path", turn), "file_path")
    rejected = filter_groups_statefully(
        conflicts, "symbol", [turn, "file_path"], _reject_conflicting_files
    )
    status = (
        when(~col("is_well_formed"), MALFORMED)
        .when(col("contest").isNotNull(), REPEATED_ID)
        .otherwise(LOADED)
    )
    validated = files.join(rejected.select("file_path", "contest"), "file_path", "left")
    return _zero_unloaded_counts(
        validated.select(
            "file_path", "symbol", turn, status.alias("status"), *_COUNT_COLUMNS
        )
    )


def stop_at_first_rejection(
    verdicts: DataFrame, turn: str, stopped_symbols: Collection[str] = ()
) -> DataFrame:
    """Mark files after their symbol's first rejection, or in ``stopped_symbols``, as not reached."""
    rejected = verdicts.filter(col("status") != LOADED)
    first_rejections = rejected.groupBy("symbol").agg(F.min(turn).alias("stop"))
    is_skipped = (col(turn) > col("stop")) | col("symbol").isin(sorted(stopped_symbols))
    status = when(is_skipped, NOT_REACHED).otherwise(col("status"))
    updated = verdicts.join(first_rejections, "symbol", "left").withColumn(
        "status", status
    )
    return _zero_unloaded_counts(updated.select(verdicts.columns))


def _zero_unloaded_counts(verdicts: DataFrame) -> DataFrame:
    is_loaded = col("status") == LOADED
    return verdicts.withColumns(
        {name: when(is_loaded, col(name)).otherwise(0) for name in _COUNT_COLUMNS}
    )


def _profile_files(lines: DataFrame, turn: str) -> DataFrame:
    """Return one row per file with its counts, validity flag and min and max trade id."""
    return (
        assign_minutes(lines)
        .groupBy("file_path", "symbol", turn)
        .agg(
            bool_and("is_valid").alias("is_well_formed"),
            count("*").alias("tick_count"),
            count_distinct("timestamp_min").alias("minute_count"),
            F.min("trade_id").alias("low"),
            F.max("trade_id").alias("high"),
        )
    )


def _stored_keys_in_ranges(ranges: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored keys within their symbol's ``ranges``, flagged ``is_stored``.

    The tick table is far larger than any load, so other keys are filtered out at the scan to avoid
    shuffling them.
    """
    range_count, min_id, max_id = ranges.agg(
        count("*"), F.min("low"), F.max("high")
    ).first()
    keys = stored.filter(col("trade_id").between(min_id, max_id))
    if range_count <= BROADCAST_ROWS:
        in_range = expr("symbol = owner AND trade_id BETWEEN low AND high")
        keys = keys.join(
            broadcast(ranges.toDF("owner", "low", "high")), in_range, "left_semi"
        )
    return keys.select(*TICK_KEY, lit(True).alias("is_stored"))


def _bloom_filter_keys(keys: DataFrame, ticks: DataFrame, tick_count: int) -> DataFrame:
    """Filter ``keys`` with a Bloom filter built from ``ticks``; false positives may remain."""
    key_hash = xxhash64(*TICK_KEY)
    word_index = pmod(
        shiftright(key_hash, 6), min(tick_count // _KEYS_PER_WORD + 1, _MOST_WORDS)
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = ticks.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    is_set = (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0)
    return keys.join(broadcast(bitmap), is_set, "left_semi")


def _repeats_per_file(ticks: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the line ``count`` of each duplicate key in each file that contains it.

    ``contest`` identifies the conflict group. It is a hash of the files containing the key, so
    keys shared by the same files get the same value.
    """
    incoming_keys = ticks.select(*TICK_KEY, xxhash64("file_path").alias("holder"))
    duplicates = materialize(
        incoming_keys.unionByName(stored_keys, allowMissingColumns=True)
        .groupBy(*TICK_KEY)
        .agg(
            count("*").alias("copies"),
            bit_xor("holder").alias("contest"),
            (count("is_stored") > 0).alias("is_stored"),
        )
        .filter(col("copies") > 1)
    )
    # Prefilter to avoid reshuffling unique ticks, even with too many duplicates to broadcast.
    candidates = _bloom_filter_keys(ticks, duplicates, duplicates.count())
    return candidates.groupBy(*TICK_KEY, "file_path").count().join(duplicates, TICK_KEY)


def _find_key_conflicts(ticks: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return one row per file and conflict group, so a file of any size sent twice gives two rows.

    ``is_barred`` flags a conflict that rejects the file regardless of other files, because one of
    its keys is already stored or is duplicated within the file.
    """
    return (
        _repeats_per_file(ticks, stored_keys)
        .groupBy("symbol", "file_path", "contest")
        .agg(bool_or((col("count") > 1) | col("is_stored")).alias("is_barred"))
    )


def _reject_conflicting_files(claims: Iterator[dict]) -> Iterator[dict]:
    """Yield one row per file that has ``is_barred`` set or conflicts with an earlier loaded file."""
    loaded_groups: set[int] = set()
    for _, file_rows in groupby(claims, itemgetter("file_path")):
        conflicts = list(file_rows)
        if any(
            row["is_barred"] or row["contest"] in loaded_groups for row in conflicts
        ):
            yield conflicts[0]
        else:
            loaded_groups.update(row["contest"] for row in conflicts)
