"""Joins, row numbering and top-n operators that handle skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from tickframe.functions.frames import expanding_window
from tickframe.session import materialize

# Lookup tables have only a few numeric columns, so this threshold is tens of megabytes.
BROADCAST_ROWS = 250_000
NUM_SALT_BUCKETS = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Inner- or left-join ``df`` to a lookup table with a few rows per key.

    The lookup is materialized and counted eagerly. It is broadcast if it has at most
    ``broadcast_rows`` rows; otherwise each join key is salted into ``salts`` buckets.
    """
    lookup = materialize(lookup)
    if lookup.count() <= broadcast_rows:
        return df.join(broadcast(lookup), list(keys), how)
    salted = df.withColumn("salt", pmod(F.hash(*df.columns), salts))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    seen: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based ``row_no`` per key without shuffling a whole key to a single task.

    Rows are range-partitioned evenly, numbered within each partition, and offset by the row
    counts of earlier partitions. If ``seen`` has a ``rows_seen`` count for a key, numbering
    continues from that count.
    """
    partitioned = materialize(
        # Break ties by input partition ID so that long runs of equal rows can still be split.
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(_get_partition_count(df), *keys, *order_by, "origin")
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("range_no", spark_partition_id())
        .withColumn("serial", monotonically_increasing_id())
    )
    ranges = partitioned.groupBy(*keys, "range_no").agg(
        count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    running_window = expanding_window(Window.partitionBy(*keys).orderBy("range_no"))
    rows_before = F.sum("size").over(running_window) - col("size")
    if seen is not None:
        ranges = ranges.join(seen.select(*keys, "rows_seen"), list(keys), "left")
        rows_before += coalesce("rows_seen", lit(0))
    offsets = ranges.select(
        *keys, "range_no", (rows_before - col("first_serial")).alias("shift")
    )
    return join_lookup(partitioned, offsets, [*keys, "range_no"]).select(
        *df.columns, (col("serial") + col("shift") + 1).alias("row_no")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key.

    Using an aggregate allows partial aggregation before the shuffle and supports streaming.
    """
    return _select_row_per_key(min_by, df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key; see ``first_per_key``."""
    return _select_row_per_key(max_by, df, keys, order_by)


def last_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the last ``n`` rows for each key, pre-filtering within salt buckets to limit skew."""
    for partition_cols in ([*keys, pmod(F.hash(order_by), NUM_SALT_BUCKETS)], keys):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc(order_by))
        )
        df = df.withColumn("age", rank).filter(col("age") <= n).drop("age")
    return df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a stage that is expensive relative to its input size."""
    return df.repartition(_get_partition_count(df), *keys)


def estimate_task_count(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Estimate the number of tasks for a workload of ``total_size``.

    ``min_size`` is the smallest workload worth a task's overhead; ``max_size`` is the per-task
    limit. Counts above the core count are rounded up to a multiple of it, so that no cores are
    idle during the last wave.
    """
    cores = spark.sparkContext.defaultParallelism
    num_tasks = math.ceil(
        max(1, min(cores, total_size / min_size), total_size / max_size)
    )
    return num_tasks if num_tasks <= cores else math.ceil(num_tasks / cores) * cores


def _get_partition_count(df: DataFrame) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset.

    An explicit count stops AQE from coalescing partitions that are only small when compressed.
    """
    spark = df.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def _select_row_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("row")
    )
    return selected.select(
        *[name if name in keys else f"row.{name}" for name in df.columns]
    )
