"""Corpus schemas, readers, join helpers and scratch tables shared by the text operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tickframe.operators.skew import BROADCAST_ROWS
from tickframe.schemas import INT, LONG, STRING, struct_of
from tickframe.session import new_scratch_folder
from tickframe.sources.folders import Folder, escape_glob

DOCUMENTS_SCHEMA = struct_of(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
BENCHMARK_SCHEMA = struct_of(item_id=LONG, text=STRING)
LABELS_SCHEMA = struct_of(doc_id=LONG, quality=INT, toxic=INT)
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "labels": LABELS_SCHEMA,
}

_BYTES_PER_TASK = 16 << 20

# The Bloom filter has one 64-bit bucket per few keys, capped at a size that is safe to broadcast.
_KEYS_PER_BUCKET = 4
_MAX_BUCKETS = 1 << 21
# Above this many keys, even the largest filter has a false positive rate of about 50% or more.
SIFTED_ROWS = 32 * _MAX_BUCKETS


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the corpus table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the scan is too small to use all cores."""
    docs = read_corpus(spark, data_dir)
    cores = spark.sparkContext.defaultParallelism
    file_count, total_bytes = Folder(spark, f"{data_dir}/documents.parquet").extent()
    return (
        docs.repartition(cores)
        if max(file_count, total_bytes / _BYTES_PER_TASK) < cores
        else docs
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Build a non-null join key whose text hash distinguishes duplicate or null ``doc_id`` values."""
    return F.struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string falls in ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing any with the same names."""
    temp_col = unique_column_name(rows, "result")
    fields = {name: col(temp_col)[name] for name in names}
    return rows.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` once as a shared Parquet table, so later reads can prune columns."""
    return _write_and_reload(rows, new_scratch_folder(rows.sparkSession, label))


class RollingCheckpoint:
    """Checkpoints DataFrames to scratch tables, retaining only the latest one."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = Folder(spark, new_scratch_folder(spark, label))
        self._count = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as ``stored`` does, then delete the previous checkpoint."""
        previous_name = str(self._count)
        name = str(self._count + 1)
        checkpoint_df = _write_and_reload(rows, f"{self._folder.path}/{name}")
        self._folder.note_own(name, write_id=name)
        self._folder.remove_own(previous_name, write_id=previous_name)
        self._count += 1
        return checkpoint_df


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialised DataFrame and add a broadcast hint if it is small enough."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a narrow, materialised lookup (``inner``, ``semi`` or ``anti``).

    The lookup is counted eagerly and broadcast if small. A larger one is summarised in a bounded
    Bloom filter, and only rows that pass the filter are shuffled; an ``anti`` join scans ``rows``
    again for the rest. A lookup that would saturate the filter falls back to a regular join. All
    three strategies give the same result.
    """
    count = lookup_df.count()
    if count <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, how)
    if count > SIFTED_ROWS:
        return rows.join(lookup_df, key, how)
    candidate_df, unmatched_df = split_by_bloom_filter(
        rows, lookup_df, key, min(count // _KEYS_PER_BUCKET + 1, _MAX_BUCKETS)
    )
    joined_df = candidate_df.join(lookup_df, key, how)
    return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str, cells: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible lookup matches and definite non-matches without shuffling them."""
    hash_col, bucket_col, bits_col = (
        unique_column_name(rows, name) for name in ("hashed", "cell", "bits")
    )
    bucket_index = pmod(hash_col, cells)
    mask = expr(
        " | ".join(f"(1L << int({hash_col} >> {shift} & 63))" for shift in (32, 38, 44))
    )
    hashes = lookup_df.select(xxhash64(key).alias(hash_col))
    bloom_filter = hashes.groupBy(bucket_index.alias(bucket_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed_df = rows.withColumn(hash_col, xxhash64(key)).join(
        broadcast(stored(bloom_filter, "sieve")),
        bucket_index == col(bucket_col),
        "left",
    )
    might_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    candidate_df, unmatched_df = (
        probed_df.filter(condition).drop(hash_col, bucket_col, bits_col)
        for condition in (might_match, ~might_match)
    )
    return candidate_df, unmatched_df


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on a numeric key that may be heavily skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. Recomputing the aggregate's key discards its partitioning and forces that shuffle.
    """
    return rows.join(aggregate_df.withColumn(key, col(key).bitwiseXOR(0)), key, how)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes unused shuffle files ahead of its next periodic cleanup."""
    spark._jvm.System.gc()


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents by a ``semi`` or ``anti`` join on the materialised row keys in ``keys.doc``."""
    key_col = unique_column_name(docs, "doc")
    lookup_df = keys.select(col("doc").alias(key_col))
    return join_lookup(
        docs.withColumn(key_col, row_key()), lookup_df, key_col, how
    ).drop(key_col)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
