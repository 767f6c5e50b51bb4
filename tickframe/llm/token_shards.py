"""Tokenized corpus shards that can be read, counted and searched without a separate index.

A shard is a single-row, zstd-compressed Parquet file holding a range of documents in ``doc_id``
order and the wavelet matrix of their token ids. Files are committed by Spark's built-in writer, so
a lost executor leaves no partial shard and any file system is supported.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType

from tickframe.functions.frames import expanding_window
from tickframe.llm.corpus import text_or_empty
from tickframe.llm.tasks import (
    limit_arrow_batch_size,
    flatten_lists,
    lengths_to_offsets,
    cache_per_worker,
    to_lists,
    to_packed,
)
from tickframe.llm.tokenizing import TokenizerFile, library_encoder
from tickframe.llm.wavelet import BitPlane, WaveletMatrix
from tickframe.operators.skew import join_lookup
from tickframe.schemas import INT, LONG, struct_of
from tickframe.sources.folders import escape_glob

# A run is the document range written by one task; ``run_offset`` is the shard's token offset in it.
SHARD_SCHEMA = struct_of(
    run_no=INT,
    run_offset=LONG,
    n_tokens=LONG,
    doc_ids=ArrayType(LONG),
    doc_lengths=ArrayType(LONG),
    planes=ArrayType(BinaryType()),
    ranks=ArrayType(BinaryType()),
)
SHARD_TOKENS = 1 << 21


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids in ``doc_id`` order.

    A shard is closed once it has at least ``shard_tokens`` tokens; documents are never split across
    shards. A null or empty text produces only ``end_id``. Every row is written: null ``doc_id``
    values sort first, and ties are broken by a hash of the text. Other columns are ignored. Empty
    input produces no shards. ``path`` must not already exist.
    """
    if end_id < 0:
        raise ValueError("Token ids cannot be negative")
    get_encoder = cache_per_worker(
        docs.sparkSession, library_encoder, tokenizer.definition
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.Table:
        ids, offsets = get_encoder().encode(batch["text"])
        terminated_ids = to_lists(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        return pa.table(
            {
                "run_no": batch["run_no"],
                "doc_id": batch["doc_id"],
                "ids": terminated_ids,
            }
        )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_offset = 0
        for shard_docs in _group_into_shards(map(encode_batch, batches), shard_tokens):
            shard = _shard_row(shard_docs, run_offset)
            run_offset += shard["n_tokens"][0].as_py()
            yield shard

    sort_keys = [col("doc_id"), xxhash64("text")]
    shards = (
        docs.select(col("doc_id").cast(LONG), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("run_no", spark_partition_id())
        .mapInArrow(build_shards, SHARD_SCHEMA)
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": 1,
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**options).parquet(path)
    return TokenShards(docs.sparkSession, path)


@dataclass(frozen=True)
class Shard:
    """A deserialized shard. ``start`` is the total token count of all preceding shards."""

    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    def tokens(self, positions: np.ndarray, ids: np.ndarray) -> list:
        """Map shard-local positions to corpus position, doc id, offset in document and token id."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        offsets = positions - self.doc_offsets[doc_indices]
        return [self.start + positions, self.doc_ids.take(doc_indices), offsets, ids]


class TokenShards:
    """Reader for a directory of shards. Positions are zero-based, corpus-wide token offsets."""

    _TOKEN_COLUMNS = {"position": LONG, "doc_id": LONG, "offset": LONG, "token_id": INT}

    def __init__(self, spark: SparkSession, path: str) -> None:
        limit_arrow_batch_size(spark)
        shards = spark.read.schema(SHARD_SCHEMA).parquet(escape_glob(path))
        # The unpartitioned window sees only one row per write task, regardless of corpus size.
        runs = shards.groupBy("run_no").agg(F.sum("n_tokens").alias("size"))
        run_start = F.sum("size").over(
            expanding_window(Window.orderBy("run_no"))
        ) - col("size")
        joined = join_lookup(
            shards, runs.select("run_no", run_start.alias("before")), ["run_no"]
        )
        self._shards = joined.withColumn("start", col("before") + col("run_offset"))

    def documents(self, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for every document.

        If ``packed``, ``token_ids`` holds little-endian uint32 bytes instead of an array.
        """
        convert_ids, ids_type = (
            (to_packed, BinaryType()) if packed else (to_lists, ArrayType(INT))
        )

        def read_documents(shard: Shard) -> Iterator[list]:
            offsets = shard.doc_offsets
            ids = convert_ids(shard.matrix.to_array(), offsets)
            yield [shard.doc_ids, shard.start + offsets[:-1], np.diff(offsets), ids]

        columns = {
            "doc_id": LONG,
            "start": LONG,
            "n_tokens": LONG,
            "token_ids": ids_type,
        }
        return _map_shards(self._shards, read_documents, columns)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each ``token_id``, using two rank queries per bit plane."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count(shard: Shard) -> Iterator[list]:
            yield [unique_ids, shard.matrix.count(unique_ids)]

        shard_counts = _map_shards(
            self._shards, count, {"token_id": INT, "found": LONG}
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("found").alias("n_occurrences")
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``position``, ``doc_id``, ``offset`` and ``token_id`` for each matching token."""
        unique_ids = sorted(set(token_ids))

        def locate(shard: Shard) -> Iterator[list]:
            for token_id in unique_ids:
                positions = shard.matrix.locate(token_id)
                yield shard.tokens(positions, np.full(len(positions), token_id))

        return _map_shards(self._shards, locate, self._TOKEN_COLUMNS)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at positions ``[start, stop)``, with the schema of ``occurrences``."""

        def read_range(shard: Shard) -> Iterator[list]:
            bounds = np.clip(
                [start - shard.start, stop - shard.start], 0, shard.matrix.length
            )
            positions = np.arange(*bounds)
            yield shard.tokens(positions, shard.matrix.access(positions))

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return _map_shards(
            self._shards.where(overlaps), read_range, self._TOKEN_COLUMNS
        )


def _group_into_shards(
    batches: Iterable[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    """Buffer encoded documents, flushing on reaching ``shard_tokens`` and at the end of input."""
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        while batch.num_rows:
            end_offsets = np.cumsum(pc.list_value_length(batch["ids"]).to_numpy())
            n_docs = min(
                int(np.searchsorted(end_offsets, remaining_tokens)) + 1, batch.num_rows
            )
            buffer.append(batch[:n_docs])
            batch = batch[n_docs:]
            remaining_tokens = remaining_tokens - end_offsets[n_docs - 1]
            if remaining_tokens <= 0:
                yield pa.concat_tables(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.concat_tables(buffer)


def _shard_row(shard_docs: pa.Table, run_offset: int) -> pa.RecordBatch:
    ids, offsets = flatten_lists(shard_docs["ids"].combine_chunks())
    planes = WaveletMatrix.of(ids).planes
    row = {
        "run_no": shard_docs["run_no"][0].as_py(),
        "run_offset": run_offset,
        "n_tokens": len(ids),
        "doc_ids": shard_docs["doc_id"].to_pylist(),
        "doc_lengths": np.diff(offsets),
        "planes": [plane.blocks.tobytes() for plane in planes],
        "ranks": [plane.ones_before.tobytes() for plane in planes],
    }
    return pa.RecordBatch.from_pylist([row], to_arrow_schema(SHARD_SCHEMA))


def _map_shards(
    shards: DataFrame,
    func: Callable[[Shard], Iterator[list]],
    columns: dict[str, DataType],
) -> DataFrame:
    """Apply ``func`` to each shard and return the columnar batches it yields as a DataFrame."""
    schema = struct_of(**columns)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, planes, ranks in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                bit_planes = list(map(BitPlane.load, planes.as_py(), ranks.as_py()))
                matrix = WaveletMatrix(int(offsets[-1]), bit_planes)
                for values in func(
                    Shard(start.as_py(), doc_ids.values, offsets, matrix)
                ):
                    yield pa.record_batch(values, schema=arrow_schema)

    projected = shards.select("start", "doc_ids", "doc_lengths", "planes", "ranks")
    return projected.mapInArrow(process_partition, schema)
