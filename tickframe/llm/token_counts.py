"""Per-document token counts, and totals maintained incrementally from a change feed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tickframe.llm.corpus import text_or_empty
from tickframe.llm.tasks import apply_arrow_udf, cache_per_worker
from tickframe.llm.tokenizing import TokenizerFile, library_encoder
from tickframe.schemas import LONG, STRING, struct_of
from tickframe.sources.tables import BatchLog

KEY_SCHEMA = struct_of(source=STRING, lang=STRING, tokenizer_version=STRING)
CHANGE_SCHEMA = struct_of(
    KEY_SCHEMA, change=STRING, n_tokens=LONG, previous_tokens=LONG
)
_VERSION_SCHEMA = struct_of(
    KEY_SCHEMA, n_docs=LONG, n_tokens=LONG, docs_delta=LONG, tokens_delta=LONG
)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``n_tokens`` (0 for null or empty ``text``) and ``tokenizer_version`` columns.

    Texts are never truncated, and empty input gives empty output. Existing columns with these
    names are overwritten; all others pass through.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, library_encoder, tokenizer.definition
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(get_encoder().encode(texts)[1]))

    n_tokens = apply_arrow_udf(count_batch, LONG, text_or_empty())
    return docs.withColumns(
        {"n_tokens": n_tokens, "tokenizer_version": lit(tokenizer.version)}
    )


def as_changes(counts: DataFrame, change_type: str) -> DataFrame:
    """Convert token counts to change records of one type. ``revise`` needs ``previous_tokens``."""
    previous_tokens = (
        col("previous_tokens") if change_type == "revise" else lit(None).cast(LONG)
    )
    return counts.select(
        *KEY_SCHEMA.names,
        lit(change_type).alias("change"),
        "n_tokens",
        previous_tokens.alias("previous_tokens"),
    )


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate a batch of changes into net document and token deltas per key.

    An ``insert`` adds a document and its ``n_tokens``, and a ``delete`` subtracts them. A
    ``revise`` adds ``n_tokens`` minus ``previous_tokens``; moving a document to another key takes
    a delete and an insert. A null change type is a no-op, and any other type fails the batch. Null
    counts are treated as 0, and null is a valid key value. Rows are not deduplicated, and their
    order does not matter.
    """
    current_tokens, previous_tokens = (
        coalesce(name, lit(0)) for name in ("n_tokens", "previous_tokens")
    )

    def match_change_type(
        insert: Column | int, delete: Column | int, revise: Column | int
    ) -> Column:
        change_type = col("change")
        return (
            when(change_type == "insert", insert)
            .when(change_type == "delete", delete)
            .when(change_type == "revise", revise)
            .when(change_type.isNull(), 0)
            .otherwise(
                raise_error(concat(lit("Unknown kind of change: "), change_type))
            )
        )

    return changes.groupBy(*KEY_SCHEMA.names).agg(
        F.sum(match_change_type(1, -1, 0)).alias("docs_delta"),
        F.sum(
            match_change_type(
                current_tokens, -current_tokens, current_tokens - previous_tokens
            )
        ).alias("tokens_delta"),
    )


class TokenRollup:
    """Document and token totals by source, language and tokenizer version.

    Each batch writes the previous totals plus its deltas as a new version in a single job. The
    version becomes visible only when that job commits, so a batch is applied exactly once even if
    retried. ``commit`` can be passed to ``foreachBatch``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = BatchLog(spark, path, _VERSION_SCHEMA)

    def commit(self, changes: DataFrame, batch_no: int) -> bool:
        """Apply a batch of ``CHANGE_SCHEMA`` rows, returning False if it was already committed.

        Batch numbers must be increasing.
        """
        if self._versions.has_batch(batch_no):
            return False
        if batch_no <= (latest := self._versions.last_batch()):
            raise ValueError(f"Batch {batch_no} cannot follow batch {latest}")
        deltas = signed_deltas(changes).withColumns(
            {"n_docs": col("docs_delta"), "n_tokens": col("tokens_delta")}
        )
        combined = self.totals(latest).unionByName(deltas, allowMissingColumns=True)
        measures = [
            name for name in _VERSION_SCHEMA.names if name not in KEY_SCHEMA.names
        ]
        sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
        self._versions.append(batch_no, combined.groupBy(*KEY_SCHEMA.names).agg(*sums))
        return True

    def totals(self, batch_no: int | None = None) -> DataFrame:
        """Return the totals as of a committed batch (default: latest), omitting all-zero rows."""
        batch_no = self._versions.last_batch() if batch_no is None else batch_no
        version = self._versions.read_batches(*([batch_no] if batch_no >= 0 else []))
        is_nonzero = (col("n_docs") != 0) | (col("n_tokens") != 0)
        return version.filter(is_nonzero).select(
            *KEY_SCHEMA.names, "n_docs", "n_tokens"
        )

    def deltas(self, batch_no: int) -> DataFrame:
        """Return the nonzero deltas of a committed batch."""
        has_changed = (col("docs_delta") != 0) | (col("tokens_delta") != 0)
        version = self._versions.read_batches(batch_no)
        return version.filter(has_changed).select(
            *KEY_SCHEMA.names, "docs_delta", "tokens_delta"
        )
