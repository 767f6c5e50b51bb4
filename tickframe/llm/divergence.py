"""Compute term-distribution distances between each language's sources, using exact arithmetic.

Each source assigns a smoothed probability to every vocabulary term, so two sources differ by a
constant on each term that neither uses. Their L1 distance is that constant times the vocabulary
size, plus a correction for each term that either does use. Only the postings are streamed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickframe.llm.corpus import broadcast_if_small, stored
from tickframe.llm.term_index import IndexLimits, source_id, term_frequencies
from tickframe.schemas import LONG, STRING, struct_of

# Probabilities are stored as fixed-point integers with this scale.
FIXED_POINT_SCALE = 1_000_000_000
# Approximate tile size: each task compares two bands of sources over one slice of terms.
BAND_SOURCES = 256
SLICE_TERMS = 4096

_GROUP_KEY = ["lang", "source_id"]
_TILE_KEY = ["lang", "low_band", "high_band", "slice_no"]
_PARTIAL_SUMS = struct_of(lang=STRING, source=STRING, item=STRING, value=LONG)


def audit_sources(
    docs: DataFrame,
    min_docs: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    limits: IndexLimits = IndexLimits(),
) -> DataFrame:
    """For each language and source, rank its distances to other sources and its distinctive terms.

    A language's vocabulary is the V terms found in at least ``min_docs`` of its documents. In a
    source or language with N occurrences of those terms, a term seen ``count`` times has probability
    ``1 + FIXED_POINT_SCALE * (count + smoothing) // (N + smoothing * V)``.

    Output columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. When ``part``
    is 'pair', the item is another source and the value is the L1 distance to it. When it is 'term',
    the items are the source's ``top_terms`` terms whose probability most exceeds the language-wide
    probability. Items are ranked by descending value, with ties broken by their UTF-8 bytes.

    Texts are counted in full. A null text, language or source is treated as an empty string, and a
    source with no terms still gets pair rows. Every row counts as a document, including duplicates.
    Ids and other columns are ignored, and empty input returns no rows.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    terms = stored(term_frequencies(docs, min_docs, limits), "kept-terms")
    postings = terms.select(
        "lang",
        "term",
        aggregate("counts", lit(0).cast(LONG), lambda acc, x: acc + x).alias(
            "lang_count"
        ),
        inline(arrays_zip("source_ids", "counts")).alias("source_id", "count"),
    )
    group_stats = stored(_compute_group_stats(docs, terms, postings), "source-groups")

    def smoothed_prob(count: Column, total_col: str) -> Column:
        # Cast to decimal because scaling a frequent term's count would overflow 64 bits.
        numerator = (count + smoothing).cast("decimal(20, 0)") * FIXED_POINT_SCALE
        denominator = col(total_col) + smoothing * col("term_count")
        return 1 + call_function("div", numerator, greatest(denominator, lit(1)))

    term_probs = postings.join(broadcast_if_small(group_stats), _GROUP_KEY)
    term_probs = term_probs.withColumn("share", smoothed_prob(col("count"), "total"))
    unseen_probs = group_stats.withColumn("share", smoothed_prob(lit(0), "total"))
    excess = (col("share") - smoothed_prob(col("lang_count"), "lang_total")).alias(
        "value"
    )
    distinctive_terms = term_probs.select(
        "lang", "source", col("term").alias("item"), excess
    ).where("value > 0")
    return _rank_items(_pairwise_distances(term_probs, unseen_probs), "pair").union(
        _rank_items(distinctive_terms, "term").where(col("rank") <= top_terms)
    )


def _compute_group_stats(
    docs: DataFrame, terms: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the ``total`` term occurrences per (language, source), with language-level statistics."""
    key_cols = [coalesce(name, lit("")).alias(name) for name in ("lang", "source")]
    sources = docs.select(key_cols).distinct().withColumn("source_id", source_id())
    totals = postings.groupBy(*_GROUP_KEY).agg(F.sum("count").alias("total"))
    source_totals = stored(
        sources.join(totals, _GROUP_KEY, "left").fillna(0, "total"), "source-totals"
    )
    ids_are_unique = count_distinct("source_id") == F.count("*")
    source_count = when(ids_are_unique, F.count("*")).otherwise(
        raise_error("Two sources share a hash")
    )
    lang_stats = source_totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), source_count.alias("source_count")
    )
    vocab_sizes = terms.groupBy("lang").agg(F.count("*").alias("term_count"))
    return source_totals.join(
        lang_stats.join(vocab_sizes, "lang", "left").fillna(0, "term_count"), "lang"
    )


def _pairwise_distances(term_probs: DataFrame, unseen_probs: DataFrame) -> DataFrame:
    """Compute pairwise source distances within each language by summing over bounded-size tiles.

    Each tile receives the postings for its sources and terms, plus one null-term row per source.
    """
    num_bands = ceil(col("source_count") / BAND_SOURCES)
    num_slices = greatest(ceil(col("term_count") / SLICE_TERMS), lit(1))
    postings = term_probs.drop("source").withColumn(
        "slice_no", pmod(xxhash64("term"), num_slices)
    )
    sources = unseen_probs.withColumn(
        "slice_no", explode(sequence(lit(0), num_slices - 1))
    )
    tiles = (
        postings.unionByName(sources, allowMissingColumns=True)
        .where("source_count > 1")
        .withColumn("band", pmod("source_id", num_bands))
        .withColumn("partner", explode(sequence(lit(0), num_bands - 1)))
        .withColumn("low_band", least("band", "partner"))
        .withColumn("high_band", greatest("band", "partner"))
        .select(
            *_TILE_KEY, "band", "source_id", "source", "term", "share", "term_count"
        )
    )
    partial_sums = tiles.groupBy(*_TILE_KEY).applyInArrow(
        _compute_tile_distances, _PARTIAL_SUMS
    )
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_distances(key: tuple, rows: pa.Table) -> pa.Table:
    lang, low_band, high_band, slice_no = (scalar.as_py() for scalar in key)
    sources = rows.filter(rows["term"].is_null())
    postings = rows.filter(rows["term"].is_valid())
    unseen_probs = sources["share"].to_numpy()
    distances = np.zeros((len(unseen_probs), len(unseen_probs)), np.int64)
    for source_idx, corrections in _distance_corrections(
        postings, sources["source_id"], unseen_probs
    ):
        distances[source_idx] += corrections
        distances[:, source_idx] += corrections
    if slice_no == 0:
        distances += rows["term_count"][0].as_py() * np.abs(
            unseen_probs[:, None] - unseen_probs
        )

    bands = sources["band"].to_numpy()
    in_tile = (bands[:, None] + bands == low_band + high_band) & ~np.eye(
        len(bands), dtype=bool
    )
    source_names = [sources["source"].take(indices) for indices in np.nonzero(in_tile)]
    columns = [pa.repeat(lang, in_tile.sum()), *source_names, distances[in_tile]]
    return pa.table(columns, schema=to_arrow_schema(_PARTIAL_SUMS))


def _distance_corrections(
    postings: pa.Table, source_ids: pa.ChunkedArray, unseen_probs: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each source's corrections to the baseline distances implied by ``unseen_probs``.

    A term used by both sources of a pair is counted once, by the source with the lower index.
    """
    terms = postings["term"].combine_chunks().dictionary_encode()
    term_indices = terms.indices.to_numpy()
    source_indices = pc.index_in(
        postings["source_id"], source_ids.combine_chunks()
    ).to_numpy()
    probs = np.tile(unseen_probs, (len(terms.dictionary), 1))
    is_used = np.zeros(probs.shape, bool)
    probs[term_indices, source_indices], is_used[term_indices, source_indices] = (
        postings["share"].to_numpy(),
        True,
    )
    for source_idx in np.unique(source_indices):
        mask = is_used[:, source_idx]
        deltas = np.abs(probs[mask] - probs[mask, source_idx, None]) - np.abs(
            unseen_probs - unseen_probs[source_idx]
        )
        deltas[:, :source_idx][is_used[mask, :source_idx]] = 0
        yield source_idx, deltas.sum(axis=0)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    """Rank items per language and source. Spark applies a ``rank`` limit before the shuffle."""
    window_spec = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    rank = row_number().over(window_spec).alias("rank")
    return items.select(
        "lang", "source", lit(part).alias("part"), "item", "value", rank
    )
