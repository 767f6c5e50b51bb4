"""Document fingerprinting with closed syncmers, and position-aware fingerprint comparison.

A k-mer is a sequence of ``k`` consecutive tokens. It is a closed syncmer if its s-mer with the
smallest hash is its first or its last. Selection depends only on the k-mer, so a passage has the
same anchors in any context, and two texts that share ``2k - s - 1`` consecutive tokens share an
anchor. This module uses only built-in Spark functions and requires no shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickframe.llm.expressions import UNSPACED_SCRIPT_RANGES, indices, let

# Regexes that match one token. Characters produce about six times as many anchors as words.
WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPT_RANGES}]++|[{UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"\S"


def with_fingerprints(
    docs: DataFrame, k: int = 8, s: int = 3, token_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Add the ``anchors`` of the full ``text`` and their serialized form, ``fingerprint``.

    Results are deterministic, and a null text is treated as empty. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with these two names are replaced; other columns pass through.
    """
    with_anchors = docs.withColumn("anchors", anchors(col("text"), k, s, token_pattern))
    return with_anchors.withColumn("fingerprint", fingerprint(col("anchors")))


def anchors(
    text: Column, k: int = 8, s: int = 3, token_pattern: str = WORD_PATTERN
) -> Column:
    """Return a text's distinct closed syncmers as ``hash`` and first ``position``, sorted by hash.

    Case and whitespace differences are ignored. If the minimum s-mer occurs more than once, one
    occurrence at either end is enough. A text too short to have a syncmer, including an empty one,
    gets a single anchor covering all its tokens.
    """
    if not 0 < s < k:
        raise ValueError("Closed syncmers need 0 < s < k")

    def hash_ngram(token_hashes: Column, start: Column, length: int) -> Column:
        return xxhash64(
            token_hashes[start], *[token_hashes[start + i] for i in range(1, length)]
        )

    def is_closed(hashes: Column, start: Column) -> Column:
        edge_min = least(hashes[start], hashes[start + (k - s)])
        conditions = [edge_min <= hashes[start + i] for i in range(1, k - s)]
        return reduce(and_, conditions, lit(True))

    def select_anchors(token_hashes: Column) -> Column:
        smer_hashes = transform(
            indices(size(token_hashes) - s + 1),
            lambda i: hash_ngram(token_hashes, i, s),
        )
        kmer_starts = indices(size(token_hashes) - k + 1)
        starts = let(
            smer_hashes,
            lambda hashes: F.filter(kmer_starts, lambda i: is_closed(hashes, i)),
        )
        syncmers = sort_array(
            transform(starts, lambda i: _make_anchor(hash_ngram(token_hashes, i, k), i))
        )
        fallback = array(_make_anchor(xxhash64(token_hashes), lit(0)))
        return let(
            syncmers,
            lambda arr: when(size(arr) > 0, _deduplicate_anchors(arr)).otherwise(
                fallback
            ),
        )

    tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(token_pattern), 0)
    return let(transform(tokens, lambda token: xxhash64(token)), select_anchors)


def fingerprint(anchors_col: Column) -> Column:
    """Serialize anchors as space-separated ``HASH@position`` entries."""
    entries = transform(
        anchors_col, lambda anchor: concat_ws("@", F.hex(anchor.hash), anchor.position)
    )
    return array_join(entries, " ")


def match_anchors(left: Column, right: Column) -> Column:
    """Return the shared anchors as a sorted array of ``(shift, position)`` structs.

    ``position`` is in the left text, and ``shift`` is the offset from it to the position in the
    right text. Consecutive matches with the same shift indicate a shared passage.
    """

    def tag_side(anchors_col: Column, side: int) -> Column:
        return transform(
            anchors_col,
            lambda anchor: struct(
                anchor.hash.alias("hash"),
                lit(side).alias("side"),
                anchor.position.alias("position"),
            ),
        )

    def join_on_hash(merged: Column) -> Column:
        def build_match(i: Column) -> Column:
            position = merged[i].position
            shift = merged[i + 1].position - position
            return struct(shift.alias("shift"), position.alias("position"))

        pair_indices = indices(size(merged) - 1)
        match_indices = F.filter(
            pair_indices, lambda i: merged[i].hash == merged[i + 1].hash
        )
        return sort_array(transform(match_indices, build_match))

    return let(sort_array(concat(tag_side(left, 0), tag_side(right, 1))), join_on_hash)


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the position-aware Jaccard similarity of two texts' anchors, from 0 to 1.

    A shared anchor counts only if its shift is zero or equals that of another shared anchor. This
    excludes common phrases that occur at unrelated positions in the two texts.
    """

    def compute_similarity(shifts: Column) -> Column:
        def is_aligned(shift: Column, i: Column) -> Column:
            return shift.isin(0, get(shifts, i - 1), get(shifts, i + 1))

        union_size = size(left) + size(right) - size(shifts)
        return size(F.filter(shifts, is_aligned)) / union_size

    return let(match_anchors(left, right).shift, compute_similarity)


def _make_anchor(kmer_hash: Column, position: Column) -> Column:
    return struct(kmer_hash.alias("hash"), position.alias("position"))


def _deduplicate_anchors(sorted_anchors: Column) -> Column:
    """Keep the first anchor for each hash in a sorted array."""
    return F.filter(
        sorted_anchors,
        lambda anchor, i: (i == 0) | (anchor.hash != get(sorted_anchors, i - 1).hash),
    )
