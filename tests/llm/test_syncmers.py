"""Tests for syncmer anchors against a per-k-mer reference, and for the similarity of edited texts."""

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_ROWS, assert_no_python_udfs, random_text
from tests.support import physical_plan
from tickframe.llm import syncmers
from tickframe.schemas import LONG, STRING, struct_of
from tickframe.session import create_local_df

PAIRS = struct_of(doc_id=LONG, text=STRING, other=STRING)


def reference_xxhash64(values):
    """Compute Spark's ``xxhash64`` over unsigned longs and return it as a signed long."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value.to_bytes(8, "little"), state)
    return state - (state >> 63 << 64)


def reference_anchors(symbols, k, s):
    symbol_hashes = [xxh64_intdigest(symbol.encode(), 42) for symbol in symbols]
    first_offsets = {}
    smers = [
        reference_xxhash64(symbol_hashes[offset : offset + s])
        for offset in range(len(symbol_hashes) - s + 1)
    ]
    for offset in range(len(symbol_hashes) - k + 1):
        window = smers[offset : offset + k - s + 1]
        if min(window) in (window[0], window[-1]):
            first_offsets.setdefault(
                reference_xxhash64(symbol_hashes[offset : offset + k]), offset
            )
    return sorted(first_offsets.items()) or [(reference_xxhash64(symbol_hashes), 0)]


@pytest.mark.parametrize(
    ("k", "s", "symbol"),
    [(8, 3, syncmers.WORD_PATTERN), (4, 3, syncmers.CHARACTER_PATTERN)],
)
def test_anchors_match_reference_on_edge_case_rows(odd, empty, k, s, symbol):
    rows = syncmers.with_fingerprints(odd, k, s, symbol).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.words for row in rows} == {"extra"}
    for row in rows:
        words = (row.text or "").lower().replace("汉字", "汉 字").split()
        symbols = words if symbol == syncmers.WORD_PATTERN else "".join(words)
        assert row.anchors == reference_anchors(symbols, k, s)
        assert row.fingerprint.count("@") == len(row.anchors)

    fingerprinted_df = syncmers.with_fingerprints(empty, k, s, symbol)
    assert_no_python_udfs(fingerprinted_df)
    assert (
        "Exchange" not in physical_plan(fingerprinted_df)
        and fingerprinted_df.collect() == []
    )


def test_passage_anchors_are_independent_of_context(spark):
    passages = enumerate(random_text(12, seed) for seed in range(1, 40))
    rows = [
        (i, text, f"{random_text(i, 99)} {text} {random_text(9, 98)}")
        for i, text in passages
    ]
    matches_col = syncmers.match_anchors(
        syncmers.anchors(col("text")), syncmers.anchors(col("other"))
    )
    for shift, matches in (
        create_local_df(spark, rows, PAIRS).select("doc_id", matches_col).collect()
    ):
        assert {match.shift for match in matches} == {shift}


def test_similarity_reflects_text_overlap(spark):
    text = random_text(2000)
    variants = [
        text.upper(),
        f"{random_text(5, 1)} {text}",
        f"{random_text(1000)} {random_text(1000, 1)}",
    ]
    variants += [random_text(2000, 1), None]
    rows = [(doc_id, text, variant) for doc_id, variant in enumerate(variants)] + [
        (5, "", None)
    ]
    similarity_col = syncmers.anchor_similarity(
        syncmers.anchors(col("text")), syncmers.anchors(col("other"))
    )
    actual = [
        value
        for (value,) in create_local_df(spark, rows, PAIRS)
        .select(similarity_col)
        .collect()
    ]
    assert actual == [
        1,
        pytest.approx(1, abs=0.01),
        pytest.approx(1 / 3, abs=0.03),
        0,
        0,
        1,
    ]
