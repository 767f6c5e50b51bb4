"""Test that filtering by key returns the same rows under every join strategy."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tickframe.llm import corpus
from tickframe.llm.corpus import filter_by_key, row_key, split_by_bloom_filter, stored

ROWS = [
    (None, None),
    (None, "no id"),
    (1, None),
    (2, ""),
    *[(3, "twice")] * 2,
    (3, "same id"),
    *[(i, f"text {i}") for i in range(10, 200)],
]
LOOKUP_ROWS = {(None, None), (2, ""), (3, "twice"), *ROWS[10::3]}
COLLIDING_COLUMN_NAMES = ["doc", "hashed", "cell", "BITS"]


@pytest.mark.parametrize(
    "bounds",
    [{}, {"BROADCAST_ROWS": 0}, {"BROADCAST_ROWS": 0, "SIFTED_ROWS": 0}],
    ids=["broadcast", "sifted", "shuffled"],
)
def test_semi_and_anti_joins_are_exact(spark, monkeypatch, bounds):
    for name, threshold in bounds.items():
        monkeypatch.setattr(corpus, name, threshold)
    docs, lookup_df = (
        spark.createDataFrame(list(rows), "doc_id long, text string")
        for rows in (ROWS, LOOKUP_ROWS)
    )
    docs = stored(
        docs.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES}), "docs"
    )
    keys_df = stored(lookup_df.select(row_key().alias("doc")), "keys")
    for how, keep_matches in (("semi", True), ("anti", False)):
        filtered_df = filter_by_key(docs, keys_df, how)
        expected = [
            (*row, *COLLIDING_COLUMN_NAMES)
            for row in ROWS
            if (row in LOOKUP_ROWS) == keep_matches
        ]
        assert filtered_df.columns == docs.columns
        assert Counter(map(tuple, filtered_df.collect())) == Counter(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(4_000), "id", cells=1_000
    )
    assert unmatched_df.filter("id < 4000").isEmpty()
    assert (
        candidates_df.count() == 100_000 - unmatched_df.count() < 4_000 + 0.02 * 96_000
    )
