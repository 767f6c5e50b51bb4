"""Tests for the token rollup against a full recount, covering replays, failures and streaming."""

import random
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_ROWS, collect_multiset, reference_token_ids
from tickframe.llm.token_counts import (
    CHANGE_SCHEMA,
    TokenRollup,
    as_changes,
    count_tokens,
)
from tickframe.session import create_local_df
from tickframe.streaming.runner import StreamRun


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, f"{tmp_path}/rollup")


def test_handles_edge_case_rows_and_empty_table(odd, empty, tokenizer, rollup):
    assert rollup.totals().isEmpty()
    rollup.commit(as_changes(count_tokens(odd, tokenizer), "insert"), 0)
    rollup.commit(as_changes(count_tokens(empty, tokenizer), "delete"), 1)
    total = sum(len(reference_token_ids(tokenizer, text)) for _, text in EDGE_CASE_ROWS)
    assert rollup.totals().collect() == [
        (None, None, tokenizer.version, len(EDGE_CASE_ROWS), total)
    ]


def test_totals_match_full_recount_after_each_batch(spark, rollup):
    rng, current_counts = random.Random(3), {}
    for batch_id in (0, 1, 5):
        changes = []
        for doc_id in rng.choices(range(40), k=60):
            key = (
                ["web", None, "books"][doc_id % 3],
                ["en", "de"][doc_id % 2],
                f"v{doc_id // 25}",
            )
            count = rng.randrange(100)
            previous_count = current_counts.pop((doc_id, key), None)
            if previous_count is not None and rng.random() < 0.5:
                changes.append((*key, "delete", previous_count, None))
            else:
                changes.append(
                    (
                        *key,
                        "insert" if previous_count is None else "revise",
                        count,
                        previous_count,
                    )
                )
                current_counts[doc_id, key] = count
        batch_df = create_local_df(spark, [*changes[::-1], (None,) * 6], CHANGE_SCHEMA)
        assert rollup.commit(batch_df, batch_id) and not rollup.commit(
            batch_df, batch_id
        )

        doc_counts, token_counts = Counter(key for _, key in current_counts), Counter()
        for (_, key), count in current_counts.items():
            token_counts[key] += count
        assert collect_multiset(rollup.totals(), "*") == Counter(
            (*key, doc_counts[key], token_counts[key]) for key in doc_counts
        )
    assert not rollup.commit(batch_df, 1)
    with pytest.raises(ValueError, match="cannot follow"):
        rollup.commit(batch_df, 3)


def test_failed_batch_is_not_committed_and_stream_resumes(spark, rollup, tmp_path):
    with pytest.raises(Exception, match="Unknown kind of change: upsert"):
        rollup.commit(
            create_local_df(
                spark, [("a", "en", "v", "upsert", 9, None)], CHANGE_SCHEMA
            ),
            0,
        )
    assert rollup.totals().isEmpty()

    for change in (("insert", 5, None), ("revise", 7, 5)):
        batch_df = create_local_df(spark, [("a", "en", "v", *change)], CHANGE_SCHEMA)
        batch_df.write.mode("append").parquet(f"{tmp_path}/feed")
        stream_df = spark.readStream.schema(CHANGE_SCHEMA).parquet(f"{tmp_path}/feed")
        StreamRun(f"{tmp_path}/progress").start(
            stream_df, rollup.commit
        ).awaitTermination()
    assert rollup.totals(0).collect() == [("a", "en", "v", 1, 5)]
    assert rollup.deltas(1).collect() == [("a", "en", "v", 0, 2)]
    assert rollup.totals().collect() == [("a", "en", "v", 1, 7)]
