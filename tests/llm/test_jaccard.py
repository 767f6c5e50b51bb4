"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import EDGE_CASE_ROWS, collect_multiset, documents, random_text
from tests.support import physical_plan, setting
from tickframe.llm import corpus as tables
from tickframe.llm import jaccard, queries
from tickframe.llm.components import connected_components
from tickframe.llm.jaccard import keep_one_per_class, cluster_near_duplicates


def brute_force_clusters(rows, shingle_size, threshold):
    shingles = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
        shingles.append({b" ".join(words[pos : pos + shingle_size]) for pos in starts})
    degrees = Counter()
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            shingles[left] | shingles[right]
        ):
            degrees.update([left, right])
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    component_ids = [
        min({ids[i] for i in members} - {None}, default=None) for members in clusters
    ]
    return Counter(
        (ids[i], len(shingles[i]), component_ids[i], degrees[i])
        for i in range(len(rows))
    )


def without_counts(cluster_rows):
    return Counter(row[:3] for row in cluster_rows.elements())


def make_near_duplicate_corpus():
    """Generate chain- and star-shaped edit clusters, texts sharing a passage, and short texts."""
    rng, texts = random.Random(4), []
    for seed in range(8):
        versions = [random_text(rng.randint(10, 150), seed).split()]
        for edit in range(25):
            words = list(rng.choice([versions[0], versions[-1]]))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [f"edit{edit}"] * rng.randint(0, 1)
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{random_text(60, 50)} {random_text(rng.randrange(14), 100 + i)}"
        for i in range(40)
    ]
    texts += [random_text(num_words, 60) for num_words in (11, 12, 13, 14, 15)]
    texts += [
        "a",
        "A\x0b",
        "a b",
        "a\xa0b",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a",
    ]
    return list(zip(rng.sample(range(10, 9999), len(texts)), texts))


@pytest.mark.parametrize(
    ("words", "threshold", "group_sets", "broadcast_rows"),
    [(3, 0.9, 512, 10**6), (5, 0.8, 3, 0), (1, 0.5, 1, 10**6)],
)
def test_finds_all_similar_pairs(
    spark, monkeypatch, words, threshold, group_sets, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    rows = make_near_duplicate_corpus() + EDGE_CASE_ROWS
    args = documents(spark, rows), words, threshold, group_sets
    expected = brute_force_clusters(rows, words, threshold)
    assert (
        collect_multiset(cluster_near_duplicates(*args, count_links=True), "*")
        == expected
    )
    assert collect_multiset(cluster_near_duplicates(*args), "*") == without_counts(
        expected
    )


def test_group_comparisons_are_linear_for_large_cluster(spark, monkeypatch):
    calls, original_fn = [], jaccard._meetings

    def record_counts(groups, pairs):
        calls.append((pairs.count(), groups.count()))
        return original_fn(groups, pairs)

    words = random_text(300).split()
    variants = [
        [*words[: i % 300], f"edit{i}", *words[i % 300 + 1 :]] for i in range(600)
    ]
    monkeypatch.setattr(jaccard, "_meetings", record_counts)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(map(" ".join, variants))), 3, 0.9, 10
    )
    assert collect_multiset(clusters_df, "component_id") == {(0,): 600}
    pair_counts, (group_count, *_) = zip(*calls)
    assert group_count >= 60 and sum(pair_counts) <= group_count


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus):
    expected = brute_force_clusters(list(zip(corpus.doc_id, corpus.text)), 3, 0.9)
    assert collect_multiset(
        queries.near_duplicate_clusters(spark, corpus_dir), "*"
    ) == without_counts(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = random_text(100, 7)
    rows = [
        *EDGE_CASE_ROWS,
        (21, text),
        (20, f"{text} more"),
        (None, text),
        (5, text.upper()),
    ]
    expected = [*EDGE_CASE_ROWS[:4], *EDGE_CASE_ROWS[5:], (5, text.upper())]
    assert collect_multiset(
        keep_one_per_class(documents(spark, rows)), "*"
    ) == collect_multiset(documents(spark, expected), "*")


def test_empty_input_returns_no_rows(empty):
    assert cluster_near_duplicates(empty).collect() == []


def test_long_path_forms_single_connected_component(spark):
    path_df = spark.range(40).selectExpr("id * 7 % 41 AS a", "(id + 1) * 7 % 41 AS b")
    edges_df = path_df.union(
        spark.sql("VALUES (50, 50), (60, 61), (61, 60), (70, NULL)")
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 41), 0
    ) | {61: 60}


def test_join_aggregate_reshuffles_to_allow_splitting_skewed_keys(spark):
    df = spark.range(100).selectExpr("id % 3 AS key")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = tables.join_aggregate(df, df.groupBy("key").count(), "key")
        assert physical_plan(joined_df).count("Exchange") == 3
