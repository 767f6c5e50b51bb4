"""Test the term index and source divergence audit against a dense, pure-Python reference."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import transform

from tests.llm.support import EDGE_CASE_ROWS, collect_multiset, documents
from tests.support import setting
from tickframe.llm import divergence, queries
from tickframe.llm.divergence import audit_sources
from tickframe.llm.term_index import IndexLimits, source_id, term_frequencies

TINY_LIMITS = IndexLimits(block_postings=60, page_postings=5, fan_in=3, shards=2)


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def make_synthetic_rows():
    rng = random.Random(4)
    words = [
        *"abcdefghijkl",
        "Ab",
        "aB",
        "É",
        "é",
        "a\u00a0b",
        "\uffee",
        "\U0001f642",
        "x1y_z",
    ]
    words += [f"rare{letter * size}" for letter in "pq" for size in range(1, 12)]
    rows = []
    for doc_id in range(300):
        source = rng.choice(
            ["hot"] * 5 + [None, "", "é", "\uffee", "\U0001f642", *"pqrs"]
        )
        weights = [
            1 / (1 + (rank + len(source or "")) % len(words))
            for rank in range(len(words))
        ]
        text = " ".join(rng.choices(words, weights, k=rng.randrange(12)))
        rows.append((doc_id, text, rng.choice(["en", "en", "de", None]), source))
    rows += [(0, "unheard of", "xx", "p"), (0, None, "xx", "q"), (0, "?", "en", "mute")]
    return [
        *rows,
        (0, "a", "alone", "p"),
        *((*row, None, None) for row in EDGE_CASE_ROWS),
    ]


def reference_audit(rows, min_docs, top_terms, scale=1):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_counts = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_counts[lang or ""].update(set(extract_terms(text)))

    for lang, counts_by_source in term_counts.items():
        vocab = [
            term
            for term, doc_count in doc_counts[lang].items()
            if doc_count >= min_docs
        ]

        def compute_smoothed_distribution(counts):
            total = scale * sum(counts[term] for term in vocab) + 5 * len(vocab)
            return {
                term: 1 + 10**9 * (scale * counts[term] + 5) // total for term in vocab
            }

        overall_dist = compute_smoothed_distribution(
            sum(counts_by_source.values(), Counter())
        )
        source_dists = {
            source: compute_smoothed_distribution(counts)
            for source, counts in counts_by_source.items()
        }
        for source, dist in source_dists.items():
            other_sources = source_dists.keys() - {source}
            l1_distances = {
                other: sum(abs(dist[t] - source_dists[other][t]) for t in vocab)
                for other in other_sources
            }
            excess_by_term = {
                t: dist[t] - overall_dist[t]
                for t in vocab
                if counts_by_source[source][t]
            }
            excess_by_term = {
                term: excess for term, excess in excess_by_term.items() if excess > 0
            }
            for part, scores, limit in (
                ("pair", l1_distances, None),
                ("term", excess_by_term, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )
                for rank, item in enumerate(ranked[:limit], start=1):
                    yield lang, source, part, *item, rank


def test_term_frequencies_are_exact_after_multiple_spills_and_merge_passes(spark):
    rows = make_synthetic_rows()[:-1]
    docs = documents(spark, rows).coalesce(2)
    source_names = {
        src_id: name or ""
        for src_id, name in docs.select(source_id(), "source").collect()
    }
    term_counts = defaultdict(Counter)
    doc_counts = Counter()
    for _, text, lang, source in rows:
        doc_counts.update({(lang or "", term) for term in extract_terms(text)})
        for term in extract_terms(text):
            term_counts[lang or "", term][source or ""] += 1
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = term_frequencies(docs, 2, TINY_LIMITS).collect()
    assert sorted(
        (*row[:3], sorted(zip(map(source_names.get, row.source_ids), row.counts)))
        for row in actual
    ) == sorted(
        (*key, n, sorted(term_counts[key].items()))
        for key, n in doc_counts.items()
        if n > 1
    )


@pytest.mark.parametrize(("band", "terms", "partitions"), [(256, 4096, 1), (3, 5, 4)])
def test_audit_matches_reference_for_single_and_multiple_tiles(
    spark, monkeypatch, band, terms, partitions
):
    monkeypatch.setattr(divergence, "BAND_SOURCES", band)
    monkeypatch.setattr(divergence, "SLICE_TERMS", terms)
    rows = make_synthetic_rows()
    audit_df = audit_sources(
        documents(spark, rows).repartition(partitions), min_docs=3, top_terms=6
    )
    assert collect_multiset(audit_df, "*") == Counter(reference_audit(rows, 3, 6))


def test_distributions_are_exact_for_counts_in_the_trillions(spark, monkeypatch):
    def scale_term_frequencies(*args):
        scaled_counts = transform("counts", lambda count: count * 10**12)
        return term_frequencies(*args).withColumn("counts", scaled_counts)

    monkeypatch.setattr(divergence, "term_frequencies", scale_term_frequencies)
    rows = make_synthetic_rows()[:80]
    audit_df = audit_sources(documents(spark, rows), min_docs=2)
    assert collect_multiset(audit_df, "*") == Counter(
        reference_audit(rows, 2, 50, scale=10**12)
    )


def test_empty_input_returns_no_rows(empty):
    assert audit_sources(empty).collect() == []


def test_corpus_divergence_matches_reference(spark, corpus_dir, corpus):
    rows = corpus[["doc_id", "text", "lang", "source"]].values.tolist()
    audit_df = queries.source_divergence(spark, corpus_dir)
    assert audit_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert collect_multiset(audit_df, "*") == Counter(reference_audit(rows, 30, 50))
