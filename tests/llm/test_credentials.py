"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    collect_multiset,
    documents,
)
from tickframe.llm import queries
from tickframe.llm.credentials import find_secrets

ACCESS_ID = "AKIA" + "MADEUP0" * 2
OPAQUE_TOKEN = "madeUp0Key/" * 3
ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STRONG_PATTERNS = {
    "assign": (ASSIGNMENT, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
# Maps each input text to its expected spans, as (kind, matched text) pairs.
CASES = {
    "user=bob": [],
    "pwd=hunter2": [],
    "user=bob host=db.example.org": [],
    f"see https://example.org/{OPAQUE_TOKEN}": [],
    "🙂 user=bob\npwd=hunter2": [("account", "user=bob"), ("password", "pwd=hunter2")],
    "user=bob\n \npwd=hunter2": [],
    "[one]\nuser=bob\n[two]\npwd=hunter2": [],
    f"user=bob{' ' * 256}pwd=abc": [("account", "user=bob"), ("password", "pwd=abc")],
    f"user=bob{' ' * 257}pwd=abc": [],
    f"{ACCESS_ID} {OPAQUE_TOKEN}": [("access", ACCESS_ID), ("opaque", OPAQUE_TOKEN)],
    f"{ACCESS_ID}\n\n{OPAQUE_TOKEN}": [("access", ACCESS_ID)],
    "Host: db1:5432; Token=12345678": [
        ("host", "Host: db1:5432"),
        ("assign", "Token=12345678"),
    ],
    "pg://bob:pw@db/x": [("url", "pg://bob:pw@db"), ("url_login", "bob:pw")],
}


def reference_strong_report(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in STRONG_PATTERNS]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_weak_matches_require_nearby_complementary_match(spark):
    texts = list(CASES)
    secrets_df = find_secrets(documents(spark, enumerate(texts)))
    assert_no_python_udfs(secrets_df)
    spans_by_text = {texts[doc_id]: spans for doc_id, spans in secrets_df.collect()}
    for text, expected in CASES.items():
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_text[text]
        ] == expected
    assert [span.linked for span in spans_by_text[f"{ACCESS_ID} {OPAQUE_TOKEN}"]] == [
        ["secret"],
        ["identifier"],
    ]


def test_strong_patterns_match_reference_on_corpus_and_edge_cases(
    spark, corpus, tmp_path
):
    rng = random.Random(1)
    fragments = [
        "token",
        "ſecret",
        "API_key",
        "Passwd",
        "=",
        " : ",
        '"',
        "abc",
        "AKIA",
        "0f" * 8,
        "é🙂",
    ]
    fragments += ["Z9" * 6, "\n\n", " ", "secret="]
    rows = [(-i, "".join(rng.choices(fragments, k=30))) for i in range(1, 300)]
    rows += [
        *zip(corpus.doc_id, corpus.text),
        *EDGE_CASE_ROWS,
        rows[0],
        (5, rows[1][1]),
    ]
    rows += [(None, f"token={'a' * 32} " * 3000)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.secret_spans(spark, str(tmp_path)).drop("spans")
    assert collect_multiset(report_df, "*") == Counter(
        reference_strong_report(*row) for row in rows
    )


def test_empty_input_returns_no_rows(empty):
    assert find_secrets(empty).collect() == []
