"""Tests for the licence join against a brute-force comparison of all block-template pairs."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    collect_multiset,
    documents,
    random_text,
)
from tests.support import to_pandas
from tickframe.llm import licenses, queries
from tickframe.llm.license_templates import TEMPLATE_SCHEMA, standard_templates
from tickframe.llm.licenses import LICENSE_PHRASES, find_license_blocks, scan_licenses
from tickframe.session import create_local_df

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


@pytest.fixture(scope="module")
def templates(spark):
    return standard_templates(spark)


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def extract_bigrams(text):
    words = extract_words(text)
    return list(zip(words, words[1:]))


def reference_base_report(doc_id, text):
    words = extract_words(text)
    matches = [
        (offset, label)
        for phrase, label in LICENSE_PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    ]
    starts = [offset for offset, _ in matches]
    labels = tuple(sorted({label for _, label in matches}))
    bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *bounds, labels


def reference_block_matches(rows, templates, threshold, stride):
    bigram_sets = {
        (label, text): set(extract_bigrams(text))
        for label, _, text in templates
        if extract_bigrams(text)
    }
    stride = max(stride, *(len(extract_bigrams(text)) for _, text in bigram_sets))
    for doc_id, text in rows:
        doc_bigrams = extract_bigrams(text)
        for start in range(0, len(doc_bigrams), stride):
            block = set(doc_bigrams[start : start + 2 * stride])
            for template, template_bigrams in bigram_sets.items():
                if Fraction(
                    len(block & template_bigrams), len(template_bigrams)
                ) >= Fraction(str(threshold)):
                    yield doc_id, start, *template, len(block & template_bigrams) / len(
                        template_bigrams
                    )


@pytest.mark.parametrize(("threshold", "stride"), [(0.55, 1), (0.8, 25), (1.0, 16)])
def test_candidate_filters_keep_all_matching_blocks(
    spark, monkeypatch, threshold, stride
):
    rng = random.Random(stride)
    counts = []
    original_candidates = licenses._candidates

    def generate_text(length):
        return " ".join(rng.choices("abcdefgÉé", [9, 7, 5, 3, 2, 1, 1, 1, 1], k=length))

    def candidates_spy(blocks, templates, min_overlap):
        pairs = original_candidates(blocks, templates, min_overlap)
        counts.extend([pairs.count(), blocks.count() * templates.count()])
        return pairs

    monkeypatch.setattr(licenses, "_candidates", candidates_spy)
    template_rows = [
        (f"t{i}", None, generate_text(rng.randrange(15))) for i in range(40)
    ]
    template_rows += [template_rows[0], ("none", None, None), ("unseen", None, "x y z")]
    rows = [(i % 50, generate_text(rng.randrange(90))) for i in range(60)] + [
        (None, template_rows[5][2])
    ] * 2
    tables = documents(spark, rows), create_local_df(
        spark, template_rows, TEMPLATE_SCHEMA
    )
    expected = Counter(reference_block_matches(rows, template_rows, threshold, stride))
    assert (
        collect_multiset(find_license_blocks(*tables, threshold, stride), "*")
        == expected
    )
    assert 100 < expected.total() <= counts[0] < counts[1] * 0.7


def test_notices_are_labelled_by_their_closest_template(spark, templates, monkeypatch):
    # Synthetic documents with slightly reworded licence notices.
    lgpl_notice = (
        "# Foo is free software; you may redistribute it and/or modify it under the\n# terms of "
        "the GNU Lesser General Public License as published by the Free Software Foundation"
    )
    mit_notice = (
        "Permission is hereby granted, free of charge, to anyone obtaining a copy of this code and "
        "associated documentation files (the 'Software'), to deal in the Software without "
        "restriction"
    )
    cases = {
        mit_notice: ("mit",),
        lgpl_notice: ("lgpl",),
        f"{random_text(85)} {lgpl_notice} {random_text(200)} Licensed under the GNU General Public License.": (
            "gpl",
            "lgpl",
        ),
        f"{random_text(30_000)} {mit_notice} ALL RIGHTS RESERVED": (
            "all-rights-reserved",
            "mit",
        ),
        "Licensed under CC BY-NC-SA 4.0": ("cc-by", "cc-by-nc-sa"),
        "cc cc by by, MIT_license, apache\n\nLICENSE cc by": ("apache", "cc-by", "mit"),
        "MİT license, mit\u00a0license, submit licenses, all rights are reserved": (),
        " ".join(sorted(mit_notice.split())): (),
    }
    rows = [*enumerate(cases, start=100), *EDGE_CASE_ROWS]
    original_stored = licenses.stored
    monkeypatch.setattr(
        licenses,
        "stored",
        lambda *args: assert_no_python_udfs(args[0]) or original_stored(*args),
    )
    result = scan_licenses(documents(spark, rows), templates)
    assert_no_python_udfs(result)
    assert collect_multiset(result, *BASE_COLUMNS) == Counter(
        reference_base_report(*row) for row in rows
    )
    assert collect_multiset(result, "doc_id", "labels") == Counter(
        (doc_id, cases.get(text, ())) for doc_id, text in rows
    )
    scores = dict(result.select("doc_id", "score").collect())
    assert 0.8 < scores[100] < scores[101] == 1 and scores[105] == scores[1] == 0


def test_results_are_unchanged_when_templates_exceed_broadcast_limit(
    spark, monkeypatch
):
    # Synthetic notices. Templates in the same family compete even when split across different sets.
    notice = random_text(30, seed=1)
    template_rows = [
        ("plain", "one", notice),
        ("strict", "one", f"{notice} and no more"),
    ]
    template_rows += [("other", None, random_text(12, seed=2))]
    rows = [
        (1, notice),
        *[(None, f"{random_text(70)} {template_rows[1][2]} {template_rows[2][2]}")] * 2,
        (2, None),
    ]
    tables = documents(spark, rows).repartition(3), create_local_df(
        spark, template_rows, TEMPLATE_SCHEMA
    )
    monkeypatch.setattr(licenses, "BROADCAST_ROWS", 40)
    expected = Counter(reference_block_matches(rows, template_rows, 0.8, 48))
    assert collect_multiset(find_license_blocks(*tables), "*") == expected
    expected_labels = {(1, ("plain",)): 1, (None, ("other", "strict")): 2, (2, ()): 1}
    assert (
        collect_multiset(scan_licenses(*tables), "doc_id", "labels") == expected_labels
    )


def test_empty_tables(spark, empty, templates):
    assert scan_licenses(empty, templates).collect() == []
    without_templates = scan_licenses(
        documents(spark, [(1, "under the MIT License")]), templates.limit(0)
    )
    assert collect_multiset(without_templates, "labels", "score") == {(("mit",), 0): 1}


def test_corpus_license_labels_match_reference(spark, corpus_dir, corpus):
    result = to_pandas(queries.license_labels(spark, corpus_dir)).merge(corpus)
    assert len(result) == len(corpus) and result.n_base.any()
    for row in (
        result.astype(object).where(result.notna(), None).itertuples(index=False)
    ):
        *numeric_fields, labels = reference_base_report(row.doc_id, row.text)
        assert row[: len(BASE_COLUMNS)] == (*numeric_fields, ",".join(labels))
        notices = {
            "all-rights-reserved": "All rights reserved",
            "cc-by-nc": "under CC BY-NC 4.0",
        }
        template_labels = [
            label for label, notice in notices.items() if notice in row.text
        ]
        assert row.labels == ",".join(sorted([*labels, *template_labels]))
