"""Tests for PII patterns against reference regexes and CRF marginals against enumeration. All data is synthetic."""

import hashlib
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from tests.llm.support import EDGE_CASE_ROWS, collect_multiset, documents, random_text
from tickframe.llm import crf, personal_data, queries
from tickframe.llm.mentions import Featurizer
from tickframe.llm.seed_examples import generate_seed_examples
from tickframe.schemas import STRING, struct_of
from tickframe.session import create_local_df

PARTS = ["a", "_", "@", ".", "-", " ", "+", "(", "1", "25", "0", "256", "b.c", "1.2.3"]
PARTS += ["4111 ", "1111", "4111111111111111", "🙂", "٣"]


@pytest.fixture(scope="module")
def tagger():
    return personal_data.fit_tagger()


@pytest.fixture(scope="module")
def featurizer():
    return Featurizer()


def plain_spans(text):
    def is_valid_card(digits):
        luhn_terms = [int(digit) * (1 + i % 2) for i, digit in enumerate(digits[::-1])]
        return (
            16 <= len(digits) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda card: is_valid_card(re.sub(r"\D", "", card)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 8 <= len(re.sub(r"\D", "", phone)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(PARTS), min_size=8, max_size=40).map("".join))
@settings(max_examples=1000, deadline=None, derandomize=True)
def test_pattern_spans_match_reference(text):
    spans = personal_data.pattern_spans(text)
    assert [span for span in spans if span[0] != "number_run"] == plain_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("ring +1 (555) 010-9999 4111111111111111 now", "ring <NUMBER_RUN> now"),
        (
            f"ring +{'  -  -  '.join('15550109999')} 20240101 now",
            "ring <NUMBER_RUN> now",
        ),
        ("in 2024 4111111111111111 was used", "in <NUMBER_RUN> was used"),
        ("in 2024 4111111111111112 was used", "in 2024 4111111111111112 was used"),
        ("sum +12345678901234567890 7", "sum +12345678901234567890 7"),
    ],
)
def test_redacts_pii_in_adjacent_numbers(text, expected):
    assert personal_data.redacted(text, personal_data.pattern_spans(text)) == expected


@pytest.mark.parametrize(
    ("chained", "mentions", "tolerance"),
    [
        ([1, 1, 0, 1, 1], [0, 4], 1e-6),
        ([1, 0, 1, 0, 1], [0, 3, 4], 1e-6),
        ([1] * 5, [0, 4], 0.02),
    ],
)
def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs(
    chained, mentions, tolerance
):
    rng = np.random.default_rng(2)
    weights = crf.Weights(*[rng.normal(size=(n_rows, 3)) for n_rows in (6, 3, 3)])
    mention_groups = np.array(mentions), np.zeros(len(mentions))
    graph = crf.Graph(np.arange(6)[None], np.array(chained, bool), *mention_groups)
    beliefs = crf.Beliefs(graph, weights, rounds=30)
    exact = np.zeros((3, 6))
    for labels in map(np.array, product(range(3), repeat=6)):
        score = weights.unary[range(6), labels].sum()
        score += weights.chain[labels[:-1], labels[1:]] @ chained
        score += weights.skip[labels[beliefs.leads], labels[beliefs.followers]].sum()
        exact[labels, range(6)] += np.exp(score)
    np.testing.assert_allclose(
        beliefs.marginals, exact / exact.sum(axis=0), atol=tolerance
    )


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions(
    tagger, featurizer
):
    suffix = f"{random_text(3000)}. Then Müller left Paris, and MULLER's dog met the Müllers there."
    texts = [f"We wrote to Dr. Helena Müller about it. {suffix}", suffix]

    def extract_mentions(weights):
        tagged = zip(texts, personal_data.tag_texts(texts, featurizer, weights))
        return [[text[start:end] for _, start, end in spans] for text, spans in tagged]

    assert extract_mentions(tagger) == [
        ["Helena Müller", "Müller", "MULLER", "Müllers"],
        [],
    ]
    assert extract_mentions(tagger._replace(skip=0 * tagger.skip)) == [
        ["Helena Müller"],
        [],
    ]


def test_precision_and_recall_on_held_out_examples(tagger, featurizer):
    texts, annotations = zip(*generate_seed_examples(300, seed=99))
    tagged = personal_data.tag_texts(list(texts), featurizer, tagger)
    expected, predicted = (
        {
            (i, span)
            for i, spans in enumerate(spans_per_text)
            for span in spans
            if span[0] != "email"
        }
        for spans_per_text in (annotations, tagged)
    )
    assert len(expected & predicted) > 0.85 * len(expected) and len(
        expected & predicted
    ) > 0.9 * len(predicted)


def test_tagger_learns_new_contexts_from_annotations(spark, featurizer, tagger):
    text = "sold by = Quillon today"
    span = ("name", 10, 17)
    rows = [(text, [span])] * 40 + [(None, None), ("nothing here", None)]
    annotated_df = create_local_df(
        spark, rows, struct_of(text=STRING, spans=personal_data.SPANS_TYPE)
    )
    assert personal_data.tag_texts([text], featurizer, tagger) == [[]]
    assert personal_data.tag_texts(
        [text], featurizer, personal_data.fit_tagger(annotated_df)
    ) == [[span]]


def test_tagger_learns_new_words_from_annotations(spark, featurizer, tagger):
    rows = [
        ("we interviewed Quillon today", [("name", 15, 22)]),
        ("we visited Paris today", []),
    ]
    annotated_df = create_local_df(
        spark, rows * 100, struct_of(text=STRING, spans=personal_data.SPANS_TYPE)
    )
    texts = [text for text, _ in rows] + [
        "we interviewed Marsk again",
        "we visited Marsk again",
    ]
    assert personal_data.tag_texts(texts, featurizer, tagger) == [[]] * 4
    predicted = personal_data.tag_texts(
        texts, featurizer, personal_data.fit_tagger(annotated_df)
    )
    assert predicted == [[("name", 15, 22)], [], [("name", 15, 20)], []]


def test_detects_names_in_headers_email_addresses_and_sentences(tagger, featurizer):
    cases = {
        "John Smith was admitted on Monday. Smith has diabetes.": [
            "John Smith",
            "Smith",
        ],
        "From: Alice Johnson": ["Alice Johnson"],
        "Mail tova.brill@example.org, and Brill will ring.": [
            "tova.brill@example.org",
            "Brill",
        ],
        "Hello World": [],
        "Subject: Annual Report": [],
    }
    for text, spans in zip(
        cases, personal_data.tag_texts(list(cases), featurizer, tagger)
    ):
        assert [text[start:end] for _, start, end in spans] == cases[text]


def test_handles_edge_case_rows_and_empty_table(spark, odd, empty, tagger):
    assert collect_multiset(personal_data.find_personal_data(odd, tagger), "spans") == {
        ((),): len(EDGE_CASE_ROWS)
    }
    assert personal_data.find_personal_data(empty, tagger).collect() == []

    raw_text = "🙂 My name is Ada Quill, mail 10.0.0.1@example.org or ring +1 (555) 010-9999. Ask Quill."
    expected = "🙂 My name is <NAME>, mail <EMAIL> or ring <PHONE>. Ask <NAME>."
    redacted_df = personal_data.redact_personal_data(
        documents(spark, [*EDGE_CASE_ROWS, (9, raw_text)]), tagger
    )
    assert collect_multiset(redacted_df, "*") == collect_multiset(
        documents(spark, [*EDGE_CASE_ROWS, (9, expected)]), "*"
    )


def test_corpus_has_expected_pattern_matches_and_no_tagger_spans(
    spark, corpus_dir, corpus
):
    expected = Counter()
    for doc_id, spans in zip(corpus.doc_id, map(plain_spans, corpus.text)):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in personal_data.PATTERNS
        ]
        expected[
            doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    without_number_runs = regexp_replace("spans", ",?number_run:[0-9:]+", "")
    report = queries.personal_data_spans(spark, corpus_dir).withColumn(
        "spans", without_number_runs
    )
    assert collect_multiset(report, "*") == expected
