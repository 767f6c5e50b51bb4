"""Test benchmark decontamination on synthetic questions and the sample corpus.

The synthetic questions cover both consistent and inconsistent slot substitutions.
"""

import random
import re
from collections import defaultdict
from itertools import product

import pandas as pd
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    collect_multiset,
    documents,
    random_text,
)
from tickframe.llm import corpus as tables
from tickframe.llm import queries
from tickframe.llm.decontamination import (
    MatchConfig,
    find_contamination,
    remove_contaminated,
    find_too_short_items,
)
from tickframe.session import create_local_df

QUESTION = "{0} hands {1} exactly {2} {3} of rice, so {4} asks why {5} still weighs {6} {3} today."
ORIGINAL = QUESTION.format("Ann", "Bob", 12, "kg", "Ann", "Bob", 12)
ITEMS = [
    *[(1, ORIGINAL)] * 2,
    (2, "What is the capital of the moon?"),
    (3, random_text(40, seed=5)),
    (4, "yes or no"),
    (5, None),
    (None, ""),
]
# Pairs of (text, id of the benchmark item it contains, or None).
CASES = [
    (f"Before it. {ORIGINAL} After it.", 1),
    (QUESTION.format("Zoë", "Li", "3.5", "pounds", "Zoë", "Li", "3.5"), 1),
    (QUESTION.format("Bob", "Ann", "seven", "g", "Bob", "Ann", "seven"), 1),
    (ORIGINAL.upper().replace(" ", " | "), 1),
    (ORIGINAL.title(), 1),
    (QUESTION.format("Eve", "Li", 3, "kg", "Eve", "Li", 3) + ORIGINAL, 1),
    ("Tell me: what is the capital of the moon", 2),
    (f"{random_text(30_000)} {random_text(13, seed=5)}", 3),
    (QUESTION.format("Zoë", "Li", 3, "kg", "Eve", "Li", 3), None),
    (QUESTION.format("Li", "Li", 3, "kg", "Li", "Li", 3), None),
    (QUESTION.format("Zoë", "Li", 3, "kg", "Zoë", "Li", 4), None),
    (random_text(12, seed=5), None),
    ("yes or no 1 2 3 4 5 6 7 8 9", None),
]
ROWS = [(100 + i, text) for i, (text, _) in enumerate(CASES)]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_df(spark, ITEMS, tables.BENCHMARK_SCHEMA)


@pytest.mark.parametrize("broadcast_rows", [tables.BROADCAST_ROWS, 0])
def test_detects_items_with_consistent_slot_substitutions(
    spark, benchmark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    docs = documents(spark, [*ROWS, ROWS[0], (None, ORIGINAL), *EDGE_CASE_ROWS])
    report_df = find_contamination(docs, benchmark)
    assert_no_python_udfs(report_df)
    rows = report_df.collect()
    expected = {100 + i: item_id for i, (_, item_id) in enumerate(CASES) if item_id} | {
        None: 1
    }
    assert {row.doc_id: row.item_id for row in rows} == expected and len(rows) == len(
        expected
    )
    metrics = {row.doc_id: (row.coverage, row.changed_slots) for row in rows}
    assert (metrics[100], metrics[101], metrics[107]) == ((1, 0), (1, 8), (13 / 40, 0))


@pytest.mark.parametrize("broadcast_rows", [tables.BROADCAST_ROWS, 0])
def test_detects_items_with_high_slot_density(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    # All questions and names are synthetic.
    items = [
        "What is the median of 12, 15, 11, 19, 23, 17, 14, 20 and 16?",
        "Convert 3 hours 25 minutes 40 seconds into a decimal number.",
        "Tom gave Ann 5 dollars and Bob 3 dollars.",
        f"{list(range(100, 140))}: add each to its peer in {list(range(200, 240))}",
        "What is 12 times 15?",
        "17 + 4 * 29 - 31 / 8 + 55 - 6 * 72 + 90",
        "Days in a leap year are how many?",
    ]
    variants = [
        "What is the median of 1, 2, 3, 4, 5, 6, 7, 8 and 9?",
        "Convert 2 days 7 hours 15 minutes into a decimal number.",
        "Sue gave Max 7 euros and Li 2 euros.",
        f"{list(range(300, 340))}: add each to its peer in {list(range(400, 440))}",
    ]
    unrelated = [
        "Sue gave Sue 7 euros and Li 2 euros.",
        "Sue owes Max 7 euros and Li 2 euros.",
        "We drew lots of 1, 2, 3, 4, 5, 6, 7, 8 and 9.",
        "What is 3 times 4?",
        str(list(range(500, 900))),
    ]
    texts = [
        f"Task 1: {text} 2 points" for text in items + variants + unrelated
    ] + items
    benchmark_df = create_local_df(
        spark, list(enumerate(items)), tables.BENCHMARK_SCHEMA
    )
    report_df = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark_df
    )
    assert_no_python_udfs(report_df)
    item_ids = range(len(items))
    expected = [
        (offset + i, i, 1, 0)
        for offset in (0, len(texts) - len(items))
        for i in item_ids
    ]
    expected += [
        (len(items) + i, i, 1, num_changed)
        for i, num_changed in enumerate([9, 6, 7, 80])
    ]
    actual = collect_multiset(
        report_df, "doc_id", "item_id", "coverage", "changed_slots"
    )
    assert sorted(actual.elements()) == sorted(expected)


def find_contaminated_pairs(spark, texts, items, *match_args):
    benchmark_df = create_local_df(
        spark, list(enumerate(items)), tables.BENCHMARK_SCHEMA
    )
    report_df = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark_df, *match_args
    )
    return sorted(collect_multiset(report_df, "doc_id", "item_id").elements())


def test_shared_boilerplate_alone_is_not_contamination(spark):
    instruction = random_text(16, seed=1)
    items = [
        f"{instruction} {random_text(2 + i % 20, seed=10 + i)}" for i in range(500)
    ]
    # Variants of one question share a template, which must not be treated as boilerplate.
    items += [QUESTION.format("Ann", "Bob", i, "kg", "Ann", "Bob", i) for i in range(6)]
    texts = [
        items[0],
        f"{random_text(5)} {items[19].removeprefix(instruction)}",
        CASES[1][0],
    ]
    texts += [f"{instruction} {random_text(30, seed=1000 + i)}" for i in range(400)]
    variant_pairs = [(2, item_id) for item_id in range(500, 506)]
    assert find_contaminated_pairs(spark, texts, items) == [
        (0, 0),
        (1, 19),
        *variant_pairs,
    ]


def test_slots_match_multiword_values_and_currency_symbols(spark):
    question = "{0} bought {1} apples at a market and then paid {2} for them, as {3} had promised."
    substitutions = [
        ("Mary Jane", 3, "$5", "Mary Jane"),
        ("Yesterday Anne-Marie", "twenty-five", "$5", "Anne-Marie"),
        ("AJ", "one hundred", "£2.50", "AJ"),
        ("Sue", "2 dozen", "6 euros", "Sue"),
        ("Mary Jane", 3, "$5", "Peter Pan"),
    ]
    texts = [question.format(*values) for values in substitutions]
    actual = find_contaminated_pairs(
        spark, texts, [question.format("Sue", 3, "$5", "Sue")], MatchConfig(8, 17)
    )
    assert actual == [(doc_id, 0) for doc_id in range(4)]


def test_short_items_are_reported_or_matched(spark, benchmark):
    assert collect_multiset(find_too_short_items(benchmark), "item_id") == {(4,): 1}
    texts = ["Say: Yes, or no?", "yes and no", "Seven"]
    config = MatchConfig(shortest_item=1)
    assert find_contaminated_pairs(
        spark, texts, ["yes or no", "seven", "8"], config
    ) == [(0, 0), (2, 1)]
    assert find_too_short_items(benchmark, config).isEmpty()


def reference_contains(doc_words, item_words, mask_names):
    """Check whether a document contains an item by trying every alignment of their words.

    Capitalized words are treated as name slots only if ``mask_names`` is true.
    """

    def normalize(word):
        return (
            "#"
            if word.isdigit()
            else "@" if mask_names and word.istitle() else word.lower()
        )

    positions_by_offset = defaultdict(set)
    covered = set()
    for pos, start in product(range(len(item_words) - 7), range(len(doc_words) - 7)):
        if list(map(normalize, item_words[pos : pos + 8])) == list(
            map(normalize, doc_words[start : start + 8])
        ):
            positions_by_offset[start - pos].update(range(pos, pos + 8))
            if item_words[pos : pos + 8] == doc_words[start : start + 8]:
                covered.update(range(pos, pos + 8))
    for offset, positions in positions_by_offset.items():
        substitutions = {
            (item_words[pos], doc_words[pos + offset])
            for pos in positions
            if normalize(item_words[pos]) in "#@"
        }
        new_names = [new for old, new in substitutions if normalize(old) == "@"]
        if len(dict(substitutions)) == len(substitutions) and len(
            set(new_names)
        ) == len(new_names):
            covered |= positions
    return len(covered) >= min(13, len(item_words))


def test_random_substitutions_match_brute_force(spark):
    rng = random.Random(6)
    slot_values = [["Ann", "Bob", "Cy"], ["1", "2", "3"]]
    items = [random_text(rng.randint(9, 24), seed).split() for seed in range(12)]
    for item in items:
        item[1::3] = [rng.choice(rng.choice(slot_values)) for _ in item[1::3]]

    def mutate_word(word):
        candidates = next((group for group in slot_values if word in group), None)
        should_mutate = rng.random() < (0.4 if candidates else 0.03)
        return rng.choice(candidates or ["other"]) if should_mutate else word

    texts = [
        ["so", *map(mutate_word, rng.choice(items)[rng.randrange(3) :])]
        for _ in range(150)
    ]
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if any(
            reference_contains(text, item, mask_names) for mask_names in (False, True)
        )
    ]
    assert 20 < len(expected) < 130
    assert (
        find_contaminated_pairs(spark, map(" ".join, texts), map(" ".join, items))
        == expected
    )


def test_removal_preserves_uncontaminated_rows(spark, benchmark, odd):
    docs = documents(spark, [*EDGE_CASE_ROWS, (5, ORIGINAL), (None, ORIGINAL)])
    assert collect_multiset(
        remove_contaminated(docs, benchmark), "*"
    ) == collect_multiset(odd, "*")


def test_handles_empty_corpus_and_empty_benchmark(odd, empty, benchmark):
    assert find_contamination(empty, benchmark).collect() == []
    assert remove_contaminated(odd, benchmark.limit(0)).count() == len(EDGE_CASE_ROWS)


def test_corpus_contamination_matches_substring_search(spark, corpus_dir, corpus):
    def normalize(texts):
        return [" ".join(["", *re.findall(r"\w+", text.lower()), ""]) for text in texts]

    items = pd.read_parquet(f"{corpus_dir}/benchmark.parquet")
    item_texts = dict(zip(items.item_id, normalize(items.text)))
    texts = zip(corpus.doc_id, normalize(corpus.text))
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id in item_texts
        if item_texts[item_id] in text
    }
    report_df = queries.benchmark_contamination(spark, corpus_dir)
    assert (
        expected and set(collect_multiset(report_df, "doc_id", "item_id")) == expected
    )
