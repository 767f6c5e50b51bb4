"""Test BPE encoding and decoding against the tokenizers library and rank-based merging."""

import hashlib
import json
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    frozen,
    library,
    reference_token_ids,
    random_text,
)
from tickframe.llm import bpe, queries, tokenizing

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "\0",
    "'s",
    "'LL",
    "'",
]
EDGE_CASE_FRAGMENTS += [
    ".",
    "!",
    "<",
    "İ",
    "Σ",
    "é",
    "̸",
    "a",
    "aaa",
    "7",
    "🙂",
    "</w>",
    "the",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


@pytest.fixture(scope="module", params=[bpe.prefix_encoder, tokenizing.library_encoder])
def encoder(request, tokenizer):
    return request.param(tokenizer.definition)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@given(texts=st.lists(TEXTS, max_size=5))
@settings(max_examples=300, deadline=None, derandomize=True)
def test_token_ids_match_tokenizers_library(tokenizer, encoder, texts):
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer):
    encoder = tokenizing.library_encoder(tokenizer.definition, remembered_bytes=2000)
    texts = [
        random_text(300, 1),
        "",
        random_text(300, 2),
        "x" * 5000,
        random_text(300, 1),
    ]
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_search_matches_rank_based_merging(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens[:12]), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {
        token: i for i, token in enumerate([*bpe.byte_alphabet(), *tokens[2:]])
    }
    table = bpe.MergeTable(
        {"vocab": vocabulary, "merges": merges, "end_of_word_suffix": None}
    )
    for _ in range(200):
        parts = rng.choices("ab", k=rng.randint(1, 20))
        actual = table.encode_piece("".join(parts))
        while mergeable_pairs := [
            pair for pair in zip(parts, parts[1:]) if pair in merges
        ]:
            pos = list(zip(parts, parts[1:])).index(
                min(mergeable_pairs, key=merges.index)
            )
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        assert actual == [vocabulary[part] for part in parts]


def test_round_trip_handles_edge_cases_and_empty_input(odd, empty, tokenizer):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = reference_token_ids(tokenizer, text)
        decoded = library(tokenizer).decode(ids, skip_special_tokens=False)
        expected[frozen((doc_id, ids, decoded, "extra"))] += 1
    round_trip_df = bpe.decode(bpe.encode(odd, tokenizer), tokenizer)
    assert (
        collect_multiset(round_trip_df, "doc_id", "token_ids", "decoded", "words")
        == expected
    )
    assert bpe.decode(bpe.encode(empty, tokenizer), tokenizer).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    ids = when(col("id") == 0, lit([64, None, 10**6, 172, 65]))
    decoded_df = bpe.decode(spark.range(2).withColumn("token_ids", ids), tokenizer)
    expected = [library(tokenizer).decode([64, 172, 65]), ""]
    assert [row.decoded for row in decoded_df.collect()] == expected


def test_rejects_unsupported_tokenizer(odd, tokenizer):
    definition = json.loads(tokenizer.definition)
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(odd, replace(tokenizer, definition=json.dumps(definition)))


def test_corpus_digests_match_reference(spark, corpus_dir, corpus):
    tokenizer = tokenizing.TokenizerFile.load(tokenizing.WORD_BPE)
    expected = Counter()
    for doc_id, text in zip(corpus.doc_id, corpus.text):
        ids = reference_token_ids(tokenizer, text)
        decoded = library(tokenizer).decode(ids, skip_special_tokens=False).encode()
        digests = [
            hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4"), decoded)
        ]
        expected[doc_id, len(ids), *digests] += 1
    assert collect_multiset(queries.bpe_round_trip(spark, corpus_dir), "*") == expected
