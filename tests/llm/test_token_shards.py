"""Tests for wavelet matrices against NumPy arrays, and for lossless round trips of token shards."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    frozen,
    reference_token_ids,
)
from tickframe.llm import queries
from tickframe.llm.token_shards import write_shards
from tickframe.llm.tokenizing import BYTE_BPE, TokenizerFile
from tickframe.llm.wavelet import WaveletMatrix


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.load(BYTE_BPE)


@pytest.mark.parametrize("length", [0, 1, 64, 1023, 1024, 5000])
@pytest.mark.parametrize("limit", [1, 3, 257, 50_257, 200_000])
def test_wavelet_matrix_queries_match_numpy(length, limit):
    ids = np.random.default_rng([length, limit]).zipf(1.2, length) % limit
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_tokens = np.array([*ids[:5], 0, limit - 1, 4 * limit, -1], np.int64)
    assert matrix.count(query_tokens).tolist() == [
        (ids == token).sum() for token in query_tokens
    ]
    for token in query_tokens.tolist():
        assert matrix.locate(token).tolist() == np.flatnonzero(ids == token).tolist()


def test_edge_case_rows_round_trip_and_support_token_queries(odd, tokenizer, tmp_path):
    shards = write_shards(
        odd, f"{tmp_path}/shards", tokenizer, end_id=2, shard_tokens=4
    )
    docs = shards.documents().orderBy("start").collect()
    expected = [
        frozen((doc_id, [*reference_token_ids(tokenizer, text), 2]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(frozen((doc.doc_id, doc.token_ids)) for doc in docs) == Counter(
        expected
    )
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [doc.doc_id for doc in docs] == [None, None, *non_null_ids]
    assert [doc.start for doc in docs] == [
        0,
        *np.cumsum([doc.n_tokens for doc in docs[:-1]]),
    ]

    flattened = [
        (doc.doc_id, *indexed_token)
        for doc in docs
        for indexed_token in enumerate(doc.token_ids)
    ]
    token_rows = [(position, *rest) for position, rest in enumerate(flattened)]
    query_tokens = [2, token_rows[-2][3], 50_000]
    counts = Counter(row[3] for row in token_rows)
    assert dict(shards.counts(query_tokens).collect()) == {
        token: counts[token] for token in query_tokens
    }
    assert sorted(shards.occurrences(query_tokens).collect()) == [
        row for row in token_rows if row[3] in query_tokens
    ]
    assert sorted(shards.tokens_between(3700, 3900).collect()) == token_rows[3700:3900]


def test_empty_table_writes_no_shards_and_overwrite_is_rejected(
    empty, tokenizer, tmp_path
):
    assert (
        write_shards(empty, f"{tmp_path}/shards", tokenizer, 2).documents().collect()
        == []
    )
    with pytest.raises(Exception, match="already exists"):
        write_shards(empty, f"{tmp_path}/shards", tokenizer, 2)


def test_corpus_shard_index_matches_reference(spark, corpus_dir, corpus, tokenizer):
    expected, start = Counter(), 0
    for doc_id, text in sorted(zip(corpus.doc_id, corpus.text)):
        ids = np.array([*reference_token_ids(tokenizer, text), 2], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert (
        collect_multiset(queries.token_shard_index(spark, corpus_dir), "*") == expected
    )
