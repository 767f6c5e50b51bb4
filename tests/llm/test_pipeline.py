"""Tests for each pipeline stage on the sample corpus, with one synthetic case per stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    reference_token_ids,
)
from tickframe.llm.corpus import DOCUMENTS_SCHEMA, RollingCheckpoint, stored
from tickframe.llm.tokenizing import WORD_BPE, TokenizerFile


def test_each_stage_is_applied_and_preserves_clean_text(spark, corpus_dir, corpus):
    words = " ".join(corpus.query("lang == 'en'").text[:60]).lower().split()
    first, second, third = (
        " ".join(filter(str.isalpha, words[offset::50])) for offset in range(3)
    )
    passage = pd.read_parquet(f"{corpus_dir}/benchmark.parquet").text[0]
    cases = {
        "clean": (-1, first),
        "language_id": (-2, "совсем другой язык " * 20),
        "ngram_jaccard_join": (10**6, f"{first} the"),
        "benchmark_decontamination": (-4, f"{second} {passage}"),
        "private": (-5, f"{third} someone@example.org"),
    }
    rows = [*corpus.itertuples(index=False), *EDGE_CASE_ROWS, *cases.values()]
    docs, remaining_cases = documents(spark, rows), set(cases)
    for name, stage in corpus_pipeline.STAGES:
        assert (
            name == "language_id"
            or docs.dtypes == documents(spark, []).dtypes[: len(DOCUMENTS_SCHEMA)]
        )
        docs = stored(stage(spark, docs, corpus_dir), name)
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        if name == "language_id":
            assert all(row.text and row.text.strip() for row in docs.collect())
        remaining_cases -= {name}
        assert {
            case for case, (doc_id, _) in cases.items() if doc_id in rows_by_id
        } == remaining_cases

    tokenizer = TokenizerFile.load(WORD_BPE)
    assert (rows_by_id[-1].token_ids, rows_by_id[-1].lang) == (
        reference_token_ids(tokenizer, first),
        "en",
    )
    assert rows_by_id[-5].token_ids == reference_token_ids(
        tokenizer, f"{third} <EMAIL>"
    )
    assert len(rows_by_id) > 0.75 * len(corpus)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_edge_case_rows_and_extra_columns(
    spark, corpus_dir, odd, name
):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd, corpus_dir)
    if name == "bpe_encoding":
        tokenizer = TokenizerFile.load(WORD_BPE)
        expected = [
            (doc_id, tuple(reference_token_ids(tokenizer, text)))
            for doc_id, text in EDGE_CASE_ROWS
        ]
        assert collect_multiset(result, "doc_id", "token_ids") == Counter(expected)
    else:
        expected_rows = (
            set(EDGE_CASE_ROWS) if name == "ngram_jaccard_join" else EDGE_CASE_ROWS
        )
        assert result.columns == DOCUMENTS_SCHEMA.names and collect_multiset(
            result, "doc_id", "text"
        ) == Counter(expected_rows)


def test_rolling_checkpoint_retains_only_latest_table(spark):
    checkpoint = RollingCheckpoint(spark, "test")
    first_df = checkpoint.store(spark.range(3))
    (checkpoint_dir,) = {
        Path(urlparse(file).path).parents[1] for file in first_df.inputFiles()
    }
    assert (
        checkpoint.store(first_df.where("id > 0")).count() == 2
        and len(list(checkpoint_dir.iterdir())) == 1
    )


def test_empty_corpus_returns_no_rows(spark, corpus_dir, empty, tmp_path):
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    pd.read_parquet(f"{corpus_dir}/benchmark.parquet").to_parquet(
        tmp_path / "benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
