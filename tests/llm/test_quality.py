"""Tests for the compression-based quality classifier's accuracy and calibration on held-out labels."""

import math
from itertools import pairwise

import pandas as pd
import pytest
import zstandard
from pyspark.sql.functions import explode, lit

from tests.llm.support import EDGE_CASE_ROWS
from tickframe.llm import queries
from tickframe.llm.corpus import LABELS_SCHEMA, read_corpus
from tickframe.llm.quality import fit_quality_model, score_quality
from tickframe.session import create_local_df


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return queries.quality_scores(spark, corpus_dir).toPandas().sort_values("doc_id")


def test_held_out_accuracy_and_calibration(scores, corpus_dir):
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{corpus_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.93
    assert (held_out.predicted[held_out.quality == 0] == 0).mean() > 0.7
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.04


def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, corpus, corpus_dir, scores, tmp_path
):
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    labels.loc[labels.doc_id.isin(scores.doc_id[scores.held_out]), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    corpus[::-1].assign(lang="x", source="y").to_parquet(tmp_path / "documents.parquet")
    new_scores = (
        queries.quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert new_scores.score.tolist() == scores.score.tolist()


def test_heavily_duplicated_text_does_not_affect_scores(
    spark, corpus, corpus_dir, scores, tmp_path
):
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    source_doc_id = (
        scores[~scores.held_out].merge(labels).query("quality == 1").doc_id.iloc[0]
    )
    for name, table in (("labels", labels), ("documents", corpus)):
        duplicates = pd.concat([table[table.doc_id == source_doc_id]] * 4000).assign(
            doc_id=range(-4000, 0)
        )
        pd.concat([table, duplicates]).to_parquet(tmp_path / f"{name}.parquet")
    new_scores = (
        queries.quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert new_scores.score[4000:].tolist() == scores.score.tolist()


def test_scores_match_direct_compression(spark, corpus_dir):
    def get_compressed_size(text, dictionary):
        options = {"write_dict_id": False, "write_content_size": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        n_chunks = math.ceil(len(text) / 1024)
        boundaries = [len(text) * i // n_chunks for i in range(n_chunks + 1)]
        return sum(
            len(compressor.compress(text[start:end]))
            for start, end in pairwise(boundaries)
        )

    docs = read_corpus(spark, corpus_dir)
    model = fit_quality_model(
        docs, read_corpus(spark, corpus_dir, "labels"), sample_per_label=100
    )
    for row in score_quality(docs, model).collect():
        text = row.text.encode()
        advantage = (
            get_compressed_size(text, model.bad) - get_compressed_size(text, model.good)
        ) / len(text)
        expected = 1 / (1 + math.exp(-model.slope * advantage - model.intercept))
        assert (row.advantage, row.score) == pytest.approx((advantage, expected))


def test_end_of_long_text_affects_score(spark, corpus_dir, corpus, scores):
    model = fit_quality_model(
        read_corpus(spark, corpus_dir), read_corpus(spark, corpus_dir, "labels")
    )
    ranked = corpus.merge(scores).query("n_chars > 1000").sort_values("score").text
    texts = explode(
        lit([ranked.iloc[-1] * 50, ranked.iloc[-1] * 5 + ranked.iloc[0] * 200])
    )
    high_quality, low_quality = score_quality(
        spark.range(1).select(texts.alias("text")), model
    ).collect()
    assert high_quality.score > 0.9 and low_quality.score < 0.1


@pytest.mark.parametrize(
    ("marks", "low", "high"),
    [
        ([], 0.5, 0.5),
        ([(4, 1), (4, 1), (None, 0), (2, None)], 0.6, 1),
        ([(1, 0), (5, 0), (5, 1)], 0, 1),
    ],
)
def test_handles_edge_case_rows_and_few_labels(spark, odd, empty, marks, low, high):
    model = fit_quality_model(
        odd,
        create_local_df(
            spark, [(*label_row, None) for label_row in marks], LABELS_SCHEMA
        ),
    )
    rows = score_quality(odd, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        low <= row.score <= high for row in rows
    )
    assert {row.advantage for row in rows if not row.text} == {0}
    assert score_quality(empty, model).collect() == []
