"""Test language identification for held-out accuracy and rejection behavior."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tickframe.llm import language, queries
from tickframe.llm.corpus import read_corpus
from tickframe.llm.language import fit_language_model, identify_languages


@pytest.fixture(scope="module")
def without_spanish(spark, corpus_dir):
    return fit_language_model(read_corpus(spark, corpus_dir).where("lang != 'es'"))


def test_held_out_accuracy_and_false_rejection_rate(spark, corpus_dir, corpus):
    predictions = queries.document_languages(spark, corpus_dir).toPandas().merge(corpus)
    assert len(predictions) == len(corpus) and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97
    high_quality = predictions.merge(
        pd.read_parquet(f"{corpus_dir}/labels.parquet").query("quality == 1")
    )
    assert high_quality.rejected.mean() < 0.005


def test_rejects_unknown_language(spark, corpus_dir, without_spanish):
    assert without_spanish.languages.count("en") > 1
    np.testing.assert_allclose(
        np.linalg.norm(without_spanish.centroids, axis=0), 1, rtol=1e-3
    )
    predictions = identify_languages(
        read_corpus(spark, corpus_dir), without_spanish
    ).toPandas()
    rejection_rates = predictions.groupby("lang").rejected.mean()
    assert rejection_rates["es"] > 0.85 and rejection_rates.drop("es").max() < 0.05


@pytest.mark.parametrize(("share", "edits"), [(1 / 3, 1), (0.9, 3)])
def test_near_duplicates_do_not_cause_false_rejections(
    spark, corpus_dir, corpus, share, edits
):
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    high_quality = corpus.merge(labels.query("quality == 1"))
    words = (
        high_quality.query("lang == 'es' and n_chars > 2000").text.iloc[0].split()[:200]
    )
    rows = list(zip(corpus.doc_id, corpus.text, corpus.lang))
    # Generate synthetic near duplicates by replacing a few words with random ones.
    for i in range(round(len(corpus) * share / (1 - share))):
        variant = list(words)
        positions = random.Random(i).sample(range(len(words)), edits)
        for pos, word in zip(positions, random_text(edits, i).split()):
            variant[pos] = word
        rows.append((-1 - i, " ".join(variant), "es"))
    docs = documents(spark, rows)
    model = fit_language_model(docs)
    predictions = (
        identify_languages(docs, model).select("doc_id", "rejected").toPandas()
    )
    assert predictions.merge(corpus.query("lang == 'es'")).rejected.mean() < 0.05
    assert not predictions.merge(high_quality.query("lang == 'es'")).rejected.any()
    assert model.noise[model.languages.index("es")] > 500


def test_noise_estimate_uses_out_of_sample_texts(spark, corpus_dir):
    # A single text cannot show that shorter texts lie further from the centroid.
    model = fit_language_model(read_corpus(spark, corpus_dir), sample_per_language=1)
    assert (model.noise > 0).all()


def test_document_frequencies_count_every_labelled_row_once(spark):
    texts = [random_text(30, seed % 7) for seed in range(20)] + ["la la la la"]
    docs = documents(spark, [(i, text, "ab"[i % 2]) for i, text in enumerate(texts)])
    vectorizer = language.Vectorizer()
    features = np.concatenate([vectorizer.counts(text)[0] for text in texts])
    frequencies = np.bincount(features, minlength=language.NUM_FEATURES)
    expected = 1 + np.log((1 + len(texts)) / (1 + frequencies))
    np.testing.assert_allclose(fit_language_model(docs).idf, expected, rtol=1e-6)
    with pytest.raises(ValueError, match="2 values"):
        fit_language_model(docs, max_languages=1)


@pytest.mark.parametrize("wanted", [1, 200])
def test_stratified_sample_matches_full_ranking(spark, wanted):
    is_rare = col("id") < 30
    texts_df = spark.range(20_030).select(
        when(is_rare, "rare").otherwise("common").alias("lang"),
        col("id").alias("text_hash"),
        when(is_rare, 30).otherwise(20_000).alias("count"),
    )
    ranked = (
        texts_df.withColumn("draw", xxhash64("text_hash"))
        .toPandas()
        .sort_values("draw")
    )
    sampled = language._sample_by_language(texts_df, wanted).toPandas()
    assert sorted(sampled.text_hash) == sorted(
        ranked.groupby("lang").tail(wanted).text_hash
    )


def test_handles_edge_cases_and_empty_input(spark, empty, without_spanish):
    docs = documents(spark, [*EDGE_CASE_ROWS, (7, "12 + 3 = ½ 🙂"), (8, "汉")])
    rows = identify_languages(docs, without_spanish).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and {row.result for row in rows} == {
        "extra"
    }
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in without_spanish.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert identify_languages(empty, fit_language_model(empty)).collect() == []


def test_ties_break_alphabetically_and_empty_model_accepts_text_with_words(spark, odd):
    docs = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "aa"), (3, "42", "bb")]
    )
    tied_row = identify_languages(docs, fit_language_model(docs)).first()
    assert (tied_row.lang_pred, tied_row.rejected) == ("aa", False)
    undetermined_row = identify_languages(docs, fit_language_model(odd)).first()
    assert (undetermined_row.lang_pred, undetermined_row.rejected) == ("und", False)
