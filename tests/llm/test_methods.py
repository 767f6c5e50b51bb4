"""Reference tests for credential linking, anchor similarity and language centroids. All credentials are fake."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col

from tests.llm.support import collect_multiset, documents, random_text
from tickframe.llm import credentials, language, syncmers


def reference_spans(text, max_distance):
    """Yield the expected spans by comparing all pairs of credential parts."""
    scope_boundaries = [
        match.start() for match in regex.finditer(credentials.SCOPE_DELIMITER, text)
    ]
    parts = sorted(
        (
            match.start(),
            i,
            match.end(),
            sum(offset <= match.start() for offset in scope_boundaries),
            detector,
        )
        for i, detector in enumerate(
            credentials.STRONG_DETECTORS + credentials.WEAK_DETECTORS
        )
        for match in regex.finditer(detector.pattern, text)
        if len(match[detector.value_group]) >= detector.min_length
    )
    for start, _, end, scope, detector in parts:
        linked_roles, is_covered = set(), False
        for other_start, _, other_end, other_scope, other in parts:
            if (
                other_scope == scope
                and other_start <= end + max_distance
                and start <= other_end + max_distance
            ):
                is_covered |= (
                    not other.needs and other_start <= start and end <= other_end
                )
                if other.role != detector.role and (
                    not other.needs or detector.role in other.needs
                ):
                    linked_roles.add(other.role)
        if not detector.needs or (
            linked_roles.intersection(detector.needs) and not is_covered
        ):
            yield detector.kind, start, end, detector.role, tuple(sorted(linked_roles))


def test_credential_linking_matches_pairwise_reference(spark):
    fragments = [
        "user=ann",
        "pwd: abc",
        "password=longenough1",
        "host=db.local",
        "AKIA" + "B" * 14,
    ]
    fragments += [
        "ftp://a:b@c.org",
        "aB3" * 8,
        "f0" * 16,
        "\n\n",
        "\n[next]\n",
        "filler text " * 2,
    ]
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(200)
    ]
    expected = Counter(
        (doc_id, tuple(reference_spans(text, 30))) for doc_id, text in rows
    )
    assert (
        collect_multiset(
            credentials.find_secrets(documents(spark, rows), reach=30), "*"
        )
        == expected
    )


def test_similarity_counts_anchors_with_zero_or_shared_shift(spark):
    rng = random.Random(5)
    passages = [random_text(count, count) for count in range(8, 20)]
    pairs = [[" ".join(rng.choices(passages, k=5)) for _ in "lr"] for _ in range(60)]
    anchor_cols = [syncmers.anchors(col(side)).alias(side) for side in "lr"]
    anchors_df = spark.createDataFrame(pairs, ["l", "r"]).select(anchor_cols)
    for left, right, similarity in anchors_df.select(
        "*", syncmers.anchor_similarity(*map(col, "lr"))
    ).collect():
        left, right = dict(left), dict(right)
        shifts = Counter(right[key] - left[key] for key in left.keys() & right.keys())
        match_count = sum(
            count for shift, count in shifts.items() if shift == 0 or count > 1
        )
        assert similarity == pytest.approx(match_count / len(left | right))


def test_language_predictions_match_unhashed_ngram_centroids(spark, corpus):
    def count_ngrams(text):
        padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        sizes = range(2, language.MAX_NGRAM_LENGTH + 1)
        return Counter(
            padded[i : i + n] for n in sizes for i in range(len(padded) - n + 1)
        )

    def l2_normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    # Exclude near-duplicates, which the model would count only once.
    texts, shingle_counts = corpus.query("300 < n_chars < 900"), Counter()
    for text in texts.text:
        shingle_counts.update({text[i : i + 60] for i in range(len(text) - 60)})
    is_unique = [
        max(shingle_counts[text[i : i + 60]] for i in range(200)) == 1
        for text in texts.text
    ]
    texts = texts[is_unique].groupby("lang").head(15)
    doc_ngrams = [count_ngrams(text) for text in texts.text]
    counts = np.array(
        [
            [ngram_counts[ngram] for ngram_counts in doc_ngrams]
            for ngram in set().union(*doc_ngrams)
        ]
    ).T
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    vectors = l2_normalize((counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf)
    langs = sorted(set(texts.lang))
    cosines = (
        vectors
        @ l2_normalize(
            np.array([vectors[texts.lang == lang].sum(0) for lang in langs])
        ).T
    )

    docs = documents(spark, texts[["doc_id", "text", "lang"]].values.tolist())
    model = language.fit_language_model(docs, centroids_per_language=1)
    predictions = language.identify_languages(docs, model).toPandas()
    assert predictions.lang_pred.tolist() == [
        langs[best_idx] for best_idx in cosines.argmax(axis=1)
    ]
    assert predictions.score.tolist() == pytest.approx(
        cosines.max(axis=1).tolist(), abs=0.05
    )
