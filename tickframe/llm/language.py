"""Nearest-centroid language identification, with several TF-IDF centroids per language.

Each text is represented by the character n-grams of its words, hashed to a fixed number of features,
weighted by sublinear TF-IDF and L2-normalised. Multiple centroids let one language cover several
scripts or registers. Texts that are far from every centroid are rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    median,
    percentile,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from tickframe.llm.corpus import stored, text_or_empty, with_struct_fields
from tickframe.llm.shingles import mix64
from tickframe.llm.tasks import (
    all_characters,
    apply_arrow_udf,
    code_points,
    cache_per_worker,
    run_starts,
    to_lists,
)
from tickframe.operators.skew import join_lookup, last_n_per_key
from tickframe.schemas import BOOLEAN, DOUBLE, LONG, STRING, struct_of

UNDETERMINED = "und"
NUM_FEATURES = 1 << 16
MAX_NGRAM_LENGTH = 4

_PREDICTION_SCHEMA = struct_of(lang_pred=STRING, score=DOUBLE, rejected=BOOLEAN)
_PROFILE_SCHEMA = struct_of(
    lang=STRING,
    centroids=BinaryType(),
    members=ArrayType(LONG),
    cosines=ArrayType(DOUBLE),
)
_FIT_SCHEMA = struct_of(lang=STRING, text_hash=LONG, size=LONG, cosine=DOUBLE)
# A row holds a text's LSH bands or, if lang is null, a feature and its per-partition document count.
_SIGNATURE_SCHEMA = struct_of(
    lang=STRING, text_hash=LONG, keys=ArrayType(LONG), n_docs=LONG
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_ROUNDS = 10
_MIN_CLUSTER_SIZE = 20
_COSINE_DECIMALS = 4

_SHINGLE_LENGTH = 16
# The first shingle hash above each pivot is a MinHash value, and each column forms one LSH band.
_MINHASH_PIVOTS = (np.arange(64, dtype=np.uint32) << 26).reshape(4, -1)
_NUM_BANDS = _MINHASH_PIVOTS.shape[1]

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids, one per column, each with its language and similarity baseline.

    The expected cosine similarity between a text of ``n`` n-grams and its centroid is
    ``(spread + noise / n) ** -0.5``. Shorter texts have more sampling noise, so they score lower.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    spread: np.ndarray
    noise: np.ndarray


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Every other step uses one representative
    per near-duplicate cluster. Each language's centroids are fitted on a hash-based sample of at
    most ``sample_per_language`` untruncated representatives, and its similarity baseline is fitted
    on all of them. If no rows qualify, the model has no languages.

    Every worker holds all centroids, at 256 KiB each, so more than ``max_languages`` distinct
    ``lang`` values raise a ``ValueError``.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    keys = ["lang", "text_hash"]
    texts = labelled.select("lang", xxhash64("text").alias("text_hash"), "text")
    idf, representatives = _compute_idf_and_representatives(texts)
    language_counts = stored(representatives.groupBy("lang").count(), "language-sizes")
    if (num_languages := language_counts.count()) > max_languages:
        raise ValueError(
            f"lang has {num_languages} values; mend it or raise max_languages"
        )
    # The check above bounds the size of everything collected or broadcast below.
    sampled_keys = _sample_by_language(
        representatives.join(broadcast(language_counts), "lang"), sample_per_language
    )
    sample = join_lookup(texts, sampled_keys, keys).dropDuplicates(keys)
    get_vectorizer = cache_per_worker(docs.sparkSession, Vectorizer, idf)

    def build_profile(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        vectors = tuple(
            get_vectorizer().unit_vector(text.as_py())[0] for text in group["text"]
        )
        centroids, cosines = _spherical_kmeans(vectors, centroids_per_language)
        row = [
            group["lang"][:1],
            [centroids.tobytes()],
            [group["text_hash"].to_numpy()],
            [cosines],
        ]
        return pa.table(row, schema=to_arrow_schema(_PROFILE_SCHEMA))

    # Only one row per language is collected to the driver.
    profiles = sorted(
        sample.groupBy("lang").applyInArrow(build_profile, _PROFILE_SCHEMA).collect()
    )
    similarities = (
        _compute_centroid_similarities(texts, idf, profiles)
        .dropDuplicates(keys)
        .join(representatives, keys, "semi")
    )
    baselines = {
        row.lang: row
        for row in _fit_similarity_baselines(
            stored(similarities, "language-fits")
        ).collect()
    }
    profile_centroids = [
        (row, centroid)
        for row in profiles
        for centroid in np.frombuffer(row.centroids, np.float32).reshape(
            -1, NUM_FEATURES
        )
    ]
    return LanguageModel(
        idf,
        np.array([centroid for _, centroid in profile_centroids], np.float32)
        .reshape(-1, NUM_FEATURES)
        .T.copy(),
        [row.lang for row, _ in profile_centroids],
        np.array([baselines[row.lang].spread for row, _ in profile_centroids]),
        np.array([baselines[row.lang].noise for row, _ in profile_centroids]),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, the cosine similarity ``score`` and ``rejected``, using only the full ``text``.

    ``lang_pred`` is the language of the nearest centroid, with ties broken by name. A text is
    rejected if its score is below ``min_similarity_ratio`` times the expected score for its length
    and language. A text that is null or has no letters is labelled ``und``, scores 0 and is
    rejected. A model with no languages labels all other texts ``und`` too, but does not reject them
    because there are no centroids to compare against.

    Rows are processed independently, and empty input returns no rows. Existing columns with these
    three names are overwritten; all others pass through.
    """

    def init_worker_state(model_fields: dict) -> tuple[Vectorizer, LanguageModel]:
        return Vectorizer(model_fields["idf"]), LanguageModel(**model_fields)

    get_worker_state = cache_per_worker(
        docs.sparkSession, init_worker_state, vars(model)
    )

    def predict(text: str) -> tuple[str, float, bool]:
        vectorizer, worker_model = get_worker_state()
        (features, weights), ngram_count = vectorizer.unit_vector(text)
        if not ngram_count or not worker_model.languages:
            return UNDETERMINED, 0.0, not ngram_count
        cosines = weights @ worker_model.centroids.take(features, axis=0)
        nearest = cosines.argmax()
        expected_score = (
            worker_model.spread[nearest] + worker_model.noise[nearest] / ngram_count
        ) ** -0.5
        score = min(float(cosines[nearest]), 1.0)
        return (
            worker_model.languages[nearest],
            score,
            bool(score < min_similarity_ratio * expected_score),
        )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(predict, texts.to_pylist()),
            pa.struct(to_arrow_schema(_PREDICTION_SCHEMA)),
        )

    return with_struct_fields(
        docs,
        apply_arrow_udf(predict_batch, _PREDICTION_SCHEMA, text_or_empty()),
        _PREDICTION_SCHEMA.names,
    )


class Vectorizer:
    """Converts text to hashed n-grams of 2 to ``MAX_NGRAM_LENGTH`` lowercase letters and spaces."""

    def __init__(self, idf: np.ndarray | None = None) -> None:
        self._idf = idf
        self._is_letter = np.strings.isalpha(all_characters())

    def counts(self, text: str) -> SparseVector:
        """Return the indices of the features in the text and their term frequencies."""
        features = _hash_ngrams(self.symbols(text))
        features.sort()
        starts = run_starts(features)
        return (
            features.take(starts),
            np.append(starts[1:], len(features))[: len(starts)] - starts,
        )

    def unit_vector(self, text: str) -> tuple[SparseVector, int]:
        """Return the L2-normalised TF-IDF vector and the total n-gram count."""
        features, counts = self.counts(text)
        weights = (1 + np.log(counts.astype(np.float32))) * self._idf.take(features)
        return (features, weights / np.sqrt(weights @ weights)), int(counts.sum())

    def symbols(self, text: str) -> np.ndarray:
        """Encode the lowercased text as integers, collapsing each run of non-letters to one space."""
        char_codes = code_points(f" {text.lower()} ")
        is_letter = self._is_letter.take(char_codes)
        keep_mask = is_letter.copy()
        keep_mask[1:] |= is_letter[:-1]
        keep_mask[0] = True
        return (char_codes * is_letter).compress(keep_mask) + np.uint32(1)


def _hash_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Hash each n-gram to a feature index."""
    hashes = symbols * _HASH_MULTIPLIER
    ngram_hashes = []
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ symbols[length:]
        ) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) // np.uint32((1 << 32) // NUM_FEATURES)


def _minhash_signature(symbols: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature over character shingles. Near-duplicates share most of its values."""
    padding = np.zeros(max(_SHINGLE_LENGTH - len(symbols), 0), np.uint32)
    hashes = np.concatenate([symbols, padding]) * _HASH_MULTIPLIER
    length = 1
    while length < _SHINGLE_LENGTH:
        hashes = (
            hashes[:-length] ^ (hashes[:-length] >> 15) ^ hashes[length:]
        ) * _HASH_MULTIPLIER
        length *= 2
    hashes.sort()
    return hashes.take(hashes.searchsorted(_MINHASH_PIVOTS), mode="wrap")


def _lsh_bands(signatures: list[np.ndarray]) -> pa.Array:
    """Hash each signature into LSH bands.

    Near-duplicates almost always share a band; texts with only one line in common rarely do.
    """
    bands = np.arange(_NUM_BANDS, dtype=np.uint64)
    for band_row in (
        np.array(signatures, "u8").reshape(-1, *_MINHASH_PIVOTS.shape).swapaxes(0, 1)
    ):
        bands = mix64(bands + band_row)
    return to_lists(
        bands.ravel().view("i8"), _NUM_BANDS * np.arange(len(signatures) + 1)
    )


def _compute_idf_and_representatives(texts: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Return IDF weights, and the ``lang`` and ``text_hash`` of one text per near-duplicate cluster.

    A representative has the highest hash in all of its LSH buckets. Both results take a single pass.
    """
    get_vectorizer = cache_per_worker(texts.sparkSession, Vectorizer)
    schema = to_arrow_schema(_SIGNATURE_SCHEMA)

    def compute_bands_and_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra entry after the last feature holds the total document count.
        doc_counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[NUM_FEATURES] += batch.num_rows
            signatures = []
            for symbols in map(get_vectorizer().symbols, batch["text"].to_pylist()):
                # NumPy increments a repeated index only once, so each feature counts once per document.
                doc_counts[_hash_ngrams(symbols).astype(np.intp)] += 1
                signatures.append(_minhash_signature(symbols))
            columns = [
                batch["lang"],
                batch["text_hash"],
                _lsh_bands(signatures),
                pa.nulls(batch.num_rows),
            ]
            yield pa.record_batch(columns, schema=schema)
        indices = np.flatnonzero(doc_counts)
        features = to_lists(indices, np.arange(len(indices) + 1))
        nulls = pa.nulls(len(indices))
        yield pa.record_batch(
            [nulls, nulls, features, doc_counts[indices]], schema=schema
        )

    is_feature = isnull("lang")
    aggregated = (
        texts.mapInArrow(compute_bands_and_counts, _SIGNATURE_SCHEMA)
        .withColumn("key", explode("keys"))
        .groupBy("lang", "key")
        .agg(F.max("text_hash").alias("text_hash"), F.sum("n_docs").alias("n_docs"))
        .groupBy("lang", coalesce("text_hash", "key").alias("key"))
        .agg(count("*").alias("bands_won"), F.sum("n_docs").alias("n_docs"))
    )
    filtered = stored(
        aggregated.where(is_feature | (col("bands_won") == _NUM_BANDS)),
        "language-tallies",
    )
    feature_counts = filtered.where(is_feature).toArrow()
    doc_counts = np.zeros(NUM_FEATURES + 1)
    doc_counts[feature_counts["key"].to_numpy()] = feature_counts["n_docs"].to_numpy()
    idf = (
        1 + np.log((1 + doc_counts[NUM_FEATURES]) / (1 + doc_counts[:NUM_FEATURES]))
    ).astype(np.float32)
    return idf, filtered.where(~is_feature).select(
        "lang", col("key").alias("text_hash")
    )


def _sample_by_language(texts: DataFrame, sample_size: int) -> DataFrame:
    """Select the ``sample_size`` texts with the highest sampling hash (``draw``) in each language.

    Hashes are uniform, so each language's ``count`` gives a cutoff that keeps about twice the sample
    size. Only those rows are ranked, which bounds the task size however large the language is.
    """
    # The maximum hash of a large cluster is biased high; rehash so all clusters are equally likely.
    hashed = texts.withColumn("draw", xxhash64("text_hash"))
    is_candidate = (0.5 - col("draw") / 2.0**64) * col("count") <= 2 * sample_size + 40
    return last_n_per_key(
        hashed.where(is_candidate).drop("count"), ["lang"], "draw", sample_size
    )


def _spherical_kmeans(
    vectors: tuple[SparseVector, ...], num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means, returning centroids and each vector's leave-one-out cosine similarity."""
    num_clusters = max(1, min(num_clusters, len(vectors) // _MIN_CLUSTER_SIZE))
    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(_CLUSTERING_ROUNDS):
        active_clusters, prev_labels = np.unique(labels, return_inverse=True)
        sums = np.zeros((len(active_clusters), NUM_FEATURES))
        for (features, weights), cluster in zip(vectors, prev_labels):
            sums[cluster, features] += weights
        norms = np.maximum(np.linalg.norm(sums, axis=1), 1e-9)
        dot_products = np.array(
            [sums[:, features] @ weights for features, weights in vectors]
        )
        labels = (dot_products / norms).argmax(axis=1)
        if np.array_equal(labels, prev_labels):
            break
    # Exclude each vector from its own centroid, since unseen texts do not contribute to it either.
    assigned_dots = dot_products[np.arange(len(vectors)), prev_labels]
    leave_one_out_norms = np.sqrt(
        np.maximum(norms[prev_labels] ** 2 - 2 * assigned_dots + 1, 1)
    )
    return (sums / norms[:, None]).astype(np.float32), (
        assigned_dots - 1
    ) / leave_one_out_norms


def _compute_centroid_similarities(
    texts: DataFrame, idf: np.ndarray, profiles: list[Row]
) -> DataFrame:
    """Return each text's n-gram count (``size``) and ``cosine`` to its language's nearest centroid.

    Texts used to fit a centroid get their leave-one-out similarity instead.
    """

    def init_worker_state(
        idf: np.ndarray, profiles: list[Row]
    ) -> tuple[Vectorizer, dict, dict]:
        centroids = {
            row.lang: np.frombuffer(row.centroids, np.float32)
            .reshape(-1, NUM_FEATURES)
            .T.copy()
            for row in profiles
        }
        member_cosines = {
            row.lang: dict(zip(row.members, row.cosines)) for row in profiles
        }
        return Vectorizer(idf), centroids, member_cosines

    get_worker_state = cache_per_worker(
        texts.sparkSession, init_worker_state, idf, profiles
    )

    def score_text(lang: str, text_hash: int, text: str) -> tuple[str, int, int, float]:
        vectorizer, centroids, member_cosines = get_worker_state()
        (features, weights), ngram_count = vectorizer.unit_vector(text)
        max_cosine = float((weights @ centroids[lang].take(features, axis=0)).max())
        return (
            lang,
            text_hash,
            ngram_count,
            member_cosines[lang].get(text_hash, max_cosine),
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [score_text(**row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(to_arrow_schema(_FIT_SCHEMA)))
            )

    return texts.mapInArrow(score_batches, _FIT_SCHEMA)


def _fit_similarity_baselines(similarities: DataFrame) -> DataFrame:
    """Fit ``cosine ** -2 = spread + noise / size``, using medians for robustness to outliers.

    Each language's slope is estimated from the longest and shortest thirds of its texts.
    """

    def median_distance(cosine: Column) -> Column:
        # An exact median keeps a count per distinct value; rounding bounds the cardinality.
        return median(F.round(cosine, _COSINE_DECIMALS)) ** -2

    def aggregate_by_language(
        df: DataFrame, output_col: str, agg_expr: Column
    ) -> DataFrame:
        return df.groupBy("lang").agg(agg_expr.alias(output_col))

    size = col("size")
    cosine = greatest("cosine", lit(1e-3))
    inverse_size = 1 / greatest(size, lit(1))
    tertiles = aggregate_by_language(
        similarities, "thirds", percentile(size, [1 / 3, 2 / 3])
    )
    is_short = size <= col("thirds")[0]
    is_long = size >= col("thirds")[1]
    delta_y = median_distance(when(is_short, cosine)) - median_distance(
        when(is_long, cosine)
    )
    delta_x = median(when(is_short, inverse_size)) - median(when(is_long, inverse_size))
    slope = greatest(try_divide(delta_y, delta_x), lit(0.0))
    noise = aggregate_by_language(
        similarities.join(broadcast(tertiles), "lang"), "noise", slope
    )
    denoised_cosine = (
        greatest(cosine**-2 - col("noise") * inverse_size, lit(1.0)) ** -0.5
    )
    return (
        similarities.join(broadcast(noise), "lang")
        .groupBy("lang", "noise")
        .agg(median_distance(denoised_cosine).alias("spread"))
    )
