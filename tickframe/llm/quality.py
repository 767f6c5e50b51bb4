"""A compression-based text quality classifier.

One zstandard dictionary is trained on good text and one on bad text. A text's compression advantage
is the number of bytes that the good dictionary saves over the bad one, per input byte. Platt
scaling converts the advantage to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, desc, octet_length, tanh, xxhash64

from tickframe.llm.corpus import stored, text_or_empty
from tickframe.llm.tasks import apply_arrow_udf, cache_per_worker
from tickframe.schemas import BOOLEAN, DOUBLE, INT, LONG, struct_of
from tickframe.session import create_local_df

DICTIONARY_BYTES = 110 << 10
# Compress in blocks; otherwise back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 1024
_MIN_TRAINING_BYTES = 16 * BLOCK_BYTES
_COMPRESSION_LEVEL = 3
_NEWTON_STEPS = 100
_SPLIT_SCHEMA = struct_of(draw=LONG, quality=INT, for_dictionary=BOOLEAN)


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the logistic coefficients that map an advantage to a score."""

    bad: bytes
    good: bytes
    slope: float
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 4000,
    sample_bytes: int = 8 << 20,
) -> QualityModel:
    """Train a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Up to ``sample_per_label`` distinct texts per label are sampled by hash. About half of them, up
    to ``sample_bytes`` of whole texts, train that label's dictionary. The rest are used for
    calibration, weighted to match the class distribution of all labelled texts.

    Null labels and IDs are skipped. Texts are deduplicated within each label, regardless of ID.
    With no labelled rows every score is 0.5; with a single class, every score falls on that class's
    side of 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    text_hash = xxhash64(text_or_empty()).alias("draw")
    size = octet_length(text_or_empty()).alias("size")
    doc_stats = docs.select("doc_id", text_hash, size)
    labelled = stored(
        doc_stats.join(valid_labels.distinct(), "doc_id").drop("doc_id").distinct(),
        "labelled",
    )
    label_counts = dict(labelled.groupBy("quality").count().collect())

    # Everything collected or broadcast below is bounded by sample_per_label and sample_bytes.
    splits = []
    for label in label_counts:
        candidates = labelled.filter(col("quality") == label).orderBy(desc("draw"))
        splits += _assign_splits(
            candidates.limit(sample_per_label).collect(), sample_bytes
        )
    splits_df = broadcast(create_local_df(docs.sparkSession, splits, _SPLIT_SCHEMA))
    sample = docs.select(text_hash, text_or_empty().alias("text")).join(
        splits_df, "draw"
    )
    sample = stored(sample.dropDuplicates(["draw", "quality"]), "quality-sample")
    examples = sorted(
        sample.filter("for_dictionary").select("draw", "quality", "text").collect()
    )
    bad_dict, good_dict = (
        _train_dictionary([row.text for row in examples if row.quality == label])
        for label in (0, 1)
    )
    advantage = _compression_advantage(docs.sparkSession, bad_dict, good_dict)
    calibration_rows = sorted(
        sample.filter(~col("for_dictionary")).select(advantage, "quality").collect()
    )
    advantages, sample_labels = np.array(calibration_rows, float).reshape(-1, 2).T
    return QualityModel(
        bad_dict,
        good_dict,
        *_calibrate(advantages, sample_labels.astype(int), label_counts)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the compression ``advantage`` of the full ``text`` and a ``score`` from 0 to 1.

    A null or empty text has an advantage of 0 and is scored accordingly. Rows are processed
    independently. Existing columns with these two names are replaced; other columns pass through.
    """
    with_advantage = docs.withColumn(
        "advantage", _compression_advantage(docs.sparkSession, model.bad, model.good)
    )
    log_odds = model.slope * col("advantage") + model.intercept
    return with_advantage.withColumn("score", (1 + tanh(log_odds / 2)) / 2)


def _assign_splits(
    rows: list[Row], byte_budget: int
) -> Iterator[tuple[int, int, bool]]:
    """Assign texts with an even hash to the dictionary split if they fit the remaining budget."""
    for row in rows:
        for_dictionary = row.draw % 2 == 0 and row.size <= byte_budget
        byte_budget -= for_dictionary * row.size
        yield row.draw, row.quality, for_dictionary


def _compression_advantage(
    spark: SparkSession, bad_dict: bytes, good_dict: bytes
) -> Column:
    get_compressors = cache_per_worker(
        spark, lambda *dicts: list(map(_build_compressor, dicts)), bad_dict, good_dict
    )

    def compute_advantage(text: bytes) -> float:
        blocks = _split_into_blocks(text)
        bad_size, good_size = (
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in get_compressors()
        )
        return (bad_size - good_size) / max(len(text), 1)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_advantage, texts.cast(pa.large_binary()).to_pylist()),
            pa.float64(),
        )

    return apply_arrow_udf(process_batch, DOUBLE, text_or_empty())


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split ``text`` into nearly equal blocks of at most ``BLOCK_BYTES``."""
    num_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _train_dictionary(texts: list[str]) -> bytes:
    """Train a zstandard dictionary, repeating the samples if there are too few for the trainer."""
    blocks = [block for text in texts for block in _split_into_blocks(text.encode())]
    if not blocks:
        return b""
    blocks *= -(-_MIN_TRAINING_BYTES // sum(map(len, blocks)))
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
        write_content_size=False,
    )


def _calibrate(
    advantages: np.ndarray, labels: np.ndarray, label_counts: dict[int, int]
) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling; smoothed targets keep the slope finite."""
    sample_counts = np.bincount(labels, minlength=2)
    targets = np.array(
        [1 / (sample_counts[0] + 2), (sample_counts[1] + 1) / (sample_counts[1] + 2)]
    )[labels]
    total_counts = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    coefs = np.array([0, np.log((total_counts[1] + 1) / (total_counts[0] + 1))])
    if not sample_counts.all():
        return 0.0, float(coefs[1])
    weights = (total_counts / total_counts.sum() / sample_counts)[labels]
    features = np.column_stack([advantages, np.ones(len(advantages))])

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    for _ in range(_NEWTON_STEPS):
        scores = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (
            features.T * weights * scores * (1 - scores)
        ) @ features + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - scores)))
        coefs = min((coefs + step / 2**halvings for halvings in range(12)), key=loss)
    return float(coefs[0]), float(coefs[1])
