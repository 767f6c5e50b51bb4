"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the output of the previous one. All but the last return exactly the
``documents`` schema, so extra columns are dropped; empty input produces empty output.
Every stage processes texts without truncation and accepts null or duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tickframe.llm.corpus import (
    DOCUMENTS_SCHEMA,
    RollingCheckpoint,
    read_corpus,
    read_documents,
)
from tickframe.llm.decontamination import remove_contaminated
from tickframe.llm.jaccard import keep_one_per_class
from tickframe.llm.language import fit_language_model, identify_languages
from tickframe.llm.personal_data import fit_tagger, redact_personal_data
from tickframe.llm.queries import with_round_trip
from tickframe.llm.tokenizing import WORD_BPE, TokenizerFile


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in ``docs`` or contain no letters.

    This also drops null and empty texts. A null ``lang`` is filled with the prediction; existing
    labels are preserved. Duplicate rows get the same result, and ties between languages are
    broken alphabetically.
    """
    docs = docs.select(DOCUMENTS_SCHEMA.names)
    accepted_df = identify_languages(docs, fit_language_model(docs)).filter(
        ~col("rejected")
    )
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENTS_SCHEMA.names
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Texts without words are all kept.

    The 0.8 similarity threshold is inclusive. The row with the smallest id is kept, with ties
    broken by the lowest text hash.
    """
    return keep_one_per_class(
        docs.select(DOCUMENTS_SCHEMA.names), words=5, threshold=0.8
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Null and empty texts are kept.

    The minimum match length is inclusive, and duplicate rows are all dropped or all kept.
    """
    benchmark_df = read_corpus(spark, sf_dir, "benchmark")
    return remove_contaminated(docs.select(DOCUMENTS_SCHEMA.names), benchmark_df)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and null texts.

    When spans start at the same offset, the PII type listed first determines the placeholder.
    """
    redacted_df = redact_personal_data(
        docs.select(DOCUMENTS_SCHEMA.names), fit_tagger()
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with SHA-256 digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Encoding is deterministic, so duplicate rows each get
    the same ids.
    """
    encoded_df = with_round_trip(
        docs.select(DOCUMENTS_SCHEMA.names), TokenizerFile.load(WORD_BPE)
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
        "lang",
        "source",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    checkpoint = RollingCheckpoint(spark, "pipeline")
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
