"""Predefined queries, each applying one operator to the full corpus in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tickframe.llm import bpe, credentials, personal_data
from tickframe.llm.corpus import in_fold, read_corpus, read_documents
from tickframe.llm.decontamination import find_contamination
from tickframe.llm.divergence import audit_sources
from tickframe.llm.expressions import format_spans
from tickframe.llm.jaccard import cluster_near_duplicates
from tickframe.llm.language import fit_language_model, identify_languages
from tickframe.llm.license_templates import standard_templates
from tickframe.llm.licenses import scan_licenses
from tickframe.llm.manifest import write_manifest
from tickframe.llm.quality import fit_quality_model, score_quality
from tickframe.llm.token_shards import write_shards
from tickframe.llm.tokenizing import BYTE_BPE, WORD_BPE, TokenizerFile
from tickframe.schemas import LONG, STRING
from tickframe.session import new_scratch_folder

END_OF_DOCUMENT = 2
MIN_QUALITY_SCORE = 0.3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the extent of the match."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    encoded = with_round_trip(
        read_documents(spark, data_dir), TokenizerFile.load(WORD_BPE)
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, plus counts and a digest of its strong matches."""
    with_spans = credentials.find_secrets(read_documents(spark, data_dir))
    return _span_report(
        with_spans, [detector.kind for detector in credentials.STRONG_DETECTORS]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "advantage"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its regex matches."""
    docs = read_documents(spark, data_dir)
    tagger = personal_data.fit_tagger()
    with_spans = personal_data.find_personal_data(docs, tagger)
    return _span_report(with_spans, list(personal_data.PATTERNS))


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset and checksum."""
    docs = read_documents(spark, data_dir)
    path = new_scratch_folder(spark, "token-shards")
    shards = write_shards(docs, path, TokenizerFile.load(BYTE_BPE), END_OF_DOCUMENT)
    checksum = crc32("token_ids").alias("ids_crc32")
    return shards.documents(packed=True).select("doc_id", "start", "n_tokens", checksum)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), words=3, threshold=0.9
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the license phrases and standard notices that it contains."""
    licenses = scan_licenses(read_documents(spark, data_dir), standard_templates(spark))
    return licenses.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the others and top 50 distinctive terms, by language."""
    return audit_sources(read_documents(spark, data_dir))


def audit_against_manifest(docs: DataFrame, current_docs: DataFrame) -> DataFrame:
    """Write a manifest of ``docs``, verify ``current_docs`` and return row digests and status."""
    manifest = write_manifest(docs, new_scratch_folder(docs.sparkSession, "manifest"))
    siblings = transform("proof", lambda step: concat(step["left"], step["right"]))
    return manifest.verify(current_docs).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast(STRING).alias("root"),
        sha2(concat_ws("", siblings), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def with_round_trip(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``token_ids``, the ``decoded`` text, a SHA-256 digest of each, and the token count."""
    summary_cols = {
        "n_tokens": size("token_ids").cast(LONG),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return bpe.round_trip(docs, tokenizer).withColumns(summary_cols)


def _span_report(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return docs.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast(LONG).alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
