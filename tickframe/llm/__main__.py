"""``python -m tickframe.llm``: apply one text operator to a Parquet table of documents."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm import bpe, jaccard, language, personal_data, quality, token_counts
from tickframe.llm.credentials import find_secrets
from tickframe.llm.decontamination import remove_contaminated
from tickframe.llm.divergence import audit_sources
from tickframe.llm.license_templates import standard_templates
from tickframe.llm.licenses import scan_licenses
from tickframe.llm.manifest import Manifest, write_manifest
from tickframe.llm.syncmers import with_fingerprints
from tickframe.llm.token_shards import write_shards
from tickframe.llm.tokenizing import TokenizerFile
from tickframe.session import own_session, new_scratch_folder

Job = Callable[[DataFrame, Namespace], DataFrame | None]

_OPTIONS = {
    "benchmark": {"required": True, "help": "Parquet table of item_id and text"},
    "labels": {"required": True, "help": "Parquet table of doc_id and quality"},
    "tokenizer": {
        "required": True,
        "help": "JSON file: a full path, or a name in TOKENIZER_DIR",
    },
    "templates": {
        "help": "Parquet table of label, family and text, beside the standard notices"
    },
    "manifest": {"required": True, "help": "folder that the manifest job wrote"},
    "end-id": {"required": True, "type": int, "help": "the id that ends each document"},
    "batch": {"required": True, "type": int, "help": "ascending number of this batch"},
    "change": {"choices": ["insert", "delete", "revise"], "default": "insert"},
    "words": {"type": int, "default": 5, "help": "words per shingle"},
    "threshold": {
        "type": float,
        "default": 0.8,
        "help": "least Jaccard similarity of a link",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified in ``argv``. Existing output is never overwritten."""
    options = _build_parser().parse_args(argv)
    with (
        nullcontext(spark) if spark else own_session(f"tickframe {options.command}")
    ) as session:
        result_df = options.job(session.read.parquet(options.documents), options)
        if result_df is not None:
            result_df.write.parquet(options.output)


def languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Train on the rows with a language label, then identify the language of every row."""
    return language.identify_languages(docs, language.fit_language_model(docs))


def score(docs: DataFrame, options: Namespace) -> DataFrame:
    """Train a quality model on labelled documents, then score every document."""
    labels = docs.sparkSession.read.parquet(options.labels)
    return quality.score_quality(docs, quality.fit_quality_model(docs, labels))


def deduplicate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return jaccard.keep_one_per_class(docs, options.words, options.threshold)


def fingerprint(docs: DataFrame, options: Namespace) -> DataFrame:
    """Compute each document's fingerprint anchors."""
    return with_fingerprints(docs).select("doc_id", "anchors")


def decontaminate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return remove_contaminated(docs, docs.sparkSession.read.parquet(options.benchmark))


def secrets(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the secrets and associated credential fields in each document."""
    return find_secrets(docs)


def redact(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace personal data (PII) with placeholders."""
    return personal_data.redact_personal_data(docs, personal_data.fit_tagger())


def encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace each document's text with its token ids."""
    return bpe.encode(docs, TokenizerFile.load(options.tokenizer)).drop("text")


def shard(docs: DataFrame, options: Namespace) -> None:
    """Write all token ids as searchable shards."""
    write_shards(
        docs, options.output, TokenizerFile.load(options.tokenizer), options.end_id
    )


def count(docs: DataFrame, options: Namespace) -> None:
    """Commit the documents to a token count rollup as one batch of changes."""
    counts_df = token_counts.count_tokens(docs, TokenizerFile.load(options.tokenizer))
    rollup = token_counts.TokenRollup(docs.sparkSession, options.output)
    rollup.commit(token_counts.as_changes(counts_df, options.change), options.batch)


def licenses(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the licences detected in each document by name or notice text."""
    templates = standard_templates(docs.sparkSession)
    if options.templates:
        templates = templates.unionByName(
            docs.sparkSession.read.parquet(options.templates)
        )
    return scan_licenses(docs, templates)


def manifest(docs: DataFrame, options: Namespace) -> None:
    """Write the Merkle manifest of the documents and print its root hash."""
    print(write_manifest(docs, options.output).root)


def verify(docs: DataFrame, options: Namespace) -> DataFrame:
    """Check whether each document in a manifest is still present and unchanged."""
    verification_df = Manifest(docs.sparkSession, options.manifest).verify(docs)
    return verification_df.select("doc_id", "source", "folded_root", "verified")


def changes(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the rows that were added, removed or changed since a manifest was written."""
    spark = docs.sparkSession
    baseline = Manifest(spark, options.manifest)
    return write_manifest(docs, new_scratch_folder(spark, "manifest")).changes_since(
        baseline
    )


def divergence(docs: DataFrame, options: Namespace) -> DataFrame:
    """Rank each source's divergence from the other sources, and its most distinctive terms."""
    return audit_sources(docs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickframe.llm", description="Text jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", metavar="job", required=True)
    job_options: dict[Job, list[str]] = {
        languages: [],
        score: ["labels"],
        deduplicate: ["words", "threshold"],
        fingerprint: [],
        decontaminate: ["benchmark"],
        secrets: [],
        redact: [],
        encode: ["tokenizer"],
        shard: ["tokenizer", "end-id"],
        count: ["tokenizer", "batch", "change"],
        licenses: ["templates"],
        manifest: [],
        verify: ["manifest"],
        changes: ["manifest"],
        divergence: [],
    }
    for job, option_names in job_options.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("documents", help="Parquet table with doc_id and text")
        subparser.add_argument("output", help="folder for the result")
        for name in option_names:
            subparser.add_argument(f"--{name}", **_OPTIONS[name])
    return parser


if __name__ == "__main__":
    main()
