"""Licence notice detection using an exact set-similarity join of text blocks and templates.

A token is a word bigram. A block matches a template if it contains a given fraction of the
template's tokens. With all tokens sorted by ascending corpus frequency, a matching pair must share
a token in their prefixes (Xiao et al., 2008). Only prefixes are joined, and the length and
positional filters prune candidate pairs before verification. No filter causes false negatives.
Only built-in Spark functions are used. The texts are never shuffled: they are scanned once for each
batch of templates that is small enough to broadcast.
"""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tickframe.functions.clock import floor_div
from tickframe.llm.corpus import stored, text_or_empty
from tickframe.llm.expressions import indices, let
from tickframe.operators.skew import BROADCAST_ROWS, with_row_numbers
from tickframe.schemas import LONG

# Maps each phrase that identifies a licence to its label. Phrases match as consecutive words.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLOCK_KEY = ["row_id", "block_no"]


def find_license_blocks(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8, stride: int = 48
) -> DataFrame:
    """Return all (block, template) pairs in ``docs`` with containment of at least ``threshold``.

    ``templates`` has the columns ``label``, ``family`` and ``text``. Blocks are ``2 * stride``
    tokens long and start every ``stride`` words, so any passage of ``stride`` tokens fits entirely
    in some block. The stride is raised to at least the length of the longest template. Only ASCII
    letters are lowercased, and tokens are compared by their 64-bit hashes.

    Output columns: ``doc_id``, the block's ``start_word``, the template's ``label`` and
    ``template`` text, and ``containment``. Texts and templates that are null or shorter than two
    words never match. Templates are deduplicated; duplicate documents each produce their own rows.
    """
    _, matches = _match_templates(docs, templates, {}, threshold, stride)
    return matches.select("doc_id", "start_word", "label", "template", "containment")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
    stride: int = 48,
) -> DataFrame:
    """Label each row of ``docs`` with the licences its full text matches by phrase or template.

    Returns ``doc_id``, ``n_words`` and a summary of the matches of the lowercase ``phrases``: their
    count ``n_base``, the start positions ``first_word`` and ``last_word``, and the sorted
    ``base_labels``. ``labels`` adds the labels from ``find_license_blocks``, and ``score`` is their
    highest containment, or 0. When templates of the same family match in adjacent blocks, only the
    best match labels the text. Ties go to the longest template, and any remaining ties are all kept.

    A null or empty text has no words, no labels and null positions. Duplicate rows and rows with a
    null or duplicate id each get their own result. Other columns are ignored, and empty input
    returns no rows.
    """
    scans, matches = _match_templates(docs, templates, phrases, threshold, stride)
    window = (
        Window.partitionBy("row_id", "family").orderBy("block_no").rangeBetween(-1, 1)
    )
    rank_key = struct("containment", "size")
    best_matches = matches.withColumn(
        "wins", rank_key == F.max(rank_key).over(window)
    ).filter("wins")
    template_labels = best_matches.groupBy("row_id").agg(
        collect_set("label").alias("found"), F.max("containment").alias("score")
    )
    labels = array_union("base_labels", coalesce("found", array()))
    return scans.join(
        stored(template_labels, "license-labels"), "row_id", "left"
    ).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        sort_array(labels).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )


def _match_templates(
    docs: DataFrame,
    templates: DataFrame,
    phrases: Mapping[str, str],
    threshold: float,
    stride: int,
) -> tuple[DataFrame, DataFrame]:
    """Return a compact scan result per document and the verified (block, template) pairs."""
    if not 0 < threshold <= 1 or stride < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and stride at least 1"
        )
    templates = stored(
        _template_token_sets(templates, Fraction(str(threshold))), "license-templates"
    )
    token_count, max_size, max_length, least_needed = templates.agg(
        F.sum("size"), F.max("size"), F.max("length"), F.min("needed")
    ).first()
    if (max_size or 0) > BROADCAST_ROWS:
        raise ValueError(f"Split the template of {max_size} tokens into passages")
    stride, least_needed = max(stride, max_length or 0), least_needed or 1

    batches = _split_templates(templates, -(-(token_count or 1) // BROADCAST_ROWS))
    texts, row_id = docs.select("doc_id", "text"), monotonically_increasing_id()
    if len(batches) > 1:
        # doc_id may be null or duplicated, so materialize row ids to keep them stable across scans.
        texts, row_id = stored(
            texts.withColumn("row_id", row_id), "license-texts"
        ), col("row_id")
    scans, matches = zip(
        *(
            _match_template_batch(texts, row_id, batch, phrases, stride, least_needed)
            for batch in batches
        )
    )
    return scans[0], reduce(DataFrame.union, matches)


def _split_templates(templates: DataFrame, count: int) -> list[DataFrame]:
    """Split the templates into ``count`` batches, assigned round-robin in order of size.

    Batch token counts differ by at most the size of the largest template.
    """
    if count == 1:
        return [templates]
    numbered = stored(
        with_row_numbers(templates, [], ["size", "template_id"]), "license-templates"
    )
    return [
        numbered.filter(col("row_no") % count == i).drop("row_no") for i in range(count)
    ]


def _match_template_batch(
    texts: DataFrame,
    row_id: Column,
    templates: DataFrame,
    phrases: Mapping[str, str],
    stride: int,
    least_needed: int,
) -> tuple[DataFrame, DataFrame]:
    """Match one batch of templates for ``_match_templates``.

    The batch has at most ``2 * BROADCAST_ROWS`` tokens and is broadcast.
    """
    vocabulary = [
        token for (token,) in templates.select(explode("tokens")).distinct().collect()
    ]
    scans = stored(_scan(texts, row_id, vocabulary, phrases), "license-scans")
    ranks = broadcast(stored(_ranks(scans, templates), "license-ranks"))
    template_ranks = _template_token_ranks(templates, ranks)
    blocks = stored(
        _candidate_blocks(scans, ranks, stride, least_needed), "license-blocks"
    )

    overlap = F.size(array_intersect("block_ranks", "ranks"))
    matches = (
        _candidates(blocks, template_ranks, least_needed)
        .join(blocks, _BLOCK_KEY)
        .join(broadcast(template_ranks), "template_id")
        .withColumns({"overlap": overlap, "start_word": col("block_no") * stride})
        .filter(col("overlap") >= col("needed"))
    )
    return scans, matches.withColumn("containment", col("overlap") / col("size"))


def _words() -> Column:
    lowercased = translate(text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _bigram_hash(words: Column, index: Column) -> Column:
    return xxhash64(get(words, index), get(words, index + 1))


def _template_token_sets(templates: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each template's distinct ``tokens`` and the minimum overlap ``needed`` to match."""

    def hash_bigrams(words: Column) -> Column:
        return transform(indices(F.size(words) - 1), lambda i: _bigram_hash(words, i))

    bigrams = let(_words(), hash_bigrams)
    normalized = templates.select(
        "label", coalesce("family", "label").alias("family"), "text"
    )
    return (
        normalized.dropna(subset="label")
        .distinct()
        .select(
            "label", "family", col("text").alias("template"), bigrams.alias("tokens")
        )
        .withColumns({"length": F.size("tokens"), "tokens": array_distinct("tokens")})
        .withColumns(
            {"size": F.size("tokens"), "template_id": monotonically_increasing_id()}
        )
        .filter("size > 0")
        .withColumn(
            "needed",
            -floor_div(
                col("size").cast(LONG) * -threshold.numerator, threshold.denominator
            ),
        )
    )


def _scan(
    texts: DataFrame, row_id: Column, vocabulary: list[int], phrases: Mapping[str, str]
) -> DataFrame:
    """Scan each text for phrase matches and ``hits``, the template tokens with their positions.

    No other token can contribute to an overlap, so the rest of the text can be dropped.
    """
    words = col("words")

    def find_phrase_positions(phrase: str) -> Column:
        terms = phrase.split()
        positions = F.filter(
            indices(F.size(words)),
            lambda i: F.slice(words, i + 1, len(terms)) == lit(terms),
        )
        return when(array_contains(words, terms[0]), positions).otherwise(array())

    # Build the long IN list as SQL so that it reaches the JVM in a single call.
    in_vocabulary = f"xxhash64(words[at], words[at + 1]) IN ({', '.join(map(str, vocabulary)) or 'NULL'})"
    hit_positions = expr(f"filter(sequence(0, size(words) - 2), at -> {in_vocabulary})")
    hits = transform(
        hit_positions,
        lambda i: struct(i.alias("at"), _bigram_hash(words, i).alias("token")),
    )
    scans = texts.withColumn("words", _words()).select(
        row_id.alias("row_id"),
        "doc_id",
        F.size(words).cast(LONG).alias("n_words"),
        when(F.size(words) > 1, hits).alias("hits"),
        array(*map(find_phrase_positions, phrases))
        .cast("array<array<long>>")
        .alias("places"),
    )
    phrase_labels = [
        when(F.size(col("places")[i]) > 0, label)
        for i, label in enumerate(phrases.values())
    ]
    labels = array_distinct(array_compact(array(*phrase_labels).cast("array<string>")))
    return scans.withColumns(
        {
            "n_base": F.size(flatten("places")).cast(LONG),
            "first_word": array_min(flatten("places")),
            "last_word": array_max(flatten("places")),
            "base_labels": sort_array(labels),
        }
    ).drop("places")


def _ranks(scans: DataFrame, templates: DataFrame) -> DataFrame:
    """Rank the template tokens by ascending frequency across the whole corpus."""
    tokens = scans.select(explode("hits.token").alias("token"))
    counts = tokens.union(templates.select(explode("tokens"))).groupBy("token").count()
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    vocabulary = counts.agg(sorted_tokens.alias("tokens"))
    return vocabulary.select(posexplode("tokens").alias("rank", "token"))


def _template_token_ranks(templates: DataFrame, ranks: DataFrame) -> DataFrame:
    ranked = templates.withColumn("token", explode("tokens")).join(ranks, "token")
    grouped = ranked.groupBy(
        "template_id", "label", "family", "template", "size", "needed"
    )
    return stored(
        grouped.agg(sort_array(collect_list("rank")).alias("ranks")), "license-sets"
    )


def _candidate_blocks(
    scans: DataFrame, ranks: DataFrame, stride: int, least_needed: int
) -> DataFrame:
    """Return the sorted token ranks of each block with enough hits to match the smallest template."""
    last_block = floor_div(col("at"), stride)
    return (
        scans.filter(F.size("hits") >= least_needed)
        .select("row_id", "doc_id", inline("hits"))
        .join(ranks, "token")
        .withColumn(
            "block_no", explode(sequence(greatest(last_block - 1, lit(0)), last_block))
        )
        .groupBy(*_BLOCK_KEY, "doc_id")
        .agg(sort_array(collect_set("rank")).alias("block_ranks"))
        .filter(F.size("block_ranks") >= least_needed)
    )


def _candidates(
    blocks: DataFrame, templates: DataFrame, least_needed: int
) -> DataFrame:
    """Return the (block, template) pairs that pass the prefix, length and positional filters."""
    size = col("size")
    min_overlap = col("needed")
    block_size = col("block_size")
    prefixes = templates.select(
        "template_id",
        "size",
        "needed",
        posexplode(F.slice("ranks", 1, size - min_overlap + 1)).alias("place", "rank"),
    )
    longest_prefix = F.slice("block_ranks", 1, F.size("block_ranks") - least_needed + 1)
    probes = blocks.select(
        *_BLOCK_KEY,
        F.size("block_ranks").alias("block_size"),
        posexplode(longest_prefix).alias("block_place", "rank"),
    )
    is_long_enough = block_size >= min_overlap
    is_in_prefix = col("block_place") <= block_size - min_overlap
    # Shared tokens up to the last prefix match are already counted; only later ones can add overlap.
    max_remaining = (
        F.min(least(size - col("place"), block_size - col("block_place"))) - 1
    )
    return (
        probes.join(broadcast(prefixes), "rank")
        .filter(is_long_enough & is_in_prefix)
        .groupBy(*_BLOCK_KEY, "template_id", "needed")
        .agg((F.count("*") + max_remaining).alias("reachable"))
        .filter(col("reachable") >= min_overlap)
        .select(*_BLOCK_KEY, "template_id")
    )
