"""Detect benchmark items in documents, including copies with different numbers, names or units.

Texts are converted to templates in which those tokens are typed placeholders, or slots. Template
windows are hash-joined, and a match counts only if its slot substitutions are consistent.

Each text is tokenized in two ways. Plain tokenization does not detect names, so it still matches
copies with different case or punctuation. Normalized tokenization (``is_folded``) treats adjacent
capitalised words as one name, a multi-word number as one number, and a currency sign as a unit.

Implemented entirely with built-in Spark functions.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickframe.llm.corpus import (
    filter_by_key,
    join_aggregate,
    join_lookup,
    row_key,
    unique_column_name,
    stored,
    text_or_empty,
)
from tickframe.llm.expressions import UNSPACED_SCRIPT_RANGES, indices, let

logger = logging.getLogger(__name__)

# Words treated as numbers, and words treated as units when they follow a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft
    foot feet yard yards mile miles mph mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs
    pound pounds ton tons ml l liter liters litre litres gallon gallons cup cups second seconds
    minute minutes hour hours day days week weeks month months year years cent cents dollar dollars
    euro euros percent degree degrees $ € £ ¥ %
""".split()
# Placeholder codes, used in templates in place of word hashes.
NUMBER, NAME, UNIT = 1, 2, 3

_LETTER = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]"
_DIGITS = r"[0-9]++(?:[.,][0-9]++)*+"
# The first alternative and the leading lookaheads are performance optimisations only.
_PLAIN_TOKEN = (
    rf"[A-Za-z]++{_LETTER}*+|{_LETTER}++|{_DIGITS}|[{UNSPACED_SCRIPT_RANGES}]"
)
_TOKEN = rf"(?=[^ ,.\n])(?:{_PLAIN_TOKEN})"
_FIRST_LETTERS = "".join(
    f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS)
)
_NUMBER_WORD = rf"(?i:(?={_FIRST_LETTERS})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
_NUMBER_RUN = rf"(?:{_DIGITS}|{_NUMBER_WORD})(?:[ -]{_NUMBER_WORD})++"
_NAME_WORD = rf"\p{{Lu}}\p{{M}}*+(?:\p{{Ll}}{_LETTER}*+|\p{{Lu}}{{1,2}}+(?!{_LETTER}))"
_NAME_RUN = rf"{_NAME_WORD}(?:[ -]{_NAME_WORD})*+"
_NORMALIZED_TOKEN = (
    rf"(?=[^ ,.\n])(?:{_NUMBER_RUN}|(?![a-z]){_NAME_RUN}|{_PLAIN_TOKEN}|[$€£¥%])"
)
_PRICE = rf"([$€£¥])({_NUMBER_RUN}|{_DIGITS})"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item. Lengths are in tokens (words and numbers).

    Matching windows of ``window`` tokens must cover ``min_tokens`` of an item. Text shared by more
    than ``max_sharing`` distinct templates, such as an instruction, is ignored as boilerplate.
    Items with fewer than ``shortest_item`` tokens would cause many false positives and are skipped
    (see ``find_too_short_items``); set it to 1 to search for all items.
    """

    window: int = 8
    min_tokens: int = 13
    max_sharing: int = 4
    shortest_item: int = 4


class Span(NamedTuple):
    """A contiguous token range, given by its start position and token count."""

    start: Column
    width: Column

    def hash(self, array_col: str) -> Column:
        """Hash this slice of an array column; for a template the result equals ``_window_hash``."""
        return xxhash64(
            "is_folded", self.width, F.slice(array_col, self.start + 1, self.width)
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item it contains.

    If fewer than half of a window's tokens are literals, it must match verbatim or be expanded to
    include that many. Matching windows with the same offset between item and document form one
    occurrence. An occurrence is consistent if equal slot values in the item map to equal values (or
    to names that share a word) and distinct names map to distinct names. An item is contained if,
    under one tokenization, consistent occurrences and verbatim windows cover ``min_tokens`` of its
    tokens, or all its non-boilerplate tokens. Boilerplate-only items use their least shared windows.

    An item with fewer than ``window / 2`` literal tokens is matched by windows that include all of
    them. If it is also shorter than a window, or has fewer than ``window / 4`` literals, its
    template would match unrelated texts, so only verbatim matches count.

    Output columns: ``doc_id``, ``item_id`` and, for the best-matching tokenization, ``item_tokens``,
    ``matched_tokens``, ``coverage`` and ``changed_slots`` (0 for a verbatim copy).

    Null and empty texts never match, and the ``find_too_short_items`` count is logged. Texts are
    scanned in full. Duplicate rows produce one result, null ids are preserved, other columns are
    ignored, and no rows are returned if either input is empty.
    """
    coverage = (col("matched_tokens") / col("item_tokens")).alias("coverage")
    match_stats = struct("item_tokens", "matched_tokens", coverage, "changed_slots")
    best_match = max_by(match_stats, struct(coverage, ~col("is_folded"))).alias("best")
    pairs = (
        _find_contained_items(docs, benchmark, config)
        .groupBy("doc", "item")
        .agg(best_match)
    )
    return pairs.select("doc.doc_id", "item.item_id", "best.*")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the rest unchanged."""
    contaminated_keys = (
        _find_contained_items(docs, benchmark, config).select("doc").distinct()
    )
    return filter_by_key(docs, stored(contaminated_keys, "contaminated"), "anti")


def find_too_short_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``benchmark`` with at least one token but too few to search for."""
    token_count = regexp_count(text_or_empty(), lit(_TOKEN))
    return benchmark.filter(token_count.between(1, config.shortest_item - 1))


def with_text_templates(df: DataFrame) -> DataFrame:
    """Emit each row once per tokenization, adding ``is_folded``, lowercase ``words`` and ``template``.

    A template holds each word's hash or placeholder code. Other columns pass through unchanged.
    """
    tokens_col = unique_column_name(df, "tokens")
    codes_col = unique_column_name(df, "numbered")
    is_folded = col("is_folded")

    def matches_any_word(code: Column, words: list[str]) -> Column:
        return code.isin([xxhash64(lit(word)) for word in words])

    def encode_plain(word: Column) -> Column:
        starts_with_digit = (word < ":") & (word >= "0")
        code = xxhash64(word)
        return when(
            starts_with_digit | matches_any_word(code, NUMBER_WORDS), NUMBER
        ).otherwise(code)

    def encode_normalized(token: Column, word: Column) -> Column:
        is_multiword = word.contains(" ") | word.contains("-")
        is_name = (
            (token != word) & token.rlike(f"^{_NAME_WORD}") & ~word.isin(NUMBER_WORDS)
        )
        number_case = when(is_multiword & word.rlike(f"^{_NUMBER_RUN}$"), NUMBER)
        return number_case.when(is_name, NAME).otherwise(encode_plain(word))

    def encode_unit(code: Column, pos: Column) -> Column:
        follows_number = get(codes_col, pos - 1) == NUMBER
        word = get("words", pos)
        return when(follows_number & word.isin(UNITS), UNIT).otherwise(code)

    normalized_text = regexp_replace(text_or_empty(), _PRICE, " $2 $1")
    normalized_tokens = when(
        is_folded, regexp_extract_all(normalized_text, lit(_NORMALIZED_TOKEN), 0)
    )
    plain_words = regexp_extract_all(lower(text_or_empty()), lit(_TOKEN), 0)
    normalized_words = when(
        is_folded, transform(tokens_col, lambda token: lower(token))
    )
    normalized_codes = when(is_folded, zip_with(tokens_col, "words", encode_normalized))
    codes_with_units = when(
        array_contains(codes_col, NUMBER), transform(codes_col, encode_unit)
    )
    return (
        df.withColumn("is_folded", explode(lit([False, True])))
        .withColumn(tokens_col, normalized_tokens)
        .withColumn("words", normalized_words.otherwise(plain_words))
        .withColumn(
            codes_col, normalized_codes.otherwise(transform("words", encode_plain))
        )
        .withColumn("template", codes_with_units.otherwise(col(codes_col)))
        .drop(tokens_col, codes_col)
    )


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per (document, item, tokenization) where the document contains the item."""
    if skipped_count := find_too_short_items(benchmark, config).count():
        logger.warning(
            "%d benchmark item(s) are too short to be searched for", skipped_count
        )
    index = _discriminative_windows(
        stored(_item_windows(benchmark, config), "item-windows"), config
    )
    # Safe to collect: a few rows, with the number of widths bounded by the longest item's length.
    window_types = (
        index.groupBy("source", "literals").agg(collect_set("width")).collect()
    )
    doc_templates = with_text_templates(docs.select(row_key().alias("doc"), "text"))
    windows = _document_windows(doc_templates, config.window, window_types)
    matches = join_lookup(windows, index.drop("source", "literals"), "window_hash")

    def with_doc_value(slot: Column) -> Column:
        return slot.withField("found", get("found", slot.at - col("item_at")))

    positions = _covered_positions()
    changed_positions = F.filter("filled", lambda slot: slot.word != slot.found).at
    # The arrays collected per group are bounded by the length of one item.
    group_cols = ["doc", "item", "is_folded", "item_tokens", "needed"]
    occurrences = (
        matches.withColumn("filled", transform("slots", with_doc_value))
        .groupBy(*group_cols, col("at") - col("item_at"))
        .agg(
            _collect_distinct_elements(positions).alias("covered"),
            _collect_distinct_elements(
                when(size(changed_positions) == 0, positions)
            ).alias("verbatim"),
            _collect_distinct_elements(changed_positions).alias("changed"),
            _collect_distinct_elements("filled").alias("refills"),
        )
        .withColumn("consistent", _slots_are_consistent(col("refills")))
    )
    matched_positions = when(col("consistent"), col("covered")).otherwise(
        col("verbatim")
    )
    return (
        occurrences.groupBy(*group_cols)
        .agg(
            size(_collect_distinct_elements(matched_positions)).alias("matched_tokens"),
            size(
                _collect_distinct_elements(when(col("consistent"), col("changed")))
            ).alias("changed_slots"),
        )
        .filter(col("matched_tokens") >= col("needed"))
    )


def _covered_positions() -> Column:
    """Return the item token positions covered by a window."""
    return sequence("item_at", col("item_at") + col("width") - 1)


def _collect_distinct_elements(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _discriminative_windows(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Filter out boilerplate windows and add ``needed``, the token count a match must cover.

    Items that differ only in slot values have the same template, so they count once for sharing.
    """
    template_counts = windows.groupBy("window_hash").agg(
        count_distinct("shape").alias("sharing")
    )
    item_spec = Window.partitionBy("item", "is_folded")
    sharing_limit = greatest(F.min("sharing").over(item_spec), lit(config.max_sharing))
    end = col("item_at") + col("width")
    ordered_spec = item_spec.orderBy("item_at")
    prev_max_end = F.max(end).over(
        ordered_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    discriminative = (
        join_aggregate(windows, template_counts, "window_hash")
        .withColumn("is_specific", col("sharing") <= sharing_limit)
        .filter("is_specific")
        .withColumn("added", greatest(end - greatest(prev_max_end, "item_at"), lit(0)))
        .withColumn(
            "needed", least(F.sum("added").over(item_spec), lit(config.min_tokens))
        )
    )
    return stored(
        discriminative.drop("shape", "sharing", "is_specific", "added"),
        "benchmark-windows",
    )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows and slots for both tokenizations. A short item is a single window.

    ``source`` is null for a standard window, ``words`` for one that must match verbatim, and
    ``template`` for one expanded to include ``literals`` literal tokens.
    """
    window_size = config.window
    min_tokens = config.min_tokens
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    template_hash = max_by(xxhash64("template"), "is_folded").over(
        Window.partitionBy("item")
    )
    templates = (
        with_text_templates(benchmark.select(item_key.alias("item"), "text"))
        .drop("text")
        .withColumns({"item_tokens": size("words"), "shape": template_hash})
        .filter(col("item_tokens") >= max(config.shortest_item, 1))
    )
    pos = col("at")
    token_count = col("item_tokens")
    width = least(token_count, lit(window_size))
    half_window = lit(-(-window_size // 2))
    quarter_window = lit(-(-window_size // 4))
    clamped_literal_count = greatest(
        quarter_window, least(half_window, size("template_literals"))
    )
    min_literals = when(token_count >= window_size, clamped_literal_count).otherwise(
        half_window
    )
    literal_count = get("template_ranks", pos + width) - get("template_ranks", pos)

    def build_window(
        condition: Column,
        span: Span,
        source: Column = lit(None),
        literals: Column = lit(None),
    ) -> Column:
        fields = zip(
            (*span, source, literals), ("item_at", "width", "source", "literals")
        )
        return when(condition, struct(*[value.alias(name) for value, name in fields]))

    # A leading unit word would become a slot if it followed a number in the document.
    starts_with_unit = (pos == 0) & get("words", 0).isin(UNITS)
    match_verbatim = ~col("is_folded") & (
        (literal_count < half_window) | starts_with_unit
    )
    # Long windows that start or end within a run of slots are redundant: they find no extra items.
    valid_start = (pos == 0) | ~_is_slot(get("template", pos))
    valid_end = pos + window_size == token_count
    forward, backward = _expand_window(window_size, min_literals)
    candidate_windows = array(
        build_window(literal_count >= min_literals, Span(pos, width)),
        build_window(match_verbatim, Span(pos, width), lit("words")),
        build_window(
            valid_start | (forward.width <= min_tokens),
            forward,
            lit("template"),
            min_literals,
        ),
        build_window(
            valid_end | (backward.width <= min_tokens),
            backward,
            lit("template"),
            min_literals,
        ),
    )
    windows = (
        _with_literal_positions(templates, lit(True))
        .withColumn("at", explode(indices(token_count - width + 1)))
        .select(*templates.columns, inline(candidate_windows))
        .filter(isnotnull("width"))
    )

    def get_token(offset: Column) -> Column:
        pos = col("item_at") + offset
        kind = get("template", pos)
        word = get("words", pos)
        return struct(pos.alias("at"), kind.alias("kind"), word.alias("word"))

    slots = F.filter(
        transform(indices(col("width")), get_token), lambda slot: _is_slot(slot.kind)
    )
    span = Span(col("item_at"), col("width"))
    window_hash = when(col("source") == "words", span.hash("words")).otherwise(
        span.hash("template")
    )
    return (
        windows.withColumns({"window_hash": window_hash, "slots": slots})
        .drop("words", "template")
        .distinct()
    )


def _document_windows(
    templates: DataFrame, window_size: int, window_types: list[Row]
) -> DataFrame:
    """Return the hash and words (``found``) of each document window of a type the items use."""
    pos = col("at")
    base_widths = sorted(
        {window_size}.union(
            *(widths for source, _, widths in window_types if source is None)
        )
    )
    spans = [Span(pos, lit(width)) for width in base_widths]
    hashes = [_window_hash(width) for width in base_widths]
    for source, literals, widths in window_types:
        if source == "template":
            extra_spans = _expand_window(window_size, lit(literals))
        else:
            extra_spans = [
                Span(pos, lit(width)) for width in widths if source == "words"
            ]
        spans += extra_spans
        hashes += [
            when(span.width <= max(widths), span.hash(source)) for span in extra_spans
        ]
    if max_literals := max(
        (row.literals for row in window_types if row.source == "template"), default=0
    ):
        templates = _with_literal_positions(
            templates,
            _has_slot_dense_window(window_size, window_size - max_literals + 1),
        )
    min_width = min([window_size, *(min(widths) for _, _, widths in window_types)])
    start, width = (get(array(*values), col("span")) for values in zip(*spans))
    window_words = F.slice("words", start + 1, width)
    return (
        templates.withColumn("at", explode(indices(size("words") - min_width + 1)))
        .select("*", posexplode(array(*hashes)).alias("span", "window_hash"))
        .filter(col("window_hash").isNotNull())
        .select("doc", start.alias("at"), "window_hash", window_words.alias("found"))
    )


def _has_slot_dense_window(window_size: int, min_slots: int) -> Column:
    """Check whether any template window has at least ``min_slots`` slots, which is rare."""
    positions = transform(
        "template", lambda code, pos: when(code.between(NUMBER, UNIT), pos)
    )

    def has_dense_window(slots: Column) -> Column:
        starts = F.filter(
            slots, lambda pos, i: get(slots, i + min_slots - 1) < pos + window_size
        )
        return size(starts) > 0

    return let(array_except(positions, array(lit(None))), has_dense_window)


def _with_literal_positions(df: DataFrame, condition: Column) -> DataFrame:
    """Add the positions of a template's literal tokens and the literal count before each position."""
    template_col = "template"
    literals_col = "template_literals"

    def repeat_rank(end: Column, rank: Column) -> Column:
        return array_repeat(rank, end - coalesce(get(literals_col, rank - 1), lit(-1)))

    positions = F.filter(
        indices(size(template_col)), lambda pos: ~_is_slot(get(template_col, pos))
    )
    ranks = flatten(
        transform(concat(literals_col, array(size(template_col))), repeat_rank)
    )
    return df.withColumn(literals_col, when(condition, positions)).withColumn(
        "template_ranks", ranks
    )


def _expand_window(window_size: int, min_literals: Column) -> list[Span]:
    """Return forward and backward expansions of the window at ``at`` with ``min_literals`` literals.

    The width is null if the window already has enough literals or the text ends first.
    """
    pos = col("at")
    literals_col = "template_literals"
    ranks_col = "template_ranks"
    start_rank = get(ranks_col, pos)
    end_rank = get(ranks_col, pos + window_size)
    needs_expansion = end_rank - start_rank < min_literals
    first = get(literals_col, end_rank - min_literals)
    last = get(literals_col, start_rank + min_literals - 1)
    return [
        Span(pos, when(needs_expansion, last + 1 - pos)),
        Span(first, when(needs_expansion, pos + window_size - first)),
    ]


def _window_hash(width: int) -> Column:
    codes = [get("template", col("at") + offset) for offset in range(width)]
    return xxhash64("is_folded", lit(width), *codes)


def _is_slot(code: Column) -> Column:
    return code.isin(NUMBER, NAME, UNIT)


def _slots_are_consistent(slots: Column) -> Column:
    def has_conflict(left: Column, right: Column) -> Column:
        equal_in_item = left.word == right.word
        equal_in_doc = left.found == right.found
        both_names = (left.kind == NAME) & (right.kind == NAME)
        words_overlap = arrays_overlap(split(left.found, " "), split(right.found, " "))
        equivalent_in_doc = equal_in_doc | (both_names & words_overlap)
        return when(equal_in_item, ~equivalent_in_doc).otherwise(
            equal_in_doc & both_names
        )

    return ~exists(
        slots, lambda left: exists(slots, lambda right: has_conflict(left, right))
    )
