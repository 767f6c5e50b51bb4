"""Detection and redaction of personal data (PII).

Email addresses, IP addresses, card numbers and phone numbers are detected with regexes. A
skip-chain conditional random field (CRF) tags names, street addresses, handles and ID numbers.
When a mention is identified from its context, its label propagates to matching mentions anywhere
in the same text. Names in email addresses propagate the same way.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from tickframe.functions.frames import expanding_window
from tickframe.llm import crf
from tickframe.llm.mentions import FEATURE_COUNT, Featurizer, Tokens
from tickframe.llm.seed_examples import generate_seed_examples
from tickframe.llm.tasks import (
    apply_arrow_udf,
    cache_per_worker,
    run_starts,
    slice_by_bytes,
)
from tickframe.schemas import INT, STRING, struct_of

Span = tuple[str, int, int]

SPANS_TYPE = ArrayType(struct_of(kind=STRING, start=INT, end=INT))
# (*SKIP) avoids retrying inside a run that has already failed; it does not change the matches.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TAGGED_KINDS = ("name", "address", "handle", "id_number")
NUMBER_RUN = "number_run"
KINDS = (*PATTERNS, NUMBER_RUN, *TAGGED_KINDS)

# Message passing is fastest when each batch of text fits in the CPU cache.
_SLICE_BYTES = 1 << 16
_LEADING_PHONE = regex.compile(r"(?:[^0-9]*+[0-9]){8,15}[^0-9\x20]*+\x20")
_STANDALONE_CARD = regex.compile(r"(?<![0-9])[0-9]{16,19}(?![0-9])")


class Tagger(NamedTuple):
    """A trained CRF: its ``crf.Weights`` and the sorted hashes of its known word features."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    lexicon: np.ndarray


def fit_tagger(
    annotated_df: DataFrame | None = None,
    max_texts: int = 2000,
    max_chars: int = 2_000_000,
) -> Tagger:
    """Train a tagger on the built-in synthetic examples and an optional sample of annotated texts.

    ``annotated_df`` has ``text`` and ``spans`` columns. Up to ``max_texts`` whole texts are sampled
    by hash, totalling at most ``max_chars`` characters. Null texts are skipped, and null spans are
    treated as empty. Context word features are learned from all examples, and a token's own word
    and affix features from the annotated ones only, subject to a minimum frequency.
    """
    seed_count = len(examples := generate_seed_examples())
    if annotated_df is not None:
        text_hash = xxhash64("text")
        length = F.length("text")
        candidates = (
            annotated_df.where(length <= max_chars).orderBy(text_hash).limit(max_texts)
        )
        cum_chars = (
            F.sum(length)
            .over(expanding_window(Window.orderBy(text_hash)))
            .alias("used")
        )
        sample = candidates.select("text", "spans", cum_chars).where(
            col("used") <= max_chars
        )
        for text, spans, _ in sample.collect():
            examples.append(
                (text, [(span.kind, span.start, span.end) for span in spans or []])
            )

    texts = [text for text, _ in examples]
    tokens = Featurizer().tokens(texts, list(map(pattern_spans, texts)))
    labels = np.zeros(len(tokens.starts), int)
    for offset, (text, spans) in zip(tokens.text_starts, examples):
        for kind, start, end in spans:
            if kind in TAGGED_KINDS:
                bounds = offset + np.clip([start, end], 0, len(text))
                first, stop = tokens.starts.searchsorted(bounds)
                labels[first:stop] = 1 + TAGGED_KINDS.index(kind)
    # Tokens in an email address inherit the label of the same word elsewhere in the text.
    mentions, (_, word_ids) = tokens.graph.mentions, np.unique(
        tokens.graph.words, return_inverse=True
    )
    word_labels = np.zeros(len(mentions), int)
    np.maximum.at(word_labels, word_ids, labels[mentions])
    labels[mentions] = np.where(
        tokens.in_pattern[mentions], word_labels[word_ids], labels[mentions]
    )

    lexicon = tokens.frequent_word_features(tokens.text_starts[seed_count])
    model_dims = FEATURE_COUNT + len(lexicon), 1 + len(TAGGED_KINDS)
    return Tagger(*crf.train(tokens.graph_with(lexicon), labels, *model_dims), lexicon)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of PII in the full ``text``: ``kind``, ``start``, exclusive ``end``.

    Offsets are in code points. Spans are sorted by kind, in ``KINDS`` order, and then by start.
    Spans from different regexes may overlap; CRF spans never overlap regex spans. A null or empty
    text has no spans, and ties are resolved as non-PII. Rows are processed independently, and empty
    input gives empty output. An existing ``spans`` column is replaced; other columns pass through.
    """
    return docs.withColumn(
        "spans", _tag_text_column(docs, tagger, SPANS_TYPE, lambda _, spans: spans)
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving nulls."""
    return docs.withColumn("text", _tag_text_column(docs, tagger, STRING, redacted))


def pattern_spans(text: str) -> list[Span]:
    """Return each regex's leftmost non-overlapping matches that pass validation.

    A phone or card match can also fail validation because it includes an adjacent number. It is
    then reported as a ``number_run``, so that it is still redacted.
    """
    has_digit = any(digit in text for digit in "0123456789")
    spans, number_runs = [], []
    for kind, pattern in PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if _is_plausible(kind, match[0]):
                    spans.append((kind, *match.span()))
                elif _has_valid_number_prefix(kind, match[0]):
                    number_runs.append((NUMBER_RUN, *match.span()))
    return spans + sorted(number_runs)


def tag_texts(
    texts: list[str], featurizer: Featurizer, tagger: Tagger
) -> list[list[Span]]:
    """Return the regex and CRF spans for each text in a batch."""
    spans = list(map(pattern_spans, texts))
    tokens = featurizer.tokens(texts, spans)
    weights = crf.Weights(*tagger[:3])
    labels = crf.Beliefs(tokens.graph_with(tagger.lexicon), weights).marginals.argmax(
        axis=0
    )
    for text_idx, span in _extract_entities(tokens, labels):
        spans[text_idx].append(span)
    return [
        sorted(text_spans, key=lambda span: KINDS.index(span[0]))
        for text_spans in spans
    ]


def redacted(text: str | None, spans: Sequence[Span]) -> str | None:
    """Replace each span with a placeholder, merging overlapping spans into the first one."""
    if not spans:
        return text
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _tag_text_column(
    docs: DataFrame, tagger: Tagger, return_type: DataType, postprocess: Callable
) -> Column:
    """Build a column that tags each text and returns ``postprocess(text, spans)``."""
    get_model = cache_per_worker(
        docs.sparkSession, lambda *arrays: (Featurizer(), Tagger(*arrays)), *tagger
    )
    arrow_type = to_arrow_type(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts.fill_null(""), _SLICE_BYTES)
        spans = (
            text_spans
            for chunk in chunks
            for text_spans in tag_texts(chunk.to_pylist(), *get_model())
        )
        return pa.array(map(postprocess, texts.to_pylist(), spans), arrow_type)

    return apply_arrow_udf(process_batch, return_type, col("text"))


def _extract_entities(tokens: Tokens, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
    """Yield ``(text index, span)`` for each run of a PII label, from its first to its last word."""
    is_text_end = np.append(~tokens.graph.chained, True)
    labels = np.where(tokens.in_pattern | is_text_end, 0, labels)
    boundaries = run_starts(labels)
    for first, stop in zip(boundaries, boundaries[1:]):
        if labels[first] and len(
            word_indices := first + np.flatnonzero(tokens.is_word[first:stop])
        ):
            start = tokens.starts[word_indices[0]]
            end = tokens.ends[word_indices[-1]]
            text_idx = tokens.text_starts.searchsorted(start, side="right") - 1
            offset = tokens.text_starts[text_idx]
            yield text_idx, (
                TAGGED_KINDS[labels[first] - 1],
                int(start - offset),
                int(end - offset),
            )


def _has_valid_number_prefix(kind: str, value: str) -> bool:
    """Check if a rejected match is a valid card or phone number plus space-separated digits."""
    if kind == "card":
        return any(
            _is_plausible(kind, card) for card in _STANDALONE_CARD.findall(value)
        )
    return kind == "phone" and bool(_LEADING_PHONE.match(value))


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
