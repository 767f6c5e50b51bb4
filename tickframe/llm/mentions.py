"""Tokenization, feature extraction and skip edges for the PII tagger."""

import unicodedata
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np

from tickframe.llm.crf import Graph
from tickframe.llm.shingles import mix64
from tickframe.llm.tasks import (
    all_characters,
    code_points,
    lengths_to_offsets,
    run_starts,
)

# Words that introduce, accompany or rule out PII. Each group is one token class.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof sir herr frau monsieur madame mme señor señora sr sra",
    "greeting": "dear hello hi regards sincerely lieber liebe cher chère estimado estimada",
    "naming": "name named surname nom nombre appelle llamo heiße",
    "role": "patient customer author employee applicant contact signed attn",
    "account": "username user login handle nickname benutzername identifiant usuario",
    "document": "ssn passport iban taxpayer dni ausweis passeport pasaporte",
    "numbering": "number no nr numéro número nummer",
    "street": "street road avenue lane drive boulevard rd ave straße strasse weg platz",
    "street_first": "rue calle avenida chemin",
    "pronoun": "we you he she it they who this that the er sie wir ich il elle nous ella",
    "opener": "and but or if when then after before while later yesterday today dann puis luego",
    "given_name": """
        james john robert michael william david richard joseph thomas charles daniel matthew andrew
        steven paul peter george kevin brian edward mary patricia jennifer linda elizabeth barbara
        susan jessica sarah karen nancy emily emma alice olivia laura helen jane hans klaus jürgen
        stefan wolfgang andreas ursula sabine monika petra pierre jacques michel philippe françois
        nicolas marie sophie isabelle nathalie josé juan carlos antonio manuel miguel maría carmen
        lucía isabel mohammed ahmed fatima ivan olga giovanni hiroshi priya
    """,
}
PUNCTUATION = ".,:@-'\n=<("
# Word and number shapes. Shapes that could identify a person get skip edges.
_NAME_LIKE_SHAPES = ("capital", "upper", "long", "mixed", "mailbox")
SHAPES = ("edge", "other", "pattern", "lower", "initial", "small", *_NAME_LIKE_SHAPES)
TOKEN_CLASSES = (
    *SHAPES,
    *PUNCTUATION,
    *CUE_WORDS,
    *(group.capitalize() for group in CUE_WORDS),
)
# Each template combines the token classes at these offsets from the current token.
FEATURE_TEMPLATES = ((0,), (0, -1), (0, 1), (0, -3), (0, -1, -2), (0, 1, 2))
FEATURE_COUNT = sum(
    len(TOKEN_CLASSES) ** len(template) for template in FEATURE_TEMPLATES
)
# A mention (a token that could identify a person) also gets features for the words and classes at
# these offsets from its run of mentions, for the run length, and for its word, prefix and suffix.
CONTEXT_OFFSETS = ((-1,), (-2, -1), (1,), (1, 2))
MAX_RUN_LENGTH = 5
AFFIX_LENGTH = 3
MIN_OCCURRENCES = 8

_CLASS_IDS = {name: class_id for class_id, name in enumerate(TOKEN_CLASSES)}
_MENTION_CLASS_IDS = [_CLASS_IDS[name] for name in (*_NAME_LIKE_SHAPES, "Given_name")]
_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_SMALL_NUMBER_DIGITS = 5
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_CONTEXT_RADIUS = 3


@dataclass(frozen=True)
class Tokens:
    """Tokens of newline-joined texts. Positions are code point offsets into the joined string."""

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_word: np.ndarray
    in_pattern: np.ndarray
    graph: Graph
    # Feature hashes, one column per graph mention. The last three rows are word, prefix and suffix.
    word_features: np.ndarray

    def frequent_word_features(self, real_text_start: int) -> np.ndarray:
        """Return the word feature hashes that occur at least ``MIN_OCCURRENCES`` times.

        Words before ``real_text_start`` are random syllables, so only their context features count.
        """
        context, lexical = np.split(self.word_features, [-3])
        is_real = self.starts[self.graph.mentions] >= real_text_start
        hashes, counts = np.unique(
            np.append(context, lexical[:, is_real]), return_counts=True
        )
        return hashes[counts >= MIN_OCCURRENCES]

    def graph_with(self, lexicon: np.ndarray) -> Graph:
        """Return the graph with the word features found in the sorted, non-empty ``lexicon``."""
        indices = lexicon.searchsorted(self.word_features)
        in_lexicon = lexicon.take(indices, mode="clip") == self.word_features
        token_indices = self.graph.mentions[in_lexicon.nonzero()[1]]
        return replace(
            self.graph,
            sparse=np.array([token_indices, FEATURE_COUNT + indices[in_lexicon]]),
        )


class Featurizer:
    """Tokenizes texts into alphanumeric runs, single punctuation marks or symbols, and newlines."""

    def __init__(self) -> None:
        characters = all_characters()
        self._kinds = np.full(len(characters), _MARK, np.uint8)
        self._kinds[np.strings.isspace(characters) & (characters != "\n")] = 0
        self._kinds[np.strings.isalpha(characters)] = self._kinds[0x300:0x370] = _LOWER
        self._kinds[np.strings.isupper(characters)] = _UPPER
        self._kinds[np.strings.isdigit(characters)] = _DIGIT
        self._folded = characters.view(np.uint32)
        self._folded[:0x2000] = [
            ord(unicodedata.normalize("NFD", chr(code).lower())[0])
            for code in range(0x2000)
        ]
        self._powers = np.cumprod(np.full(64, _HASH_BASE))
        self._mark_classes = np.full(129, _CLASS_IDS["other"])
        self._mark_classes[list(map(ord, PUNCTUATION))] = [
            _CLASS_IDS[char] for char in PUNCTUATION
        ]

        codes = code_points(" ".join(CUE_WORDS.values()).replace("\n", " "))
        hashes = self._hashes(codes, *self._split(codes)[1:])
        class_ids = [
            _CLASS_IDS[group]
            for group, words in CUE_WORDS.items()
            for _ in words.split()
        ]
        self._cue_hashes = np.sort(hashes)
        self._cue_classes = np.array(class_ids)[hashes.argsort()]

    def tokens(
        self, texts: list[str], pattern_spans: list[list[tuple[str, int, int]]]
    ) -> Tokens:
        """Tokenize ``texts`` and build their graph. Tokens in ``pattern_spans`` get their own class."""
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        codes = code_points("\n".join(texts) + "\n")
        char_types, starts, ends = self._split(codes)
        hashes = self._hashes(codes, starts, ends)
        classes = self._classes(codes, char_types, starts, ends, hashes)
        is_word = char_types.take(starts) != _MARK
        for offset, text, spans in zip(text_starts, texts, pattern_spans):
            for kind, start, end in spans:
                first_token = ends.searchsorted(offset + start, side="right")
                classes[first_token : starts.searchsorted(offset + end)] = _CLASS_IDS[
                    "pattern"
                ]
                if kind == "email":
                    local_part = slice(
                        first_token,
                        starts.searchsorted(offset + text.index("@", start)),
                    )
                    classes[local_part][char_types[starts[local_part]] < _DIGIT] = (
                        _CLASS_IDS["mailbox"]
                    )

        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(starts.searchsorted(text_starts))
        )
        # Mentions in the same text share a key if they differ only in case, accents or a final "s".
        ends_with_s = self._folded.take(codes.take(ends - 1)) == ord("s")
        stems = hashes - ends_with_s * np.uint64(ord("s")) * self._powers.take(
            (ends - starts - 1) & 63
        )
        mentions = np.flatnonzero(np.isin(classes, _MENTION_CLASS_IDS))
        mention_keys = stems[mentions] + text_ids[mentions].astype(np.uint64)
        features = _template_features(
            _neighbour_values(classes, text_ids, slice(None), FEATURE_TEMPLATES)
        )
        graph = Graph(features, text_ids[1:] == text_ids[:-1], mentions, mention_keys)
        in_pattern = (classes == _CLASS_IDS["pattern"]) | (
            classes == _CLASS_IDS["mailbox"]
        )
        word_features = np.vstack(
            [
                _context_features(hashes, text_ids, mentions),
                _context_features(classes.astype(np.uint64), text_ids, mentions),
                self._own_features(codes, starts[mentions], ends[mentions]),
            ]
        )
        salts = np.arange(len(word_features), dtype=np.uint64)[:, None]
        return Tokens(
            text_starts, starts, ends, is_word, in_pattern, graph, word_features + salts
        )

    def _own_features(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        prefixes = starts, np.minimum(starts + AFFIX_LENGTH, ends)
        suffixes = np.maximum(ends - AFFIX_LENGTH, starts), ends
        spans = (starts, ends), prefixes, suffixes
        return mix64(np.array([self._hashes(codes, *span) for span in spans]))

    def _split(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        char_types = self._kinds.take(codes)
        in_word = char_types & (_MARK - 1) != 0
        is_boundary = np.concatenate([[True], ~(in_word[1:] & in_word[:-1]), [True]])
        in_token = char_types != 0
        return (
            char_types,
            np.flatnonzero(in_token & is_boundary[:-1]),
            np.flatnonzero(in_token & is_boundary[1:]) + 1,
        )

    def _hashes(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute a case- and accent-insensitive polynomial hash of each token."""
        lengths = ends - starts
        offsets = lengths_to_offsets(lengths)
        pos_in_token = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        normalized = self._folded.take(
            codes.take(np.repeat(starts, lengths) + pos_in_token)
        )
        return np.add.reduceat(
            normalized * self._powers.take(pos_in_token & 63), offsets[:-1]
        )

    def _classes(
        self,
        codes: np.ndarray,
        char_types: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        type_flags = np.bitwise_or.reduceat(char_types, starts)
        lengths = ends - starts
        is_capitalized = char_types.take(starts) == _UPPER
        cue_idx = self._cue_hashes.searchsorted(hashes).clip(
            max=len(self._cue_hashes) - 1
        )
        rules = [
            (
                type_flags == _MARK,
                self._mark_classes.take(codes.take(starts), mode="clip"),
            ),
            (
                self._cue_hashes.take(cue_idx) == hashes,
                self._cue_classes[cue_idx] + is_capitalized * len(CUE_WORDS),
            ),
            (
                (type_flags == _DIGIT) & (lengths <= _SMALL_NUMBER_DIGITS),
                _CLASS_IDS["small"],
            ),
            (type_flags == _DIGIT, _CLASS_IDS["long"]),
            (type_flags > _DIGIT, _CLASS_IDS["mixed"]),
            (is_capitalized & (lengths == 1), _CLASS_IDS["initial"]),
            (type_flags == _UPPER, _CLASS_IDS["upper"]),
            (is_capitalized, _CLASS_IDS["capital"]),
        ]
        return np.select(*zip(*rules), default=_CLASS_IDS["lower"]).astype(np.int32)


def _neighbour_values(
    values: np.ndarray,
    text_ids: np.ndarray,
    tokens: np.ndarray | slice,
    templates: tuple,
) -> dict[int, np.ndarray]:
    """Map each template offset to the values at that offset from ``tokens``, or 0 outside the text."""
    positions = np.arange(len(values)) + _CONTEXT_RADIUS * (text_ids + 1)
    padded = np.zeros(positions[-1] + _CONTEXT_RADIUS + 1, values.dtype)
    padded[positions] = values
    return {
        offset: padded.take(positions[tokens] + offset)
        for offset in set().union(*templates)
    }


def _context_features(
    hashes: np.ndarray, text_ids: np.ndarray, mentions: np.ndarray
) -> np.ndarray:
    """Hash the context and length of each run of mentions, so all words in a name share features."""
    starts = run_starts(mentions - np.arange(len(mentions)))
    lengths = np.diff(starts, append=len(mentions))
    left = _neighbour_values(hashes, text_ids, mentions[starts], CONTEXT_OFFSETS)
    right = _neighbour_values(
        hashes, text_ids, mentions[starts] + lengths - 1, CONTEXT_OFFSETS
    )
    inputs = [
        [(left if offset < 0 else right)[offset] for offset in context]
        for context in CONTEXT_OFFSETS
    ]
    inputs.append([np.minimum(lengths, MAX_RUN_LENGTH).astype(np.uint64)])
    run_features = [
        reduce(lambda acc, x: mix64(acc + x), values, 0) for values in inputs
    ]
    return np.repeat(run_features, lengths, axis=1)


def _template_features(neighbours: dict[int, np.ndarray]) -> np.ndarray:
    rows, base_id = [], 0
    for template in FEATURE_TEMPLATES:
        terms = [
            neighbours[offset] * len(TOKEN_CLASSES) ** i
            for i, offset in enumerate(template)
        ]
        rows.append(sum(terms, base_id))
        base_id += len(TOKEN_CLASSES) ** len(template)
    return np.array(rows, np.intp)
