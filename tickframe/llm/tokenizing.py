"""Tokenizer loading and batch encoding, with a cache to avoid re-encoding repeated words."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickframe.llm.tasks import (
    flatten_lists,
    lengths_to_offsets,
    slice_by_bytes,
    to_lists,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# The split pattern of word-level vocabularies, which drops all whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers and pre-tokenizers that never look across a word boundary.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

CACHE_BYTES = 12 << 20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition, shipped with the job so executors need no local copy."""

    name: str
    definition: str

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Load a file, resolving a relative name against ``directory`` or ``TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a content hash, so editing the file changes the version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )


class BatchEncoder:
    """Encodes texts by splitting them into words and caching the token ids of frequent words.

    Texts are split only where the tokenizer itself would split, so the ids match those of the
    unsplit text. Splitting is disabled for tokenizers not known to encode words independently.
    Working memory is about ten times the cache size limit, ``remembered_bytes``.
    """

    def __init__(
        self,
        definition: str,
        encode_words: Callable[[list[str]], pa.Array],
        remembered_bytes: int,
    ) -> None:
        settings = json.loads(definition)
        self._remembered_bytes = remembered_bytes
        self._encode_words = encode_words
        self._may_cut = _supports_wordwise_encoding(settings)
        self._opens_word = np.ones(256, bool)
        self._opens_word[[*_WHITESPACE_LEAD_BYTES, ord("<")]] = False
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts``, returning a flat array of token ids and per-text offsets."""
        chunks = slice_by_bytes(texts, self._remembered_bytes // 5)
        ids, lengths = map(np.concatenate, zip(*map(self._encode_part, chunks)))
        return ids, lengths_to_offsets(lengths)

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = self._cut(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        cache_indices, self._words = (
            dict_encoded.indices[n_cached:],
            dict_encoded.dictionary,
        )
        new_words = self._words[n_cached:].to_numpy(zero_copy_only=False).tolist()
        word_batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_words, word_batches)]
        )
        ids, offsets = flatten_lists(self._ids.take(cache_indices))
        self._forget_rare(cache_indices.to_numpy())
        return ids, np.diff(offsets[first_word_indices])

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words, including leading spaces, and the index of each text's first word."""
        content, offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True
        if self._may_cut:
            candidates = np.flatnonzero(content[:-1] < ord("0"))
            prev_byte, delimiter, next_byte = (
                content.take(candidates + shift) for shift in (-1, 0, 1)
            )
            follows_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
            precedes_word = self._opens_word.take(next_byte) & ~is_boundary.take(
                candidates + 1
            )
            is_line_break = precedes_word & (delimiter == ord("\n"))
            is_boundary[
                candidates[
                    follows_letter
                    | is_line_break
                    | precedes_word & (delimiter == ord(" "))
                ]
            ] = True
            is_boundary[candidates[is_line_break] + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        return words, np.searchsorted(boundaries, offsets)

    def _forget_rare(self, cache_indices: np.ndarray) -> None:
        counts = np.bincount(cache_indices, minlength=len(self._words))
        counts[: len(self._uses)] += self._uses
        while self._words.nbytes + self._ids.nbytes > self._remembered_bytes:
            top_indices = np.argsort(-counts)[: len(counts) * 2 // 3]
            self._words, self._ids, counts = (
                self._words.take(top_indices),
                self._ids.take(top_indices),
                counts[top_indices],
            )
        self._uses = counts


def library_encoder(
    definition: str, remembered_bytes: int = CACHE_BYTES
) -> BatchEncoder:
    """Build an encoder backed by ``tokenizers`` that never truncates, pads or adds special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_lists(np.array(encoding.ids, np.int32), lengths_to_offsets(lengths))

    return BatchEncoder(definition, encode_words, remembered_bytes)


def _supports_wordwise_encoding(settings: dict) -> bool:
    pre_tokenizers = _get_stage_steps(settings["pre_tokenizer"], "pretokenizers")
    steps = _get_stage_steps(settings["normalizer"], "normalizers") + pre_tokenizers
    return (
        all(
            any(supported.items() <= step.items() for supported in _WORDWISE_STEPS)
            for step in steps
        )
        and any(step.get("use_regex", True) for step in pre_tokenizers)
        and all(map(_is_split_safe, settings["added_tokens"]))
    )


def _is_split_safe(added: dict) -> bool:
    """Return True if word splitting cannot break an added token or change where it matches."""
    is_context_sensitive = added["lstrip"] or added["rstrip"] or added["single_word"]
    return (
        added["content"][0] == "<"
        and min(added["content"]) >= "0"
        and not is_context_sensitive
    )


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, content = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
