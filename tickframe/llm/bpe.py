"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the BPE encoding of
that pair's text. Every prefix of a word therefore has exactly one possible last token: the one that
ends there and is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
lists the tokens that end at each position, so no merge is ever applied.
"""

import json
import re

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, BinaryType
from tokenizers import Tokenizer

from tickframe.llm.corpus import text_or_empty, with_struct_fields
from tickframe.llm.tasks import (
    apply_arrow_udf,
    lengths_to_offsets,
    cache_per_worker,
    to_lists,
    to_packed,
)
from tickframe.llm.tokenizing import BatchEncoder, TokenizerFile
from tickframe.schemas import INT, STRING, struct_of

_ROUND_TRIP_SCHEMA = struct_of(
    token_ids=ArrayType(INT), packed_ids=BinaryType(), decoded=STRING
)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Code point offset that marks a symbol as end-of-word.
_WORD_END = 0x400
_NO_MERGE_RANK = 1 << 30
# Larger than any token id, so each pair of ids maps to a unique integer key.
_PAIR_HASH_BASE = 16_777_259
# Keep the word cache small, since the merge table and decoder also use memory.
_MAX_CACHED_BYTES = 4 << 20
_MAX_CACHED_PAIRS = 170_000


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's encoding of the full ``text``.

    Special tokens are not added, but any that appear in the text are encoded. Null or empty text
    gives an empty list. Each row is encoded independently, even if long or duplicated. An existing
    ``token_ids`` is replaced, other columns pass through, and empty input gives empty output.
    """
    _validate_tokenizer_config(json.loads(tokenizer.definition))
    get_encoder = cache_per_worker(
        docs.sparkSession, prefix_encoder, tokenizer.definition
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        return to_lists(*get_encoder().encode(texts))

    return docs.withColumn(
        "token_ids", apply_arrow_udf(encode_batch, ArrayType(INT), text_or_empty())
    )


def decode(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``decoded``, matching the library's decoding of ``token_ids`` with special tokens kept.

    A tokenizer without a decoder joins its tokens with spaces. Null and unknown ids are skipped,
    and a null list gives an empty string. An existing ``decoded`` column is replaced.
    """
    _validate_tokenizer_config(json.loads(tokenizer.definition))
    get_decoder = cache_per_worker(df.sparkSession, Decoder, tokenizer.definition)
    decoded = apply_arrow_udf(
        lambda ids: get_decoder().decode(ids), STRING, col("token_ids")
    )
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Run ``encode`` then ``decode`` in one Python worker per task; chaining them would use two.

    Also adds ``packed_ids``: the ids as little-endian unsigned 32-bit integers.
    """
    _validate_tokenizer_config(json.loads(tokenizer.definition))

    def build_codec(definition: str) -> tuple[BatchEncoder, Decoder]:
        return prefix_encoder(definition), Decoder(definition)

    get_codec = cache_per_worker(docs.sparkSession, build_codec, tokenizer.definition)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        encoded = encoder.encode(texts)
        ids = to_lists(*encoded)
        columns = [ids, to_packed(*encoded), decoder.decode(ids)]
        return pa.StructArray.from_arrays(columns, _ROUND_TRIP_SCHEMA.names)

    return with_struct_fields(
        docs,
        apply_arrow_udf(round_trip_batch, _ROUND_TRIP_SCHEMA, text_or_empty()),
        _ROUND_TRIP_SCHEMA.names,
    )


class MergeTable:
    """Index of the tokens that BPE merges can produce, and which of them can be adjacent."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._end_shift = _WORD_END if suffix else 0
        self._ranks: dict[tuple[int, int], int] = {}
        token_texts = {}
        for symbol in byte_alphabet():
            token_texts[vocabulary[symbol]] = symbol
            token_texts[vocabulary[symbol + suffix]] = chr(
                ord(symbol) + self._end_shift
            )
        # Maps each token to the (rank, left, right) of the merge that produces it.
        self._origins = {token: (-1, token, token) for token in token_texts}

        for rank, (first, second) in enumerate(_parse_merges(model)):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable merges, whose inputs are always consumed by earlier merges.
            if (
                left in token_texts
                and right in token_texts
                and self.compatible(left, right)
            ):
                self._ranks[left, right] = rank
                self._origins[token] = (rank, left, right)
                token_texts[token] = token_texts[left] + token_texts[right]

        self._automaton = ahocorasick.Automaton()
        for token, text in token_texts.items():
            self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()
        self._tested: dict[int, bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens before both are formed.

        Merges at the boundary are undone in reverse order. On equal rank the leftmost applies first,
        so a cross-boundary merge comes after the left token's merge but before the right token's.
        """
        ranks = self._ranks
        origins = self._origins
        rank_limit = _NO_MERGE_RANK
        while ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_tail = origins[left]
            right_rank, right_head, _ = origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def encode_piece(self, piece: str) -> list[int]:
        """Return the token ids for a non-empty pre-tokenized piece in the byte-level alphabet."""
        piece = piece[:-1] + chr(ord(piece[-1]) + self._end_shift)
        last_token = [-1] * (len(piece) + 1)
        backpointers = [0] * (len(piece) + 1)
        pair_cache, last_solved = self._tested, -1
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        for position, (token, length) in self._automaton.iter(piece):
            if position == last_solved:
                continue
            if start := position + 1 - length:
                pair_key = last_token[start] * _PAIR_HASH_BASE + token
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self.compatible(
                        last_token[start], token
                    )
                if not is_compatible:
                    continue
            last_solved, last_token[position + 1], backpointers[position + 1] = (
                position,
                token,
                start,
            )
        ids, end = [], len(piece)
        while end:
            ids.append(last_token[end])
            end = backpointers[end]
        return ids[::-1]


def prefix_encoder(definition: str) -> BatchEncoder:
    """Build an encoder that uses ``tokenizers`` only for normalisation and pre-tokenization."""
    settings = json.loads(definition)
    merge_table = MergeTable(settings["model"])
    # Rely on the library's own Unicode tables for character classes and lowercasing.
    empty_model = {**settings["model"], "vocab": {}, "merges": []}
    tokenizer = Tokenizer.from_str(
        json.dumps({**settings, "added_tokens": [], "model": empty_model})
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    added_tokens = {token["content"]: token["id"] for token in settings["added_tokens"]}
    added_token_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    added_token_regex = re.compile(f"({added_token_pattern or '(?!)'})")

    def encode_word(word: str) -> list[int]:
        ids = []
        for part in added_token_regex.split(word):
            if part in added_tokens:
                ids.append(added_tokens[part])
            else:
                for piece, _ in pre_tokenize(normalize(part)):
                    ids += merge_table.encode_piece(piece)
        return ids

    def encode_words(words: list[str]) -> pa.Array:
        return pa.array([encode_word(word) for word in words], pa.list_(pa.int32()))

    return BatchEncoder(definition, encode_words, _MAX_CACHED_BYTES)


class Decoder:
    """Decodes batches of token id lists to text."""

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        alphabet = byte_alphabet() if settings["decoder"] else {}

        def token_to_bytes(token: str) -> bytes:
            in_alphabet = all(symbol in alphabet for symbol in token)
            return bytes(map(alphabet.get, token)) if in_alphabet else token.encode()

        self._ids = pa.array(id_to_token, pa.int32())
        self._spellings = pa.array(
            map(token_to_bytes, id_to_token.values()), pa.binary()
        )
        self._separator = b"" if settings["decoder"] else b" "

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list to a string; invalid UTF-8 becomes the replacement character."""
        indices = pc.index_in(id_lists.flatten(), self._ids)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if indices.null_count:
            offsets = lengths_to_offsets(
                indices.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_bytes = to_lists(self._spellings.take(indices.drop_null()), offsets)
        joined = pc.binary_join(token_bytes, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def byte_alphabet() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    invisible = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in invisible}
    return visible | {chr(256 + index): byte for index, byte in enumerate(invisible)}


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _validate_tokenizer_config(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"] or {"type": "ByteLevel"}
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(
            f"The model must be BPE without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    if (
        "ByteLevel" not in json.dumps(settings["pre_tokenizer"])
        or decoder["type"] != "ByteLevel"
    ):
        raise ValueError("The tokenizer must work on bytes")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[flag] for token in settings["added_tokens"] for flag in flags):
        raise ValueError("Added tokens must be matched exactly as they are written")
    merges = _parse_merges(model)
    merge_ranks = {first + second: rank for rank, (first, second) in enumerate(merges)}
    if any(
        merge_ranks.get(part, -1) > rank
        for rank, parts in enumerate(merges)
        for part in parts
    ):
        raise ValueError("Each merge must come after the merges that make its parts")
