"""Hashed word shingle sets, and groups of those sets for Jaccard similarity joins."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickframe.llm.tasks import lengths_to_offsets, run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_BATCH = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each non-null text.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_size`` words produces a single shingle, or none if it has no words.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    ]
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()[is_word]],
        offsets[1:].repeat(shingle_size),
        0,
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        hashes = mix64(hashes + padded[i : i + len(hashes)])
    for start, count in zip(
        offsets + shingle_size * np.arange(len(offsets)), np.diff(offsets)
    ):
        sorted_hashes = np.sort(
            hashes[start : start + max(count - shingle_size + 1, min(count, 1))].view(
                "i8"
            )
        )
        yield sorted_hashes[run_starts(sorted_hashes)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 29)


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap that a set of each size needs to reach the Jaccard threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


@dataclass(frozen=True)
class Group:
    """Non-empty sets stored as a sorted ``union`` and concatenated indices into it, ``entries``."""

    union: np.ndarray
    entries: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> "Group":
        """Build a group from a list of token sets."""
        union, entries = np.unique(np.concatenate(sets), return_inverse=True)
        return cls(union, entries.astype(np.int32), np.array(list(map(len, sets))))

    def probes(
        self, group_counts: np.ndarray, labels: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a two-row array of set ``labels`` and prefix tokens for probing other groups.

        ``group_counts`` is the number of groups that contain each token of the union.
        This is prefix filtering: with tokens in a global order, rarest first, two similar sets must
        share a token in their prefixes of length ``size - min_overlap + 1``. Tokens unique to this
        group count towards the prefix but are omitted from the result, as they cannot match.
        """
        order = np.argsort(group_counts, kind="stable")
        ranks = np.split(
            order.argsort()[self.entries], lengths_to_offsets(self.sizes)[1:-1]
        )
        prefix_lengths = self.sizes - min_overlap(self.sizes, threshold) + 1
        prefixes = [
            np.sort(set_ranks)[:length]
            for set_ranks, length in zip(ranks, prefix_lengths)
        ]
        unique_labels, label_indices = np.unique(labels, return_inverse=True)
        pairs = np.unique(
            label_indices.repeat(prefix_lengths) * len(order) + np.concatenate(prefixes)
        )
        label_indices = pairs // len(order)
        token_indices = order[pairs % len(order)]
        return np.array([unique_labels[label_indices], self.union[token_indices]])[
            :, group_counts[token_indices] > 1
        ]

    def links(self, target: "Group", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the set pairs that reach the Jaccard threshold.

        Rows are this group's sets and columns are those of ``target``; self-matches are excluded.
        A set's overlap with the target's union is an upper bound on its overlap with any member, so
        exact overlaps are computed only for sets whose bound is high enough.
        """
        target_indices = target.union.searchsorted(self.union).clip(
            max=len(target.union) - 1
        )
        if target is self:
            shared = np.bincount(self.entries) > 1
        else:
            shared = target.union[target_indices] == self.union
        upper_bounds = np.diff(
            lengths_to_offsets(shared[self.entries])[lengths_to_offsets(self.sizes)]
        )
        candidates = np.flatnonzero(upper_bounds >= min_overlap(self.sizes, threshold))
        is_similar = np.zeros((len(self.sizes), len(target.sizes)), bool)
        if len(candidates):
            overlaps = np.zeros((len(candidates), len(target.sizes)), np.int64)
            shared = np.flatnonzero(shared)
            for batch in np.array_split(shared, -(-len(shared) // _COLUMNS_PER_BATCH)):
                product = (
                    self._incidence(batch)[candidates]
                    @ target._incidence(target_indices[batch]).T
                )
                overlaps += product.astype(np.int64)
            union_sizes = self.sizes[candidates, None] + target.sizes - overlaps
            is_similar[candidates] = (
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )
        if target is self:
            np.fill_diagonal(is_similar, False)
        return is_similar

    def _incidence(self, token_indices: np.ndarray) -> np.ndarray:
        """Build the binary set-by-token incidence matrix for the given indices into the union."""
        column_map = np.full(len(self.union), len(token_indices))
        column_map[token_indices] = np.arange(len(token_indices))
        matrix = np.zeros((len(self.sizes), len(token_indices) + 1), np.float32)
        matrix[
            np.arange(len(self.sizes)).repeat(self.sizes), column_map[self.entries]
        ] = 1
        return matrix[:, :-1]
