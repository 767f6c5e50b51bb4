"""Wavelet matrix: a sequence of ids stored as bit planes that support rank and select queries.

Each plane holds one bit of every id, most significant first. Between planes the ids are stably
partitioned by that bit, zeros before ones, so equal ids end up contiguous. ``access`` traces a
position down the planes, ``count`` traces an id's range down, and ``locate`` traces it back up.
"""

from dataclasses import dataclass

import numpy as np

from tickframe.llm.tasks import lengths_to_offsets

# One 32-bit count per 1,024-bit block adds about 3% storage overhead.
_BLOCK_WORDS = 16
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOOKUPS_PER_BATCH = 4096


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in blocks of little-endian words, with the number of ones before each block."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array, padding it so the position one past the end is addressable."""
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        return cls(
            blocks,
            lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1)).astype("<u4"),
        )

    @classmethod
    def load(cls, bits: bytes, ranks: bytes) -> "BitPlane":
        """Deserialize a plane from the bytes of its block and rank arrays."""
        blocks = np.frombuffer(bits, "<u8").reshape(-1, _BLOCK_WORDS)
        return cls(blocks, np.frombuffer(ranks, "<u4"))

    @property
    def ones(self) -> int:
        """The total number of set bits in the plane."""
        return int(self.ones_before[-1])

    def bit(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self.blocks.ravel()[positions // 64] >> (positions % 64).astype(np.uint64)
            & 1
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_ids, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        prefix_bits = self.blocks[block_ids] << (64 - prefix_lengths).astype(np.uint64)
        return self.ones_before[block_ids] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block_ids = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block_ids, return_inverse=True)
        matches = np.flatnonzero(_unpack_bits(self.blocks[unique_blocks]) == bit)
        match_offsets = lengths_to_offsets(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )
        return (
            block_ids * _BLOCK_BITS
            + matches[match_offsets[inverse] + ranks - block_ranks[block_ids]]
            % _BLOCK_BITS
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``length`` non-negative ids, with one plane per bit of the largest id."""

    length: int
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of ids."""
        max_id = int(ids.max(initial=1))
        ids, planes = ids.astype(np.min_scalar_type(max_id)), []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate(
                [ids.take(np.flatnonzero(mask)) for mask in (~bits, bits)]
            )
        return cls(len(ids), planes)

    def to_array(self) -> np.ndarray:
        """Decode the full sequence, one plane at a time."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        buffer = np.empty_like(ids)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = _unpack_bits(plane.blocks)[: self.length]
            n_zeros = self.length - plane.ones
            buffer[np.flatnonzero(~bits)] = ids[:n_zeros]
            buffer[np.flatnonzero(bits)] = ids[n_zeros:] | (1 << shift)
            ids, buffer = buffer, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``, in time independent of the sequence length."""
        ids = np.zeros(len(positions), np.int64)
        for start in range(0, len(positions), _LOOKUPS_PER_BATCH):
            batch_slice = slice(start, start + _LOOKUPS_PER_BATCH)
            plane_positions = positions[batch_slice]
            for plane in self.planes:
                bits = plane.bit(plane_positions)
                ids[batch_slice] = 2 * ids[batch_slice] + bits
                plane_positions = self._descend(plane, plane_positions, bits)
        return ids

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each id in ``ids``."""
        start, stop = self._bottom_range(ids)
        return stop - start

    def locate(self, token_id: int) -> np.ndarray:
        """Return every position of ``token_id`` in ascending order."""
        (start,), (stop,) = self._bottom_range(np.array([token_id]))
        positions = np.arange(start, stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def _bottom_range(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, stop)`` range of each id after partitioning by the last plane."""
        start = np.zeros(len(ids), np.int64)
        stop = np.where(ids >> len(self.planes) == 0, self.length, 0)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = ids >> shift & 1 == 1
            start = self._descend(plane, start, bits)
            stop = self._descend(plane, stop, bits)
        return start, stop

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ranks, positions - ranks)


def _unpack_bits(blocks: np.ndarray) -> np.ndarray:
    return np.unpackbits(blocks.ravel().view(np.uint8), bitorder="little").view(bool)
