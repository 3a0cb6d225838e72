"""The wavelet matrix of one shard (Claude, Navarro and Ordóñez, Information Systems, 2015).

Plane 0 stores the most significant bit of every id. Each subsequent plane stores the next bit,
after a stable sort of the ids by the previous bit. The planes use no more space than the ids and
support access, rank and select queries in one step per plane.
"""

from functools import cached_property

import numpy as np

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
_WORD_DTYPE = np.dtype("<u8")


class BitPlane:
    """A bit vector supporting rank and select, using one cumulative count per 512-bit block."""

    def __init__(self, data: bytes, length: int):
        self.data = data
        self.length = length
        self._blocks = np.frombuffer(data, _WORD_DTYPE).reshape(-1, BLOCK_WORDS)

    @classmethod
    def pack(cls, bits: np.ndarray) -> "BitPlane":
        """Pack booleans into whole blocks, LSB first, with at least one bit of zero padding."""
        num_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0"),
            len(bits),
        )

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        data = np.frombuffer(self.data, np.uint8)
        return np.unpackbits(data, count=self.length, bitorder="little").view(bool)

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return np.frombuffer(self.data, np.uint8)[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx, word_idx = np.divmod(positions >> 6, BLOCK_WORDS)
        words = self._blocks[block_idx]
        full_counts = np.bitwise_count(words) * (
            np.arange(BLOCK_WORDS) < word_idx[:, None]
        )
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        partial_counts = np.bitwise_count(self._blocks[block_idx, word_idx] & mask)
        return (
            self._ones_before[block_idx]
            + full_counts.sum(axis=1, dtype=np.int64)
            + partial_counts
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * BLOCK_BITS - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        ranks = ranks - block_ranks[block_idx]

        counts = np.bitwise_count(words)
        precedes_target = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
        word_idx = precedes_target.sum(axis=1)
        ranks = ranks - (counts * precedes_target).sum(axis=1, dtype=np.int64)

        target_words = words[np.arange(len(word_idx)), word_idx].astype(_WORD_DTYPE)
        bits = np.unpackbits(target_words.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        offset = (bits.cumsum(axis=1, dtype=np.int8) <= ranks[:, None]).sum(axis=1)
        return block_idx * BLOCK_BITS + word_idx * 64 + offset

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map each position to the next plane, given the id's bit in this plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.concatenate([[0], ones.cumsum()])


class WaveletMatrix:
    """A sequence of unsigned 32-bit ids, stored as one plane per bit of the largest id."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes

    def __len__(self) -> int:
        return self.planes[0].length

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.pack(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Reconstruct all ids by inverting the sorts, from the last plane to the first."""
        ids = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            unsorted = np.empty_like(ids)
            unsorted[np.flatnonzero(~bits)] = ids[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = ids[plane.zeros :] | (1 << shift)
            ids = unsorted
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count occurrences of ``token_id`` in the range ``[start, stop)``."""
        return len(
            self._final_range(token_id, start, len(self) if stop is None else stop)
        )

    def positions(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        match_range = self._final_range(token_id, 0, len(self))
        positions = np.arange(match_range.start, match_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _final_range(self, token_id: int, start: int, stop: int) -> range:
        """Map an id's occurrences in ``[start, stop)`` to their range after the final sort."""
        if not 0 <= token_id < 1 << len(self.planes):
            return range(0)
        bounds = np.array([start, stop])
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.descend(token_id >> shift & 1, bounds)
        return range(*bounds)
