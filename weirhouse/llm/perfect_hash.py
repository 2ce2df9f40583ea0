"""A minimal perfect hash function using about four bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed
into a smaller array at the next level. A key's slot is the number of set bits before its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from weirhouse.llm.words import mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct keys, each a row of two 64-bit integers, onto the slots 0 to n - 1."""

    def __init__(self, level_sizes: Sequence[int], bits: bytes):
        self.level_sizes = list(level_sizes)
        self.bits = bits
        self._words = np.frombuffer(bits, "<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == 200:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls([len(level) for level in levels], bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            word_index, bit_index = np.divmod(
                offset + _hash_to_positions(keys[pending], level, size), 64
            )
            prefix_bits = self._words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = (prefix_bits >> np.uint64(63)).astype(bool)
            rank = self._set_before[word_index] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = rank[is_set]
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(size)).astype(np.int64)
