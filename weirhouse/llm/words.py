"""Vectorised word splitting and 64-bit n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from weirhouse.llm.workers import concat_ranges

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(_GOLDEN_GAMMA), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def find_word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word in a UTF-8 text."""
    in_word = (
        np.frombuffer((b" " + text).translate(_WHITESPACE_TO_SPACE), np.uint8) != _SPACE
    )
    return np.flatnonzero(in_word[1:] > in_word[:-1])


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    ``data`` holds every word followed by one space. Word ``i`` begins at byte ``starts[i]``, and
    text ``t`` at word ``firsts[t]``. The arrays end with the total byte and word count respectively.
    """

    data: bytes
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Split UTF-8 texts into words."""
        raw = np.frombuffer(
            b" ".join([*texts, b""]).translate(_WHITESPACE_TO_SPACE), np.uint8
        )
        keep_mask = raw != _SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        first_word_indices = np.searchsorted(word_ends, text_starts)
        keep_mask[word_ends] = True
        if not keep_mask.all():
            raw = raw[keep_mask]
            word_ends = np.flatnonzero(raw == _SPACE)
        return cls(raw.tobytes(), np.append(0, word_ends + 1), first_word_indices)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.firsts[:-1], n_windows
        )

    def strings(self, begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-separated words of each ``[begin, end)`` span."""
        bounds = zip(self.starts[begins].tolist(), self.starts[ends].tolist())
        return [self.data[begin : end - 1] for begin, end in bounds]

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the words of each ``[begin, end)`` span, independently of position and context."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[begins]) * inverse_powers[begins])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        n_words = len(self.starts) - 1
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self._word_hashes() * np.cumprod(np.full(n_words, _GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(n_words, _GOLDEN_GAMMA_INVERSE))

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte blocks. Most words fit in a single block."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(blocks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        hashes = hash_blocks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return hashes
