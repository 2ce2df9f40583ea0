"""Word n-gram sets and MinHash LSH banding for finding similar sets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from weirhouse.llm.words import TokenizedTexts, mix64
from weirhouse.llm.workers import concat_ranges

# Number of n-grams permuted per batch, sized to fit in the CPU cache.
_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LshBanding:
    """Two sets are candidates if all ``rows`` MinHash values match in any of ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold lies in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row with one hash per band for each set from ``build_ngram_sets``."""
        n_hashes = self.bands * self.rows
        n_sets = len(offsets) - 1
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.full((n_hashes, n_sets), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(ngrams), _BATCH_SIZE):
            batch = ngrams[start : start + _BATCH_SIZE].astype(np.uint32) | 1
            batch_offsets = np.clip(offsets - start, 0, len(batch))
            set_indices = np.flatnonzero(np.diff(batch_offsets))
            batch_minima = [
                np.minimum.reduceat(batch * multiplier, batch_offsets[set_indices])
                for multiplier in multipliers
            ]
            signatures[:, set_indices] = np.minimum(
                signatures[:, set_indices], batch_minima
            )
        hashes = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for row in signatures.reshape(self.rows, self.bands, n_sets):
            hashes = mix64(hashes + row)
        return hashes.T


def build_ngram_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit n-gram hashes as a flat array and its offsets.

    A text with fewer than n words yields one n-gram of all its words, or none if it has no words.
    """
    words = TokenizedTexts.of(texts)
    word_counts = words.counts
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    starts = concat_ranges(words.firsts[:-1], ngram_counts)
    ngrams = words.hashes(
        starts, starts + np.repeat(np.minimum(word_counts, n), ngram_counts)
    )
    offsets = np.append(0, np.cumsum(ngram_counts))
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        ngrams[start:end].sort()
    keep_mask = np.ones(len(ngrams), bool)
    keep_mask[1:] = ngrams[1:] != ngrams[:-1]
    keep_mask[offsets[:-1][ngram_counts > 0]] = True
    return ngrams[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )
