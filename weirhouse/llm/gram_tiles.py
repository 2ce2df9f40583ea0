"""Per-task comparison of one or two blocks of candidate texts, using their full n-gram sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from weirhouse.llm.minhash import build_ngram_sets
from weirhouse.llm.workers import find_run_bounds, split_text_batches, to_utf8_list

_CHUNK_BYTES = 1 << 20
_WORDS_PER_BATCH = 1 << 16


def find_core_nodes(n: int, threshold: float, block: pa.Table) -> pa.Table:
    """Return the nodes near the block's ``centre``, the n-grams found in a majority of its texts.

    Jaccard distance is a metric, so by the triangle inequality two sets within half the maximum
    distance of the same centre are linked, even if they are in different blocks.
    """
    ngram_sets = _get_ngram_sets(block, n)
    centre_ngrams = _find_frequent_ngrams(len(ngram_sets) // 2 + 1, ngram_sets)
    n_shared = np.array(
        [len(_find_ngram_indices(centre_ngrams, ngrams)) for ngrams in ngram_sets]
    )
    similarity = n_shared / (
        np.array([len(ngrams) for ngrams in ngram_sets]) + len(centre_ngrams) - n_shared
    )
    centre_digest = pa.repeat(xxh3_128_digest(centre_ngrams), len(block))
    members = block.select(["node", "weight"]).append_column("centre", centre_digest)
    return members.filter(similarity > (1 + threshold) / 2)


def verify(
    n: int, threshold: float, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield this tile's candidate pairs that meet the Jaccard threshold, except same-core pairs."""
    left_rows, right_rows = _filter_pairs_by_anchor(tile, left, right)
    cores = tile["core"].to_numpy()
    is_cross_core = cores[left_rows] != cores[right_rows]
    left_rows = left_rows[is_cross_core]
    right_rows = right_rows[is_cross_core]
    if not len(left_rows):
        return
    ngram_sets = _get_ngram_sets(tile, n)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    bitsets = _build_shared_ngram_bitsets(ngram_sets)
    batch_size = max(1, _WORDS_PER_BATCH // bitsets.shape[1])
    for start in range(0, len(left_rows), batch_size):
        left_batch = left_rows[start : start + batch_size]
        right_batch = right_rows[start : start + batch_size]
        n_shared = np.bitwise_count(bitsets[left_batch] & bitsets[right_batch]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = (
            n_shared / (sizes[left_batch] + sizes[right_batch] - n_shared) >= threshold
        )
        yield left_batch[is_similar], right_batch[is_similar]


def _filter_pairs_by_anchor(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pairs whose first shared LSH bucket has this tile's anchor."""
    entries = tile["anchors"].chunk(0)
    row_indices = np.repeat(np.arange(len(tile)), np.diff(entries.offsets))
    anchors = np.full((entries.keys.to_numpy().max() + 1, len(tile)), -1)
    anchors[entries.keys.to_numpy(), row_indices] = entries.items.to_numpy()
    is_tile_anchor = anchors[:, left] == tile["anchor"][0].as_py()
    pair_mask = np.zeros((len(left), len(right)), bool)
    # Iterate over the bands in reverse so that the first matching band takes precedence.
    for band in np.flatnonzero((anchors >= 0).any(axis=1))[::-1]:
        left_anchors = anchors[band, left, None]
        shares_bucket = (left_anchors == anchors[band, right]) & (left_anchors >= 0)
        np.copyto(pair_mask, is_tile_anchor[band, :, None], where=shares_bucket)
    if np.array_equal(left, right):
        pair_mask = np.triu(pair_mask, 1)
    left_matches, right_matches = np.nonzero(pair_mask)
    return left[left_matches], right[right_matches]


def _get_ngram_sets(nodes: pa.Table, n: int) -> list[np.ndarray]:
    chunks = split_text_batches(nodes.select(["text"]).to_batches(), _CHUNK_BYTES)
    chunk_results = (
        build_ngram_sets(to_utf8_list(chunk["text"]), n) for chunk in chunks
    )
    return [
        ngrams
        for flat_ngrams, offsets in chunk_results
        for ngrams in np.split(flat_ngrams, offsets[1:-1])
    ]


def _find_frequent_ngrams(min_count: int, ngram_sets: list[np.ndarray]) -> np.ndarray:
    """Return the sorted n-grams that occur in at least ``min_count`` sets."""
    ngrams = np.sort(np.concatenate(ngram_sets))
    shifted = ngrams[min_count - 1 :]
    frequent = shifted[shifted == ngrams[: len(shifted)]]
    return frequent[find_run_bounds(frequent)[0]]


def _find_ngram_indices(vocabulary: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the ``vocabulary`` index of each n-gram found in it. Both arrays must be sorted."""
    indices = np.searchsorted(vocabulary, ngrams)
    indices = indices[indices < len(vocabulary)]
    return indices[vocabulary[indices] == ngrams[: len(indices)]]


def _build_shared_ngram_bitsets(ngram_sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset with one bit per n-gram that occurs in at least two sets."""
    shared_ngrams = _find_frequent_ngrams(2, ngram_sets)
    bitsets = np.empty((len(ngram_sets), len(shared_ngrams) // 64 + 1), np.uint64)
    for bitset, ngrams in zip(bitsets, ngram_sets):
        is_present = np.zeros(64 * len(bitset), bool)
        is_present[_find_ngram_indices(shared_ngrams, ngrams)] = True
        bitset[:] = np.packbits(is_present).view(np.uint64)
    return bitsets
