"""Compute a sequence packing plan from a histogram of piece lengths.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021).
The cost depends on the window size, not on the number of documents.
"""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np

PackingPatterns = list[tuple[tuple[int, ...], int]]

_MAX_PASSES = 40
_STEPS_PER_PASS = 120


class PlacementRun(NamedTuple):
    """Placement of equal-length pieces, from ``first_rank`` up to the next run of that length.

    Positions are token offsets into the concatenation of all sequences. The first piece starts at
    ``position`` and each subsequent piece starts ``stride`` tokens later.
    """

    length: int
    first_rank: int
    position: int
    stride: int


def plan_runs(
    histogram: np.ndarray, max_padding: float
) -> tuple[list[PlacementRun], int]:
    """Return placement runs covering every piece, and the number of sequences.

    ``histogram[n]`` is the number of pieces with n tokens, and ``len(histogram)`` is the window
    size. If keeping pieces intact would push the padding fraction above ``max_padding``, the least
    filled sequences are unpacked. Their pieces are concatenated and may cross sequence boundaries.
    """
    window = len(histogram)
    combinations = enumerate_combinations(window)
    repeats = solve_repeats(combinations, histogram)
    exact_patterns, residual = _round_repeats(combinations, repeats, histogram)
    patterns, unpacked_counts = _unpack_underfilled_sequences(
        exact_patterns + _pack_best_fit_decreasing(residual), window, max_padding
    )

    runs = []
    next_rank = defaultdict(int)
    position = 0
    for lengths, count in patterns:
        for i, length in enumerate(lengths):
            runs.append(
                PlacementRun(
                    length, next_rank[length], position + sum(lengths[:i]), window
                )
            )
            next_rank[length] += count
        position += count * window
    for length, count in unpacked_counts.items():
        runs.append(PlacementRun(length, next_rank[length], position, length))
        position += count * length
    return runs, -(-position // window)


def enumerate_combinations(window: int) -> np.ndarray:
    """Return all pairs and triples of lengths that sum to ``window``, as zero-padded columns."""
    blocks = [np.empty((3, 0), np.intp)]
    for shortest in range(window // 3 + 1):
        middle = np.arange(max(shortest, 1), (window - shortest) // 2 + 1)
        longest = window - shortest - middle
        blocks.append(np.stack([longest, middle, np.full_like(middle, shortest)]))
    return np.concatenate(blocks, axis=1)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram by non-negative least squares.

    Uses an active-set method. Each pass adds, for every length, the combination that reduces the
    error fastest, refits the active set and drops combinations whose count reaches zero. The
    solution is sparse, so rounding the counts introduces little error.
    """
    target = histogram.astype(float)
    repeats = np.zeros(combinations.shape[1])
    residual, error = target, math.inf
    for _ in range(_MAX_PASSES):
        gains = np.where(repeats > 0, 0, residual[combinations].sum(axis=0))
        candidates = np.flatnonzero(gains > 1e-6)
        candidates = candidates[np.argsort(-gains[candidates])]
        best_rank = np.full(len(target), len(candidates))
        for lengths in combinations[:, candidates]:
            np.minimum.at(best_rank, lengths, np.arange(len(candidates)))
        active = np.union1d(
            np.flatnonzero(repeats), candidates[best_rank[best_rank < len(candidates)]]
        )
        if not len(active):
            break
        repeats[active] = _refit_repeats(
            combinations[:, active], repeats[active], target
        )
        residual = target - _compute_length_usage(
            combinations[:, active], repeats[active], len(target)
        )
        error, prev_error = math.hypot(*residual), error
        if error < 1 or error > 0.998 * prev_error:
            break
    return repeats


def _compute_length_usage(
    combinations: np.ndarray, repeats: np.ndarray, window: int
) -> np.ndarray:
    usage = np.bincount(
        combinations.ravel(), np.tile(repeats, len(combinations)), window
    )
    usage[0] = 0
    return usage


def _refit_repeats(
    combinations: np.ndarray, repeats: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, with smaller steps for widely shared lengths."""
    window = len(target)
    step_size = 1 / _compute_length_usage(combinations, np.ones(len(repeats)), window)[
        combinations
    ].sum(axis=0)
    lookahead = repeats
    for iteration in range(_STEPS_PER_PASS):
        gains = (target - _compute_length_usage(combinations, lookahead, window))[
            combinations
        ].sum(axis=0)
        repeats, prev_repeats = np.maximum(lookahead + step_size * gains, 0), repeats
        lookahead = repeats + iteration / (iteration + 3) * (repeats - prev_repeats)
    return repeats


def _round_repeats(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[PackingPatterns, list[int]]:
    """Round counts, capped by the available pieces. Return the patterns and residual histogram."""
    patterns, residual = [], histogram.tolist()
    selected = np.flatnonzero(repeats >= 0.5)
    for index in selected[np.argsort(-repeats[selected], kind="stable")]:
        lengths = tuple(length for length in combinations[:, index].tolist() if length)
        available = min(residual[length] // lengths.count(length) for length in lengths)
        if count := min(round(repeats[index]), available):
            patterns.append((lengths, count))
            for length in lengths:
                residual[length] -= count
    return patterns, residual


def _pack_best_fit_decreasing(histogram: list[int]) -> PackingPatterns:
    """Pack pieces using best-fit decreasing, updating identical sequences as a batch."""
    window = len(histogram)
    by_free_space: list[PackingPatterns] = [[] for _ in range(window)] + [
        [((), sum(histogram))]
    ]
    for length in range(window - 1, 0, -1):
        n_remaining = histogram[length]
        while n_remaining:
            free_space = next(
                free_space
                for free_space in range(length, window + 1)
                if by_free_space[free_space]
            )
            lengths, count = by_free_space[free_space].pop()
            n_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(count, n_remaining // n_per_sequence)
            by_free_space[free_space - n_per_sequence * length].append(
                (lengths + (length,) * n_per_sequence, n_filled)
            )
            if count > n_filled:
                by_free_space[free_space].append((lengths, count - n_filled))
            n_remaining -= n_per_sequence * n_filled
    return [pattern for patterns in by_free_space[:window] for pattern in patterns]


def _unpack_underfilled_sequences(
    patterns: PackingPatterns, window: int, max_padding: float
) -> tuple[PackingPatterns, dict[int, int]]:
    """Return the patterns within the padding budget and a length histogram of the other pieces."""
    n_tokens = sum(sum(lengths) * count for lengths, count in patterns)
    padding_budget = (
        n_tokens * max_padding / (1 - max_padding) if max_padding < 1 else math.inf
    )
    retained_patterns = []
    unpacked_counts = defaultdict(int)
    for lengths, count in sorted(patterns, key=lambda pattern: -sum(pattern[0])):
        padding = window - sum(lengths)
        n_retained = (
            count
            if padding * count <= padding_budget
            else int(padding_budget // padding)
        )
        padding_budget -= padding * n_retained
        if n_retained:
            retained_patterns.append((lengths, n_retained))
        if count > n_retained:
            for length in lengths:
                unpacked_counts[length] += count - n_retained
    return retained_patterns, unpacked_counts
