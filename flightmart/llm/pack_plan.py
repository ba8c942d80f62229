"""Sequence packing plans computed from a histogram of chunk lengths (after Krell et al., 2021).

Planning cost and plan size depend only on the sequence length, not on the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

SCREENING_STEPS = 30
FITTING_STEPS = 400
PATTERNS_PER_LENGTH = 4

# The layout of one sequence, as (chunk length, chunk count) pairs.
Pattern = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class PackingPlan:
    """A mapping from each chunk's rank, ordered by length, to its sequence and offset.

    The arrays have one element per slot. A slot is one (length, count) entry of a pattern. It
    assigns chunks from ``first_rank`` on, ``copies`` per sequence, starting at ``first_sequence``.
    """

    first_rank: np.ndarray
    length: np.ndarray
    copies: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray) -> "PackingPlan":
        """Plan for ``histogram[n]`` chunks of each length ``n``; the last index is the capacity."""
        fitted, residual = fit_patterns(histogram)
        slots, n_sequences = [], 0
        for pattern, repeats in fitted + pack_best_fit_decreasing(residual):
            offset = 0
            for length, copies in pattern:
                slots.append((length, copies, n_sequences, offset, copies * repeats))
                offset += length * copies
            n_sequences += repeats
        *fields, chunk_counts = np.array(sorted(slots), np.int64).reshape(-1, 5).T
        return cls(np.cumsum(chunk_counts) - chunk_counts, *fields)

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each rank's zero-based sequence id and its offset within that sequence."""
        slot = np.searchsorted(self.first_rank, ranks, "right") - 1
        repeat_index, copy_index = np.divmod(
            ranks - self.first_rank[slot], self.copies[slot]
        )
        return (
            self.first_sequence[slot] + repeat_index,
            self.offset[slot] + copy_index * self.length[slot],
        )


def fit_patterns(histogram: np.ndarray) -> tuple[list[tuple[Pattern, int]], np.ndarray]:
    """Fit and round the repeat counts of full patterns. Also return the residual histogram.

    Many solutions fit equally well, and one spread thinly over all patterns would round to zero.
    An initial fit therefore weights the patterns, and a weighted systematic sample is refitted.
    """
    patterns = enumerate_full_patterns(histogram)
    residual, fitted = histogram.copy(), []
    if not len(patterns):
        return fitted, residual
    repeats = solve_nonnegative_least_squares(
        patterns, histogram, np.ones(len(patterns)), SCREENING_STEPS
    )
    if len(patterns) > (max_patterns := PATTERNS_PER_LENGTH * len(histogram)):
        step = max(1.0, repeats.sum() / max_patterns)
        draws = np.diff(np.rint(np.cumsum(repeats) / step), prepend=0)
        patterns = patterns[draws > 0]
        repeats = draws[draws > 0] * step
    repeats = solve_nonnegative_least_squares(
        patterns, histogram, repeats, FITTING_STEPS
    )
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        pattern = tuple(Counter(filter(None, patterns[index].tolist())).items())
        max_repeats = min(int(residual[length]) // copies for length, copies in pattern)
        if count := min(round(repeats[index]), max_repeats):
            fitted.append((pattern, count))
            for length, copies in pattern:
                residual[length] -= copies * count
    return fitted, residual


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """List zero-padded combinations of two or three observed lengths that fill a sequence."""
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    patterns = []
    for shortest in [0, *lengths[lengths <= capacity // 3]]:
        middle = lengths[(lengths >= shortest) & (2 * lengths <= capacity - shortest)]
        longest = capacity - shortest - middle
        candidates = np.column_stack([longest, middle, np.full_like(middle, shortest)])
        patterns.append(candidates[histogram[longest] > 0])
    return np.concatenate(patterns)


def solve_nonnegative_least_squares(
    patterns: np.ndarray, histogram: np.ndarray, repeats: np.ndarray, steps: int
) -> np.ndarray:
    """Iteratively refine non-negative ``repeats`` so their chunk counts best fit the histogram.

    Squared errors are weighted by inverse count so that rare lengths matter too. Multiplicative
    updates (Daube-Witherspoon and Muehllehner, 1986) keep the repeats non-negative, reduce the
    error at every step and need no explicit matrix.
    """
    pattern_columns = np.ascontiguousarray(patterns.T)
    chunk_counts = np.count_nonzero(pattern_columns, axis=0)
    weights = (histogram > 0) / np.maximum(histogram, 1)
    for _ in range(steps):
        usage_ratio = weights * sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in pattern_columns
        )
        repeats = (
            repeats
            * chunk_counts
            / sum(usage_ratio[lengths] for lengths in pattern_columns)
        )
    return repeats


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack chunks using best-fit decreasing, treating identical sequences as one group."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, pattern, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            copies = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // copies)
            insort(
                groups,
                (free_space - copies * length, (*pattern, (length, copies)), n_filled),
            )
            if n_filled < n_sequences:
                insort(groups, (free_space, pattern, n_sequences - n_filled))
            n_remaining -= copies * n_filled
    return [(pattern, n_sequences) for _, pattern, n_sequences in groups if pattern]
