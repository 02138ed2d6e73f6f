"""Plan how to bin-pack chunks into sequences using only a histogram of chunk lengths.

The input has one count per possible length and the plan is a list of repeated patterns, so both scale with the
sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """An ordered layout of chunk ``lengths`` shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


class SubsetSumIndex:
    """An index of unassigned chunks by the sums of one, two or three of their lengths.

    ``_ways[k][total]`` is the number of ordered choices of ``k`` available lengths that sum to ``total``. Sums are
    small integers, so they index the tables directly. The tables ignore how many chunks of each length remain:
    they reject impossible sums in constant time, and the remaining candidates are checked against the counts.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        is_available = (self.counts > 0).astype(np.int64)
        self._ways = [(np.arange(len(counts)) == 0).astype(np.int64), is_available]
        for _ in range(2):
            self._ways.append(np.convolve(self._ways[-1], is_available)[: len(counts)])

    def longest(self) -> int:
        """Return the longest available length, or 0 if no chunks remain."""
        return int(np.flatnonzero(self.counts).max(initial=0))

    def longest_first(self) -> Iterator[int]:
        """Yield the length of every available chunk in descending order."""
        for length in range(self.longest(), 0, -1):
            yield from repeat(length, self.counts[length])

    def complement(self, selected: tuple[int, ...], gap: int) -> tuple[int, ...] | None:
        """Return the fewest lengths (up to three) that sum to ``gap`` without reusing ``selected`` chunks, or None."""
        available = self.counts - np.bincount(selected, minlength=len(self.counts))
        return next(
            (
                lengths
                for size in range(4)
                if (lengths := self._search(available, gap, size)) is not None
            ),
            None,
        )

    def _search(
        self, available: np.ndarray, gap: int, size: int
    ) -> tuple[int, ...] | None:
        """Find ``size`` lengths that sum to ``gap``, minimizing the longest to save short chunks for small gaps."""
        if not self._ways[size][gap]:
            return None
        if size == 0:
            return ()
        candidates = np.arange(-(-gap // size), gap + 1)
        for length in candidates[
            (available[candidates] > 0) & (self._ways[size - 1][gap - candidates] > 0)
        ].tolist():
            available[length] -= 1
            rest = self._search(available, gap - length, size - 1)
            available[length] += 1
            if rest is not None:
                return (length, *rest)
        return None

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove chunks for as many sequences of ``lengths`` as the counts allow and return the pattern."""
        required = Counter(lengths)
        repeats = min(int(self.counts[length]) // n for length, n in required.items())
        for length, n in required.items():
            self.counts[length] -= repeats * n
            if not self.counts[length]:
                self._retire(length)
        return PackingPattern(lengths, repeats)

    def _retire(self, length: int) -> None:
        """Remove all choices containing ``length``, grouped by how many of their ``size`` positions it occupies."""
        for size, occurrences, arrangements in (
            (1, 1, 1),
            (2, 1, 2),
            (2, 2, 1),
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
        ):
            affected = self._ways[size][occurrences * length :]
            affected -= arrangements * self._ways[size - occurrences][: len(affected)]


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[length]`` chunks of each length into sequences of ``len(counts) - 1`` tokens.

    Each sequence starts with the longest remaining chunk, and its gap is filled exactly with up to three more. If
    three are not enough, more long chunks are added first. Chunks with no exact fit fall back to best-fit decreasing.

    Chunks longer than half the capacity are packed first. Each needs its own sequence anyway, so any gaps in those
    sequences are filled before a shorter chunk may open a new one.
    """
    capacity = len(counts) - 1
    long_exact, long_residual, remaining = _pack_exact_fits(
        counts, longer_than=capacity // 2
    )
    long_best_fit, remaining = _pack_best_fit_decreasing(
        long_residual, remaining, may_open=False
    )
    short_exact, short_residual, remaining = _pack_exact_fits(remaining, longer_than=0)
    for (length,), n_chunks in short_residual:
        remaining[length] = n_chunks
    short_best_fit, _ = _pack_best_fit_decreasing([], remaining, may_open=True)
    return long_exact + long_best_fit + short_exact + short_best_fit


def _pack_exact_fits(
    counts: np.ndarray, longer_than: int
) -> tuple[list[PackingPattern], list[PackingPattern], np.ndarray]:
    """Pack chunks above ``longer_than``. Return the exact fits, the chunks without one, and the remaining counts."""
    index = SubsetSumIndex(counts)
    exact, residual = [], []
    while (longest := index.longest()) > longer_than:
        exact_fit = _find_exact_fit(index, len(counts) - 1)
        (exact if exact_fit else residual).append(
            index.consume(exact_fit or (longest,))
        )
    return exact, residual, index.counts


def _find_exact_fit(index: SubsetSumIndex, gap: int) -> tuple[int, ...] | None:
    selected = ()
    for length in index.longest_first():
        if length > gap:
            break
        selected, gap = (*selected, length), gap - length
        if (rest := index.complement(selected, gap)) is not None:
            return selected + rest
    return None


def _pack_best_fit_decreasing(
    open_patterns: list[PackingPattern], counts: np.ndarray, may_open: bool
) -> tuple[list[PackingPattern], np.ndarray]:
    """Assign each chunk, longest first, to the sequence where it leaves the least free space.

    Identical sequences are processed together. Returns the patterns and the counts of unassigned chunks.
    """

    def get_free_space(pattern: PackingPattern) -> int:
        return len(counts) - 1 - sum(pattern.lengths)

    sorted_patterns = sorted(open_patterns, key=get_free_space)
    remaining = counts.tolist()
    for length in range(len(counts) - 1, 0, -1):
        while remaining[length]:
            position = bisect_left(sorted_patterns, length, key=get_free_space)
            if position == len(sorted_patterns) and not may_open:
                break
            best_fit = (
                sorted_patterns.pop(position)
                if position < len(sorted_patterns)
                else PackingPattern((), remaining[length])
            )
            chunks_per_sequence = min(
                get_free_space(best_fit) // length, remaining[length]
            )
            n_sequences = min(
                best_fit.repeats, remaining[length] // chunks_per_sequence
            )
            insort(
                sorted_patterns,
                PackingPattern(
                    best_fit.lengths + (length,) * chunks_per_sequence, n_sequences
                ),
                key=get_free_space,
            )
            if best_fit.lengths and best_fit.repeats > n_sequences:
                insort(
                    sorted_patterns,
                    PackingPattern(best_fit.lengths, best_fit.repeats - n_sequences),
                    key=get_free_space,
                )
            remaining[length] -= n_sequences * chunks_per_sequence
    return sorted_patterns, np.array(remaining)
