"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing.

Chunks of equal length are interchangeable, so each step processes them in bulk. Time and memory
depend only on the capacity, not on the number of chunks.

The reduction is the MTRP procedure from Martello and Toth, "Lower bounds and reduction procedures
for the bin packing problem" (1990). Set A dominates set B if B's chunks can be grouped so that each
group fits in place of a distinct chunk of A. If a set dominates every feasible set containing one
of its chunks, it is part of some optimal packing and can be fixed permanently.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences, given as runs of (length, number of chunks)."""

    runs: tuple[tuple[int, int], ...]
    count: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> tuple[list, list]:
    """Return the patterns fixed by dominance reduction and best-fit patterns for the remainder."""
    fixed, remainder = reduce_by_dominance(histogram, capacity)
    return fixed, best_fit_decreasing(remainder, capacity)


class _ChunkPool:
    """Counts of unassigned chunks by length."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def add(self, length: int, number: int) -> None:
        if length not in self.counts:
            insort(self.lengths, length)
        self.counts[length] += number
        if not self.counts[length]:
            del self.counts[length], self.lengths[bisect_left(self.lengths, length)]

    def longest_within(self, space: int) -> int:
        """Return the longest chunk length that fits in ``space``, or 0 if none does."""
        index = bisect_right(self.lengths, space)
        return self.lengths[index - 1] if index else 0

    def can_fit(self, number: int, space: int, longer_than: int = 0) -> bool:
        """Return whether ``number`` chunks, each exceeding ``longer_than``, fit in ``space``."""
        start = bisect_right(self.lengths, longer_than)
        for length in self.lengths[start : start + number]:
            taken = min(number, self.counts[length])
            number = number - taken
            space = space - taken * length
        return number == 0 and space >= 0

    def fullest_pair(self, space: int) -> tuple[int, int]:
        """Return the two lengths that best fill ``space``; ties go to the longest first chunk."""
        best = (0, 0)
        for short in self.lengths[: bisect_right(self.lengths, space // 2)]:
            long = self.longest_within(space - short)
            if (long > short or self.counts[short] > 1) and long + short > sum(best):
                best = (long, short)
        return best


def _find_dominant_fill(pool: _ChunkPool, space: int) -> tuple[int, ...] | None:
    """Return up to two lengths that provably dominate every other fill of ``space``, or None."""
    longest = pool.longest_within(space)
    if not longest:
        return ()
    if longest == space or not pool.can_fit(2, space):
        return (longest,)
    if pool.can_fit(3, space):
        return None
    long, short = pool.fullest_pair(space)
    if longest >= long + short:
        return (longest,)
    if longest == long and not pool.can_fit(2, space, longer_than=short):
        return (long, short)
    return None


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Return the patterns that can be fixed without losing optimality, and the remaining counts.

    Removing chunks only eliminates alternatives, so a set stays dominant as long as it can be
    formed, and fixing it may make other sets dominant in the next pass.
    """
    pool = _ChunkPool(histogram)
    fixed = []
    prev_fixed_count = None
    while prev_fixed_count != len(fixed):
        prev_fixed_count = len(fixed)
        for length in pool.lengths[::-1]:
            while length in pool.counts:
                pool.add(length, -1)
                fill_lengths = _find_dominant_fill(pool, capacity - length)
                pool.add(length, 1)
                if fill_lengths is None:
                    break
                runs = tuple(Counter((length, *fill_lengths)).items())
                count = min(
                    pool.counts[chunk_len] // n_chunks for chunk_len, n_chunks in runs
                )
                for chunk_len, n_chunks in runs:
                    pool.add(chunk_len, -n_chunks * count)
                fixed.append(Pattern(runs, count))
    return fixed, dict(pool.counts)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each chunk, longest first, to the fullest sequence with enough space for it."""
    bins: list[tuple[int, Pattern]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            has_open_bin = index < len(bins)
            space, pattern = (
                bins.pop(index) if has_open_bin else (capacity, Pattern((), remaining))
            )
            # A sequence that receives a chunk remains the best fit while the next one still fits.
            per_sequence = min(space // length, remaining)
            n_filled = min(pattern.count, remaining // per_sequence)
            extended = Pattern((*pattern.runs, (length, per_sequence)), n_filled)
            insort(bins, (space - per_sequence * length, extended))
            if has_open_bin and n_filled < pattern.count:
                insort(bins, (space, Pattern(pattern.runs, pattern.count - n_filled)))
            remaining -= per_sequence * n_filled
    return [pattern for _, pattern in bins]
