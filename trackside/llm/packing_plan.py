"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

The cost depends on the sequence capacity rather than the number of pieces, because each
combination of lengths is found once and then reused as often as the counts allow.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` shared by ``n_sequences`` sequences."""

    lengths: tuple[int, ...]
    n_sequences: int


class _UnplacedPieces:
    """Counts of unplaced pieces, with a subset-sum table for up to three of their lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        # _ways[n, total] is the number of combinations of n available lengths that sum to total.
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            for n in range(_MAX_COMPLEMENT_PIECES):
                self._ways[n + 1, length:] += self._ways[n, :-length]

    def take(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Consume a combination as many times as the counts allow and return its pattern."""
        required = Counter(lengths)
        n_sequences = min(
            int(self.counts[length]) // n for length, n in required.items()
        )
        for length, n in required.items():
            self.counts[length] -= n * n_sequences
            if not self.counts[length]:
                self._ways[1:, length:] -= self._ways[:-1, :-length].copy()
        return PackingPattern(lengths, n_sequences)

    def _completed(
        self, selected: tuple[int, ...], gap: int, n: int
    ) -> tuple[int, ...] | None:
        """Extend ``selected`` with ``n`` available lengths that sum to ``gap``, or return None.

        Similar lengths are tried first, which saves the short pieces for small gaps.
        """
        if not self._ways[n, gap]:
            return None
        if n == 0:
            return selected
        candidates = np.flatnonzero(
            self._ways[1, : gap + 1] * self._ways[n - 1, gap::-1]
        )
        for length in candidates[candidates * n >= gap].tolist():
            if self.counts[length] > selected.count(length):
                if exact_fit := self._completed(
                    (*selected, length), gap - length, n - 1
                ):
                    return exact_fit
        return None

    def fill_around(self, length: int) -> tuple[int, ...] | None:
        """Find an exact fit starting from ``length``, the longest available, or return None."""
        selected = (length,)
        gap = len(self.counts) - 1 - length
        while True:
            for n in range(_MAX_COMPLEMENT_PIECES + 1):
                if exact_fit := self._completed(selected, gap, n):
                    return exact_fit
            # The gap may be too large for any complement, so add one more piece and retry.
            is_available = self.counts > np.bincount(
                selected, minlength=len(self.counts)
            )
            candidates = np.flatnonzero(is_available[: gap + 1])
            if not len(candidates):
                return None
            selected = (*selected, int(candidates[-1]))
            gap = gap - int(candidates[-1])


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces, longest first, into the sequences where they leave the least free space."""
    bins_by_gap = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            gap, (lengths, n_open) = bins_by_gap.pop(
                bisect_left(bins_by_gap, (length,))
            )
            n_per_sequence = min(gap // length, count)
            n_used = min(n_open, count // n_per_sequence)
            insort(
                bins_by_gap,
                (
                    gap - n_per_sequence * length,
                    PackingPattern(lengths + (length,) * n_per_sequence, n_used),
                ),
            )
            if n_used < n_open:
                insort(bins_by_gap, (gap, PackingPattern(lengths, n_open - n_used)))
            count -= n_per_sequence * n_used
    return [pattern for _, pattern in bins_by_gap if pattern.lengths]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    unplaced = _UnplacedPieces(counts, capacity)
    exact_patterns = []
    residual_counts = {}
    for length in sorted(counts, reverse=True):
        while unplaced.counts[length]:
            if lengths := unplaced.fill_around(length):
                exact_patterns.append(unplaced.take(lengths))
            else:
                residual_counts[length] = unplaced.take((length,)).n_sequences
    return exact_patterns + _best_fit_decreasing(residual_counts, capacity)
