"""Plan sequence packing from a histogram of piece lengths.

The planner works only on counts, so its time and memory depend on the sequence length rather than on corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_FILL_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout of ordered (length, piece count) `runs`, and the number of `sequences` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces into exactly filled sequences first, then pack the remainder by best fit.

    Each pattern starts with the longest remaining piece and is completed by up to three pieces that sum to the
    remaining space. It is repeated as often as the inventory allows, which nearly exhausts one of its lengths.
    """
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    residual = Counter()
    while max_length := inventory.longest(capacity, Counter()):
        if selected := _find_exact_fit(inventory, max_length, capacity):
            n_sequences = min(
                inventory.count(length) // n_pieces
                for length, n_pieces in selected.items()
            )
            patterns.append(
                PackingPattern(
                    tuple(sorted(selected.items(), reverse=True)), n_sequences
                )
            )
            for length, n_pieces in selected.items():
                inventory.consume(length, n_pieces * n_sequences)
        else:
            residual[max_length] = inventory.count(max_length)
            inventory.consume(max_length, residual[max_length])
    return patterns + pack_best_fit(residual, capacity)


def _find_exact_fit(
    inventory: _PieceInventory, first_length: int, capacity: int
) -> Counter | None:
    """Find pieces that fill a sequence exactly, starting with one of `first_length`, or return None.

    While the gap cannot be filled by three or fewer pieces, greedily add the longest length that fits.
    """
    selected = Counter({first_length: 1})
    gap = capacity - first_length
    while (fill_lengths := inventory.complement(gap, selected)) is None:
        if not (length := inventory.longest(gap, selected)):
            return None
        n_pieces = min(
            max(gap // length - _MAX_FILL_PIECES, 1),
            inventory.count(length) - selected[length],
        )
        selected[length] += n_pieces
        gap -= length * n_pieces
    return selected + Counter(fill_lengths)


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack by best-fit decreasing: put each piece, longest first, in the fullest sequence it fits, or in a new one."""
    # Entries are (free_space, runs, n_sequences), sorted by free space. The last represents the unused sequences.
    groups = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, runs, n_sequences = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_used = min(n_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    n_used,
                ),
            )
            if n_used < n_sequences:
                insort(groups, (free_space, runs, n_sequences - n_used))
            remaining -= n_used * per_sequence
    return [
        PackingPattern(runs, n_sequences) for _, runs, n_sequences in groups if runs
    ]


class _PieceInventory:
    """Counts of unassigned pieces by length, with a subset-sum index for combinations of up to three pieces.

    `_ways[k, s]` counts the combinations of k available lengths that sum to s. These are the coefficients of a
    generating function with one factor per length, so a count is updated by dividing out the old factor and
    multiplying in the new one.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_FILL_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self._counts[length] = count
            self._index(length, +1)

    def count(self, length: int) -> int:
        return int(self._counts[length])

    def consume(self, length: int, n_pieces: int) -> None:
        self._index(length, -1)
        self._counts[length] -= n_pieces
        self._index(length, +1)

    def longest(self, limit: int, reserved: Counter) -> int:
        """Return the largest length up to `limit` still available after excluding `reserved` pieces, or 0."""
        lengths = np.flatnonzero(self._counts[: limit + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self._counts[length] > reserved[length]
            ),
            0,
        )

    def complement(self, gap: int, reserved: Counter) -> list[int] | None:
        """Return the lengths of the fewest unreserved pieces (at most three) that sum to `gap`, or None."""
        for n_pieces in np.flatnonzero(self._ways[:, gap]):
            if (
                combination := self._combination(gap, int(n_pieces), gap, reserved)
            ) is not None:
                return combination
        return None

    def _combination(
        self, total: int, n_pieces: int, limit: int, reserved: Counter
    ) -> list[int] | None:
        if n_pieces == 0:
            return []
        lengths = np.arange(-(-total // n_pieces), min(total, limit) + 1)
        # Try the most even split first to preserve short pieces, which are needed to fill the final gaps.
        for length in map(
            int,
            lengths[
                (self._counts[lengths] > 0)
                & (self._ways[n_pieces - 1, total - lengths] > 0)
            ],
        ):
            if self._counts[length] > reserved[length]:
                rest = self._combination(
                    total - length, n_pieces - 1, length, reserved + Counter([length])
                )
                if rest is not None:
                    return [length, *rest]
        return None

    def _index(self, length: int, sign: int) -> None:
        """Multiply the factor for `length` into the index (`sign` = +1) or divide it out (`sign` = -1)."""
        size = self._ways.shape[1]
        for n_pieces in range(1, _MAX_FILL_PIECES + 1)[::-sign]:
            for n_copies in range(
                1, min(n_pieces, self.count(length), (size - 1) // length) + 1
            ):
                shift = n_copies * length
                self._ways[n_pieces, shift:] += (
                    sign * self._ways[n_pieces - n_copies, : size - shift]
                )
