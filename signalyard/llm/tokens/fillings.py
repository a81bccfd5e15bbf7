"""Plan sequence packing from a histogram of chunk lengths.

The cost depends on the sequence capacity rather than the number of chunks, because each packing pattern is reused as
many times as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

PackingPattern = tuple[int, ...]
_MAX_CHUNKS_PER_GAP = 3


def plan_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> Counter[PackingPattern]:
    """Return the number of sequences to pack with each pattern of lengths, using every chunk exactly once.

    The gap left by each chunk is filled exactly with one other chunk where available, then with two, then with three.
    Remaining chunks are packed by best-fit decreasing. Pairs and triples consume short chunks that best fit might use
    better, so a complete plan is built after each of the three passes and the one with the fewest sequences is chosen.
    """
    pool = _ChunkPool(counts, capacity)
    exact_fits = Counter()
    plans = []
    for max_chunks in range(1, _MAX_CHUNKS_PER_GAP + 1):
        for length in sorted(counts, reverse=True):
            while (
                pool.counts[length]
                and (
                    complement := pool.complement(length, capacity - length, max_chunks)
                )
                is not None
            ):
                required = Counter((length, *complement))
                n_sequences = int(
                    min(
                        pool.counts[chunk_length] // count
                        for chunk_length, count in required.items()
                    )
                )
                exact_fits[length, *complement] += n_sequences
                for chunk_length, count in required.items():
                    pool.change(chunk_length, -count * n_sequences)
        plans.append(
            exact_fits
            + _pack_best_fit_decreasing(
                {length: int(pool.counts[length]) for length in counts}, capacity
            )
        )
    return min(reversed(plans), key=Counter.total)


class _ChunkPool:
    """Remaining chunk counts, with a subset-sum table counting the singles, pairs and triples for each total length."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_CHUNKS_PER_GAP + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add or remove chunks. At most three per length are indexed, since no combination uses more."""
        old_count = min(self.counts[length], _MAX_CHUNKS_PER_GAP)
        self.counts[length] += delta
        new_count = min(self.counts[length], _MAX_CHUNKS_PER_GAP)
        for _ in range(old_count, new_count):
            for size in range(_MAX_CHUNKS_PER_GAP, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(new_count, old_count):
            for size in range(1, _MAX_CHUNKS_PER_GAP + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def complement(
        self, reserved_length: int, gap: int, max_chunks: int = _MAX_CHUNKS_PER_GAP
    ) -> PackingPattern | None:
        """Return the fewest chunk lengths, up to ``max_chunks``, that sum to ``gap``, or None if there is no solution.

        One chunk of ``reserved_length`` is excluded from the search. Evenly sized chunks are preferred, which saves the
        short ones for gaps that nothing else fits.
        """
        if not gap:
            return ()
        self.change(reserved_length, -1)
        pattern = None
        size = next(
            (size for size in range(1, max_chunks + 1) if self._ways[size, gap]), 0
        )
        if size:
            lengths = np.arange(-(-gap // size), gap + 1)
            for length in lengths[
                (self.counts[lengths] > 0) & (self._ways[size - 1, gap - lengths] > 0)
            ].tolist():
                if (
                    rest := self.complement(length, gap - length, size - 1)
                ) is not None:
                    pattern = (length, *rest)
                    break
        self.change(reserved_length, 1)
        return pattern


def _pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Counter[PackingPattern]:
    """Pack chunks, longest first, into the tightest-fitting sequence. Sequences with the same pattern are batched."""
    bins: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(bins, (length,))
            free_space, pattern, n_sequences = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_updated = min(n_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_updated,
                ),
            )
            if pattern and n_updated < n_sequences:
                insort(bins, (free_space, pattern, n_sequences - n_updated))
            remaining -= n_updated * per_sequence
    pattern_counts = Counter()
    for _, pattern, n_sequences in bins:
        pattern_counts[pattern] += n_sequences
    return pattern_counts
