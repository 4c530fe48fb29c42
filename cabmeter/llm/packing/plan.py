"""Bin-pack chunk lengths into sequences, using exact fits first and best-fit decreasing for the rest.

The plan is built from a histogram of chunk lengths over the whole corpus. Its size and cost depend on the sequence
capacity, not on the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_UNDO_STEPS = 16


class Pattern(NamedTuple):
    """The chunk lengths in a sequence, and the number of sequences that use this layout."""

    lengths: tuple[int, ...]
    repeats: int


class ComplementIndex:
    """Index of the singles, pairs and triples of available chunk lengths, keyed by their sum.

    Entries are built lazily and list the shortest length of each combination; the rest of a triple is looked up as a
    pair. Combinations that are no longer available are evicted during iteration.
    """

    def __init__(self, available: Counter[int]):
        self._stock = available
        self._lengths = sorted(available)
        self._pairs: dict[int, list[int]] = {}
        self._triples: dict[int, list[int]] = {}

    def filling(self, gap: int, num_chunks: int) -> Iterable[tuple[int, ...]]:
        """Return combinations of ``num_chunks`` lengths (at most three) that sum to ``gap``.

        The most balanced combinations come first, which conserves short chunks.
        """
        match num_chunks:
            case 0:
                return [] if gap else [()]
            case 1:
                return [(gap,)] if self._stock[gap] else []
            case 2:
                return self._pairs_of(gap)
        return self._triples_of(gap)

    def _up_to(self, max_length: int) -> list[int]:
        return [
            length
            for length in self._lengths[: bisect_right(self._lengths, max_length)]
            if self._stock[length]
        ]

    def _pairs_of(self, total: int, least: int = 1) -> Iterator[tuple[int, int]]:
        if total not in self._pairs:
            self._pairs[total] = [
                shortest
                for shortest in self._up_to(total // 2)
                if self._stock[total - shortest]
            ]
        candidates = self._pairs[total]
        for position in reversed(
            range(bisect_left(candidates, least), len(candidates))
        ):
            shortest = candidates[position]
            if self._stock[shortest] and self._stock[total - shortest]:
                yield total - shortest, shortest
            else:
                del candidates[position]

    def _triples_of(self, total: int) -> Iterator[tuple[int, int, int]]:
        if total not in self._triples:
            self._triples[total] = self._up_to(total // 3)
        candidates = self._triples[total]
        while candidates:
            if self._stock[shortest := candidates[-1]]:
                yield from (
                    (*pair, shortest)
                    for pair in self._pairs_of(total - shortest, least=shortest)
                )
            candidates.pop()


def plan_sequences(length_counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that use every chunk once, given the chunk count for each length from 1 to ``capacity``.

    Filling a gap exactly with one chunk never increases the sequence count. Pairs and triples can: when chunks are
    scarce, they consume short chunks that would have fit alongside the remaining long ones. The last of these patterns
    are therefore rolled back if that reduces the sequence count.
    """
    available = Counter(length_counts)
    index = ComplementIndex(available)
    full_length, singles, pairs, triples = (
        _pack_exact_fits(available, index, capacity, size) for size in range(4)
    )
    combined = pairs + triples

    def build_plan(num_retained: int) -> list[Pattern]:
        remaining = available.copy()
        for lengths, repeats in combined[num_retained:]:
            for length in lengths:
                remaining[length] += repeats
        return (
            full_length
            + singles
            + combined[:num_retained]
            + best_fit(remaining, capacity)
        )

    plans = (
        build_plan(len(combined) * step // _UNDO_STEPS)
        for step in range(_UNDO_STEPS, -1, -1)
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _pack_exact_fits(
    available: Counter[int], index: ComplementIndex, capacity: int, complement_size: int
) -> list[Pattern]:
    """Pack each chunk, longest first, with ``complement_size`` others that fill its sequence exactly.

    Packed chunks are subtracted from ``available`` in place.
    """
    patterns = []
    for longest in sorted(available, reverse=True):
        for complement in (
            index.filling(capacity - longest, complement_size)
            if available[longest]
            else ()
        ):
            required = Counter((longest, *complement))
            if repeats := min(
                available[length] // count for length, count in required.items()
            ):
                available.subtract(
                    {length: count * repeats for length, count in required.items()}
                )
                patterns.append(Pattern((longest, *complement), repeats))
            if not available[longest]:
                break
    return patterns


def best_fit(length_counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack chunks using best-fit decreasing, filling sequences with identical layouts in bulk."""
    bins: list[tuple[int, Pattern]] = []
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            position = bisect_left(bins, (length,))
            free_space, (lengths, num_sequences) = (
                bins.pop(position)
                if position < len(bins)
                else (capacity, ((), remaining))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    Pattern(lengths + (length,) * per_sequence, num_filled),
                ),
            )
            if lengths and num_filled < num_sequences:
                insort(bins, (free_space, Pattern(lengths, num_sequences - num_filled)))
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in bins]
