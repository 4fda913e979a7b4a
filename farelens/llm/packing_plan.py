"""Plan which piece lengths to combine in each sequence, using only the length histogram.

The histogram has at most one entry per length up to the capacity, so the size and cost of the plan are independent of
the number of documents, and the whole corpus is packed together.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout (``pieces``, a count per length) and the number of ``sequences`` that use it."""

    pieces: Counter[int]
    sequences: int


class LengthCombinationIndex:
    """Combinations of up to three lengths, indexed by their sum.

    Combinations are generated on the first lookup of a sum, most balanced first, and pruned as lengths are exhausted.
    Only the shortest length of a pair or triple is stored, since the remainder is a single or pair with a smaller sum.
    """

    def __init__(self, available: Counter[int]):
        self._stock = available
        self._pairs: dict[int, list[int]] = {}
        self._triples: dict[int, list[int]] = {}

    def filling(self, first_len: int, gap: int, max_pieces: int) -> Counter[int] | None:
        """Return ``first_len`` plus the fewest available pieces that fill ``gap`` exactly, or None if none do.

        Ties go to the most balanced combination.
        """
        searches = (self._with_single, self._with_pair, self._with_triple)[:max_pieces]
        return (
            _first_nonempty(search(gap, first_len) for search in searches)
            if gap
            else Counter([first_len])
        )

    def _in_stock(self, *lengths: int) -> Counter[int] | None:
        return (
            Counter(lengths)
            if all(self._stock[length] >= lengths.count(length) for length in lengths)
            else None
        )

    def _with_single(self, gap: int, first_len: int) -> Counter[int] | None:
        return self._in_stock(first_len, gap)

    def _with_pair(self, gap: int, *selected: int) -> Counter[int] | None:
        candidates = self._pairs.get(gap, range(gap // 2, 0, -1))
        self._pairs[gap] = [
            length
            for length in candidates
            if self._stock[length] and self._stock[gap - length]
        ]
        return _first_nonempty(
            self._in_stock(*selected, length, gap - length)
            for length in self._pairs[gap]
        )

    def _with_triple(self, gap: int, first_len: int) -> Counter[int] | None:
        candidates = self._triples.get(gap, range(gap // 3, 0, -1))
        self._triples[gap] = [
            length
            for length in candidates
            if self._stock[length] and self._pairs.get(gap - length) != []
        ]
        return _first_nonempty(
            self._with_pair(gap - length, first_len, length)
            for length in self._triples[gap]
        )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns covering exactly the pieces in ``counts``: exact fits first, then best fit for the remainder.

    Pairs and triples can exhaust short pieces that long ones need later. Planning is therefore repeated without
    triples, then without pairs as well, and the plan with the fewest sequences is returned.
    """
    plans = (_build_plan(counts, capacity, max_pieces) for max_pieces in (3, 2, 1))
    return min(
        plans, key=lambda patterns: sum(pattern.sequences for pattern in patterns)
    )


def _build_plan(
    counts: Mapping[int, int], capacity: int, max_pieces: int
) -> list[PackingPattern]:
    available = +Counter(counts)
    unassigned = Counter()
    patterns = []
    index = LengthCombinationIndex(available)
    for first_len in sorted(available, reverse=True):
        while available[first_len] and (
            pieces := index.filling(first_len, capacity - first_len, max_pieces)
        ):
            sequences = min(
                available[length] // count for length, count in pieces.items()
            )
            available.subtract(
                {length: count * sequences for length, count in pieces.items()}
            )
            patterns.append(PackingPattern(pieces, sequences))
        unassigned[first_len], available[first_len] = available[first_len], 0
    return patterns + pack_best_fit_decreasing(unassigned, capacity)


def pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces longest first, each where it leaves the smallest gap. Identical sequences are updated in bulk."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if by_gap[gap]), capacity
            )
            target = (
                by_gap[gap].pop()
                if gap < capacity
                else PackingPattern(Counter(), remaining)
            )
            count = min(gap // length, remaining)
            sequences = min(target.sequences, remaining // count)
            if gap < capacity and sequences < target.sequences:
                by_gap[gap].append(
                    PackingPattern(target.pieces, target.sequences - sequences)
                )
            by_gap[gap - count * length].append(
                PackingPattern(target.pieces + Counter({length: count}), sequences)
            )
            remaining -= count * sequences
    return [pattern for patterns in by_gap.values() for pattern in patterns]


def _first_nonempty(combinations: Iterable[Counter[int] | None]) -> Counter[int] | None:
    return next(filter(None, combinations), None)
