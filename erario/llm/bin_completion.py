"""Plans the fewest bins for pieces of whole-number lengths.

Only the number of pieces of each length matters, so the plan's size depends on
the bin, not on how many pieces there are. Bins are filled around the largest
piece left. A best-fit plan comes first; a branch-and-bound search over
undominated fillings then looks for plans with fewer bins.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np

# A filling: how many pieces of each length, and how many bins are filled so.
Filling = tuple[dict[int, int], int]

# Steps that a search for a better plan may take; the best plan found so far holds after that.
SEARCH_STEPS = 50_000


def least_bins(counts: np.ndarray) -> int:
    """A number of bins that no plan can beat. ``counts[n]`` pieces have length n; the bin is ``len(counts) - 1``.

    Pieces of over half a bin need one each. Of the smaller ones, only what
    fits beside those can share their bins.
    """
    size = len(counts) - 1
    lengths = np.arange(size + 1)
    pieces, sums = np.cumsum(counts), np.cumsum(counts * lengths)
    half = size // 2
    least = 0
    for small in range(half + 1):
        alone, large = int(pieces[-1] - pieces[size - small]), int(pieces[size - small] - pieces[half])
        room = large * size - int(sums[size - small] - sums[half])
        rest = int(sums[half] - (sums[small - 1] if small else 0))
        least = max(least, alone + large + max(0, -((room - rest) // size)))
    return least


def _times(filling: dict[int, int], counts: dict[int, int]) -> int:
    return min(counts[length] // number for length, number in filling.items())


def _best_fit(counts: dict[int, int], size: int) -> list[Filling]:
    """Fill each bin with the largest piece left, and on with the largest that fits."""
    left, plan = dict(counts), []
    while left:
        filling, room = {}, size
        for length in sorted(left, reverse=True):
            number = min(left[length], room // length)
            if number:
                filling[length], room = number, room - number * length
        times = _times(filling, left)
        _take(left, filling, times)
        plan.append((filling, times))
    return plan


def _take(counts: dict[int, int], filling: dict[int, int], times: int) -> None:
    for length, number in filling.items():
        counts[length] -= number * times
        if not counts[length]:
            del counts[length]


def _dominated(filling: list[int], counts: dict[int, int], lengths: list[int], room: int) -> bool:
    """True if one larger piece could stand in for some of the filling's pieces and still fit.

    ``lengths`` are those of ``counts`` in ascending order.
    """
    used = Counter(filling)
    for some in range(1, min(3, len(filling)) + 1):
        for part in set(combinations(filling, some)):
            total = sum(part)
            at = bisect_left(lengths, total + (some == 1))
            while at < len(lengths) and lengths[at] <= total + room:
                if counts[lengths[at]] > used[lengths[at]]:
                    return True
                at += 1
    return False


def _fillings(counts: dict[int, int], room: int, waste: int) -> Iterator[list[int] | None]:
    """Undominated fillings of ``room`` that leave at most ``waste`` of it empty, largest pieces first.

    Gives None after each step that found no filling, so that the caller can stop.
    """
    ascending = sorted(length for length in counts if length <= room)

    def extend(last: int, left: int, chosen: list[int]) -> Iterator[list[int] | None]:
        for i in range(min(last, bisect_right(ascending, left) - 1), -1, -1):
            length = ascending[i]
            if chosen.count(length) < counts[length]:
                yield from extend(i, left - length, [*chosen, length])
        yield chosen if left <= waste and not _dominated(chosen, counts, ascending, left) else None
    return extend(len(ascending) - 1, room, [])


def _search(counts: dict[int, int], size: int, bins: int, steps: int) -> list[Filling] | None:
    """A plan of ``bins`` bins, or None if there is none or the steps run out."""
    left, plan = dict(counts), []
    waste = bins * size - sum(length * number for length, number in counts.items())
    branches: list[tuple[int, Iterator[list[int] | None]]] = []
    while left:
        largest = max(left)
        others = left | {largest: left[largest] - 1}
        branches.append((largest, _fillings({n: c for n, c in others.items() if c}, size - largest, waste)))
        chosen = None
        while chosen is None:
            largest, fillings = branches[-1]
            steps -= 1
            if steps < 0:
                return None
            try:
                chosen = next(fillings)
            except StopIteration:  # nothing else fits here: undo the bins before
                branches.pop()
                if not plan:
                    return None
                filling, times = plan.pop()
                waste += times * _empty(filling, size)
                for length, number in filling.items():
                    left[length] = left.get(length, 0) + number * times
        filling = dict(Counter([largest, *chosen]))
        times, empty = _times(filling, left), _empty(filling, size)
        times = min(times, waste // empty) if empty else times
        _take(left, filling, times)
        waste -= times * empty
        plan.append((filling, times))
    return plan


def _empty(filling: dict[int, int], size: int) -> int:
    return size - sum(length * number for length, number in filling.items())


def plan_bins(counts: np.ndarray, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Fillings that hold every piece once; ``counts[n]`` pieces have length n, and a bin holds ``len(counts) - 1``."""
    size = len(counts) - 1
    pieces = {int(n): int(counts[n]) for n in np.flatnonzero(counts)}
    best = _best_fit(pieces, size)
    low, bins = least_bins(counts), sum(times for _, times in best)
    while low < bins:
        middle = (low + bins) // 2
        better = _search(pieces, size, middle, steps)
        if better is None:
            low = middle + 1
        else:
            best, bins = better, sum(times for _, times in better)
    return best
