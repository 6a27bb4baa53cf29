"""Bin packing of interchangeable items by bin completion with branch and bound.

Items are given as a histogram: how many there are of each length. A solution is a list of
fillings with the number of bins that use each. The search always fills a bin around the
longest item left. It tries the undominated ways to complete it, those that leave the least
room first, and gives up a branch once its waste rules out a solution with fewer bins than the
best one known. The first such solution comes from best fit decreasing. The search first follows
few fillings of each bin, each for as many bins as it can serve, then ever more of them, and at
last all of them, also for one bin alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

#: Fillings followed for each bin (None is all) and steps, by pass. The steps, and those of looking for
#: the fillings of one bin, bound the time spent on improving a solution; every solution found holds all items.
PASSES = ((1, 6_000), (4, 300), (None, 300))
FILL_STEPS = 1_000


@dataclass(frozen=True)
class Filling:
    """`bins` bins that each hold the given (length, number of items) pairs, longest first."""

    items: tuple[tuple[int, int], ...]
    bins: int


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Put each item, longest first, into the fullest bin that takes it; equal bins are handled together."""
    groups: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in range(length, capacity):
            while left and groups.get(room):
                items, bins = groups[room].pop()
                each = min(room // length, left // bins) or 1
                used = min(bins, left)
                if used < bins:
                    groups[room].append((items, bins - used))
                groups.setdefault(room - each * length, []).append(((*items, (length, each)), used))
                left -= used * each
            if not left:
                break
        each = capacity // length
        if left >= each:
            groups.setdefault(capacity - each * length, []).append((((length, each),), left // each))
        if left % each:
            groups.setdefault(capacity - left % each * length, []).append((((length, left % each),), 1))
    return [Filling(items, bins) for group in groups.values() for items, bins in group]


def dominated(counts: list[int], left: int, taken: tuple[tuple[int, int], ...]) -> bool:
    """Whether an unused item fits into the room left, alone or in place of one or two items of the filling."""
    spare = dict(taken)

    def unused(low: int, high: int) -> bool:
        return any(counts[c] > spare.get(c, 0) for c in range(low, min(high, len(counts) - 1) + 1))

    lengths = [length for length, n in taken for _ in range(min(n, 2))]
    pairs = {x + y for i, x in enumerate(lengths) for y in lengths[:i]}
    return unused(1, left) or any(unused(x + 1, x + left) for x in spare) or any(unused(x, x + left) for x in pairs)


def completions(counts: list[int], room: int, allowed: int) -> Iterator[tuple[int, tuple[tuple[int, int], ...]]]:
    """(room left, items) of undominated ways to fill `room`, the fullest first, as far as FILL_STEPS reach.

    At most `allowed` room is left.
    """
    # One item that fits exactly can take the place of any other filling.
    if counts[room]:
        yield 0, ((room, 1),)
        return
    # An exact fit of two items is the most common outcome: look for it first.
    given = set()
    for length in range(room - 1, (room - 1) // 2, -1):
        if counts[length] and counts[room - length] > (length * 2 == room):
            pair = ((length, 2),) if length * 2 == room else ((length, 1), (room - length, 1))
            given.add(pair)
            yield 0, pair
    lengths = [length for length in range(room, 0, -1) if counts[length]]
    found, steps = [], FILL_STEPS

    def extend(left: int, start: int, taken: tuple[tuple[int, int], ...]) -> None:
        nonlocal steps
        if left <= allowed:
            found.append((left, taken))
        for i in range(bisect_left(lengths, -left, start, key=int.__neg__), len(lengths)):
            for n in range(min(counts[lengths[i]], left // lengths[i]), 0, -1):
                if steps <= 0:
                    return
                steps -= 1
                extend(left - n * lengths[i], i + 1, (*taken, (lengths[i], n)))

    extend(room, 0, ())
    for left, taken in sorted(found, key=lambda f: f[0]):
        if taken not in given and not dominated(counts, left, taken):
            yield left, taken


def pack(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Pack all items (0 < length <= capacity) into as few bins as the search finds."""
    counts = {length: n for length, n in counts.items() if n}
    best = best_fit_decreasing(counts, capacity)
    bins = sum(f.bins for f in best)
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    table = [0] * (capacity + 1)
    for length, n in counts.items():
        table[length] = n

    def branches(left: list[int], waste: int, path: tuple, width: int | None) -> Iterator[tuple[list[int], int, tuple]]:
        top = next(length for length in range(capacity, 0, -1) if left[length])
        rest = list(left)
        rest[top] -= 1
        allowed = (bins - 1) * capacity - total - waste
        for room, items in islice(completions(rest, capacity - top, allowed), width):
            if total + waste + room > (bins - 1) * capacity:
                return
            held = {top: 1}
            for length, n in items:
                held[length] = held.get(length, 0) + n
            most = min(left[length] // n for length, n in held.items())
            for times in sorted({most, 1} if width is None else {most}, reverse=True):
                after = list(left)
                for length, n in held.items():
                    after[length] -= n * times
                yield after, waste + room * times, (path, Filling(tuple(sorted(held.items(), reverse=True)), times))

    for width, most_nodes in PASSES:
        stack, nodes = [branches(table, 0, (), width)] if counts else [], 0
        while stack and bins > least and nodes < most_nodes:
            node = next(stack[-1], None)
            if node is None:
                stack.pop()
                continue
            left, waste, path = node
            nodes += 1
            if total + waste > (bins - 1) * capacity:
                continue
            if any(left):
                stack.append(branches(left, waste, path, width))
                continue
            best = []
            while path:
                path, filling = path
                best.append(filling)
            bins = sum(f.bins for f in best)
    return best
