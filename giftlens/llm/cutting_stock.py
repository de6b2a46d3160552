"""How to fill bins of one size with pieces whose lengths are known as a histogram.

All work is by distinct length, so it takes as long for billions of pieces as for thousands.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Pieces are covered in this many even steps, and prices are set anew at least once for each.
STEPS = 20
# Most times that prices are set within a step.
PASSES = 20
# By how much the price of a piece as long as a bin rises, in units of length, while a length that
# should be covered is not. Small values keep bins full, large ones spread the lengths more evenly;
# which of them needs fewer bins depends on the histogram. Among equals the first is taken.
STRENGTHS = (8.0, 1.0)
# Taken off each piece's price, in units of length: among equal fillings those of few pieces
# win, as short pieces are worth most once long ones are gone.
PIECE = 0.5


class Filling(NamedTuple):
    """``times`` bins that each hold ``count[i]`` pieces of ``length[i]``."""

    length: np.ndarray
    count: np.ndarray
    times: int


def knapsack(price: np.ndarray, size: int) -> np.ndarray:
    """For each room up to ``size`` the length to take first for the highest total
    price (0: leave one unit empty), by dynamic programming."""
    best, first = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        value = price[room:0:-1] + best[:room]
        top = int(value.argmax())
        if value[top] > best[room - 1]:
            best[room], first[room] = value[top], room - top
        else:
            best[room] = best[room - 1]
    return first


def filled(length: int, first: list[int], size: int) -> tuple[int, ...]:
    """The best filling that holds a piece of ``length``."""
    chosen, room = [length], size - length
    while room:
        if first[room]:
            chosen.append(first[room])
        room -= first[room] or 1
    return tuple(sorted(chosen))


def fractional(histogram: np.ndarray, size: int, strength: float) -> dict[tuple[int, ...], float]:
    """How often to use each filling, in fractions, by multiplicative weights.

    A length's price is its size, multiplied by a weight that falls exponentially
    with the share of its pieces that is covered. The knapsack finds for each length
    that lags behind the filling with it that is worth most at these prices. It is used
    until the length has caught up or another is a step ahead; then prices follow.
    """
    lengths, need = np.arange(size + 1), np.maximum(histogram, 1).astype(float)
    covered, uses = np.zeros(size + 1), Counter()
    for goal in np.arange(1, STEPS + 1) / STEPS:
        for _ in range(PASSES):
            behind = np.flatnonzero((histogram > 0) & (covered < goal - 1e-9))[::-1].tolist()
            weight = np.exp(strength * (goal - covered) / size)
            first, moved = knapsack(np.where(histogram > 0, lengths * weight - PIECE, -1.0), size).tolist(), False
            for length in behind:
                filling = filled(length, first, size)
                counts = Counter(filling)
                ahead = min((goal + 1 / STEPS - covered[x]) * need[x] / n for x, n in counts.items())
                times = min(ahead, (goal - covered[length]) * need[length] / counts[length])
                if times > 1e-9:
                    moved = True
                    uses[filling] += times
                    for x, n in counts.items():
                        covered[x] += n * times / need[x]
            if not moved:
                break
    return uses


def best_fit(left: np.ndarray, size: int) -> list[Filling]:
    """Longest pieces first, each into the fullest bin that has room. Bins of equal content are handled as one."""
    groups: list[tuple[tuple[tuple[int, int], ...], int]] = []
    rooms: list[tuple[int, int]] = []

    def add(room: int, content: tuple[tuple[int, int], ...], times: int) -> None:
        insort(rooms, (room, len(groups)))
        groups.append((content, times))

    for length in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[length])
        while pieces:
            i = bisect_left(rooms, (length, -1))
            room, which = rooms.pop(i) if i < len(rooms) else (size, -1)
            content, times = groups[which] if which >= 0 else ((), pieces)
            each = min(room // length, pieces)
            bins = min(times, pieces // each)
            if which >= 0:
                groups[which] = (content, 0)
                if times > bins:
                    add(room, content, times - bins)
            add(room - each * length, (*content, (length, each)), bins)
            pieces -= each * bins
    return [Filling(*np.array(content).T, times) for content, times in groups if times]


def rounded(uses: dict[tuple[int, ...], float], histogram: np.ndarray, size: int) -> list[Filling]:
    """Whole uses of the fillings that leave no gap, most used first, as far as there are pieces; best fit packs the rest."""
    left, out = histogram.astype(np.int64), []
    for filling, use in sorted(uses.items(), key=lambda x: (-x[1], x[0])):
        length, count = np.unique(filling, return_counts=True)
        times = min(int(use + 0.5), int((left[length] // count).min()))
        if times and sum(filling) == size:
            out.append(Filling(length, count, times))
            left[length] -= count * times
    return out + best_fit(left, size)


def fillings(histogram: np.ndarray, size: int) -> list[Filling]:
    """Fillings that use up ``histogram`` (pieces by length, 0 to ``size``; none of length 0) in few bins.

    The configuration linear program has a variable for each way to fill a bin
    and a constraint for each length. It is solved in fractions and rounded, once
    for each of ``STRENGTHS``; the solution with the fewest bins is returned.
    """
    solutions = [rounded(fractional(histogram, size, s), histogram, size) for s in STRENGTHS]
    return min(solutions, key=lambda bins: sum(b.times for b in bins))
