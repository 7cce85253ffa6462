"""Dates at which a daily series moved to a new level."""

from __future__ import annotations

import numpy as np

# What one more part costs, in units of the series' own day-to-day variance times ln(days).
PART_COST = 3.0
# Costs closer than this share of the whole are equal.
TIE = 1e-12


def level_starts(y: np.ndarray) -> list[int]:
    """First positions of the parts that split ``y`` at the least cost.

    The cost is the squared distance of all values from their part's mean, plus
    a charge for each part. Of equal splits the one with fewest parts wins, then
    the one with the earliest starts. Working back from the last day, each day
    keeps the best way to go on; a next start that is already worse than a new
    part here can't win for any earlier day either and is not looked at again.
    """
    n = len(y)
    noise = np.mean(np.diff(y) ** 2) / 2 if n > 1 else 0.0
    if noise == 0:
        return [0]
    y = y - y.mean()
    charge, tie = PART_COST * noise * np.log(n), TIE * (1 + np.sum(y ** 2))
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y ** 2))
    cost, parts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + cost[ends]
        best = ends[total <= total.min() + tie]
        following[start] = best[np.lexsort((best, parts[best]))[0]]
        cost[start], parts[start] = total.min() + charge, parts[following[start]] + 1
        ends = np.append(ends[total <= cost[start] + tie], start)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts
