"""Cutting series into stretches of steady level."""

from __future__ import annotations

import numpy as np


def cut_series(values: np.ndarray, penalty: float) -> list[int]:
    """The starts of the segments that cost least: squared differences from each segment's mean, plus ``penalty`` per segment.

    Of equally cheap cuts the one with fewest segments counts, then the one whose starts are earlier where they
    first differ. Every cut is considered, from the end of the series backwards.
    """
    n = len(values)
    sums, squares = np.r_[0.0, np.cumsum(values)], np.r_[0.0, np.cumsum(values * values)]
    cost, count, follows = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        cheapest = np.flatnonzero(total <= total.min() + 1e-9 * (1 + total.min()))  # rounding errors are no difference
        best = cheapest[np.lexsort((cheapest, count[ends[cheapest]]))[0]]
        cost[i], count[i], follows[i] = total[best], 1 + count[ends[best]], ends[best]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(follows[at])
    return starts
