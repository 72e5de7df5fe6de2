"""Cutting a series of values where its level changes."""

from __future__ import annotations

import numpy as np

#: Sums this close count as equal; the cut with fewer phases is taken.
EQUAL = 1e-9


def phase_starts(values: np.ndarray) -> np.ndarray:
    """Where each phase of ``values`` starts, for the cheapest cut into phases of steady level.

    A phase costs the squared distances of its values from their mean and a
    fixed price, 2 v ln(n), where v is half the mean squared difference between
    neighbours. The best cut of every prefix follows from those of shorter
    ones. A start stays in play only while there is a level at which no later
    start is cheaper, so few are left to compare, in steady stretches too.
    """
    count = len(values)
    if count < 2:
        return np.arange(count)
    values = np.asarray(values, float) - np.mean(values)
    price = np.mean(np.diff(values) ** 2) * np.log(count)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values * values))
    best, phases, begin = np.zeros(count + 1), np.zeros(count + 1, np.int64), np.zeros(count + 1, np.int64)
    starts, low, high = np.zeros(1, np.int64), np.full(1, -np.inf), np.full(1, np.inf)
    for end in range(1, count + 1):
        size = end - starts
        level = (sums[end] - sums[starts]) / size
        cost = best[starts] + np.maximum(squares[end] - squares[starts] - level * level * size, 0)
        least = cost.min()
        equal = starts[cost <= least + EQUAL]
        begin[end] = equal[phases[equal].argmin()]
        best[end], phases[end] = least + price, phases[begin[end]] + 1
        # A phase that starts at ``end`` has cost best[end] so far, whatever its level.
        slack = best[end] + EQUAL - cost
        reach = np.sqrt(np.maximum(slack, 0) / size)
        low, high = np.maximum(low, level - reach), np.minimum(high, level + reach)
        kept = (slack >= 0) & (low <= high)
        starts = np.append(starts[kept], end)
        low, high = np.append(low[kept], -np.inf), np.append(high[kept], np.inf)
    found, end = [], count
    while end:
        end = int(begin[end])
        found.append(end)
    return np.array(found[::-1])
