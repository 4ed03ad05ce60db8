"""Karmarkar-Karp differencing of indivisible sizes into a fixed number of parts."""

from __future__ import annotations

import heapq

import numpy as np


def difference(partials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions into one whose parts have near-equal sums.

    ``partials`` has a row per partial partition and a column per part (a single item is a row
    with one value other than zero). The two with the largest spread are combined again and
    again, the largest part of one with the smallest of the other. Returns the part that each
    column of each row went to, and the parts' sums.
    """
    count, parts = partials.shape
    order = np.argsort(partials, axis=1, kind="stable")
    sums = [*np.take_along_axis(partials, order, 1)]
    heap = [(int(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = sums[a] + sums[b][::-1]
        to = np.argsort(joined, kind="stable")
        merges.append((a, b, to))
        sums[a] = sums[b] = None
        sums.append(joined[to])
        heapq.heappush(heap, (int(sums[-1][0] - sums[-1][-1]), len(sums) - 1))
    places: list = [None] * len(sums)
    places[-1] = np.arange(parts)
    for made in range(len(merges) - 1, -1, -1):
        a, b, to = merges[made]
        place = np.empty(parts, np.int64)
        place[to] = places[count + made]
        places[a], places[b], places[count + made] = place, place[::-1], None
    assigned = np.empty((count, parts), np.int64)
    np.put_along_axis(assigned, order, np.array(places[:count]), 1)
    return assigned, sums[-1]


def single_items(sizes: np.ndarray, parts: int) -> np.ndarray:
    """A row per item that puts it into the first part."""
    rows = np.zeros((len(sizes), parts), np.int64)
    rows[:, 0] = sizes
    return rows
