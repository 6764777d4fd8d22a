"""Best-fit decreasing for whole-number sizes, and the bounds that certify it."""

from __future__ import annotations

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of every item, and the number of bins.

    The largest item comes first and goes where it leaves the least room. Open
    bins are kept by their free space, so an item costs the same however many
    bins there are.
    """
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            to = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, to, count = capacity, count, count + 1
        bins[item], offsets[item] = to, capacity - room
        left = room - size
        if left:
            by_room[left].append(to)
            rooms |= 1 << left
    return bins, offsets, count


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """No packing needs fewer bins: the best of the classic dual-feasible functions.

    For each threshold t up to half the capacity, items over capacity - t count
    as whole bins, items under t as nothing, and the rest by size. For each k,
    sizes are also rounded down to steps of 1/k, unless they fit k + 1 evenly.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)[: capacity + 1]
    size = np.arange(capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * size)
    t = np.arange(1, capacity // 2 + 1)
    huge = number[-1] - number[capacity - t]
    best = int(np.max(huge * capacity + volume[capacity - t] - volume[t - 1], initial=volume[-1]))
    best = -(-best // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * size
        # in units of 1 / (k * capacity)
        value = np.where(scaled % capacity == 0, k * size, (scaled // capacity) * capacity)
        best = max(best, -(-int((value * counts).sum()) // (k * capacity)))
    return best
