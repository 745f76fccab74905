"""Suffix arrays by linear grouping.

Every suffix begins with a longest Lyndon word, which ends where the next smaller
suffix begins. The first phase puts suffixes with the same such word in one group,
the groups in order: it goes through them from the highest down, finds for every
member the nearest smaller suffix before it, and moves those up in their own
groups, further the more members follow them. The second phase goes through the
suffixes from the lowest up and puts each suffix that ends its Lyndon word there
at the next free place of its group. Neither phase sorts recursively or renames.
"""

from __future__ import annotations

import numpy as np


def _lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix, where its group begins in the order, and the nearest smaller suffix before it (-1: none)."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    first = np.searchsorted(text[order], text)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    size = np.bincount(first, minlength=n).tolist()
    order, place, group = order.tolist(), place.tolist(), first.tolist()
    smaller, end = [-1] * n, n
    while end:
        start = group[order[end - 1]]
        follows: dict[int, int] = {}
        members = order[start:end]
        if len(members) > 1:
            members.sort()
        for i in members:
            p = i - 1
            while p >= 0 and group[p] > start:
                p = smaller[p]
            if p >= 0 and group[p] == start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                follows[p] = follows.get(p, 0) + 1
        end = start
        moves = sorted(((times, p) for p, times in follows.items()), reverse=True)
        fresh: dict[tuple[int, int], int] = {}
        for times, p in moves:
            own = group[p]
            # The last place of what is left of the group; suffixes with as many followers share a new group.
            size[own] -= 1
            at = own + size[own]
            other, was = order[at], place[p]
            order[was], place[other] = other, was
            order[at], place[p] = p, at
            fresh[own, times] = at
            group[p] = -1 - own
        for times, p in moves:
            group[p] = fresh[-1 - group[p], times]
            size[group[p]] += 1
    return group, smaller


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of non-negative integers, in order."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    group, smaller = _lyndon_groups(text)
    free, placed, order = list(range(n + 1)), [False] * n, [0] * n
    for i in range(-1, n):
        at = n if i < 0 else order[i]
        p = at - 1
        while p >= 0 and not placed[p]:
            own = group[p]
            order[free[own]] = p
            free[own] += 1
            placed[p] = True
            p = smaller[p]
    return np.array(order, np.int64)
