"""Suffix arrays by linear grouping.

First, suffixes are put into groups by their Lyndon prefix.  Groups are
handled from the largest to the smallest: each member points to the previous
suffix in a smaller group, and the suffixes pointed at move to new groups right
after their old ones, those with more pointers further up.  Then the groups
alone give the order: going through the array from its start, each suffix places
the one before it, and those its pointers lead to, at the front of their
groups.  No text is renamed and sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """Start places of all suffixes in ascending order; the last symbol must be the only smallest one."""
    n = len(symbols)
    counts = np.bincount(symbols)
    starts = np.cumsum(counts) - counts
    # A group is named by the place where it starts in the suffix array.
    group = starts[symbols].tolist()
    order = np.argsort(symbols, kind="stable").tolist()
    members: list = [None] * n
    sizes = [0] * n
    for start, count in zip(starts.tolist(), counts.tolist()):
        if count:
            members[start], sizes[start] = order[start : start + count], count
    previous = [-1] * n

    for g in range(n - 1, -1, -1):
        if members[g] is None:
            continue
        pointers: dict[int, int] = {}
        own = [i for i in members[g] if group[i] == g]
        members[g] = None
        if len(own) > 1:
            own.sort()
        for i in own:
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        if len(pointers) == 1:
            moves = {(1, group[j]): [j] for j in pointers}
        else:
            moves = {}
            for j, count in pointers.items():
                moves.setdefault((count, group[j]), []).append(j)
        for count, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            moved = moves[count, old]
            if len(moved) == sizes[old]:
                continue
            sizes[old] -= len(moved)
            new = old + sizes[old]
            members[new], sizes[new] = moved, len(moved)
            for j in moved:
                group[j] = new

    found = [-1] * n
    found[0] = n - 1
    placed = bytearray(n)
    placed[n - 1] = 1
    free = list(range(n))
    for i in range(n):
        j = found[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            found[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = previous[j]
    return found
