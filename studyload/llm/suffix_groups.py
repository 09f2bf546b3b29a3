"""Suffix arrays by grouping: linear work, without renaming and sorting again.

The Lyndon prefix of a suffix is the longest prefix smaller than all of its own
suffixes. It consists of the first symbol and the Lyndon prefixes of the
positions whose nearest smaller suffix before them is this one. Going through
the groups of equal prefixes from the largest down therefore finds each group
complete, and lets its members refine the groups of those they belong to.
Suffixes of one group differ only in what follows the prefix, so going through
the suffixes in order then puts each one in place.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = np.asarray(symbols)[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:size]
    starts = np.maximum.accumulate(np.where(first, np.arange(size), 0))
    group = np.empty(size, dtype=np.int64)  # where the group of a position begins in the order
    group[order] = starts
    place = np.empty(size, dtype=np.int64)
    place[order] = np.arange(size)
    group, place, order = group.tolist(), place.tolist(), order.tolist()
    ends = dict(zip(starts.tolist(), range(1, size + 1)))
    length = [1] * size
    smaller = list(range(-1, size - 1))  # towards the nearest position before that is still open
    owners_of = [-1] * size  # the nearest smaller suffix before each
    closed = [False] * size

    end = size
    while end:
        start = group[order[end - 1]]
        members = order[start:end]
        for at in members:
            closed[at] = True
        gained: dict[int, int] = {}
        for at in members:
            owner = at
            while owner >= 0 and closed[owner]:
                owner = smaller[owner]
            step = at
            while step != owner:  # shorten the way for later ones
                smaller[step], step = owner, smaller[step]
            owners_of[at] = owner
            if owner >= 0:
                gained[owner] = gained.get(owner, 0) + 1
        more = length[members[0]]
        # Owners move behind the rest of their group, those that gained most last.
        by_group: dict[tuple[int, int], list[int]] = {}
        for owner, times in gained.items():
            length[owner] += more * times
            by_group.setdefault((-times, group[owner]), []).append(owner)
        for (_, old), owners in sorted(by_group.items()):
            last = ends[old]
            new = last - len(owners)
            for owner in owners:
                last -= 1
                other, here = order[last], place[owner]
                order[here], order[last] = other, owner
                place[other], place[owner] = here, last
            if new != old:
                ends[old] = new
                ends[new] = new + len(owners)
                for owner in owners:
                    group[owner] = new
        end = start

    found = [0] * size
    free = list(range(size))  # by group: its next free place
    for at in range(-1, size):
        follows = size if at < 0 else found[at]
        before = follows - 1
        while before >= 0 and before + length[before] == follows:
            found[free[group[before]]] = before
            free[group[before]] += 1
            before = owners_of[before]
    return np.array(found, dtype=np.int64)
