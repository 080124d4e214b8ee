"""Suffix order of an integer sequence by linear grouping."""

from __future__ import annotations


def suffix_order(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` in lexicographic order.

    The last symbol must be smaller than all others. Suffixes are first grouped by their
    longest Lyndon prefix: groups are visited from the largest down, and each visit moves
    the suffixes that its members point back to, their nearest smaller ones on the left,
    to a group of their own just above the old one. The finished groups then yield the
    order in one pass from the smallest suffix up; no symbol is ever renamed.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    first = 0
    for at, i in enumerate(order):
        if symbols[i] != symbols[order[first]]:
            first = at
        place[i], group[i] = at, first
        size[first] += 1

    smaller = [-1] * n
    last = n - 1
    while last >= 0:
        first = group[order[last]]
        members = order[first:last + 1]
        if len(members) > 1:
            members.sort()
        times: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        for count in sorted(set(times.values()), reverse=True):
            moved: dict[int, list[int]] = {}
            for j, n_times in times.items():
                if n_times == count:
                    old = group[j]
                    end = old + size[old] - 1
                    other, at = order[end], place[j]
                    order[at], place[other] = other, at
                    order[end], place[j] = j, end
                    size[old] -= 1
                    moved.setdefault(old, []).append(j)
            for old, suffixes in moved.items():
                new = old + size[old]
                size[new] = len(suffixes)
                for j in suffixes:
                    group[j] = new
        last = first - 1

    result, free, placed = [-1] * n, list(range(n)), [False] * n
    result[0] = n - 1
    placed[n - 1] = True
    for at in range(n):
        j = result[at] - 1
        while j >= 0 and not placed[j]:
            slot = group[j]
            result[free[slot]] = j
            free[slot] += 1
            placed[j] = True
            j = smaller[j]
    return result
