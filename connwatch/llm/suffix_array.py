"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence

OPEN = -2


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order; an end sorts before every symbol.

    Suffixes start out grouped by first symbol.  Groups are taken from the greatest down.  Each member finds the
    nearest suffix before it that lies in a smaller group; those suffixes move to new groups just above their own, the
    more members point to one, the higher.  In the end a group holds the suffixes of one longest Lyndon prefix.  Going
    up the array, every suffix then places the ones that continue with it, each at the front of its group.
    """
    n = len(text)
    members: list[set[int]] = []
    by_symbol: dict[int, set[int]] = {}
    for i, symbol in enumerate(text):
        by_symbol.setdefault(symbol, set()).add(i)
    group = [0] * n
    for symbol in sorted(by_symbol):
        for i in by_symbol[symbol]:
            group[i] = len(members)
        members.append(by_symbol[symbol])
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    top, before, falling = len(members) - 1, [OPEN] * n, []

    while top >= 0:
        falling.append(top)
        votes: dict[int, int] = {}
        for i in sorted(members[top]):
            j = i - 1
            while j >= 0 and before[j] != OPEN:
                j = before[j]
            before[i] = j
            if j >= 0:
                votes[j] = votes.get(j, 0) + 1
        levels: dict[int, dict[int, list[int]]] = {}
        for i, count in votes.items():
            levels.setdefault(count, {}).setdefault(group[i], []).append(i)
        for count in sorted(levels, reverse=True):
            for old, moved in levels[count].items():
                if len(moved) == len(members[old]):
                    continue
                new = len(members)
                members[old].difference_update(moved)
                members.append(set(moved))
                for i in moved:
                    group[i] = new
                higher = above[old]
                below.append(old), above.append(higher)
                above[old], below[higher] = new, new
        top = below[top]

    place, at = [0] * len(members), 0
    for g in reversed(falling):
        place[g], at = at, at + len(members[g])
    out, placed = [0] * n, [False] * n
    for at in range(-1, n):
        i = (n if at < 0 else out[at]) - 1  # the end of the text comes before all suffixes
        while i >= 0 and not placed[i]:
            out[place[group[i]]] = i
            place[group[i]] += 1
            placed[i] = True
            i = before[i]
    return out
