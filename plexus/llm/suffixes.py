"""Suffix arrays in linear time by grouping, without recursion.

All suffixes whose longest Lyndon prefix is the same form one group. The groups
are found from the highest down: a group, once reached, is final, and splits
the groups of the suffixes just before its members. In a second pass from the
lowest suffix up, each suffix puts those that end in it next in their groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order; a suffix comes before its own extensions."""
    size = len(text)
    members: dict[int, list[int]] = defaultdict(list)
    for place, symbol in enumerate(text):
        members[symbol].append(place)
    # Groups are numbered as they arise; ``below`` and ``above`` hold their order. The end of the text is the lowest.
    groups = [[size], *(members[s] for s in sorted(members))]
    below, above = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    above[-1] = -1
    group = [0] * (size + 1)
    for number, places in enumerate(groups):
        for place in places:
            group[place] = number
    smaller = [-2] * (size + 1)  # the nearest place to the left in a lower group; -2 while that isn't known
    current = len(groups) - 1
    while current >= 0:
        own = sorted([p for p in groups[current] if group[p] == current])
        groups[current] = own
        for place in own:
            left = place - 1
            while left >= 0 and smaller[left] != -2:
                left = smaller[left]
            smaller[place] = left
        if len(own) == 1:
            followed = [(smaller[own[0]], 1)]
        else:
            followed = Counter([smaller[p] for p in own]).most_common()
        made: dict[tuple[int, int], int] = {}
        for left, times in followed:
            if left < 0:
                continue
            old = group[left]
            new = made.get((old, times))
            if new is None:
                new = made[old, times] = len(groups)
                groups.append([])
                up = above[old]
                below.append(old)
                above.append(up)
                below[up] = above[old] = new
            group[left] = new
            groups[new].append(left)
        current = below[current]

    free, start, current = [0] * len(groups), 0, 0
    while current >= 0:
        free[current] = start
        start += len(groups[current])
        current = above[current]
    order = [-1] * (size + 1)
    order[0] = size
    placed = bytearray(size + 1)
    placed[size] = 1
    for at in range(size + 1):
        left = order[at] - 1
        while left >= 0 and not placed[left]:
            placed[left] = 1
            order[free[group[left]]] = left
            free[group[left]] += 1
            left = smaller[left]
    return order[1:]
