"""The sorted order of all suffixes of a text in linear time, by grouping."""

from __future__ import annotations


def suffix_order(text: bytes) -> list[int]:
    """Where each suffix starts, from the smallest to the largest.

    First every suffix gets into the group of those that begin with the same
    Lyndon word, the longest it begins with. Groups are taken from the largest
    down. What stands before a group's suffixes, at the nearest place of a smaller
    group, is followed by that many copies of the group's word: it moves to a new
    group just above its old one, the further up the more copies follow. Then the
    suffixes are put out: each one, from the smallest on, brings those that end
    their own word where it starts.
    """
    size = len(text)
    members: list[set[int]] = [set() for _ in range(256)]
    for place, letter in enumerate(text):
        members[letter].add(place)
    below = [k - 1 for k in range(256)]
    above = [k + 1 for k in range(256)]
    above[255] = -1
    group, smaller, taken = list(text), [-1] * size, [False] * size
    now = 255
    while now >= 0:
        copies: dict[int, int] = {}
        own = sorted(members[now])
        for place in own:
            before = place - 1
            while before >= 0 and taken[before]:
                before = smaller[before]
            if before >= 0 and group[before] == now:
                before = smaller[before]
            smaller[place] = before
            if before >= 0:
                copies[before] = copies.get(before, 0) + 1
        for place in own:
            taken[place] = True
        if len(copies) == 1:
            moves = list(copies.items())
        else:
            moves = sorted(copies.items(), key=lambda x: -x[1])  # each new group goes right above the old one
        new: dict[tuple[int, int], int] = {}
        for place, many in moves:
            old = group[place]
            to = new.get((old, many))
            if to is None:
                to = new[old, many] = len(members)
                members.append(set())
                up = above[old]
                below.append(old)
                above.append(up)
                above[old] = to
                if up >= 0:
                    below[up] = to
            members[old].discard(place)
            members[to].add(place)
            group[place] = to
        now = below[now]
    start, total, now = [0] * len(members), 0, 0
    while now >= 0:
        start[now] = total
        total += len(members[now])
        now = above[now]
    order, put, at = [0] * size, [False] * size, -1
    while at < size:
        place = (order[at] if at >= 0 else size) - 1
        while place >= 0 and not put[place]:
            own = group[place]
            order[start[own]] = place
            start[own] += 1
            put[place] = True
            place = smaller[place]
        at += 1
    return order
