"""Suffix sorting in linear time by grouping, after Baier (2016)."""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes in sorted order.

    ``text`` ends with its smallest symbol, which occurs nowhere else.

    First, suffixes are grouped by their longest prefix that is a Lyndon word.
    Groups begin with one symbol and are processed in descending order: every
    member extends the prefix of the nearest suffix before it that is smaller. That
    suffix moves to a later group, behind those that weren't extended, once for each
    repetition. Then the order within groups follows without comparing or renaming:
    in ascending order, each suffix fixes the place of those whose prefix ends where
    it starts.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, head, end = [0] * n, [0] * n, [0] * n  # of a suffix: its place and group; of a group: its last place
    for i, suffix in enumerate(order):
        place[suffix] = i
        head[suffix] = head[order[i - 1]] if i and text[order[i - 1]] == text[suffix] else i
        end[head[suffix]] = i
    smaller, done, last = [-1] * n, bytearray(n), n - 1
    while last >= 0:
        first = head[order[last]]
        group = sorted(order[first : last + 1])
        for i in group:
            done[i] = 1
        times: dict[int, int] = {}
        for i in group:
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        level, extended = 1, list(times)
        while extended:
            moved: dict[int, int] = {}
            for j in extended:
                g = head[j]
                moved[g] = moved.get(g, 0) + 1
                to, at = end[g] + 1 - moved[g], place[j]
                other = order[to]
                order[at], order[to], place[other], place[j] = other, j, at, to
            for j in extended:
                head[j] = end[head[j]] + 1 - moved[head[j]]
            for g, count in moved.items():
                if count <= end[g] - g:
                    end[end[g] + 1 - count] = end[g]
                    end[g] -= count
            level += 1
            extended = [j for j in extended if times[j] >= level]
        last = first - 1

    result, free, placed = [n - 1] * n, list(range(n)), bytearray(n)
    placed[n - 1] = 1
    for i in range(n):
        j = result[i] - 1
        while j >= 0 and not placed[j]:
            result[free[head[j]]] = j
            free[head[j]] += 1
            placed[j] = 1
            j = smaller[j]
    return result
