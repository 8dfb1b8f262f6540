"""Maximal repeats of a byte string from its enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A byte that UTF-8 never uses; it ends every part of a joined string.
SEPARATOR = 0xFF


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the different ones, from 1."""
    order = np.argsort(keys)
    keys = keys[order]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(np.r_[True, keys[1:] != keys[:-1]][:len(keys)], dtype=np.int32)
    return ranks


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` bytes or more, and the common prefix of each with the one before it.

    Common prefixes are cut at separators. Ranks of 8 bytes are doubled to 16, 32 and so on.
    """
    n = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)]
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys <<= np.uint64(8)
        keys |= padded[k:n + k]
    levels, span = [(8, _ranks(keys))], 8
    while span < depth:
        rank = levels[-1][1]
        keys = rank.astype(np.int64) << 32
        keys[:max(0, n - span)] |= rank[span:]
        span *= 2
        levels.append((span, _ranks(keys)))
    del keys
    order = np.argsort(levels[-1][1], kind="stable").astype(np.int32)
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(0, n - 1), np.int32)

    def extend(same: np.ndarray, span: int) -> None:
        for places in (common, left, right):
            np.add(places, span, out=places, where=same)

    while levels:  # each is let go after its use
        span, rank = levels.pop()
        rank = np.r_[rank, np.arange(-1, -span - 1, -1, dtype=np.int32)]  # behind the end nothing is equal
        same = rank[np.minimum(left, n)] == rank[np.minimum(right, n)]
        extend(same & (left < n) & (right < n), span)
    padded = np.r_[data, np.full(8, SEPARATOR, np.uint8)]
    for _ in range(8):
        same = padded[np.minimum(left, n)] == padded[np.minimum(right, n)]
        extend(same & (left < n) & (right < n), 1)
    del left, right
    ends = np.flatnonzero(np.r_[data, np.uint8(SEPARATOR)] == SEPARATOR).astype(np.int32)
    room = ends[np.searchsorted(ends, order)] - order
    return order, np.r_[np.int32(0), np.minimum(common, np.minimum(room[:-1], room[1:]))]


def maximal_repeats(data: np.ndarray, least: int, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """``length, places`` of each string of ``least`` bytes or more that is repeated and can't be extended.

    Scanning the common prefixes with a stack gives the tree of their intervals. An interval's string can't be
    extended to the right; it is maximal if different bytes stand before its places. All places are given, overlapping
    ones too. Repeats longer than ``depth`` may be reported in parts.
    """
    order, common = suffix_array(data, depth)
    before = np.where(order > 0, data[order - 1], np.uint8(SEPARATOR)).astype(np.int32)
    before = np.where(before == SEPARATOR, -1 - order, before)  # the start of a part differs from everything
    long = np.r_[common >= least, False]
    firsts = np.flatnonzero(~long[:-1] & long[1:])
    lasts = np.flatnonzero(long[:-1] & ~long[1:])
    changes = np.r_[np.int32(0), np.cumsum(before[1:] != before[:-1], dtype=np.int32)]
    diverse = changes[lasts] > changes[firsts]  # else the whole group is part of a longer one
    for first, last in zip(firsts[diverse], lasts[diverse]):
        stack: list[tuple[int, int]] = []
        for at in range(first + 1, last + 2):
            prefix, start = (int(common[at]) if at <= last else 0), at - 1
            while stack and stack[-1][0] > prefix:
                length, start = stack.pop()
                if changes[at - 1] > changes[start]:
                    yield length, order[start:at]
            if prefix >= least and (not stack or stack[-1][0] < prefix):
                stack.append((prefix, start))
