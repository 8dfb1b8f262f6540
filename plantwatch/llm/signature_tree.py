"""Joins similar sets in memory through a tree of signatures.

A signature is a bitmap with one bit per hashed element. A tree node holds the OR of its members'
bitmaps and the range of their sizes. Two nodes are compared before their members are: bits that both have,
plus elements that share a bit, bound the overlap that any two members can reach.
"""

from __future__ import annotations

import numpy as np

WORDS, FANOUT = 32, 8


class Nodes:
    """One level of the tree."""

    def __init__(self, bits: np.ndarray, slack: np.ndarray, least: np.ndarray, most: np.ndarray):
        self.bits, self.slack, self.least, self.most = bits, slack, least, most

    def parents(self) -> "Nodes":
        """The level above: groups of neighbours."""
        starts = np.arange(0, len(self.least), FANOUT)
        return Nodes(np.bitwise_or.reduceat(self.bits, starts), np.maximum.reduceat(self.slack, starts),
                     np.minimum.reduceat(self.least, starts), np.maximum.reduceat(self.most, starts))

    def may_link(self, a: np.ndarray, b: np.ndarray, part: int) -> np.ndarray:
        """Whether members of nodes ``a`` and ``b`` can have ``part`` % of their union in common."""
        reach = np.bitwise_count(self.bits[a] & self.bits[b]).sum(1, dtype=np.int64) + np.minimum(self.slack[a], self.slack[b])
        reach = np.minimum(reach, np.minimum(self.most[a], self.most[b]))
        sizes = np.maximum(self.least[a], 1) + np.maximum(self.least[b], 1)
        fits = (100 * self.most[a] >= part * self.least[b]) & (100 * self.most[b] >= part * self.least[a])
        return fits & ((100 + part) * reach >= part * sizes)


def leaves(sets: list[np.ndarray]) -> Nodes:
    """The lowest level: a node for each set of distinct 64-bit hashes."""
    sizes = np.array([len(x) for x in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    bits = np.zeros((len(sets), WORDS * 64), bool)
    bits[owner, (values >> np.uint64(20)) % np.uint64(WORDS * 64)] = True
    packed = np.packbits(bits, axis=1).view(np.uint64)
    return Nodes(packed, sizes - np.bitwise_count(packed).sum(1, dtype=np.int64), sizes, sizes)


def similar_groups(sets: list[np.ndarray], part: int) -> np.ndarray:
    """For each sorted set, the first of the sets that links connect it with.

    Two sets are linked if their intersection has at least ``part`` % of the elements of their union. Pairs
    that are connected already are not compared again, so a large group of near copies costs few comparisons.
    """
    by_size = np.argsort([len(x) for x in sets], kind="stable")
    sets = [sets[i] for i in by_size]
    group = np.arange(len(sets))
    levels = [leaves(sets)]
    while len(levels[-1].least) > FANOUT:
        levels.append(levels[-1].parents())
    top = np.arange(len(levels[-1].least))
    a, b = (x.ravel() for x in np.meshgrid(top, top))
    stack = [(len(levels) - 1, a[a <= b], b[a <= b])]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > 1 << 16:
            stack += [(depth, a[1 << 16:], b[1 << 16:])]
            a, b = a[:1 << 16], b[:1 << 16]
        if not depth:
            apart = (a < b) & (group[a] != group[b])
            a, b = a[apart], b[apart]
        fits = levels[depth].may_link(a, b, part)
        a, b = a[fits], b[fits]
        if depth:
            children = np.arange(FANOUT)
            below = len(levels[depth - 1].least)
            a, b = ((FANOUT * x)[:, None, None] + y for x, y in ((a, children[:, None]), (b, children[None, :])))
            a, b = (x.ravel() for x in np.broadcast_arrays(a, b))
            inside = (a <= b) & (b < below)
            stack.append((depth - 1, a[inside], b[inside]))
            continue
        while len(a):
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
            for x, y in zip(a[:256].tolist(), b[:256].tolist()):
                if group[x] == group[y]:
                    continue
                both = np.concatenate((sets[x], sets[y]))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * common >= part * (len(both) - common):
                    low, high = sorted((group[x], group[y]))
                    group[group == high] = low
            a, b = a[256:], b[256:]
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, by_size)
    result = np.empty(len(sets), np.int64)
    result[by_size] = first[group]
    return result
