"""Vectorised 64-bit hashes of words, word runs and byte strings."""

from __future__ import annotations

import numpy as np

#: A random odd number per byte value, and the base of the position weights.
_BYTES = np.random.default_rng(20260302).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
#: What separates words: the space and the control characters from tab to carriage return.
_GAP = np.isin(np.arange(256), [32, *range(9, 14)])
_WORD_BYTES = np.where(_GAP, np.uint64(0), _BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 ** 64."""
    factors = np.full(max(n, 1), base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and the number of words in each text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    gap = _GAP[data]
    starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, np.r_[0, ends]))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    lengths = np.diff(np.r_[starts, len(data)])
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    weighted = _WORD_BYTES[data[starts[0]:]] * powers(_BASE, int(lengths.max()))[place]
    return mix(np.add.reduceat(weighted, starts - starts[0])), counts


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` neighbours, by its first place; fewer than ``n`` values have none."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:k + len(total)]
    return mix(total)


class Substrings:
    """Hashes any substring of ``data`` in constant time; equal substrings hash alike wherever they stand."""

    def __init__(self, data: np.ndarray):
        self._sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * powers(_BASE, len(data)), dtype=np.uint64)]
        self._shift = powers(_INVERSE, len(data) + 1)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._sums[stops] - self._sums[starts]) * self._shift[starts] + (stops - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of each window of ``size`` bytes."""
        return mix((self._sums[size:] - self._sums[:-size]) * self._shift[:-size])
