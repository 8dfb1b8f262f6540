"""Elias-Fano coding: a non-decreasing list of integers in near-minimal space.

Each value is split: its low bits are stored as they are, its high part in
unary as the distance of ones in a bit string. A list of n values up to u takes about
n * (2 + log2(u / n)) bits. Counts of ones before each block let one value
be selected without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB")
#: Bytes of the unary part between two stored counts.
BLOCK = 64


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative, non-decreasing integers."""
    values = np.asarray(values, np.uint64)
    n, most = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, (most // n).bit_length() - 1) if n else 0
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    unary = np.zeros((int(ones[-1]) if n else 0) + 1, np.uint8)
    unary[ones] = 1
    high = np.packbits(unary, bitorder="little")
    high = np.r_[high, np.zeros(-len(high) % BLOCK, np.uint8)]
    before = np.r_[0, np.cumsum(np.bitwise_count(high).reshape(-1, BLOCK).sum(1, dtype=np.uint32))]
    return (_HEAD.pack(n, len(high), low_bits) + low.tobytes() + high.tobytes() + before.astype("<u4").tobytes())


class EliasFano:
    """Reads an encoded list; ``size`` is how many bytes of the buffer it takes."""

    def __init__(self, buffer: bytes | memoryview):
        self.n, high, self.low_bits = _HEAD.unpack_from(buffer)
        low = -(-self.n * self.low_bits // 8)
        at = _HEAD.size
        self._low = np.frombuffer(buffer, np.uint8, low, at)
        self._high = np.frombuffer(buffer, np.uint8, high, at + low)
        self._before = np.frombuffer(buffer, "<u4", high // BLOCK + 1, at + low + high)
        self.size = at + low + high + 4 * len(self._before)

    def select(self, i: int) -> int:
        """Value ``i``, decoded from a single block."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, "right")) - 1
        bits = np.unpackbits(self._high[block * BLOCK:(block + 1) * BLOCK], bitorder="little")
        one = block * BLOCK * 8 + int(np.flatnonzero(bits)[i - int(self._before[block])])
        first = i * self.low_bits
        low = np.unpackbits(self._low[first // 8:(first + self.low_bits + 7) // 8], bitorder="little")
        low = low[first % 8:first % 8 + self.low_bits]
        return ((one - i) << self.low_bits) + sum(int(bit) << k for k, bit in enumerate(low))

    def all(self) -> np.ndarray:
        """Every value, in order."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        values = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        low = np.unpackbits(self._low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        for k in range(self.low_bits):
            values |= low[:, k].astype(np.uint64) << np.uint64(k)
        return values
