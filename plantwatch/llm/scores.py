"""Exact inner products of integer vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, functions as F

#: Scores beyond this size, in either direction, count as this.
LARGEST = 2 ** 62


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``left`` with each row of ``right``, both of 64-bit integers.

    Floating point is used only where it is exact. Sums too large for that wrap around in 64 bits, which
    keeps every result below :data:`LARGEST` exact; a rough sum tells which ones are not.
    """
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    rough = left.astype(float) @ right.T.astype(float)
    largest = float(np.abs(left.astype(float)).max()) * float(np.abs(right.astype(float)).max()) * left.shape[1]
    if largest < 2 ** 53:
        return rough.astype(np.int64)
    exact = left @ right.T
    return np.where(np.abs(rough) < LARGEST, exact, np.where(rough > 0, LARGEST, -LARGEST))


def whole_components(vector: Column, scale: int) -> Column:
    """The components scaled and rounded down; null if the vector is null, empty or holds a null or non-finite one."""
    vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) > 0) & finite, F.transform(vector, lambda x: F.floor(x * scale)))
