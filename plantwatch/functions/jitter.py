"""Seeded multiplicative noise, reproducible across runs and partitionings."""

from pyspark.sql import Column, functions as F

_TWO_53 = float(1 << 53)


def seeded_uniform(seed: int, row_id: Column, salt: str) -> Column:
    """A value in [0, 1) that depends only on (seed, row id, salt).

    The top 53 bits of a 64-bit xxHash are spread evenly over [0, 1).
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), row_id.cast("bigint"), F.lit(salt))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def jitter(value: Column, seed: int, row_id: Column, salt: str, amplitude: float = 0.01) -> Column:
    """``value`` times a factor drawn uniformly from [1 - amplitude, 1 + amplitude]."""
    factor = F.lit(1.0 - amplitude) + F.lit(2.0 * amplitude) * seeded_uniform(seed, row_id, salt)
    return value * factor
