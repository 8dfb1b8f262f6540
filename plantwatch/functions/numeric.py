"""Numeric column helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

INF = float("inf")


def is_finite(col: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(INF))


def exact_decimal(p: Decimal | str | float) -> Column:
    """A probability as an exact decimal literal."""
    dec = Decimal(str(p))
    scale = max(0, -dec.as_tuple().exponent)
    return F.lit(dec).cast(f"decimal({scale + 2},{scale})")


def rank_at(n: Column, p: Decimal | str | float) -> Column:
    """1-based rank of the p-quantile among n sorted values: max(1, ceil(p * n)).

    ``p`` is applied as an exact decimal, so 0.001 * 1000 is exactly 1 and
    the rank never drifts by one because of binary rounding.
    """
    product = n.cast("decimal(20,0)") * exact_decimal(p)
    return F.greatest(F.lit(1).cast("bigint"), F.ceil(product).cast("bigint"))


def two_decimals(col: Column) -> Column:
    """Text of a double rounded half away from zero to two decimals.

    Spark turns a double into a decimal through its shortest decimal form
    and rounds half up, so 1.005 gives '1.01' and -3.5 gives '-3.50'. NaN
    and infinities are written 'NaN', 'Infinity' and '-Infinity'; null is
    written 'null'. Values too large for a decimal fall back to Java's
    fixed-point formatting.
    """
    fixed = col.try_cast("decimal(38,2)").cast("string")
    return (F.when(col.isNull(), F.lit("null"))
            .when(F.isnan(col), F.lit("NaN"))
            .when(col == F.lit(INF), F.lit("Infinity"))
            .when(col == F.lit(-INF), F.lit("-Infinity"))
            .otherwise(F.coalesce(fixed, F.format_string("%.2f", col))))
