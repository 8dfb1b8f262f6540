"""The range rule that flags a measure."""

from pyspark.sql import Column, functions as F


def out_of_range(value: Column, lo: Column, hi: Column) -> Column:
    """True when ``lo <= value <= hi`` fails and both bounds are set.

    A value equal to a bound is normal. A missing bound or a missing value
    never flags. A NaN value or a NaN bound always flags: Spark orders NaN
    above every number, so NaN is tested explicitly.
    """
    known = lo.isNotNull() & hi.isNotNull() & value.isNotNull()
    nan = F.isnan(value) | F.isnan(lo) | F.isnan(hi)
    return F.when(~known, F.lit(False)).otherwise(nan | ~((lo <= value) & (value <= hi)))
