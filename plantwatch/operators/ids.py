"""Dense, ordered row numbers without a single-partition window.

A global ``row_number()`` moves every row to one task. Here rows are
range-partitioned and sorted, each row gets its position inside its
partition, and a small table of per-partition counts turns positions
into global numbers. The sorted rows are checkpointed first, so a lost
executor cannot re-sample the range bounds and renumber rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_POSITION_BITS = 33


def dense_numbers(df: DataFrame, order: Sequence[str | Column], start: Column, name: str = "seq") -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ``order`` (which must be unique).

    ``start`` is a one-value column expression such as a literal; rows are
    numbered across the whole DataFrame.
    """
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (ordered.join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn(name, start + F.col("_off") + position)
            .drop("_mid", "_part", "_off"))
