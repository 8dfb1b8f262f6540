"""Connected components of a large graph, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.batches import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), the component being its smallest node.

    In turns, every node's larger neighbours and then its smaller ones are tied to the smallest node
    around. Both steps keep components whole and shorten paths, so few rounds suffice. Each is written to the
    shared work folder.
    """
    def tie(pairs: DataFrame, larger: bool) -> DataFrame:
        """Pairs (u, v): ties the v on one side of u to the smallest node among u and all v."""
        least = pairs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        tied = pairs.join(least, "u").select("u", F.col("v").alias("a"), F.col("least").alias("b"))
        if larger:
            return tied.filter("a > u").select("a", "b")
        return tied.select("a", "b").union(least.select("u", "least"))

    ordered = lambda rows: rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    current, before = stored(ordered(edges), "links"), None
    while True:
        both = current.toDF("u", "v").union(current.select("b", "a"))
        larger = ordered(tie(both, larger=True))
        current = stored(ordered(tie(larger.toDF("u", "v"), larger=False)), "links")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
