"""Exact nearest vectors by inner product, selected through score histograms.

Every query meets every vector, block by block, but scores stay inside the tasks until the k-th
best score of each query is known: rounds of histograms, summed over all
blocks, narrow the range that holds it down to a single value. A last pass returns the
scores from there on, and ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from plantwatch.llm.batches import stored
from plantwatch.llm.scores import LARGEST, inner_products, whole_components

#: Histogram bins of a round; vectors and queries that meet in one task at a time.
BINS, VECTOR_BLOCK, QUERY_BLOCK = 4096, 4096, 1024


def _inner(queries: pd.DataFrame, vectors: pd.DataFrame) -> np.ndarray:
    """Integer scores of all pairs."""
    return inner_products(*(np.stack(frame["whole"].to_numpy()).astype(np.int64) for frame in (queries, vectors)))


def _usable(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``id, whole``: components as scaled, floored integers, one row per id, for vectors that are complete and finite."""
    return (vectors.select(F.col(id_column).cast("long").alias("id"), whole_components(F.col(vector_column), scale).alias("whole"))
            .filter("id is not null and whole is not null").groupBy("id").agg(F.min("whole").alias("whole")))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of each query.

    ``is_query`` is a condition on the column ``id``. A score is the inner product of the components after
    scaling and rounding down, cut off at 2 ** 62. Vectors that are null or empty or hold a null or
    non-finite component take no part, nor do rows without an id, and only vectors of one length
    are compared. A query with fewer than ``k`` others gets all of them. Of rows that share an id, the one with the
    smallest vector counts.
    """
    rows = stored(_usable(vectors, scale, id_column, vector_column).withColumn("size", F.size("whole")), "vectors")
    n, n_queries, largest, size = rows.agg(
        F.count("*"), F.count_if(is_query), F.max(F.array_max(F.transform("whole", F.abs))), F.max("size")).first()
    vector_blocks, query_blocks = max(1, round(n / VECTOR_BLOCK)), max(1, -(-n_queries // QUERY_BLOCK))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    keys = ["size", "query_block", "vector_block"]
    blocks = rows.select("*", dealt(vector_blocks).alias("vector_block"), each(query_blocks).alias("query_block")).groupBy(*keys)
    queries = rows.filter(is_query)

    def meet(state: DataFrame, work, schema: str) -> DataFrame:
        spread = state.select("*", dealt(query_blocks).alias("query_block"), each(vector_blocks).alias("vector_block"))
        return spread.groupBy(*keys).cogroup(blocks).applyInPandas(work, schema)

    def best(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all pairs, and which of them count: not a query with itself, and not below its range."""
        scores = _inner(left, right)
        return scores, (left["id"].to_numpy()[:, None] != right["id"].to_numpy()) & (scores >= left["low"].to_numpy()[:, None])

    def counter(width: int):
        def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            if left.empty or right.empty:
                return pd.DataFrame({"id": [], "bin": [], "n": []}).astype("int64")
            scores, counts = best(left, right)
            bins = np.where(counts, (scores - left["low"].to_numpy()[:, None]) // width, -1)
            # A block's own k best scores are all that can move the k-th best of all blocks.
            top = np.partition(bins, max(0, bins.shape[1] - k), axis=1)[:, -k:]
            found = pd.DataFrame({"id": np.repeat(left["id"].to_numpy(), top.shape[1]), "bin": top.ravel()})
            return found[found["bin"] >= 0].groupby(["id", "bin"]).size().reset_index(name="n")
        return count

    above = Window.partitionBy("id").orderBy(F.desc("bin"))
    reach = min(int(largest or 0) ** 2 * int(size or 0) + 1, LARGEST)
    width = 2 * reach + 1
    state = queries.select("*", F.lit(-reach).cast("long").alias("low"))
    while width > 1:
        width = -(-width // BINS)
        histogram = meet(state, counter(width), "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        place = (histogram.withColumn("reached", F.sum("n").over(above)).groupBy("id")
                 .agg(F.max(F.when(F.col("reached") >= k, F.col("bin"))).alias("bin")))
        state = (state.join(place, "id", "left")
                 .select("id", "whole", "size", (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low"))).checkpoint()

    def collect(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        scores, counts = best(left, right)
        query, vector = np.nonzero(counts)
        found = pd.DataFrame({"query_id": left["id"].to_numpy()[query], "vec_id": right["id"].to_numpy()[vector],
                              "score": scores[query, vector]})
        return found.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (meet(state, collect, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
