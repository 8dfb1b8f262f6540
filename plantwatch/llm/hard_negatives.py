"""Hard negatives: vectors of other labels that lie almost as close to an anchor as its positives.

Rows are packed into blocks of bounded size, whatever their labels, so a frequent label never gathers in one task.
Every block of anchors meets every block of rows once to find the positives and once to find the
negatives. Each vector carries its norm and its angles to a few reference directions. By the triangle inequality for
angles, these bound every score from both sides, and only pairs whose bounds reach into a
wanted range of scores get the exact integer product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from plantwatch.llm.batches import stored
from plantwatch.llm.scores import LARGEST, inner_products, whole_components

#: Vectors and anchors of a block, vectors compared at a time, and reference directions.
VECTORS, ANCHORS, STEP, REFERENCES = 8192, 1024, 2048, 4
_NONE = -2 * LARGEST
_BLOCK = "size int, block int, ids binary, labels binary, whole binary, norms binary, angles binary"


def _packer(references: np.ndarray, extra: str | None = None):
    """Packs a group of rows into one, with norms and angles; rows go in the order of their ids."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        whole = np.stack(rows["whole"].to_numpy()).astype(np.int64)
        norms = np.sqrt((whole.astype(float) ** 2).sum(1))
        own = references[:, :whole.shape[1]] if references.shape[1] >= whole.shape[1] else np.empty((0, whole.shape[1]))
        lengths = np.sqrt((own ** 2).sum(1))
        own = own[lengths > 0] / lengths[lengths > 0, None]
        with np.errstate(invalid="ignore", divide="ignore"):
            angles = np.arccos(np.clip(whole @ own.T / norms[:, None], -1, 1))
        packed = {"size": whole.shape[1], "block": rows["block"].iloc[0], "ids": rows["id"].to_numpy(np.int64).tobytes(),
                  "labels": rows["label"].to_numpy(np.int64).tobytes(), "whole": whole.tobytes(), "norms": norms.tobytes(),
                  "angles": np.nan_to_num(angles, nan=np.pi / 2).tobytes()}
        if extra:
            packed[extra] = np.stack(rows[extra].to_numpy()).astype(np.int64).tobytes()
        return pd.DataFrame([packed])
    return pack


class Block:
    """The rows of one block as arrays."""

    def __init__(self, row, prefix: str = ""):
        get = lambda name, kind: np.frombuffer(getattr(row, prefix + name), kind)
        self.ids, self.labels, self.norms = get("ids", np.int64), get("labels", np.int64), get("norms", float)
        self.whole, self.angles = (get(name, kind).reshape(len(self.ids), -1) for name, kind in (("whole", np.int64), ("angles", float)))

    def part(self, rows) -> "Block":
        cut = object.__new__(Block)
        for name in ("ids", "labels", "norms", "whole", "angles"):
            setattr(cut, name, getattr(self, name)[rows])
        return cut


def score_bounds(left: Block, right: Block) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest score that each pair can have, from the stored angles and norms."""
    nearest = np.zeros((len(left.ids), len(right.ids)))
    furthest = np.full(nearest.shape, np.pi)
    for a, b in zip(left.angles.T, right.angles.T):
        np.maximum(nearest, np.abs(a[:, None] - b), out=nearest)
        total = a[:, None] + b
        np.minimum(furthest, np.minimum(total, 2 * np.pi - total), out=furthest)
    size = left.norms[:, None] * right.norms
    slack = 1 + 1e-9 * size  # stored angles are off by up to 1e-7, which moves a cosine by less than that
    return (size * np.cos(np.minimum(furthest + 1e-6, np.pi)) - slack,
            size * np.cos(np.maximum(nearest - 1e-6, 0)) + slack)


def _scores(left: Block, right: Block, wanted: np.ndarray) -> np.ndarray:
    """Scores of the ``wanted`` pairs, and the lowest number for all others."""
    scores = np.full(wanted.shape, _NONE)
    rows, columns = np.flatnonzero(wanted.any(1)), np.flatnonzero(wanted.any(0))
    if len(rows):
        part = np.ix_(rows, columns)
        scores[part] = np.where(wanted[part], inner_products(left.whole[rows], right.whole[columns]), _NONE)
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their ids, ascending ids breaking ties. ``scores`` is used up."""
    every, found = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(1)  # the first of equals, and ids ascend
        found.append((scores[every, at], ids[at]))
        scores[every, at] = _NONE
    return tuple(np.stack(part, 1) for part in zip(*found))


def _find_positives(k: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                anchors, vectors = Block(row, "anchor_"), Block(row)
                for label in np.intersect1d(anchors.labels, vectors.labels):
                    left, same = anchors.part(anchors.labels == label), vectors.part(vectors.labels == label)
                    scores = np.full((len(left.ids), 0), _NONE)
                    ids = np.empty((len(left.ids), 0), np.int64)
                    for start in range(0, len(same.ids), STEP):
                        right = same.part(slice(start, start + STEP))
                        needed = left.ids[:, None] != right.ids
                        if scores.shape[1] == k:  # a row has to beat the worst of the best so far
                            needed &= score_bounds(left, right)[1] >= scores[:, -1:]
                        new, new_ids = _best(_scores(left, right, needed), right.ids, k)
                        both, both_ids = np.hstack([scores, new]), np.hstack([ids, new_ids])
                        order = np.lexsort((both_ids, -both), axis=1)[:, :k]
                        scores, ids = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
                    at, rank = np.nonzero(scores > _NONE)
                    yield pd.DataFrame({"anchor_id": left.ids[at], "id": ids[at, rank], "score": scores[at, rank]})
    return find


def _find_negatives(k: int, least: int, most: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                anchors, vectors = Block(row, "anchor_"), Block(row)
                # Positives of each anchor: id, lowest and highest score of a negative, own score.
                positives = np.frombuffer(row.anchor_positives, np.int64).reshape(len(anchors.ids), -1, 4)
                reach = positives[:, :, 1].min(1), positives[:, :, 2].max(1)
                for start in range(0, len(vectors.ids), STEP):
                    right = vectors.part(slice(start, start + STEP))
                    low, high = score_bounds(anchors, right)
                    scores = _scores(anchors, right, (anchors.labels[:, None] != right.labels)
                                     & (high >= reach[0][:, None]) & (low <= reach[1][:, None]))
                    for place in range(positives.shape[1]):
                        _, lowest, highest, own = positives[:, place].T
                        fitting = (scores >= lowest[:, None]) & (scores <= highest[:, None]) & (scores > _NONE)
                        rows = np.flatnonzero(fitting.any(1))
                        if not len(rows):
                            continue
                        best, ids = _best(np.where(fitting[rows], scores[rows], _NONE), right.ids, k)
                        at, rank = np.nonzero(best > _NONE)
                        yield pd.DataFrame({
                            "anchor_id": anchors.ids[rows[at]], "positive_id": positives[rows[at], place, 0],
                            "positive_score": own[rows[at]], "negative_id": ids[at, rank], "negative_score": best[at, rank]})
    return find


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on the column ``id``. A score is the inner product of the components after scaling and
    rounding down. An anchor's positives are its best other vectors of the same label. For each, the best vectors of other
    labels follow whose score lies between ``least`` and ``most`` percent of the positive's. Ties go to
    the smaller id; fewer are returned where fewer exist, so a positive score below zero has none. Rows without an id or a
    label take no part, nor do vectors that are null or empty or hold a null or non-finite component. Of rows that share
    an id, the one with the smallest label and vector counts. Only vectors of one length are compared.
    """
    usable = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                             whole_components(F.col(vector_column), scale).alias("whole"))
              .filter("id is not null and label is not null and whole is not null"))
    rows = stored(usable.groupBy("id").agg(F.min(F.struct("label", "whole")).alias("row")).select(
        "id", "row.*", F.size("row.whole").alias("size")), "vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    vector_blocks, anchor_blocks = max(1, -(-n // VECTORS)), max(1, -(-n_anchors // ANCHORS))
    chosen = [r.whole for r in rows.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("whole").collect()]
    longest = max(map(len, chosen), default=0)
    references = np.array([whole + [0] * (longest - len(whole)) for whole in chosen], float).reshape(len(chosen), longest)

    dealt = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")
    packed = stored(rows.select("*", dealt(vector_blocks)).groupBy("size", "block").applyInPandas(_packer(references), _BLOCK),
                    "vector-blocks")

    def meet(anchors: DataFrame, extra: str | None = None) -> DataFrame:
        """Every block of anchors beside every block of vectors of the same length."""
        blocks = (anchors.select("*", dealt(anchor_blocks)).groupBy("size", "block")
                  .applyInPandas(_packer(references, extra), _BLOCK + (f", {extra} binary" if extra else "")))
        names = [c for c in blocks.columns if c not in ("size", "block")]
        spread = blocks.select("size", *(F.col(c).alias(f"anchor_{c}") for c in names),
                               F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))).alias("block"))
        # Merged: Spark takes copied blocks for as small as one copy, and would gather them all to broadcast them.
        return spread.hint("merge").join(packed, ["size", "block"])

    anchors = rows.filter(is_anchor)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = (meet(anchors).mapInPandas(_find_positives(positives), "anchor_id long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= positives))
    # Whole numbers in the wanted share of a score: rounded up at the lower end and down at the upper end.
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    wanted = near.select("anchor_id", F.array(
        F.col("id"), F.ceil(share(least)).cast("long"), F.floor(share(most)).cast("long"), F.col("score")).alias("positive"))
    none = F.array(F.lit(-1), F.lit(LARGEST), F.lit(-LARGEST), F.lit(0)).cast("array<bigint>")
    lists = wanted.groupBy("anchor_id").agg(F.collect_list("positive").alias("found")).select(
        F.col("anchor_id").alias("id"),
        F.flatten(F.concat("found", F.array_repeat(none, positives - F.size("found")))).alias("positives"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (meet(anchors.join(stored(lists, "positives"), "id"), "positives")
            .mapInPandas(_find_negatives(negatives, least, most),
                         "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
