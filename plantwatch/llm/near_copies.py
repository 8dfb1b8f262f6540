"""Connects documents that share most of their word shingles.

Texts with equal shingle sets count as one from the start. Minimum hashes in bands bring sets together that may be
similar, and compact sketches drop pairs that only share a passage. The clusters that remain are small or truly
alike; within them a signature tree finds the links, each confirmed on the whole sets.

A link can be missed only if a pair shares no band, with a chance below 1 in 10 million right at a similarity of 75 %,
and falling fast above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.batches import slices, stored, text_or_empty
from plantwatch.llm.hashing import mix, run_hashes, word_hashes
from plantwatch.llm.links import components
from plantwatch.llm.signature_tree import similar_groups

#: Bands of minimum hashes and hashes in each; sets that share a band may be similar.
BANDS, ROWS = 36, 3
#: Of the 108 bytes of two sketches, so many agree at least; at a similarity of 75 % it is 81 on average.
AGREEING = 54
#: Sets that meet in one task.
TILE = 2048
_LOWER = bytes(range(256)).replace(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``n`` words; shorter texts give one, or none without words."""
    hashes, counts = word_hashes([text.encode().translate(_LOWER) for text in texts])
    found, at = [], 0
    runs = run_hashes(hashes, n)
    for count in counts.tolist():
        if count >= n:
            found.append(np.unique(runs[at:at + count - n + 1]))
        else:
            found.append(run_hashes(hashes[at:at + count], count) if count else np.empty(0, np.uint64))
        at += count
    return found


def minimum_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS * ROWS`` independent minimum hashes of each non-empty set."""
    values, starts = np.concatenate(sets), np.cumsum([0, *(len(x) for x in sets[:-1])])
    factors = np.random.default_rng(7).integers(1, 2 ** 62, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    low = np.empty((len(sets), BANDS * ROWS), np.uint64)
    for k, factor in enumerate(factors):
        turned = values * factor
        low[:, k] = np.minimum.reduceat(turned ^ (turned >> np.uint64(32)), starts)
    return low


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    """``id, text_key, n_shingles, set_key, bands, sketch`` of ``id, text_key, text``; documents without words have no set key."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, 1 << 20):
            sets = shingle_sets(batch.column(2).to_pylist(), n)
            sizes = np.array([len(x) for x in sets])
            keys, bands, sketches = ([None] * len(sets) for _ in range(3))
            full = np.flatnonzero(sizes)
            if len(full):
                low = minimum_hashes([sets[i] for i in full])
                joined = mix(run_hashes_of_rows(low.reshape(-1, ROWS)) + np.tile(np.arange(BANDS, dtype=np.uint64), len(full)))
                small = mix(low).astype(np.uint8)
                for row, i in enumerate(full.tolist()):
                    keys[i] = int(mix(np.array([sets[i].sum() + np.uint64(len(sets[i]))])).view(np.int64)[0])
                    bands[i] = joined[row * BANDS:(row + 1) * BANDS].view(np.int64)
                    sketches[i] = small[row].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.binary())], names=["id", "text_key", "n_shingles", "set_key", "bands", "sketch"])

    return docs.mapInArrow(sketch, "id long, text_key long, n_shingles long, set_key long, bands array<long>, sketch binary")


def run_hashes_of_rows(rows: np.ndarray) -> np.ndarray:
    """One hash for each row."""
    total = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        total = mix(total + column)
    return total


def _ties(frame: pd.DataFrame) -> pd.DataFrame:
    """Pairs ``a, b`` that connect all groups of sets with agreeing sketches, within each ``band`` and ``size_class``."""
    links = []
    for _, part in frame.groupby(["band", "size_class"], sort=False):
        group = np.unique(part["component"], return_inverse=True)[1]
        keys, asks = part["set_key"].to_numpy(), part["asks"].to_numpy()
        sketches = np.frombuffer(b"".join(part["sketch"]), np.uint8).reshape(-1, BANDS * ROWS)
        others = np.flatnonzero(~asks)
        against = sketches[others]
        for i in np.flatnonzero(asks).tolist():
            near = others[np.count_nonzero(against == sketches[i], axis=1) >= AGREEING]
            near = near[group[near] != group[i]]
            found, first = np.unique(group[near], return_index=True)
            if len(found):
                links += [(keys[i], keys[j]) for j in near[first]]
                group[np.isin(group, found)] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of set keys that connect all sets which share a band and have agreeing sketches.

    Every set is first compared with the smallest and the largest key of its bands, which connects most copies at little
    cost. In bands that still hold several components, all sets outside the largest one are compared with all others.
    """
    bands = sets.select("set_key", F.explode("bands").alias("band"))
    ends = (bands.groupBy("band").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.count("*").alias("n"))
            .filter("low != high"))
    pairs = (bands.join(ends, "band").select("set_key", F.explode(F.array("low", "high")).alias("other"))
             .filter("set_key != other")
             .select(F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b")).distinct())
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("sketch").alias(f"{name}_sketch"))

    @F.pandas_udf("boolean")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        one, other = (np.frombuffer(b"".join(column), np.uint8).reshape(-1, BANDS * ROWS) for column in (left, right))
        return pd.Series((one == other).sum(1) >= AGREEING)

    close = pairs.join(side("a"), "a").join(side("b"), "b").filter(agree("a_sketch", "b_sketch")).select("a", "b")
    connected = stored(components(close), "close-sets")

    # Up to three sets have all met as ends.
    inner = (bands.join(ends.filter("n > 3").select("band", "n"), "band")
             .join(connected.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("component", F.coalesce("component", "set_key")))
    largest = (inner.groupBy("band", "component").agg(F.count("*").alias("size"), F.first("n").alias("n"))
               .groupBy("band").agg(F.max(F.struct("size", "component")).alias("most"), F.first("n").alias("n"))
               .filter("n > most.size").select("band", F.col("most.component").alias("largest")))
    # Similar sets differ by a quarter in size at most, so in large bands each size meets its own class and the next.
    size_class = F.floor(F.log("n_shingles") / math.log(4 / 3)).cast("int")
    open_sets = stored(
        inner.join(largest, "band").join(sets.select("set_key", "n_shingles"), "set_key")
        .withColumn("size_class", F.explode(F.when(F.col("n") > TILE, F.array(size_class, size_class + 1)).otherwise(F.array(F.lit(-1)))))
        .select("band", "size_class", "set_key", "component", (F.col("component") != F.col("largest")).alias("outside")), "open-bands")
    tiles = (open_sets.groupBy("band", "size_class").agg(F.count("*").alias("n"), F.count_if("outside").alias("n_outside"))
             .filter("n_outside > 0 AND n > 1")
             .select("band", "size_class", F.ceil(F.col("n_outside") / TILE).cast("int").alias("rows"),
                     F.ceil(F.col("n") / TILE).cast("int").alias("columns")))
    # Each tile of sets outside meets each tile of all sets in a task of its own; small bands share tasks.
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    own = lambda count: F.pmod(F.xxhash64("set_key"), count).cast("int")
    asking = F.when(F.col("outside"), F.transform(every("columns"), lambda k: F.struct(
        own("rows").alias("row"), k.alias("column"), F.lit(True).alias("asks")))).otherwise(F.array())
    asked = F.transform(every("rows"), lambda k: F.struct(k.alias("row"), own("columns").alias("column"), F.lit(False).alias("asks")))
    n_buckets = max(1, open_sets.count() // TILE)
    small = F.col("columns") == 1
    met = (open_sets.join(tiles, ["band", "size_class"]).withColumn("place", F.explode(F.concat(asking, asked)))
           .select("band", "size_class", "set_key", "component", "place.*",
                   F.when(small, F.pmod(F.xxhash64("band"), F.lit(n_buckets))).otherwise(F.col("band")).alias("bucket"),
                   F.when(small, -2).otherwise(F.col("size_class")).alias("part"))
           .join(sets.select("set_key", "sketch"), "set_key"))
    ties = met.groupBy("bucket", "part", "row", "column").applyInPandas(_ties, "a long, b long")
    return connected.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b")).union(ties)


def near_copy_groups(docs: DataFrame, n: int = 5, part: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_shingles, component``: for each row its group of documents connected by links.

    Two documents are linked if their sets of ``n``-word shingles have ``part`` % of their union in common; letters
    A to Z count as lower case. ``component`` is the smallest id of the group; rows without an id get it too. A text with fewer than ``n`` words has
    one shingle. A text that is null or has no words has none and is linked with nothing. Repeated rows fall in one group.
    """
    text = text_or_empty(text_column)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    sketched = stored(_sketches(texts, n), "shingle-sketches")
    # One row per distinct set, with the document that stands for it.
    sets = stored(sketched.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(F.struct("id", "text_key")).alias("doc"), F.min("id").alias("lowest"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")),
        "distinct-sets")
    clusters = stored(components(_candidates(sets)), "clusters")
    tiles = clusters.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = (clusters.join(tiles, "component").withColumnRenamed("node", "set_key").join(sets.select("set_key", "doc"), "set_key")
               .select(F.col("doc.text_key").alias("text_key"), F.col("doc.id").alias("of"), "set_key", "component", "tiles"))

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, 1 << 20):
            found = [x.tobytes() for x in shingle_sets(batch.column(0).to_pylist(), n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.binary())],
                                             names=["set_key", "component", "tiles", "shingles"])

    # Large clusters are cut in tiles, and every two tiles meet in a task of their own; small ones share tasks.
    whole = texts.join(members, "text_key").filter(F.col("id").eqNullSafe(F.col("of"))).select("text", "set_key", "component", "tiles").mapInArrow(
        expand, "set_key long, component long, tiles int, shingles binary")
    n_buckets = max(1, clusters.count() // TILE)
    tile = F.pmod(F.xxhash64("set_key"), "tiles").cast("int")
    dealt = whole.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(n_buckets))).otherwise(F.col("component")).alias("bucket"),
        "tiles", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "set_key", "shingles")

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("set_key")
        keys = frame["set_key"].to_numpy()
        first = similar_groups([np.frombuffer(x, np.uint64) for x in frame["shingles"]], part)
        linked = first != np.arange(len(keys))
        return pd.DataFrame({"a": keys[linked], "b": keys[first[linked]]})

    key = [F.when(F.col("tiles") == 1, 1).otherwise(2).alias("kind"), "bucket", "one", "two"]
    links = stored(dealt.groupBy(*key).applyInPandas(link, "a long, b long"), "near-copy-links")
    grouped = sets.select("set_key", "lowest").join(components(links).withColumnRenamed("node", "set_key"), "set_key", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_key"))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("lowest"))
    return (sketched.select("id", "n_shingles", "set_key")
            .join(grouped.select("set_key", "component").join(lowest, "component").select("set_key", "lowest"), "set_key", "left")
            .select("id", "n_shingles", F.coalesce("lowest", "id").alias("component")))
