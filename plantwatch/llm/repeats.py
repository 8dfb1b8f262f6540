"""Removes long byte strings that occur more than once in a corpus, exactly.

Each window of ``least`` bytes is represented by the smallest hash of the short strings inside it. Equal
windows have the same representative, wherever they stand, so it decides where they meet. Neighbouring
windows with one representative form a stretch, about one for every 85 bytes. Stretches whose representative
is unique are settled at once, and so are stretches found twice as a whole. What is left are
the ends of repeated passages: their distinct texts are joined in buckets, and each bucket's enhanced suffix
array gives the maximal repeats with all their places. A passage inside very many texts has more ends than a bucket
holds. They are cut into finer stretches by longer short strings, and most of these are unique or found twice as a whole;
only the one around the end of the passage is cut again, until the short strings are as long as the windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.batches import free_name, slices, stored, text_or_empty
from plantwatch.llm.hashing import Substrings
from plantwatch.llm.suffixes import maximal_repeats

#: Bytes of the short strings that represent a window, and text bytes of one suffix array.
SEED, BUCKET_BYTES = 32, 1 << 20
_STRETCHES = "text_key long, start int, stop int, seed long, whole long"


def stretches(texts: list[bytes], least: int, size: int = SEED) -> tuple[np.ndarray, ...]:
    """``text, start, stop, seed, whole`` of each stretch of the texts; strings of ``size`` bytes represent the windows."""
    data = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    inside = np.zeros(len(data) + 1, np.int64)
    starts = np.r_[0, ends[:-1] + 1]
    fitting = ends - starts >= least
    np.add.at(inside, starts[fitting], 1)
    np.add.at(inside, ends[fitting] - least + 1, -1)
    window = np.flatnonzero(np.cumsum(inside)[:-1])  # where a whole window starts
    if not len(window):
        return (np.empty(0, np.int64),) * 5
    strings = Substrings(data)
    hashes = strings.windows(size)
    place_bits = np.uint64(int(len(data)).bit_length())
    lowest = (hashes >> place_bits << place_bits) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = 1, least - size + 1
    while 2 * span <= reach:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    if span < reach:
        lowest = np.minimum(lowest[:len(lowest) - reach + span], lowest[reach - span:])
    seeds = (lowest & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)[window]
    first = np.flatnonzero(np.r_[True, (seeds[1:] != seeds[:-1]) | (np.diff(window) > 1)])
    last = np.r_[first[1:] - 1, len(window) - 1]
    start, stop = window[first], window[last] + least
    text = np.searchsorted(ends, start, "right")
    return text, start - starts[text], stop - starts[text], hashes[seeds[first]].view(np.int64), strings.hashes(start, stop).view(np.int64)


def _keyed(docs: DataFrame, text_column: str) -> DataFrame:
    text = text_or_empty(text_column)
    return docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))


def _settled(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stretches found twice as a whole, and an ``example`` of each different one where a seed has several.

    Only the examples need their texts compared. ``n`` is how often each was found.
    """
    shared_seeds = found.groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1").select("seed")
    shared = stored(found.join(shared_seeds, "seed"), "shared-stretches")
    distinct = shared.groupBy("seed", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct(*(c for c in found.columns if c not in ("seed", "whole")))).alias("example"))
    twice = shared.join(distinct.filter("n > 1").select("seed", "whole"), ["seed", "whole"]).select("text_key", "start", "stop")
    return twice, distinct.join(distinct.groupBy("seed").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "seed")


def _finer(parts: DataFrame, least: int, size: int) -> DataFrame:
    """Cut the stretches ``text_key, start, bytes`` into finer ones, by strings of ``size`` bytes; each carries its bytes."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, 1 << 20):
            texts = batch.column(2).to_pylist()
            row, start, stop, seed, whole = stretches(texts, least, size)
            shift = batch.column(1).to_numpy()[row]
            own = [texts[i][a:b] for i, a, b in zip(row.tolist(), start.tolist(), stop.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column(0).to_numpy()[row]), pa.array((start + shift).astype(np.int32)),
                 pa.array((stop + shift).astype(np.int32)), pa.array(seed), pa.array(whole), pa.array(own, pa.binary())],
                names=["text_key", "start", "stop", "seed", "whole", "bytes"])

    return parts.select("text_key", "start", "bytes").mapInArrow(cut, f"{_STRETCHES}, bytes binary")


def repeated_spans(docs: DataFrame, least: int = 200, text_column: str = "text") -> DataFrame:
    """``text_key, spans``: the byte ranges of each text that are covered by repeated strings of ``least`` bytes.

    ``text_key`` is Spark's ``xxhash64`` of the text. Texts without repeats have no row. Spans may overlap.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 2 << 20):
            doc, start, stop, seed, whole = stretches([text.encode() for text in batch.column(1).to_pylist()], least)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column(0).to_numpy()[doc]), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
                 pa.array(seed), pa.array(whole)], names=["text_key", "start", "stop", "seed", "whole"])

    twice, contested = _settled(stored(_keyed(docs, text_column).mapInArrow(cut, _STRETCHES), "stretches"))
    wanted = contested.groupBy("example.text_key").agg(
        F.collect_list(F.struct("seed", "example.start", "example.stop", (F.col("n") == 1).alias("single"))).alias("wanted"))

    def one_of_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            new = [key not in seen and not seen.add(key) for key in keys]
            yield batch.filter(pa.array(new, pa.bool_()))

    texts = _keyed(docs, text_column).mapInArrow(one_of_each, "text_key long, text string")
    parts = (texts.join(wanted, "text_key")
             .select("text_key", F.encode("text", "UTF-8").alias("bytes"), F.explode("wanted").alias("part"))
             .select("text_key", "part.*", F.expr("substring(bytes, part.start + 1, part.stop - part.start)").alias("bytes")))
    found, few, size = [twice], [], SEED
    while True:
        parts = stored(parts.select("text_key", "seed", "start", "single", "bytes"), "contested-stretches")
        sizes = parts.groupBy("seed").agg(F.sum(F.length("bytes")).alias("size"))
        crowded = stored(sizes.filter(F.col("size") > BUCKET_BYTES).select("seed"), "crowded-seeds")
        few.append(parts.join(crowded, "seed", "left_anti"))
        if crowded.isEmpty():  # at the latest when the strings are whole windows, which have one kind of stretch each
            break
        size = least - (least - size) // 4
        twice, contested = _settled(stored(_finer(parts.join(crowded, "seed"), least, size), "finer-stretches"))
        found.append(twice)
        parts = contested.select("seed", (F.col("n") == 1).alias("single"), "example.*")
    few = reduce(DataFrame.union, few)
    room = few.agg(F.sum(F.length("bytes"))).first()[0] or 0

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["bytes"].str.len().to_numpy()
        offsets = np.r_[0, np.cumsum(lengths + 1)]
        data = np.frombuffer(b"\xff".join([*frame["bytes"], b""]), np.uint8)
        change = np.zeros(len(data) + 1, np.int64)
        for length, places in maximal_repeats(data, least, 2 * least):
            np.add.at(change, places, 1)
            np.add.at(change, places + length, -1)
        covered = np.r_[False, np.cumsum(change)[:-1] > 0, False]
        starts, stops = np.flatnonzero(~covered[:-1] & covered[1:]), np.flatnonzero(covered[:-1] & ~covered[1:])
        row = np.searchsorted(offsets, starts, "right") - 1
        shift = frame["start"].to_numpy()[row] - offsets[row]
        spans = pd.DataFrame({"text_key": frame["text_key"].to_numpy()[row], "start": starts + shift, "stop": stops + shift})
        return spans[frame["single"].to_numpy()[row]].astype({"start": "int32", "stop": "int32"})

    bucket = F.pmod("seed", F.lit(room // BUCKET_BYTES + 1)).alias("bucket")
    ends = few.groupBy(bucket).applyInPandas(compare, "text_key long, start int, stop int")
    return reduce(DataFrame.union, [*found, ends]).groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def remove_repeats(docs: DataFrame, least: int = 200, text_column: str = "text") -> DataFrame:
    """``docs`` with ``removed`` and ``kept``: the repeated byte ranges of each text, and the bytes outside them.

    Every byte covered by a string of ``least`` bytes that starts anywhere else too, in the same text or another,
    is removed. Strings are judged on the texts as given. A null text counts as empty; shorter texts
    lose nothing; all copies of a repeated text lose it. Column names that are taken get an underscore added.
    """
    key, removed, kept = (free_name(docs, name) for name in ("text_key", "removed", "kept"))
    spans = repeated_spans(docs, least, text_column).withColumnRenamed("text_key", key)
    spans = spans.withColumnRenamed("spans", removed)

    @F.pandas_udf("array<struct<start:int,stop:int>>")
    def merged(found: pd.Series) -> pd.Series:
        return found.map(lambda spans: [] if spans is None else [
            {"start": start, "stop": stop} for start, stop in merge((s["start"], s["stop"]) for s in spans)])

    # A filter on the result must not work it out a second time, in more Python workers.
    merged = merged.asNondeterministic()
    joined = docs.withColumn(key, F.xxhash64(text_or_empty(text_column))).join(spans, key, "left").drop(key)
    data = F.encode(text_or_empty(text_column), "UTF-8")
    whole = joined.withColumn(removed, merged(removed))
    # What is kept lies between the end of one removed range and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda span: span["stop"]))
    stops = F.concat(F.transform(removed, lambda span: span["start"]), F.array(F.octet_length(data)))
    pieces = F.zip_with(starts, stops, lambda start, stop: F.hex(F.substring(data, start + 1, stop - start)))
    return whole.withColumn(kept, F.when(F.size(removed) == 0, data).otherwise(F.unhex(F.array_join(pieces, ""))))
