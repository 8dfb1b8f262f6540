"""Scores texts with a byte model that predicts by partial matching, beside a word-count baseline.

The model is a tree of byte contexts with the counts of what followed each in the training texts. A byte's
probability comes from the longest known context. If that context never saw the byte, the model escapes to
a shorter one, where the bytes already ruled out are excluded. All probabilities are worked out once, after the counts
are summed over the corpus, so a text is scored by looking up each of its bytes.

A context keeps only the bytes that it saw, and one number for the chance of escaping. Workers get every context of up
to two bytes and the most frequent ones of three and of five bytes, which has a fixed bound: 2 ** 20 bytes seen behind
contexts of each length. The counts of all others stay distributed. Bytes behind them are gathered, worked out once for
each different context and byte, and joined back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.batches import slices, stored, text_or_empty
from plantwatch.llm.hashing import word_hashes

#: Bytes of the longer contexts, and how many different bytes behind contexts of each length are sent to all workers.
LONGER, HELD = (3, 5), 1 << 20
DEPTH = LONGER[-1]
#: Words whose counts are sent to all workers.
COMMON_WORDS = 1 << 20
#: What a worker holds while it counts: text bytes looked at together, keys not merged yet, and different keys.
SLICE, PENDING, COUNTED = 1 << 19, 1 << 19, 1 << 20
#: Rows that a worker hands over together.
HANDED_OVER = 1 << 16
#: A byte that UTF-8 never uses; it stands before and behind every text.
END = 0xFF
_LOWER = bytes(range(256)).replace(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _lower(texts: list[str]) -> list[bytes]:
    return [text.encode().translate(_LOWER) for text in texts]


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the texts and one end each: the ``DEPTH`` bytes before it, itself, and where each text begins."""
    margin = bytes([END]) * DEPTH
    data = np.frombuffer(margin + b"".join(text + margin for text in texts), np.uint8)
    before = np.zeros(len(data) - DEPTH, np.uint64)
    for k in range(DEPTH):
        before = (before << np.uint64(8)) | data[k:k + len(before)]
    sizes = np.array([len(text) for text in texts])
    starts = np.r_[0, np.cumsum(sizes + DEPTH)[:-1]]
    wanted = np.zeros(len(before) + 1, np.int64)
    np.add.at(wanted, starts, 1)
    np.add.at(wanted, starts + sizes + 1, -1)
    wanted = np.cumsum(wanted)[:-1] > 0
    return before[wanted], data[DEPTH:][wanted], np.r_[0, np.cumsum(sizes + 1)[:-1]]


class Tally:
    """Counts keys, holding each distinct one once and at most ``PENDING`` others until they are merged."""

    def __init__(self) -> None:
        self._keys, self._counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        self._pending, self.size = 0, 0

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self._keys.append(keys)
        self._counts.append(counts)
        self._pending += len(keys)
        if self._pending > PENDING:
            self._merge()

    def _merge(self) -> None:
        keys, counts = np.concatenate(self._keys), np.concatenate(self._counts)
        self._keys, self._counts = [], []
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        self._keys, self._counts = [keys[first]], [np.add.reduceat(counts, first) if len(first) else counts]
        self._pending, self.size = 0, len(first)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys and their counts; the tally is empty afterwards."""
        self._merge()
        keys, counts = self._keys[0], self._counts[0]
        self.__init__()
        return keys, counts


def _find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in ascending ones, and whether it is there at all."""
    if not len(ordered):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return place, ordered[place] == wanted


@dataclass
class Level:
    """Contexts of ``depth`` bytes in ascending order, and the log10 probability of each byte seen behind one.

    The ``escapes`` are added to what the shorter context gives a byte that was not seen.
    """

    depth: int
    contexts: np.ndarray
    escapes: np.ndarray
    keys: np.ndarray
    values: np.ndarray


@dataclass
class Model:
    """The tree of contexts, shorter ones first. A key is the bytes of a context and the byte behind it."""

    levels: list[Level]

    def knows(self, depth: int, contexts: np.ndarray) -> np.ndarray:
        """Whether each context of ``depth`` bytes is here."""
        known = np.zeros(len(contexts), bool)
        for level in self.levels:
            if level.depth == depth:
                known |= _find(level.contexts, contexts)[1]
        return known

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each key's byte, by the longest context here that ends the key's context."""
        values = np.full(len(keys), -np.log10(256))
        for level in self.levels:
            if len(level.keys):
                own = keys & _ending(level.depth)
                context, known = _find(level.contexts, own >> 8)
                values = np.where(known, values + level.escapes[context], values)
                place, seen = _find(level.keys, own)
                values = np.where(seen, level.values[place], values)
        return values

    def learn(self, depth: int, keys: np.ndarray, n: np.ndarray) -> None:
        """Add the contexts of ``depth`` bytes that are not here yet, from the counts ``n`` of keys as long or longer.

        Every different byte that a context saw gives half a count to the chance of escaping, which the bytes not
        seen share in the proportions of the shorter context.
        """
        own, row = np.unique(keys & _ending(depth), return_inverse=True)
        n = np.bincount(row, n, len(own))
        new = ~self.knows(depth, own >> 8)
        own, n = own[new], n[new]
        contexts, first, kinds = np.unique(own >> 8, return_index=True, return_counts=True)
        if not len(own):
            return
        total, given = np.add.reduceat(n, first), np.where(kinds < 256, 0.5, 0.0)
        left = np.maximum(1 - np.add.reduceat(10.0 ** self.log_probabilities(own), first), 1e-15)
        escapes = np.log10(np.maximum(given * kinds / total / left, 1e-30))
        values = np.log10((n - np.repeat(given, kinds)) / np.repeat(total, kinds))
        self.levels.append(Level(depth, contexts, escapes, own, values))


def _ending(depth: int) -> int:
    """The bits of a key's last ``depth`` bytes of context and its byte."""
    return (1 << 8 * depth + 8) - 1


def score_bytes(model: Model, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The log10 probability of each text and its end without open bytes, then what is open.

    Open bytes stand behind contexts of ``DEPTH`` bytes that are not in the model. Their different keys are given text
    by text, with how often the text has each, and with the number of keys of each text.
    """
    before, byte, starts = contexts(texts)
    keys, place = np.unique(((before << np.uint64(8)) | byte).view(np.int64), return_inverse=True)
    known = model.knows(DEPTH, keys >> 8)
    values = np.where(known, model.log_probabilities(keys), 0)
    is_open = np.flatnonzero(~known[place])
    text = np.searchsorted(starts, is_open, "right") - 1
    pairs, times = np.unique(text * len(keys) + place[is_open], return_counts=True)
    return np.add.reduceat(values[place], starts), keys[pairs % len(keys)], times, np.bincount(pairs // len(keys), minlength=len(texts))


def _bounded(counts: DataFrame, most: int, size: str = "1") -> DataFrame:
    """The rows with the largest ``n``: all from the smallest power of two on whose sizes add up to ``most`` or less."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("level")).agg(F.sum(F.expr(size))).collect()  # 64 rows at most
    least, total = 64, 0
    for level, added in sorted(((r[0], r[1]) for r in sizes), reverse=True):
        total += added
        if total > most:
            break
        least = level
    return counts.filter(F.col("n") >= F.lit(2.0 ** least))


def _fit(grams: DataFrame) -> Model:
    """``grams`` counts (``n``) each ``key``: the ``DEPTH`` bytes of a context and the byte behind it."""
    def shortened(depth: int) -> DataFrame:
        return grams.groupBy(F.col("key").bitwiseAND(_ending(depth)).alias("key")).agg(F.sum("n").alias("n"))

    model = Model([])
    short = shortened(2).toArrow()  # 2 ** 24 rows at most
    for depth in range(3):
        model.learn(depth, short["key"].to_numpy(), short["n"].to_numpy())
    for shorter, depth in zip((2, *LONGER), LONGER):
        own = (grams if depth == DEPTH else shortened(depth)).withColumn("context", F.shiftright("key", 8))
        kinds = own.groupBy("context").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
        frequent = _bounded(kinds, HELD, "kinds").select("context")
        found = own.join(frequent, "context").select("key", "n").toArrow()
        keys, n = found["key"].to_numpy(), found["n"].to_numpy()
        based = model.knows(shorter, keys >> 8 & _ending(shorter) >> 8)  # a context needs its shorter one
        model.learn(depth, keys[based], n[based])
    return model


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, training, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Both models learn from the rows where ``training`` holds; a null condition counts as false. Letters A to Z count as
    lower case. ``score`` is the byte model's log10 probability of the text and its end. The baseline takes
    words and one end per text as tokens and scores each by its count in the training texts plus
    one; ``n_known`` tokens have been seen there. A null text counts as empty. Without
    training rows all bytes are equally likely. Repeated rows stay.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                        text_or_empty(text_column).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = Tally(), Tally()

        def emptied(tally: Tally) -> Iterator[pa.RecordBatch]:
            keys, counts = tally.take()
            for at in range(0, len(keys), HANDED_OVER):
                key, n = keys[at:at + HANDED_OVER].view(np.int64), counts[at:at + HANDED_OVER]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), tally is words)), pa.array(key), pa.array(n)],
                                                 names=["is_word", "key", "n"])

        for batch in slices(batches, 0, SLICE):
            lowered = _lower(batch.column(0).to_pylist())
            words.add(word_hashes(lowered)[0])
            before, byte, _ = contexts(lowered)
            grams.add((before << np.uint64(8)) | byte)
            for tally in (words, grams):
                if tally.size > COUNTED:
                    yield from emptied(tally)
        yield from emptied(words)
        yield from emptied(grams)

    learned = texts.filter("training")
    counts = stored(learned.select("text").mapInArrow(count, "is_word boolean, key long, n long")
                    .groupBy("is_word", "key").agg(F.sum("n").alias("n")), "language-counts")
    held = spark.sparkContext.broadcast(_fit(counts.filter("NOT is_word").select("key", "n")))
    words = counts.filter("is_word").select("key", "n")
    distinct, n_words = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_ends = learned.count()
    total, kinds = n_words + n_ends, distinct + (n_ends > 0)
    common = _bounded(words, COMMON_WORDS)
    known = common.toArrow().sort_by("key")
    common_words = spark.sparkContext.broadcast((known["key"].to_numpy(), known["n"].to_numpy()))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen = common_words.value
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, 2, SLICE):
            lowered = _lower(batch.column(2).to_pylist())
            hashes, sizes = word_hashes(lowered)
            hashes, doc = hashes.view(np.int64), np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
            found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            logs = np.bincount(doc[found], np.log10(seen[at[found]] + 1.0), len(sizes)) + np.log10(n_ends + 1.0)
            rare = np.r_[0, np.cumsum(np.bincount(doc[~found], minlength=len(sizes)))].astype(np.int32)
            scores, open_keys, times, n_open = score_bytes(held.value, lowered)
            opened = pa.array(np.r_[0, np.cumsum(n_open)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(sizes))), batch.column(0), batch.column(1), pa.array(sizes + 1),
                 pa.array(np.bincount(doc[found], minlength=len(sizes)) + (n_ends > 0)), pa.array(logs),
                 pa.array(scores), pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~found])),
                 pa.ListArray.from_arrays(opened, pa.array(open_keys)), pa.ListArray.from_arrays(opened, pa.array(times))],
                names=["row", "id", "training", "n_tokens", "n_common", "logs", "score", "rare", "key", "times"])
            row += len(sizes)

    scored = stored(texts.mapInArrow(score, "row long, id long, training boolean, n_tokens long, n_common long, "
                                            "logs double, score double, rare array<long>, key array<long>, times array<long>"), "language-scores")

    def not_held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~held.value.knows(DEPTH, batch.column(0).to_numpy() >> 8)))

    def work_out(frame: pd.DataFrame) -> pd.DataFrame:
        keys, n = frame["key"].to_numpy(), frame["n"].to_numpy()
        model = Model([level for level in held.value.levels if level.depth < DEPTH])
        for depth in LONGER:
            model.learn(depth, keys[n > 0], n[n > 0])
        wanted = keys[frame["is_open"].to_numpy()]
        return pd.DataFrame({"key": wanted, "value": model.log_probabilities(wanted)})

    # Each different open byte is worked out once, beside all counts that share its last three bytes of context.
    wanted = scored.select("row", F.inline(F.arrays_zip("key", "times")))
    counted = counts.filter("NOT is_word").select("key", "n").mapInArrow(not_held, "key long, n long")
    both = stored(counted.withColumn("is_open", F.lit(False)).union(wanted.select("key", F.lit(0), F.lit(True)))
                  .groupBy("key").agg(F.sum("n").alias("n"), F.max("is_open").alias("is_open")), "open-bytes")
    bucket = F.pmod(F.xxhash64(F.col("key").bitwiseAND(_ending(LONGER[0]) - 0xFF)), F.lit(max(1, both.count() // 20_000)))
    values = stored(both.groupBy(bucket.alias("bucket")).applyInPandas(work_out, "key long, value double"), "open-values")
    opened = wanted.join(values, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("value")).alias("open_score"))
    # Counts of rare words stay distributed and come by a join.
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key").groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    return scored.join(rare, "row", "left").join(opened, "row", "left").select(
        "id", "training", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("open_score", F.lit(0.0))).alias("score"))
