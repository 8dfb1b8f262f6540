"""Scores texts for toxicity with a weighted lexicon.

Entries are beginnings of words. They are matched with an Aho-Corasick automaton after look-alike letters,
digits and signs that stand for letters have been folded. Their weights are learned from labelled documents: an
entry has to come in far more toxic ones than chance explains, so no language needs a word list of its own.
A text's score depends on the weight of its matches for its length. Matches inside exception phrases don't count.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.batches import slices, stored, text_or_empty
from plantwatch.llm.hashing import run_hashes, word_hashes

#: Greek and Cyrillic letters, and the Latin ones they look like.
LOOK_ALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
               "х": "x", "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ɡ": "g", "ո": "n", "α": "a", "ε": "e", "ι": "i", "κ": "k",
               "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i"}
#: Digits and signs that stand for letters inside words.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "$": "s", "@": "a", "!": "i"}
#: Insults believed to be toxic before any labels are seen.
INSULTS = ("bastard", "clown", "disgusting", "dumbass", "filthy", "idiot", "imbecile", "loser", "moron", "pathetic", "retard",
           "scum", "stupid", "trash", "worthless")
#: Phrases in which an entry is harmless.
EXCEPTIONS = ("clown fish", "clownfish", "trash bag", "trash bin", "trash can", "loser bracket", "losers bracket")
#: Labelled documents to learn from: toxic ones and others.
TOXIC_SAMPLE, CLEAN_SAMPLE = 5_000, 20_000
SHORTEST, LONGEST = 3, 12
#: Words added to a text's length, so that one match in a very short text doesn't decide by itself.
LENGTH_BELIEF = 20

_INVISIBLE = "­​‌‍⁠﻿"


class _Folding(dict):
    """Maps a code point to its folded letter, or to a space if it isn't one."""

    def __init__(self) -> None:
        super().__init__({ord(k): v for k, v in {**LOOK_ALIKES, **STAND_INS}.items()} | {ord(c): None for c in _INVISIBLE})

    def __missing__(self, point: int) -> int | str:
        self[point] = value = point if unicodedata.category(chr(point))[0] in "LM" else " "
        return value


_FOLDING = _Folding()
_NO_LETTER = re.compile(r"[$@!]+(?![^\W\d_])")


def fold(text: str) -> str:
    """Lower-case words with single letters for look-alikes and stand-ins, separated and enclosed by spaces."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {' '.join(_NO_LETTER.sub(' ', text.lower()).translate(_FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted beginnings of words, exception phrases, and how the weight for the length becomes a probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    offset: float = -3.0
    slope: float = 60.0

    def probability(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.offset + self.slope * density))))


class Matcher:
    """Finds lexicon entries in folded texts."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self._automaton.add_word(f" {entry}", (len(entry), weight))
        for phrase in lexicon.exceptions:
            self._automaton.add_word(f"{fold(phrase)[:-1]}", (len(fold(phrase)) - 2, None))
        self._some = bool(lexicon.weights or lexicon.exceptions)
        if self._some:
            self._automaton.make_automaton()

    def density(self, folded: str) -> float:
        """The summed weight of all matches for the length of the text; of several entries in a word the heaviest counts."""
        found: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in self._automaton.iter(folded) if self._some else ():
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                found[start] = max(weight, found.get(start, weight))
        for start, end in harmless:
            for inside in [at for at in found if start <= at <= end]:
                del found[inside]
        return sum(found.values()) / (folded.count(" ") - 1 + LENGTH_BELIEF)


def labelled_sample(docs: DataFrame, labels: DataFrame, training: Column, toxic: int = TOXIC_SAMPLE, clean: int = CLEAN_SAMPLE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``toxic, folded`` for at most ``toxic`` and ``clean`` labelled documents, one of each group of near copies.

    ``labels`` has the id column and ``toxic``, which is 0 or 1; null labels are left out. ``training`` is
    a condition on the id column. The sample is the same in every run.
    """
    known = labels.filter(training & F.col(id_column).isNotNull()).select(F.col(id_column).alias("labelled"), F.col("toxic").cast("int"))
    part = lambda label, most: known.filter(F.col("toxic") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(most)
    chosen = part(1, toxic).union(part(0, clean)).groupBy("labelled").agg(F.max("toxic").alias("toxic"))

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            texts = [fold(text) for text in batch.column(1).to_pylist()]
            hashes, counts = word_hashes([text.encode() for text in texts])
            least, at = [], 0
            for n in counts.tolist():
                runs = run_hashes(hashes[at:at + n], min(n, 5)) if n else np.zeros(1, np.uint64)
                least.append(int(runs.min().view(np.int64)))
                at += n
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(least, pa.int64())],
                                             names=["toxic", "folded", "sketch"])

    texts = docs.select(F.col(id_column).alias("labelled"), text_or_empty(text_column).alias("text"))
    # At most as many rows as the sample may have, so every task can hold them.
    return (texts.join(F.broadcast(chosen), "labelled").select("toxic", "text")
            .mapInArrow(sketch, "toxic int, folded string, sketch long")
            .groupBy("sketch", "toxic").agg(F.min("folded").alias("folded")).select("toxic", "folded"))


def _count_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        counts = Counter(), Counter()
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update({word[:k] for word in set(text.split()) for k in range(SHORTEST, min(len(word), LONGEST) + 1)})
        for toxic, found in enumerate(counts):
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32()),
                                              pa.array(list(found.values()), pa.int64())], names=["entry", "toxic", "n"])


def _surprise(a: int, n: int, b: int, m: int) -> float:
    """How far a of n and b of m documents are from having one share in common: a log-likelihood ratio."""
    part = lambda x, total, share: x * math.log(x / total / share) if x else 0.0
    share = (a + b) / (n + m)
    rest = 1 - share
    return 2 * (part(a, n, share) + part(b, m, share) + (part(n - a, n, rest) + part(m - b, m, rest) if rest else 0.0))


def learn(sample: DataFrame, insults: Iterable[str] = INSULTS, exceptions: Iterable[str] = EXCEPTIONS) -> Lexicon:
    """A lexicon from the stored rows of :func:`labelled_sample`; without any, the given insults weigh alike."""
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n, m = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.mapInArrow(_count_entries, "entry string, toxic int, n long").groupBy("entry").agg(
        F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(F.col("toxic") == 0, F.col("n"))), F.lit(0)).alias("b"))
    weight = lambda a, b: math.log((a + 0.5) / (n + 1)) - math.log((b + 0.5) / (m + 1))
    candidates = []
    if n and m:
        # At least five toxic documents, and at a share that is ten times as high as in others.
        often = counts.filter((F.col("a") >= 5) & (F.col("a") * m > 10 * F.col("b") * n)).collect()  # bounded by the sample
        enough = 2 * math.log(max(counts.count(), 2))  # so many entries were tried that some stand out by chance
        candidates = sorted(((surprise, len(r.entry), r.entry, weight(r.a, r.b)) for r in often
                             if (surprise := _surprise(r.a, n, r.b, m)) > enough), reverse=True)
    weights: dict[str, float] = {}
    beginnings: set[str] = set()
    for surprise, _, entry, _ in candidates:  # the best of all entries that begin alike
        if entry not in beginnings and not any(entry[:k] in weights for k in range(SHORTEST, len(entry) + 1)):
            # A longer entry that is nearly as good is less likely to match harmless words.
            *_, entry, value = max((c for c in candidates if c[2].startswith(entry) and c[0] >= 0.9 * surprise), key=lambda c: c[1:3])
            weights[entry] = value
            beginnings.update(entry[:k] for k in range(SHORTEST, len(entry) + 1))
    for insult in insults:
        entry = fold(insult).strip()
        if not any(entry.startswith(known) for known in weights):
            weights[entry] = 3.0
    lexicon = Lexicon(weights, tuple(exceptions))
    return _calibrated(sample, lexicon) if n and m else lexicon


def _calibrated(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the curve from density to probability on counts of rounded densities."""
    def densities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in slices(batches, 1):
            found = [int(1000 * min(matcher.density(text), 1.0)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int32())], names=["toxic", "density"])

    rows = sample.mapInArrow(densities, "toxic int, density int").groupBy("toxic", "density").count().collect()  # 2,002 at most
    y, x, n = (np.array(column, float) for column in zip(*rows))
    # Two believed documents keep the curve finite where the labels separate perfectly.
    x, y, n = np.r_[x / 1000, 0.0, 0.2], np.r_[y, 0, 1], np.r_[n, 1, 1]
    inputs, fit = np.stack([np.ones_like(x), x], 1), np.array([lexicon.offset, lexicon.slope])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        pull = 1e-4 * np.array([0.0, fit[1]])
        step = np.linalg.solve((inputs * (n * p * (1 - p) + 1e-9)[:, None]).T @ inputs + np.diag([1e-6, 1e-4]),
                               inputs.T @ (n * (y - p)) - pull)
        fit = fit + step * min(1.0, 20 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return Lexicon(lexicon.weights, lexicon.exceptions, float(fit[0]), float(fit[1]))


def score(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score``: how likely each whole text is toxic, from 0 to 1.

    A null text counts as empty, which has no matches. Repeated rows stay; other columns are not read.
    """
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in slices(batches, 1):
            scores = [lexicon.probability(matcher.density(fold(text))) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    return docs.select(F.col(id_column).alias("id"), text_or_empty(text_column)).mapInArrow(
        rate, f"id {docs.schema[id_column].dataType.simpleString()}, score double")
