"""Groups spelling variants: words that differ by one character, led by the one in common use.

Seen as a set of numbered letters (the first a, the second a, ...), a word with one character replaced differs from
the original in two members, and a word with one added or left out in one. The alphabet is dealt into parts. Two
differences spoil two parts at most, so words of one length agree in all parts but some two, and words one
apart in length in all parts but some one. Each word gets a signature for every such choice, and words
that share a signature are compared. One edit also leaves either the first or the last half of a word alone;
signatures carry that half as well, which keeps words of common syllables apart.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.batches import stored, text_or_empty

#: Parts of the alphabet for words of equal length, and for words one apart.
EQUAL_PARTS, UNEQUAL_PARTS = 4, 3


def word_runs(docs: DataFrame, shortest: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, word``: each maximal run of Latin letters of at least ``shortest`` characters, A to Z in lower case."""
    lowered = F.translate(text_or_empty(text_column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), 0)
    return docs.select(F.col(id_column).alias("id"), F.explode(runs).alias("word"))


def count_words(words: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word, n`` for words of at least ``shortest`` characters that come ``fewest`` times or more; nulls are left out."""
    return (words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= fewest))


def _dealt_letters(counts: DataFrame, parts: int) -> list[str]:
    """The letters of all words in ``parts`` groups that come about equally often."""
    letters = (counts.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
               .orderBy(F.desc("count"), "letter").collect())  # at most the alphabet
    groups, loads = [""] * parts, [0] * parts
    for letter, n in letters:
        least = loads.index(min(loads))
        groups[least] += letter
        loads[least] += n
    return groups


def _signatures(groups: list[str], spoilt: int, tag: Column, halves: list[Column]) -> Column:
    """A hash for each half and each choice of ``spoilt`` parts that may differ; ``letters`` holds the sorted letters."""
    choices = itertools.combinations(groups, spoilt)
    left = [F.translate("letters", "".join(choice), "") for choice in choices]
    return F.array(*(F.xxhash64(tag, F.lit(side), half, F.lit(k), letters)
                     for side, half in enumerate(halves) for k, letters in enumerate(left)))


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: all ordered pairs of ``word, n`` with exactly one character added, left out or replaced."""
    words = counts.withColumns({"letters": F.array_join(F.array_sort(F.split("word", "")), ""), "size": F.length("word")})
    half = lambda size: F.floor(size / 2).cast("int")
    cut = lambda start, length: F.substring(F.col("word"), start, length)

    equal, unequal = _dealt_letters(counts, EQUAL_PARTS), _dealt_letters(counts, UNEQUAL_PARTS)
    size = F.col("size")
    halves = [cut(F.lit(1), half(size)), cut(half(size) + 1, size)]
    same = words.select("word", "n", F.explode(_signatures(equal, 2, size, halves)).alias("signature"))
    shorter = words.select("word", "n", F.explode(_signatures(unequal, 1, size, halves)).alias("signature"))
    less = size - 1  # the length of a word with one character fewer
    longer = words.select("word", "n", F.explode(_signatures(
        unequal, 1, less, [cut(F.lit(1), half(less)), cut(half(less) + 2, size)])).alias("signature"))

    def verified(left: DataFrame, right: DataFrame, each_once: bool) -> DataFrame:
        right = right.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "signature")
        pairs = left.join(right, "signature")
        if each_once:
            pairs = pairs.filter("word < other")
        return pairs.filter(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")

    pairs = verified(same, same, True).union(verified(shorter, longer, False)).distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                 F.col("n").alias("other_n")))).alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word of the column ``word``.

    Words are compared exactly; :func:`count_words` says which ones count. ``n_near`` counts the words one character
    away. The most common of them (the first in code-point order of equals) is the word's ``form`` if it comes at least
    ``times`` as often as the word, which it then most likely stands for. ``root`` follows forms to the last; a
    word without a form is its own.
    """
    counts = stored(count_words(words, shortest, fewest), "words")
    near = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other"))).alias("best"))
    found = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.other")).alias("form"),
        F.when(-F.col("best.less") >= times * F.col("n"), -F.col("best.less")).alias("form_n")), "forms")
    most = counts.agg(F.max("n")).first()[0] or 1
    steps = int(math.log(most / fewest, times) + 1e-9) if most > fewest else 0  # each form is so many times as common
    forms = found.filter("form is not null").select(F.col("word").alias("variant"), F.col("form").alias("next"))
    rooted = found.withColumn("root", F.coalesce("form", "word"))
    for _ in range(steps - 1):
        rooted = (rooted.join(forms, rooted["root"] == forms["variant"], "left")
                  .withColumn("root", F.coalesce("next", "root")).drop("variant", "next"))
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
