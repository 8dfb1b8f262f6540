"""Document quality from weak rules that vote, weighed by how far each can be trusted.

No single rule decides. Each looks at one property of a text and votes
``good``, ``bad`` or abstains. Expectation-maximisation over the counts of all vote patterns estimates
how often each rule votes each way on good and on bad documents, without labels; a document's votes
then give the probability that it is good. Everything per document is a built-in
expression, and what EM sees is one row per vote pattern, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.batches import free_name, stored, text_or_empty

WORD_GAP = r"[\x20\x09-\x0D]+"
#: Words in a window that must not come twice.
WINDOW = 8
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, -1)
    return (vote if good is None else vote.when(good, 1)).otherwise(0)


#: Each rule's vote on a row that has the signals: -1 bad, 1 good, 0 abstains. The absence of one
#: defect says little about a text, so rules that look for a defect never vote good.
RULES: dict[str, Callable[[], Column]] = {
    "length": lambda: _vote(F.col("n_words") < 20, F.col("n_words") >= 50),
    "word_length": lambda: _vote(~_share("word_chars", "n_words").between(2.5, 15), _share("word_chars", "n_words").between(3, 10)),
    "symbols": lambda: _vote(_share("n_symbols", "n_words") > 0.1),
    "repeated_words": lambda: _vote(_share("n_repeat_words", "n_words") > 0.25),
    "repeated_lines": lambda: _vote(_share("n_dup_lines", "n_lines") > 0.5),
    "capitals": lambda: _vote(_share("n_capitals", "n_words") > 0.3),
}
#: How often a rule is believed to vote each way on good and on bad documents before any are seen.
BELIEF = {True: {-1: 0.002, 0: 0.298, 1: 0.7}, False: {-1: 0.3, 0: 0.2, 1: 0.5}}


def with_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the signals that the rules read to every row; a null text counts as empty, with zeros.

    ``n_words`` and ``word_chars`` count words and the characters in them, ``n_symbols`` characters
    of ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier one,
    ``n_repeat_words`` words inside 8-word windows that the text has more than once,
    and ``n_capitals`` runs of two or more capitals.
    """
    text, words, lines, windows, ordered, repeated = (
        free_name(docs, f"{name}_of_text") for name in ("whole", "words", "lines", "windows", "ordered", "repeated"))
    get = F.get
    hashes = free_name(docs, "hashes_of_text")
    staged = docs.withColumn(text, text_or_empty(text_column)).withColumns({
        words: F.array_remove(F.split(text, WORD_GAP), ""),
        lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    staged = staged.withColumn(hashes, F.transform(words, lambda word: F.xxhash64(word)))
    staged = staged.withColumn(windows, F.when(F.size(hashes) < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                    lambda i: F.xxhash64(*(get(F.col(hashes), i + k) for k in range(WINDOW))))))
    # Most texts repeat no window; only the others are sorted to find where the repeats are.
    staged = staged.withColumn(ordered, F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at")))))
        .otherwise(F.array().cast("array<struct<window:bigint,at:int>>")))
    same = lambda entry, other: F.coalesce(entry["window"] == other["window"], F.lit(False))
    staged = staged.withColumn(repeated, F.sort_array(F.transform(
        F.filter(ordered, lambda entry, k: same(entry, get(F.col(ordered), k + 1)) | same(entry, get(F.col(ordered), k - 1))),
        lambda entry: entry["at"])))
    covered = F.transform(repeated, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(get(F.col(repeated), k + 1) - at, F.lit(WINDOW))))
    return staged.withColumns({
        "n_words": F.size(words).cast("long"), "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"), "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]{2,}")).cast("long"),
    }).drop(text, words, lines, hashes, windows, ordered, repeated)


def fit_rules(signals: DataFrame, rounds: int = 50, trust: float = 0.2,
              false_alarms: float = 0.005) -> dict[str, dict[int, float]]:
    """Estimate, for each rule and vote, the log odds that the vote speaks for a good document.

    ``signals`` has the columns of :func:`with_signals`, stored; rows that fail outright need no votes and
    are left out, so that they don't define what a bad document is. ``trust`` is the weight, as a share of the
    documents, of the starting belief. ``false_alarms`` bounds how often a rule may call a good
    document bad: defects seldom come together, so without a bound EM takes the most common one for
    badness itself and the others for noise. The key
    ``""`` holds the log odds before any vote. Without documents the starting belief is returned.
    """
    votes = signals.filter(~hard_failure()).select([rule().alias(name) for name, rule in RULES.items()])
    patterns = [(row[:-1], row[-1]) for row in votes.groupBy(*RULES).count().collect()]  # 3 ** rules at most
    total = sum(n for _, n in patterns)
    voices = [any(pattern[k] == 1 for pattern, _ in patterns) for k in range(len(RULES))]
    start = {good: [belief if voice else {-1: belief[-1], 0: 1 - belief[-1], 1: 1e-9} for voice in voices]
             for good, belief in BELIEF.items()}
    share, table = 0.85, start

    def odds(pattern: tuple[int, ...]) -> float:
        return math.log(share / (1 - share)) + sum(
            math.log(table[True][k][vote] / table[False][k][vote]) for k, vote in enumerate(pattern))

    for _ in range(rounds if total else 0):
        posterior = [(pattern, n, 1 / (1 + math.exp(-odds(pattern)))) for pattern, n in patterns]
        weight = {True: sum(n * p for _, n, p in posterior)}
        weight[False] = total - weight[True]
        belief = {True: trust * total * 0.85, False: trust * total * 0.15}
        share = (weight[True] + belief[True]) / (total * (1 + trust))
        table = {good: [{vote: (sum(n * (p if good else 1 - p) for pattern, n, p in posterior if pattern[k] == vote)
                                + belief[good] * start[good][k][vote]) / (weight[good] + belief[good]) for vote in (-1, 0, 1)}
                        for k in range(len(RULES))] for good in start}
        for votes_on_good in table[True]:
            excess = max(0.0, votes_on_good[-1] - false_alarms)
            votes_on_good[-1] -= excess
            votes_on_good[0] += excess
    fitted = {name: {vote: math.log(table[True][k][vote] / table[False][k][vote]) for vote in (-1, 0, 1)}
              for k, name in enumerate(RULES)}
    return fitted | {"": {0: math.log(share / (1 - share))}}


def quality(fitted: dict[str, dict[int, float]]) -> Column:
    """The probability that a row with the signals is a good document."""
    odds = F.lit(fitted[""][0])
    for name, rule in RULES.items():
        vote = rule()
        odds += F.when(vote == -1, fitted[name][-1]).when(vote == 1, fitted[name][1]).otherwise(fitted[name][0])
    return 1 / (1 + F.exp(-odds))


def hard_failure() -> Column:
    """Whether a row with the signals is too short or too repetitive to be kept whatever the votes."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def keep_good(docs: DataFrame, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is a good document with probability ``least`` or more.

    All columns stay as they are, whatever their names; equal texts are kept or dropped together. An
    empty or null text is dropped.
    """
    text = docs.select(F.col(f"`{text_column}`").alias("text"))
    fitted = fit_rules(stored(with_signals(text).select(*SIGNALS), "quality-signals"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    kept = ~hard_failure() & (quality(fitted) >= least)
    rated = with_signals(docs.select(row, F.col(f"`{text_column}`").alias("text"))).select("row", kept.alias("kept"))
    # Exploding keeps the filter from being pushed below the steps of the signals, which would repeat them all.
    return rated.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")
