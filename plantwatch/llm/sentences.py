"""Removes sentences that repeat earlier text, judged by runs of several sentences or of many words.

Short single sentences recur by chance; a run of several or a long one seldom does. Every run is hashed, equal runs meet through
one aggregation, and each sentence inside a run that stands somewhere earlier in the corpus is dropped.
The first occurrence stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.batches import free_name, stored, text_or_empty

#: Between a full stop, question or exclamation mark with a space, or a line feed, and what follows.
SENTENCE_START = r"(?<=[.!?]\s|\n)(?=\S)"


def drop_repeated_runs(docs: DataFrame, run: int = 3, id_column: str = "doc_id", text_column: str = "text",
                       words: int = 25) -> DataFrame:
    """``docs`` with ``n_sentences``, ``n_removed`` and ``kept``, the text without repeated sentences.

    A run has ``run`` sentences, or fewer that have ``words`` words together. It is repeated if an equal one starts earlier: in a row with a smaller id, or earlier in
    the same text; rows that share an id are ordered by a hash of their text, and rows equal in both
    count as one. White space around sentences does not matter. A null text counts as empty; a text
    shorter than any run loses nothing. Taken column names get an underscore added.
    """
    key, parts, bad = (free_name(docs, name) for name in ("sentence_key", "sentences", "repeated_at"))
    n_sentences, n_removed, kept = (free_name(docs, name) for name in ("n_sentences", "n_removed", "kept"))
    text = text_or_empty(text_column)
    identity = F.struct(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text"))

    def sentence(part: Column) -> Column:
        clean = F.trim(F.regexp_replace(part, r"\s+", " "))
        return F.struct(F.xxhash64(clean).alias("hash"), (F.length(clean) - F.length(F.replace(clean, F.lit(" "))) + 1).alias("words"))

    def runs_from(at: Column) -> Column:
        """The run of ``run`` sentences from ``at`` on, and the shortest one that has enough words if it is shorter."""
        members = [F.get("said", at + k) for k in range(run)]
        found, total = [], F.lit(0)
        for k, member in enumerate(members, 1):
            before, total = total, total + member["words"]
            wanted = total.isNotNull() if k == run else (before < words) & (total >= words)
            found.append(F.when(wanted, F.struct(at.alias("at"), F.lit(k).alias("length"), F.xxhash64(*(m["hash"] for m in members[:k])).alias("hash"))))
        return F.array(*found)

    said = docs.select(identity.alias("doc"), F.transform(F.split(text, SENTENCE_START), sentence).alias("said"))
    runs = stored(said.select("doc", F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.size("said") - 1), runs_from))).alias("run"))
                  .filter("run IS NOT NULL").select("doc", "run.*"), "sentence-runs")
    first = runs.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first")).filter("n > 1")
    again = (runs.join(first, "hash").filter(F.struct("doc", "at") != F.col("first"))
             .groupBy("doc").agg(F.collect_set(F.struct("at", "length")).alias(bad))
             .select(F.struct(F.coalesce("doc.id", F.lit(0)), F.col("doc.id").isNull(), "doc.text").alias(key), bad))

    joined = docs.withColumn(key, F.struct(F.coalesce(F.col(id_column).cast("long"), F.lit(0)), F.col(id_column).isNull(), F.xxhash64(text)))
    joined = joined.join(again, key, "left").drop(key).withColumn(parts, F.split(text, SENTENCE_START))
    covered = F.array_distinct(F.flatten(F.transform(bad, lambda found: F.sequence(found["at"], found["at"] + found["length"] - 1))))
    joined = joined.withColumn(bad, F.coalesce(covered, F.array().cast("array<int>")))
    return joined.select(
        *(F.col(f"`{c}`") for c in docs.columns), F.size(parts).cast("long").alias(n_sentences),
        F.size(bad).cast("long").alias(n_removed),
        F.when(F.size(bad) == 0, text).otherwise(F.array_join(
            F.filter(parts, lambda sentence, i: ~F.array_contains(F.col(bad), i)), "")).alias(kept))
