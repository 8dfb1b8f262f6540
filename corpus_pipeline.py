"""Prepares a document corpus for training: each stage reads what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.llm import near_copies, packing, quality, repeats, secret_scan
from plantwatch.llm.batches import documents, free_name, stored
from plantwatch.llm.tokens import read_vocabulary


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality votes call good; null and empty texts go."""
    return quality.keep_good(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first row of each group of near copies, whatever its id; rows without words stay."""
    key = free_name(docs, "row_number")
    # Stored, so that a row keeps its number when a task runs again.
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    copies = near_copies.near_copy_groups(rows, id_column=key).filter("id != component").select(F.col("id").alias("copy"))
    return rows.join(copies, rows[key] == copies["copy"], "left_anti").drop(key)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that the corpus has more than once; ``n_chars`` follows.

    A cut inside a character of several bytes drops what is left of it. Documents with nothing left go.
    """
    left = repeats.remove_repeats(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text"))
    # Bytes that continue a character whose start was cut, and starts without their rest, are no text.
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    changed = left.withColumn("text", text).filter((F.size("removed") == 0) | (F.trim("text") != ""))
    values = {"text": F.col("text"), "n_chars": F.when(F.size("removed") == 0, F.col("row.n_chars")).otherwise(F.length("text"))
              if "n_chars" in docs.columns else None}
    return changed.select([(values[c] if c in values else F.col("row").getField(c)).alias(c) for c in docs.columns])


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret by a mark."""
    return secret_scan.redact(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place each document's ids in sequences of 4,096 tokens.

    Rows carry their ids here, so groups are small, and workers remember fewer encoded words.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.token_pieces(docs, vocabulary, remembered=100_000).withColumnRenamed("id", "doc_id")
    return packing.pack(pieces, pieces_per_group=8_000, rows=docs.count())


STAGES = [
    ("quality votes", good_documents),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
