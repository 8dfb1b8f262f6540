"""Corpus jobs over a warehouse folder: each takes ``(spark, root)`` and returns a DataFrame.

Vocabulary files are taken from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.llm import (language_model, near_copies, packing, pieces, quality, repeats, secret_scan, sentences,
                             token_files, top_vectors, toxicity)
from plantwatch.llm.batches import documents, stored
from plantwatch.llm.tokens import read_vocabulary
from plantwatch.session import work_path


def _word_vocabulary() -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    docs = documents(spark, root)
    cut = packing.token_pieces(docs, _word_vocabulary()).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(cut, rows=docs.count())


def written_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files; return what the files hold of each."""
    path = work_path(spark, "tokens")
    token_files.write_token_files(documents(spark, root), path, _word_vocabulary())
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again, as digests."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = pieces.decode_ids(pieces.encode_texts(documents(spark, root), model), model)
    return decoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and a digest of the known shapes, and all spans as text."""
    found = secret_scan.find_secrets(documents(spark, root))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"), of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(secret_scan.as_text(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return top_vectors.nearest(vectors, F.col("id") % 50 == 0)


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """The quality signals of every document and whether it is worth keeping."""
    path = work_path(spark, "quality")
    signals = quality.with_signals(documents(spark, root).select("doc_id", "text"))
    signals.select("doc_id", *quality.SIGNALS).write.parquet(path)
    rated = spark.read.parquet(path)
    good = quality.quality(quality.fit_rules(rated))
    failed = quality.hard_failure()
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (good >= 0.5)).alias("kept"), good.alias("quality"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings of 200 and more that the corpus has twice."""
    left = repeats.remove_repeats(documents(spark, root).select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return left.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every document without runs of sentences that an earlier document or passage has."""
    left = sentences.drop_repeated_runs(documents(spark, root).select("doc_id", "text"))
    return left.select("doc_id", "n_sentences", "n_removed", F.col("kept").alias("text"))


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = near_copies.near_copy_groups(documents(spark, root))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under models learned from six of seven parts of the corpus."""
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    scored = language_model.score_texts(documents(spark, root), part != 2)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of the corpus."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    lexicon = toxicity.learn(stored(toxicity.labelled_sample(docs, labels, ~held_out), "labelled-texts"))
    scored = toxicity.score(docs, lexicon).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
