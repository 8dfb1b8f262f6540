"""Spark session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes, coalesces small
# shuffle partitions toward the advisory size and splits skewed ones; set
# spark.sql.shuffle.partitions high on a cluster and let it coalesce.
# Parquet MIN/MAX/COUNT come from file footers where possible.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "plantwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    All times in the stored tables are naive, so the session clock is UTC:
    nothing is shifted when a naive time meets a zoned one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, staged tables and stream progress all live below it, so
    they survive the loss of any executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach")
    if not current:  # setting it again would start another folder below
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:  # the setting itself can't be changed in a running session
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/plantwatch-work/{name}-{uuid.uuid4().hex[:12]}"
