"""Publish keyed records to the bus: a Kafka topic, or a folder of the same shape.

The folder transport lays records out like a topic: a record's partition
is a hash of its key (records of one key share a partition), and offsets
rise in input order within each partition. Each publish carries a label
and is committed once; publishing a committed label again adds nothing,
so a retried publish adds no copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantwatch.operators.ids import dense_numbers
from plantwatch.sources.marks import Marks, fresh_folder


def publish_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Write (key, value) records with acknowledgement from all replicas and idempotence."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .option("kafka.acks", "all").option("kafka.enable.idempotence", "true")
     .save())


def publish_folder(records: DataFrame, folder: str, label: str, partitions: int = 2,
                   order_col: str = "capture_seq") -> DataFrame:
    """Publish records to a topic folder once per ``label`` and return what is published.

    Partitions are ``pmod(xxhash64(key), partitions)``; records without a
    key are spread by their order. Offsets continue after each partition's
    largest offset from earlier publishes. A label already published is
    not written again, so a retried publish adds no copies.
    """
    spark = records.sparkSession
    marks = Marks(spark, f"{folder.rstrip('/')}-commits")
    committed = marks.location(label)
    if committed is not None:
        return spark.read.parquet(committed)
    done = marks.named()
    part = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions)))
    part = part.otherwise(F.pmod(F.xxhash64(order_col), F.lit(partitions))).cast("int")
    keyed = records.select("key", "value", part.alias("partition"), order_col)
    if done:
        others = (spark.read.parquet(*done.values()).groupBy("partition")
                  .agg(F.max("offset").alias("_prev")))
    else:
        others = spark.createDataFrame([], "partition int, _prev bigint")
    numbered = dense_numbers(keyed, ["partition", order_col], F.lit(0).cast("bigint"), "_n")
    firsts = numbered.groupBy("partition").agg(F.min("_n").alias("_first"))
    placed = (numbered.join(firsts, "partition").join(others, "partition", "left")
              .withColumn("offset", F.col("_n") - F.col("_first") + F.coalesce(F.col("_prev") + 1, F.lit(0))))
    target = fresh_folder(folder, "publish=")
    placed.select("key", "value", "partition", "offset").write.mode("errorifexists").parquet(target)
    marks.add(label, target)
    return spark.read.parquet(target)


def read_folder(spark, folder: str) -> DataFrame:
    """Every record published to a topic folder."""
    done = Marks(spark, f"{folder.rstrip('/')}-commits").named()
    if not done:
        return spark.createDataFrame([], "key binary, value binary, partition int, offset bigint")
    return spark.read.parquet(*done.values())


def kafka_stream(spark, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from the earliest offset; progress lives in the query checkpoint.

    The Kafka source hands each offset to the query exactly once, so records
    from it need no replay de-duplication.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
