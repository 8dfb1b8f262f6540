"""The whole consumer as one streaming query.

Each micro-batch decodes bus records, stores readings and rejects, and scores
the accepted readings against the current ranges (reloaded per batch).
Flagged rows go to the anomaly log with their record's identity and broker
time. The per-key cooldown then runs on broker time over the log rows that
this batch committed, and its alerts go to an outbox. A replayed batch skips
what is already published, so its alerts always match the log.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from plantwatch.operators import ingest as I
from plantwatch.operators import scoring as S
from plantwatch.streaming.alerts import AlertSink
from plantwatch.streaming.ingest import IngestSinks, run_ingest
from plantwatch.streaming.score import write_time
from plantwatch.streaming.sinks import BatchTable

FLAGGED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("reading_id", T.LongType()), T.StructField("method", T.StringType()),
    T.StructField("machine_id", T.StringType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()), T.StructField("sent_time", T.TimestampNTZType()),
    T.StructField("temp_anomaly", T.BooleanType()), T.StructField("hum_anomaly", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


ALERTS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("method", T.StringType()),
    T.StructField("alert_time", T.TimestampType()), T.StructField("machine_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("humidity", T.DoubleType()),
    T.StructField("sent_time", T.TimestampNTZType()),
])


def _alert_rows(flagged: DataFrame) -> DataFrame:
    return flagged.select(*[F.col("timestamp").alias(c) if c == "alert_time" else c for c in ALERTS.names])


class ProcessorSink(IngestSinks):
    """Ingest sinks plus the anomaly log of the readings each batch stores, and the alerts it raises."""

    def __init__(self, spark: SparkSession, readings_path: str, quarantine_path: str, log_path: str, outbox_path: str,
                 ranges: Callable[[], DataFrame], id_base: int, cooldown: float = 3600.0):
        super().__init__(spark, readings_path, quarantine_path, id_base)
        self.log = BatchTable(spark, log_path)
        self.alerts = AlertSink(spark, outbox_path, _alert_rows, time_col="timestamp", ties=("partition", "offset"),
                                cooldown=cooldown)
        self.ranges = ranges

    def write(self, batch: DataFrame, batch_id: int) -> None:
        decoded = I.decode_records(I.distinct_records(batch), keep=("value", "timestamp")).persist()
        try:
            stored = self.stored_readings(decoded, batch_id, carry=("timestamp",)).persist()
            self.readings.publish(stored.drop("timestamp"), batch_id)
            self.quarantine.publish(I.rejected(decoded).select(*I.RECORD_KEY, "value", "reason"), batch_id)
            scored = S.anomalies(S.score_machine(stored, self.ranges(), carry=(
                "source_topic", "source_partition", "source_offset", "timestamp")))
            rows = scored.select(F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"),
                                 F.col("source_offset").alias("offset"), "timestamp", "reading_id", "method",
                                 *S.READING_COLS, "temp_anomaly", "hum_anomaly", write_time().alias("created_at"))
            self.log.publish(rows, batch_id)
            self.alerts.write(self.log.batch(batch_id), batch_id)
            stored.unpersist()
        finally:
            decoded.unpersist()


def run_processor(spark: SparkSession, source: str | DataFrame, sink: ProcessorSink, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Process every record available now, resuming from ``checkpoint``."""
    run_ingest(spark, source, sink, checkpoint, max_files)


def flagged_with_alerts(sink: ProcessorSink) -> DataFrame:
    """Every flagged record and method, marked when it raised an alert."""
    sent = sink.alerts.outbox.read(ALERTS).select(*I.RECORD_KEY, "method", F.lit(True).alias("_sent"))
    flagged = sink.log.read(FLAGGED)
    return (flagged.join(sent, [*I.RECORD_KEY, "method"], "left")
            .select(*I.RECORD_KEY, "method", *S.READING_COLS, "temp_anomaly", "hum_anomaly",
                    F.coalesce(F.col("_sent"), F.lit(False)).alias("alerted")))
