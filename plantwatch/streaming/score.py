"""Score readings as they arrive and append anomaly log rows.

The ranges table is loaded again for every micro-batch, so a refit is
picked up without restarting the stream. Log ids follow the same
batch-based scheme as reading ids, and rows are published by batch id.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from plantwatch import schemas
from plantwatch.operators import scoring as S
from plantwatch.operators.ids import dense_numbers
from plantwatch.streaming.ingest import BATCH_SPAN
from plantwatch.streaming.sinks import BatchTable, read_stream, run_available

LOG_ROWS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("reading_id", T.LongType()),
    T.StructField("bounds_id", T.LongType()),
    *[f for f in schemas.ANOMALY_LOG.fields if f.name not in ("id", "created_at")],
    T.StructField("created_at", T.TimestampNTZType()),
])


def write_time() -> F.Column:
    """The current time as a naive timestamp in the session's zone (UTC)."""
    return F.current_timestamp().cast("timestamp_ntz")


class ScoreSink:
    def __init__(self, spark: SparkSession, log_path: str, ranges: Callable[[], DataFrame],
                 scope: str = "machine", id_base: int = 0):
        self.log = BatchTable(spark, log_path)
        self.ranges = ranges
        self.scope = scope
        self.id_base = id_base

    def anomalies(self, readings: DataFrame) -> DataFrame:
        ranges = self.ranges()
        scored = (S.score_machine(readings, ranges) if self.scope == "machine"
                  else S.score_global(readings, ranges))
        return S.anomalies(scored)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        start = F.lit(self.id_base + 1 + batch_id * BATCH_SPAN).cast("bigint")
        rows = dense_numbers(self.anomalies(batch), ["reading_id", "method"], start, "id")
        self.log.publish(rows.select(*[f.name for f in LOG_ROWS.fields if f.name != "created_at"],
                                     write_time().alias("created_at")), batch_id)


def run_scoring(spark: SparkSession, source: str, sink: ScoreSink, checkpoint: str,
                max_files: int | None = None) -> None:
    stream = read_stream(spark, source, schemas.READINGS, max_files)
    run_available(stream.writeStream.foreachBatch(sink.write).option("checkpointLocation", checkpoint))
