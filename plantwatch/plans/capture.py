"""Producer-side jobs over a network capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.operators import capture as C
from plantwatch.plans.ingest import encode_envelopes
from plantwatch.sources import tables
from plantwatch.sources.bus import publish_folder
from plantwatch.sources.capture import read_capture_csv


def capture_topic_filter(spark: SparkSession, root: str, topic: str = C.SENSOR_TOPIC) -> DataFrame:
    """Capture rows of the sensor topic, with capture time, topic and payload."""
    rows = C.sensor_rows(tables.capture(spark, root), topic, topic_col="mqtt_topic")
    return rows.select("frame_time", "mqtt_topic", "mqtt_msg")


def capture_project_fill(spark: SparkSession, root: str) -> DataFrame:
    """Topic and payload of every capture row, missing values as the text 'null'."""
    cap = tables.capture(spark, root)
    return cap.select(C.fill_missing(F.col("mqtt_topic")).alias("topic"),
                      C.fill_missing(F.col("mqtt_msg")).alias("mqtt_msg"))


def envelope_build(spark: SparkSession, root: str, machine: str = "press-000007",
                   sent_time="2026-03-20 12:00:00.5") -> DataFrame:
    """Envelopes for one machine from the sensor-topic capture rows."""
    rows = C.sensor_rows(tables.capture(spark, root), topic_col="mqtt_topic")
    return C.build_envelopes(rows, machine, sent_time, topic_col="mqtt_topic")


def capture_backfill(spark: SparkSession, root: str, machine: str = "press-000007") -> DataFrame:
    """Sensor-topic capture rows decoded into readings stamped with capture time."""
    rows = C.sensor_rows(tables.capture(spark, root), topic_col="mqtt_topic")
    return C.backfill_readings(rows, machine)


def replay_capture(spark: SparkSession, capture_csv: str, machine: str, sent_time) -> DataFrame:
    """Bus records (key, value, capture_seq) for one machine from a capture CSV.

    Keeps the sensor topic, fills missing payloads, wraps each row in an
    envelope and encodes it as a keyed JSON record; ``capture_seq`` keeps
    the capture order for publishing.
    """
    rows = C.sensor_rows(read_capture_csv(spark, capture_csv))
    envelopes = C.build_envelopes(rows, machine, sent_time, keep=("capture_seq",))
    return encode_envelopes(envelopes, keep=("capture_seq",))


def publish_capture(spark: SparkSession, capture_csv: str, folder: str, machine: str, sent_time,
                    label: str = "replay", partitions: int = 2) -> DataFrame:
    """Replay a capture CSV onto a topic folder and return the published records."""
    return publish_folder(replay_capture(spark, capture_csv, machine, sent_time), folder, label, partitions)
