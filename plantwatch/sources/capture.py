"""Network captures exported to CSV with a header and dotted column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

TOPIC_COLUMN = "mqtt.topic"
PAYLOAD_COLUMN = "mqtt.msg"
TIME_COLUMN = "frame.time"


def read_capture_csv(spark: SparkSession, path: str, keep_time: bool = False) -> DataFrame:
    """Topic and payload (and optionally capture time) of a headed capture CSV.

    Every column is read as text, with no type inference: '0' and
    '1883.0' stay as written and nothing is trimmed. An empty field, quoted
    or not, reads as null, as common CSV readers do. A missing file or a
    file without the two columns fails the job, as does a malformed row.
    ``capture_seq`` keeps the capture order: files by name, then rows as they stand in a file.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("mode", "FAILFAST").option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").csv(path))
    cols = [F.col(f"`{TOPIC_COLUMN}`").alias("topic"), F.col(f"`{PAYLOAD_COLUMN}`").alias("mqtt_msg")]
    if keep_time:
        cols.insert(0, F.col(f"`{TIME_COLUMN}`").alias("frame_time"))
    # A part of a file is read by one task from its start, so running ids order the rows within it.
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("row"))
    return raw.select(*cols, place.alias("capture_seq"))
