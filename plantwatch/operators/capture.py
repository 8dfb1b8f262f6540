"""Capture rows to envelopes and readings.

The producer side of the pipeline: keep the sensor topic, fill missing
payloads with the text 'null', wrap each row in an envelope for one
machine, or decode it straight into a reading stamped with its capture
time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.functions.decode import with_measures, with_payload
from plantwatch.functions.times import ISO_MICROS, as_datetime

SENSOR_TOPIC = "Temperature_and_Humidity"
MISSING = "null"
# English three-letter month abbreviations of capture times, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Capture time text, e.g. 'Mar 02, 2026 00:03:34.249885977 UTC'.
FRAME_TIME = r"^([A-Z][a-z]{2}) (\d{1,2}), (\d{4}) (\d{2}:\d{2}:\d{2})(\.(\d+))? UTC\z"


def sensor_rows(capture: DataFrame, topic: str = SENSOR_TOPIC, topic_col: str = "topic") -> DataFrame:
    """Rows of one topic, by exact match (case and spaces count)."""
    return capture.filter(F.col(topic_col) == F.lit(topic))


def fill_missing(col: Column) -> Column:
    return F.coalesce(col, F.lit(MISSING))


def build_envelopes(rows: DataFrame, machine: str, sent_time: str | datetime,
                    topic_col: str = "topic", msg_col: str = "mqtt_msg", keep: tuple[str, ...] = ()) -> DataFrame:
    """One envelope per row: the machine, the row's topic and payload, and a send time."""
    stamp = as_datetime(sent_time)
    text = F.date_format(F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"), ISO_MICROS)
    return rows.select(*keep, F.lit(machine).alias("machine_id"), F.col(topic_col).alias("topic"),
                       fill_missing(F.col(msg_col)).alias("mqtt_msg"), text.alias("sent_time"))


def frame_time(text: Column) -> Column:
    """Naive timestamp of a capture time, truncated to microseconds; null if it does not read."""
    month_of = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(f"{i + 1:02d}"))])

    def part(i: int) -> Column:
        return F.regexp_extract(text, FRAME_TIME, i)

    fraction = F.rpad(F.substring(part(6), 1, 6), 6, "0")
    iso = F.concat(part(3), F.lit("-"), F.try_element_at(month_of, part(1)), F.lit("-"), F.lpad(part(2), 2, "0"),
                   F.lit(" "), part(4), F.lit("."), fraction)
    return F.when(text.rlike(FRAME_TIME), iso.try_cast("timestamp_ntz"))


def backfill_readings(rows: DataFrame, machine: str, msg_col: str = "mqtt_msg",
                      time_col: str = "frame_time") -> DataFrame:
    """Decode capture rows into readings of one machine, stamped with capture time.

    reason is the first of bad_hex, non_ascii, bad_token_count and
    bad_number, or null for a reading.
    """
    filled = rows.select(fill_missing(F.col(msg_col)).alias("mqtt_msg"), F.col(time_col).alias("_frame"))
    decoded = with_measures(with_payload(filled))
    reason = F.coalesce(F.col("hex_reason"), F.col("number_reason"))
    return decoded.select(F.lit(machine).alias("machine_id"), "mqtt_msg",
                          F.when(reason.isNull(), F.col("temperature")).alias("temperature"),
                          F.when(reason.isNull(), F.col("humidity")).alias("humidity"),
                          frame_time(F.col("_frame")).alias("sent_time"), reason.alias("reason"))
