"""Seeded noise, record encoding, capture reading and bus publishing."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from plantwatch.functions.jitter import jitter
from plantwatch.operators import capture as C
from plantwatch.sources.bus import publish_folder, read_folder
from plantwatch.sources.capture import read_capture_csv


def test_jitter_factor_spread(spark):
    df = spark.range(20000).select(jitter(F.lit(1.0), 7, F.col("id"), "temperature").alias("x"))
    stats = df.agg(F.min("x"), F.max("x"), F.avg("x")).first()
    assert 0.99 <= stats[0] < 0.9902 and 1.0098 < stats[1] <= 1.01 and abs(stats[2] - 1) < 0.001


def write_csv(text):
    folder = tempfile.mkdtemp(prefix="capture-")
    path = os.path.join(folder, "capture.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_capture_csv_keeps_text_as_written(spark):
    # A made-up capture export with dotted headers and odd rows.
    path = write_csv("frame.time,mqtt.topic,mqtt.msg,tcp.srcport\n"
                     "\"Mar 02, 2026 00:03:34.249885977 UTC\",Temperature_and_Humidity,3120320d0a,1883.0\n"
                     "\"Mar 02, 2026 00:03:35.000000000 UTC\", Temperature_and_Humidity,,1883\n"
                     "\"Mar 02, 2026 00:03:36.5 UTC\",temperature_and_humidity,0,0\n"
                     "\"Mar 02, 2026 00:03:36.5 UTC\",,\"\",0\n")
    rows = read_capture_csv(spark, path, keep_time=True).orderBy("capture_seq").collect()
    assert [(r.topic, r.mqtt_msg) for r in rows] == [
        ("Temperature_and_Humidity", "3120320d0a"), (" Temperature_and_Humidity", None),
        ("temperature_and_humidity", "0"), (None, None)]
    kept = C.sensor_rows(read_capture_csv(spark, path, keep_time=True))
    back = C.backfill_readings(kept, "press-000007").first()
    assert (back.temperature, back.humidity, back.reason) == (1.0, 2.0, None)
    assert str(back.sent_time) == "2026-03-02 00:03:34.249885"


def test_capture_of_several_files_keeps_its_order(spark):
    # Made-up capture files: a short one first, which Spark would pack behind the long ones.
    folder, sizes = tempfile.mkdtemp(prefix="captures-"), [3, 900, 40]
    for i, size in enumerate(sizes):
        with open(os.path.join(folder, f"part-{i}.csv"), "w") as fh:
            fh.write("mqtt.topic,mqtt.msg\n" + "".join(f"t,{i}-{row}\n" for row in range(size)))
    rows = read_capture_csv(spark, folder).orderBy("capture_seq").collect()
    assert [r.mqtt_msg for r in rows] == [f"{i}-{row}" for i, size in enumerate(sizes) for row in range(size)]


def test_capture_csv_without_columns_fails(spark):
    path = write_csv("a,b\n1,2\n")
    with pytest.raises(Exception):
        read_capture_csv(spark, path).count()


def test_publish_is_idempotent_and_keyed(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    records = spark.createDataFrame(
        [(k.encode(), f"v{i}".encode(), i) for i, k in enumerate(["a", "b", "a", "c", "a", "b"])],
        "key binary, value binary, capture_seq bigint")
    publish_folder(records, folder, "one", partitions=2)
    publish_folder(records, folder, "one", partitions=2)
    out = read_folder(spark, folder).toPandas()
    assert len(out) == 6
    assert out.groupby("key")["partition"].nunique().max() == 1
    for _, part in out.groupby("partition"):
        by_offset = part.sort_values("offset")
        assert list(by_offset.offset) == list(range(len(part)))
        assert list(by_offset.value) == sorted(by_offset.value, key=lambda v: int(bytes(v)[1:]))
    publish_folder(records, folder, "two", partitions=2)
    again = read_folder(spark, folder).toPandas()
    assert len(again) == 12 and not again.duplicated(["partition", "offset"]).any()
