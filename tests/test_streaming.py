"""Streams over folders of several files: restart, replay and reload."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row, Window, functions as F

from plantwatch import schemas
from plantwatch.streaming.score import LOG_ROWS, ScoreSink, run_scoring


def split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order`` so a stream sees several batches."""
    ranked = df.withColumn("_r", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_r") == p).drop("_r").coalesce(1).write.mode("append").parquet(folder)


def test_scoring_reloads_ranges_every_batch(spark):
    work = tempfile.mkdtemp(prefix="score-")
    ranges_path = f"{work}/ranges"

    def write_ranges(lo, hi):
        spark.createDataFrame([Row(id=1, machine_id="A", min_temp=lo, max_temp=hi, min_humidity=0.0,
                                   max_humidity=100.0, method="iqr", updated_at=None)],
                              schemas.BOUNDS).write.mode("overwrite").parquet(ranges_path)

    def write_reading(i):
        spark.createDataFrame([Row(id=i, machine_id="A", temperature=15.0, humidity=50.0,
                                   sent_time=datetime(2026, 3, 1))], schemas.READINGS) \
            .write.mode("append").parquet(f"{work}/readings")

    sink = ScoreSink(spark, f"{work}/log", lambda: spark.read.parquet(ranges_path))
    write_ranges(10.0, 20.0)
    write_reading(1)
    run_scoring(spark, f"{work}/readings", sink, f"{work}/ck")
    write_ranges(16.0, 20.0)
    write_reading(2)
    run_scoring(spark, f"{work}/readings", sink, f"{work}/ck")
    assert [r.reading_id for r in sink.log.read(LOG_ROWS).collect()] == [2]


def log_rows(spark, rows):
    """Anomaly log rows from (id, machine, hour of the log)."""
    times = [datetime(2026, 3, 1) + timedelta(hours=hour) for _, _, hour in rows]
    return spark.createDataFrame(
        [Row(id=i, machine_id=machine, temperature=1.0, humidity=1.0, sent_time=time, temp_anomaly=True, hum_anomaly=False,
             method="iqr", created_at=time) for (i, machine, _), time in zip(rows, times)], schemas.ANOMALY_LOG)


def sparse_log(spark, rows=3_000, step=131):
    """A made-up log with gaps over several offset blocks and two partitions."""
    offset = F.col("id") * step
    return spark.range(rows).select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.col("id").cast("string"), "UTF-8").alias("value"),
        F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), offset.alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType"))
