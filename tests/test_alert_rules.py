"""Cooldown, expiry and alert text on small hand-made logs."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Row, functions as F

from plantwatch import schemas

T0 = datetime(2026, 3, 1)


def log(spark, rows):
    return spark.createDataFrame(
        [Row(id=i, machine_id=m, temperature=t, humidity=h, sent_time=s, temp_anomaly=True, hum_anomaly=False,
             method=k, created_at=s) for i, m, k, s, t, h in rows], schemas.ANOMALY_LOG)


def fold(times):
    alerts, last = [], None
    for t, i in sorted(times):
        if last is None or (t - last).total_seconds() >= 3600:
            alerts.append(i)
            last = t
    return alerts


def test_two_decimals_rounds_shortest_form_half_away(spark):
    from pyspark.sql import functions as F
    from plantwatch.functions.numeric import two_decimals
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,), (1e7,), (float("-inf"),)], "x double")
    assert [r[0] for r in df.select(two_decimals(F.col("x"))).collect()] == [
        "1.01", "2.68", "-0.13", "10000000.00", "-Infinity"]


def test_markers_are_not_deduplicated(spark):
    from plantwatch.operators.series import anomaly_points
    t = datetime(2026, 3, 10)
    df = log(spark, [(1, "m-1", "quantile", t, 99.0, 1.0), (2, "m-1", "iqr", t, 99.0, 1.0),
                     (3, "m-2", "iqr", t, 99.0, 1.0)])
    points = anomaly_points(df, "temperature", "2026-03-09", "2026-03-12", "m-1").collect()
    assert [(p.metric, p.value) for p in points] == [("m-1 (anomaly)", 99.0)] * 2
    assert anomaly_points(df, "humidity", "2026-03-09", "2026-03-12", "m-1").count() == 0
