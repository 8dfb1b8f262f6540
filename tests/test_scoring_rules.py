"""Flag rule, scoring scope and verdicts on small hand-made tables."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Row, functions as F

from plantwatch import schemas
from plantwatch.functions.flags import out_of_range

NAN = float("nan")


@pytest.mark.parametrize("value,lo,hi,flag", [
    (10.0, 10.0, 20.0, False), (20.0, 10.0, 20.0, False), (9.99, 10.0, 20.0, True), (20.01, 10.0, 20.0, True),
    (99.0, None, 20.0, False), (NAN, 10.0, 20.0, True), (15.0, 10.0, NAN, True), (None, 10.0, 20.0, False),
    (15.0, NAN, 20.0, True), (float("inf"), 10.0, 20.0, True)])
def test_flag_rule(spark, value, lo, hi, flag):
    df = spark.createDataFrame([(value, lo, hi)], "x double, lo double, hi double")
    assert df.select(out_of_range(F.col("x"), F.col("lo"), F.col("hi"))).first()[0] is flag


def ranges(spark, rows):
    return spark.createDataFrame(
        [Row(id=i, machine_id=m, min_temp=lo, max_temp=hi, min_humidity=0.0, max_humidity=100.0,
             method=k, updated_at=None) for i, m, lo, hi, k in rows], schemas.BOUNDS)


def readings(spark, rows):
    return spark.createDataFrame([Row(id=i, machine_id=m, temperature=t, humidity=50.0, sent_time=datetime(2026, 3, 1))
                                  for i, m, t in rows], schemas.READINGS)
