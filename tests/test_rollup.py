"""Summaries of readings that come late, in several batches and over a restart."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest

from plantwatch import schemas
from plantwatch.streaming.rollup import RollupSink, run_rollup


def test_any_cut_into_batches_gives_the_same_summaries(spark):
    rng = random.Random(9)
    start = datetime(2026, 3, 2, 23)
    rows = [(i, rng.choice("AB"), rng.choice([rng.gauss(20, 5), None, float("nan"), float("inf"), 2e15]), rng.gauss(50, 9),
             rng.choice([None, start + timedelta(seconds=rng.randrange(9000))]) if i % 9 == 0 else start + timedelta(seconds=rng.randrange(9000)))
            for i in range(600)]  # made-up readings, in no order of time

    def rolled(cuts, stops):
        work = tempfile.mkdtemp(prefix="rollup-")
        sink, at = RollupSink(spark, f"{work}/rollup"), 0
        for number, cut in enumerate([*cuts, len(rows)]):
            spark.createDataFrame(rows[at:cut], schemas.READINGS).coalesce(1).write.mode("append").parquet(f"{work}/readings")
            at = cut
            if number in stops:
                run_rollup(spark, f"{work}/readings", sink, f"{work}/checkpoint", max_files=1)
        run_rollup(spark, f"{work}/readings", RollupSink(spark, f"{work}/rollup"), f"{work}/checkpoint", max_files=1)
        return sink, sorted(map(tuple, sink.read().collect()), key=repr)

    sink, once = rolled([], [])
    assert rolled([1, 200, 450], [1])[1] == once
    sink.write(spark.createDataFrame(rows, schemas.READINGS), 0)  # a replay changes nothing
    assert sorted(map(tuple, sink.read().collect()), key=repr) == once
    days = [r for r in once if r[0] == "day"]
    assert len(days) == 4 and sum(r[3] for r in days) == sum(r[4] is not None for r in rows)
    with pytest.raises(ValueError):
        sink.write(spark.createDataFrame(rows, schemas.READINGS), 5)


def test_readings_without_a_time_give_no_summary(spark):
    sink = RollupSink(spark, tempfile.mkdtemp(prefix="rollup-"))
    with pytest.raises(FileNotFoundError):
        sink.read()
    sink.write(spark.createDataFrame([(1, "A", 1.0, 1.0, None)], schemas.READINGS), 0)
    assert sink.read().count() == 0
