"""Quantiles over overlapping windows against brute force, on made-up readings."""

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from plantwatch.operators import sliding
from plantwatch.plans import fitting
from plantwatch.plans import reference_sql as ref
from tests.helpers import assert_same_rows, duck

PROBS = ["0.001", "0.25", "0.5", "0.999"]
FIRST = datetime(2026, 3, 2)


def _readings():
    rng = random.Random(6)
    rows = []
    for machine, n in (("busy", 1500), ("quiet", 6), ("constant", 80)):
        for _ in range(n):
            value = 20.0 if machine == "constant" else rng.choice([rng.gauss(20, 3), float("nan"), None, 21.5, -0.0, 1e300])
            rows.append((machine, value, rng.choice([1.0, float("inf")]), FIRST + timedelta(seconds=rng.randrange(-4000, 9000))))
    return [*rows, ("late", 1.0, None, None), ("edge", 5.0, None, FIRST), ("edge", 7.0, None, FIRST - timedelta(hours=1))]


@pytest.mark.parametrize("task_rows, cells", [(250_000, 4_000_000), (100, 50)])
def test_sliding_quantiles_match_brute_force(spark, monkeypatch, task_rows, cells):
    monkeypatch.setattr(sliding, "TASK_ROWS", task_rows)
    monkeypatch.setattr(sliding, "TABLE_CELLS", cells)
    rows, runs = _readings(), 30
    frame = spark.createDataFrame(rows, "machine_id string, temperature double, humidity double, sent_time timestamp_ntz")
    got = {(r.machine_id, r.run): r[2:] for r in sliding.sliding_quantiles(
        frame, ["temperature", "humidity"], PROBS, FIRST, runs, 300, 3600).collect()}
    expected = {}
    for run in range(runs):
        end = FIRST + timedelta(seconds=300 * run)
        for machine in {r[0] for r in rows}:
            window = [r for r in rows if r[0] == machine and r[3] and end - timedelta(hours=1) <= r[3] < end]
            if window:
                quantiles = []
                for measure in (1, 2):
                    finite = sorted(r[measure] for r in window if r[measure] is not None and math.isfinite(r[measure]))
                    quantiles += [finite[max(1, math.ceil(Fraction(p) * len(finite))) - 1] if finite else None for p in PROBS]
                expected[machine, run] = tuple(quantiles)
    assert got == expected


def test_many_readings_are_spread_over_tasks(spark, monkeypatch):
    pick = sliding._pick

    def limited(slots):
        def few(wanted, values):
            assert len(values) <= 3000
            return pick(slots)(wanted, values)
        return few

    monkeypatch.setattr(sliding, "TASK_ROWS", 500)
    monkeypatch.setattr(sliding, "_pick", limited)
    frame = spark.range(40_000).selectExpr(
        "'busy' machine_id", "rand(1) temperature", "rand(2) humidity", "timestamp_ntz'2026-03-02 00:00:00' - make_dt_interval(0, 0, 0, id % 3600 + 1) sent_time")
    found = sliding.sliding_quantiles(frame, ["temperature", "humidity"], PROBS, FIRST, 3, 300, 3600).collect()
    assert len(found) == 3


def test_drift_matches_reference_sql(spark, sf0001):
    got = fitting.bounds_drift(spark, sf0001)
    assert_same_rows(got, duck(sf0001, ref.BOUNDS_DRIFT_SQL))
