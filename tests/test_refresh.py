"""Staging, scheduled refresh and its replay, checked against brute force."""

import math
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from plantwatch.plans import fitting
from plantwatch.sources import tables


def q(vals, p):
    vals = sorted(v for v in vals if v == v and abs(v) != math.inf)
    if not vals:
        return None
    return vals[max(1, math.ceil(Decimal(p) * len(vals))) - 1]


def brute_fit(pdf):
    out = {}
    for m, g in pdf.groupby("machine_id"):
        t, h = list(g.temperature.dropna()), list(g.humidity.dropna())
        out[(m, "quantile")] = (q(t, "0.001"), q(t, "0.999"), q(h, "0.001"), q(h, "0.999"))
        fences = []
        for vals in (t, h):
            q1, q3 = q(vals, "0.25"), q(vals, "0.75")
            fences += [None, None] if q1 is None else [q1 - 10.0 * (q3 - q1), q3 + 10.0 * (q3 - q1)]
        out[(m, "iqr")] = tuple(fences)
    return out


def same(a, b):
    return all((x is None and (y is None or y != y)) or (x is not None and y is not None and abs(x - y) < 1e-9)
               for x, y in zip(a, b))


def test_refresh_replay_matches_brute_force(spark, sf001):
    got = fitting.bounds_refresh_replay(spark, sf001).toPandas()
    readings = tables.readings(spark, sf001).toPandas()
    current = {(r.machine_id, r.method): r.id for r in tables.bounds(spark, sf001).collect()}
    top = max(current.values())
    start = datetime(2026, 3, 14)
    for i in range(13):
        as_of = start + timedelta(minutes=5 * i)
        window = readings[(readings.sent_time >= as_of - timedelta(days=1)) & (readings.sent_time < as_of)]
        fit = brute_fit(window)
        for key in sorted(k for k in fit if k not in current):
            top += 1
            current[key] = top
        run = got[got.as_of == pd.Timestamp(as_of)]
        assert len(run) == len(fit)
        for r in run.itertuples():
            key = (r.machine_id, r.method)
            assert r.id == current[key]
            assert same(fit[key], (r.min_temp, r.max_temp, r.min_humidity, r.max_humidity))


def test_refresh_keeps_every_row_and_ids(spark, sf001):
    before = tables.bounds(spark, sf001).toPandas()
    after = fitting.bounds_refresh(spark, sf001).toPandas()
    assert set(before.id) <= set(after.id)
    assert not after.duplicated(["machine_id", "method"]).any() or before.duplicated(["machine_id", "method"]).any()
    new = after[~after.id.isin(before.id)].sort_values("id")
    assert list(new.id) == list(range(before.id.max() + 1, before.id.max() + 1 + len(new)))
    assert list(zip(new.machine_id, new.method)) == sorted(zip(new.machine_id, new.method))
    refit = after[after.updated_at == pd.Timestamp("2026-03-15")]
    assert len(refit) > 0


def test_staging_holds_only_the_latest_run(spark, sf001):
    staged = fitting.bounds_staging_sink(spark, sf001).toPandas()
    assert (staged.updated_at == pd.Timestamp("2026-03-15")).all()
    readings = tables.readings(spark, sf001).filter(F.col("sent_time") >= "2026-03-14").select("machine_id")
    machines = {r.machine_id for r in readings.distinct().collect()}
    assert set(staged.machine_id) == machines and len(staged) == 2 * len(machines)
