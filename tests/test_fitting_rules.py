"""Fitting, upsert and lookback rules on small hand-made tables."""

import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Row

from plantwatch import schemas
from plantwatch.operators import bounds as B

NAN, INF = float("nan"), float("inf")


def readings(spark, rows):
    return spark.createDataFrame(
        [Row(id=i, machine_id=m, temperature=t, humidity=h, sent_time=datetime(2026, 3, 1))
         for i, (m, t, h) in enumerate(rows)], schemas.READINGS)


def brute_quantile(values, p):
    vals = sorted(v for v in values if v is not None and v == v and abs(v) != INF)
    if not vals:
        return None
    from decimal import Decimal
    import math
    r = max(1, math.ceil(Decimal(str(p)) * len(vals)))
    return vals[r - 1]


def fit_rows(df):
    return {(r.machine_id, r.method): (r.min_temp, r.max_temp, r.min_humidity, r.max_humidity) for r in df.collect()}


def test_values_one_to_eight(spark):
    df = readings(spark, [("A", float(v), float(v)) for v in range(1, 9)])
    got = fit_rows(B.fit_bounds(df, "2026-03-16"))
    assert got[("A", "quantile")] == (1.0, 8.0, 1.0, 8.0)
    assert got[("A", "iqr")] == (-38.0, 46.0, -38.0, 46.0)
    q = B.quartiles(df).first()
    assert (q.q1_temp, q.q3_temp) == (2.0, 6.0)


def test_zero_spread_gives_zero_width(spark):
    got = fit_rows(B.fit_bounds(readings(spark, [("A", 5.0, 5.0)] * 7), "2026-03-16"))
    assert got[("A", "quantile")] == (5.0, 5.0, 5.0, 5.0)
    assert got[("A", "iqr")] == (5.0, 5.0, 5.0, 5.0)


def test_non_finite_values_are_left_out(spark):
    df = readings(spark, [("A", NAN, None), ("A", INF, 1.0), ("A", 3.0, -INF), ("B", None, NAN)])
    got = fit_rows(B.fit_bounds(df, "2026-03-16"))
    assert got[("A", "quantile")] == (3.0, 3.0, 1.0, 1.0)
    assert got[("B", "quantile")] == (None, None, None, None)
    assert got[("B", "iqr")] == (None, None, None, None)


def test_approx_quantiles_stay_within_rank_error(spark, sf01):
    from plantwatch.sources import tables
    r = tables.readings(spark, sf01)
    approx = B.quantile_bounds(r, "2026-03-16", exact=False).collect()
    values = r.toPandas()
    for row in approx:
        own = values[values.machine_id == row.machine_id]
        for measure, short in (("temperature", "temp"), ("humidity", "humidity")):
            vals = np.sort(own[measure][np.isfinite(own[measure])].to_numpy())
            for p, got in (("0.001", row[f"min_{short}"]), ("0.999", row[f"max_{short}"])):
                if not len(vals):
                    continue
                rank = max(1, math.ceil(Decimal(p) * len(vals)))
                first, last = np.searchsorted(vals, got, "left") + 1, np.searchsorted(vals, got, "right")
                assert first <= last and max(first - rank, rank - last, 0) <= len(vals) / 10_000


def test_upsert_keeps_ids_takes_nulls_and_numbers_new_keys(spark):
    current = spark.createDataFrame([
        Row(id=1, machine_id="A", min_temp=1.0, max_temp=2.0, min_humidity=3.0, max_humidity=4.0,
            method="quantile", updated_at=datetime(2026, 3, 1)),
        Row(id=2, machine_id="B", min_temp=1.0, max_temp=2.0, min_humidity=3.0, max_humidity=4.0,
            method="quantile", updated_at=datetime(2026, 3, 1))], schemas.BOUNDS)
    fitted = spark.createDataFrame([
        ("A", "quantile", None, None, None, None, datetime(2026, 3, 2)),
        ("C", "quantile", 5.0, 6.0, 7.0, 8.0, datetime(2026, 3, 2))],
        "machine_id string, method string, min_temp double, max_temp double, min_humidity double, "
        "max_humidity double, updated_at timestamp_ntz")
    merged = B.upsert_bounds(current, fitted)
    got = {r.machine_id: r for r in merged.collect()}
    assert got["A"].id == 1 and got["A"].min_temp is None and got["A"].updated_at == datetime(2026, 3, 2)
    assert got["B"].id == 2 and got["B"].min_temp == 1.0
    assert got["C"].id == 3
    again = B.upsert_bounds(merged, fitted)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_new_keys_are_numbered_in_key_order(spark):
    current = spark.createDataFrame([], schemas.BOUNDS)
    fitted = spark.createDataFrame(
        [(m, k, 1.0, 2.0, 3.0, 4.0, datetime(2026, 3, 2)) for m in ("b", "a", "c") for k in ("quantile", "iqr")],
        "machine_id string, method string, min_temp double, max_temp double, min_humidity double, "
        "max_humidity double, updated_at timestamp_ntz").repartition(3)
    got = [(r.id, r.machine_id, r.method) for r in B.upsert_bounds(current, fitted).orderBy("id").collect()]
    assert [(m, k) for _, m, k in got] == sorted((m, k) for _, m, k in got)
    assert [i for i, _, _ in got] == list(range(1, 7))


def test_lookback_edges(spark):
    times = [datetime(2026, 3, 14), datetime(2026, 3, 13, 23, 59, 59, 999999), datetime(2026, 4, 1), None]
    df = spark.createDataFrame([Row(id=i, machine_id="A", temperature=1.0, humidity=1.0, sent_time=t)
                                for i, t in enumerate(times)], schemas.READINGS)
    kept = sorted(r.id for r in B.lookback(df, "2026-03-15 00:00:00").collect())
    assert kept == [0, 2]


def test_latest_per_method_ignores_machine(spark):
    rows = [Row(id=i, machine_id=m, min_temp=0.0, max_temp=1.0, min_humidity=0.0, max_humidity=1.0,
                method=k, updated_at=None)
            for i, m, k in [(1, "A", "quantile"), (5, "B", "quantile"), (3, "C", "iqr"), (9, "D", "IQR")]]
    got = {r.method: r.id for r in B.latest_per_method(spark.createDataFrame(rows, schemas.BOUNDS)).collect()}
    assert got == {"quantile": 5, "iqr": 3}
