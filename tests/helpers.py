"""Shared test helpers: DuckDB reference runs and order-insensitive comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["sensor_data", "anomaly_range", "anomaly_log", "metric_samples", "sensor_messages", "mqtt_capture"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", float(f"{v:.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), str(x)) for k, x in v.items())))
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return ("t", (ts.tz_convert(None) if ts.tzinfo else ts).isoformat())
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return ("v", str(bool(v)))
    if isinstance(v, int) or type(v).__name__.startswith("int"):
        return ("f", float(f"{float(v):.9g}"))
    return ("v", str(v))


def rows(df: pd.DataFrame, cols=None) -> list:
    cols = list(cols or df.columns)
    return sorted((tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False)), key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    cols = spark_df.columns
    got = rows(spark_df.toPandas(), cols)
    want = rows(expected, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
