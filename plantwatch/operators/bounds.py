"""Per-machine normal ranges: tail quantiles, quartiles, IQR fences, upsert.

A ranges row holds inclusive bounds for temperature and humidity for one
machine and one method:

* ``quantile``: the 0.1 % and 99.9 % quantiles of each measure;
* ``iqr``: the quartiles widened by ``k`` interquartile ranges each side,
  with ``k = 10``. Bounds are not clamped, so humidity limits can be
  negative, and a zero spread gives a zero-width range.

Quantiles are taken over finite values only and are observed values,
never interpolated. Both methods come from one aggregation over one scan.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from plantwatch.functions.times import ntz, shifted
from plantwatch.operators.ids import dense_numbers
from plantwatch.operators.quantiles import approx_quantile_columns, exact_quantiles
from plantwatch.schemas import BOUNDS_COLUMNS, METHODS

# Tail probabilities of the quantile method, and the quartiles of the IQR method.
TAIL_LOW, TAIL_HIGH = Decimal("0.001"), Decimal("0.999")
Q1, Q3 = Decimal("0.25"), Decimal("0.75")
FIT_PROBS = [TAIL_LOW, TAIL_HIGH, Q1, Q3]
IQR_K = 10.0
DEFAULT_ACCURACY = 100_000
MEASURES = ("temperature", "humidity")
KEY = "machine_id"


def lookback(readings: DataFrame, as_of: str | datetime, seconds: float = 86400.0,
             until: str | datetime | None = None, time_col: str = "sent_time") -> DataFrame:
    """Readings sent at or after ``as_of - seconds``; before ``until`` if given.

    With no ``until`` there is no upper limit, so future-dated rows count.
    Null times never match. Both limits are literals and reach the scan.
    """
    cond = F.col(time_col) >= shifted(as_of, -seconds)
    if until is not None:
        cond = cond & (F.col(time_col) < ntz(until))
    return readings.filter(cond)


def between_times(readings: DataFrame, start, end, time_col: str = "sent_time") -> DataFrame:
    """Readings with ``start <= time < end``."""
    return readings.filter((F.col(time_col) >= ntz(start)) & (F.col(time_col) < ntz(end)))


def _long_measures(readings: DataFrame, group: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    return readings.select(*group, F.inline(pairs))


def measure_quantiles(readings: DataFrame, probs: Sequence, exact: bool = True,
                      accuracy: int = DEFAULT_ACCURACY,
                      group: Sequence[str] = (KEY,)) -> DataFrame:
    """Per group (default: machine), columns ``<measure>_q<i>`` per measure and probability."""
    group = list(group)
    if exact:
        long = exact_quantiles(_long_measures(readings, group), [*group, "measure"], probs)
        return long.groupBy(*group).agg(*[
            F.max(F.when(F.col("measure") == m, F.col(f"q{i}"))).alias(f"{m}_q{i}")
            for m in MEASURES for i in range(len(probs))])
    sketches = approx_quantile_columns(MEASURES, probs, accuracy)
    out = readings.groupBy(*group).agg(*[c.alias(f"_{m}") for m, c in zip(MEASURES, sketches)])
    return out.select(*group, *[F.col(f"_{m}")[i].alias(f"{m}_q{i}") for m in MEASURES for i in range(len(probs))])


def _bounds_row(method: str, lo_t, hi_t, lo_h, hi_h):
    return F.struct(F.lit(method).alias("method"), lo_t.alias("min_temp"), hi_t.alias("max_temp"),
                    lo_h.alias("min_humidity"), hi_h.alias("max_humidity"))


def _iqr_fence(q1, q3, k: float):
    return q1 - F.lit(k) * (q3 - q1), q3 + F.lit(k) * (q3 - q1)


def quantile_bounds(readings: DataFrame, now, exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantile-method ranges, one row per machine."""
    q = measure_quantiles(readings, [TAIL_LOW, TAIL_HIGH], exact, accuracy)
    return q.select(KEY, F.col("temperature_q0").alias("min_temp"), F.col("temperature_q1").alias("max_temp"),
                    F.col("humidity_q0").alias("min_humidity"), F.col("humidity_q1").alias("max_humidity"),
                    F.lit("quantile").alias("method"), ntz(now).alias("updated_at"))


def quartiles(readings: DataFrame, exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """First and third quartiles of both measures, one row per machine."""
    q = measure_quantiles(readings, [Q1, Q3], exact, accuracy)
    return q.select(KEY, F.col("temperature_q0").alias("q1_temp"), F.col("temperature_q1").alias("q3_temp"),
                    F.col("humidity_q0").alias("q1_hum"), F.col("humidity_q1").alias("q3_hum"))


def iqr_bounds(quartile_rows: DataFrame, now, k: float = IQR_K) -> DataFrame:
    """IQR-method ranges from the output of :func:`quartiles`."""
    lo_t, hi_t = _iqr_fence(F.col("q1_temp"), F.col("q3_temp"), k)
    lo_h, hi_h = _iqr_fence(F.col("q1_hum"), F.col("q3_hum"), k)
    return quartile_rows.select(KEY, lo_t.alias("min_temp"), hi_t.alias("max_temp"),
                                lo_h.alias("min_humidity"), hi_h.alias("max_humidity"),
                                F.lit("iqr").alias("method"), ntz(now).alias("updated_at"))


def union_bounds(*fits: DataFrame) -> DataFrame:
    """Stack fits of several methods by column name, duplicates kept."""
    out = fits[0]
    for f in fits[1:]:
        out = out.unionByName(f)
    return out.select(KEY, "method", *BOUNDS_COLUMNS, "updated_at")


def fit_bounds(readings: DataFrame, now, exact: bool = True, k: float = IQR_K,
               accuracy: int = DEFAULT_ACCURACY,
               group: Sequence[str] = (KEY,)) -> DataFrame:
    """Both methods from one quantile pass: two rows per machine (or group)."""
    group = list(group)
    q = measure_quantiles(readings, FIT_PROBS, exact, accuracy, group)
    return bounds_of_quantiles(q, group, k).withColumn("updated_at", ntz(now))


def bounds_of_quantiles(q: DataFrame, group: Sequence[str], k: float = IQR_K) -> DataFrame:
    """Both methods' bounds from ``<measure>_q<i>``, the quantiles at :data:`FIT_PROBS`: two rows per group."""
    t = [F.col(f"temperature_q{i}") for i in range(4)]
    h = [F.col(f"humidity_q{i}") for i in range(4)]
    rows = F.array(_bounds_row("quantile", t[0], t[1], h[0], h[1]),
                   _bounds_row("iqr", *_iqr_fence(t[2], t[3], k), *_iqr_fence(h[2], h[3], k)))
    return q.select(*group, F.inline(rows)).select(*group, "method", *BOUNDS_COLUMNS)


#: Widths to choose from: interquartile ranges on each side, or the share cut off at each end.
SETTINGS = [*(("iqr", k) for k in (1.5, 3.0, 5.0, 10.0)), *(("quantile", Decimal(p)) for p in ("0.001", "0.005", "0.01", "0.05"))]


def bounds_of_settings(readings: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group, ``temperature`` and ``humidity``: arrays of ``lo`` and ``hi`` for each of :data:`SETTINGS`, from one fit."""
    tails = [p for method, p in SETTINGS if method == "quantile"]
    probs = [Q1, Q3, *tails, *(1 - p for p in tails)]
    q = measure_quantiles(readings, probs, True, group=group)

    def ends(measure: str, method: str, setting) -> tuple:
        at = lambda p: F.col(f"{measure}_q{probs.index(p)}")
        return _iqr_fence(at(Q1), at(Q3), setting) if method == "iqr" else (at(setting), at(1 - setting))

    return q.select(*group, *[F.array(*[F.struct(lo.alias("lo"), hi.alias("hi")) for lo, hi in (ends(m, *s) for s in SETTINGS)]).alias(m)
                              for m in MEASURES])


def known_methods(ranges: DataFrame, methods: Sequence[str] = METHODS) -> DataFrame:
    """Ranges rows whose method is exactly one of ``methods``."""
    return ranges.filter(F.col("method").isin(list(methods)))


def latest_per_method(ranges: DataFrame, methods: Sequence[str] = METHODS) -> DataFrame:
    """For each known method, the ranges row with the highest id, any machine.

    ``max_by`` is combined map-side, so no method's rows meet in one task.
    """
    cols = ["id", KEY, *BOUNDS_COLUMNS, "updated_at"]
    best = (known_methods(ranges, methods).groupBy("method")
            .agg(F.max_by(F.struct(*cols), F.col("id")).alias("_row")))
    return best.select("method", *[F.col(f"_row.{c}").alias(c) for c in cols])


def upsert_bounds(current: DataFrame, fitted: DataFrame) -> DataFrame:
    """Merge fitted ranges into the current table; nothing is deleted.

    A fitted (machine_id, method) already present keeps its id and
    machine_id and takes the fitted bounds and updated_at, nulls included.
    New keys get ids above the current maximum in (machine_id, method)
    order. Current rows without a fitted key are unchanged. Merging the
    same fit twice gives the same table.
    """
    cur = current.select("id", KEY, "method", *BOUNDS_COLUMNS, "updated_at").withColumn("_cur", F.lit(True))
    fit = fitted.select(F.col(KEY).alias("_fk"), F.col("method").alias("_fm"),
                        *[F.col(c).alias(f"_f_{c}") for c in [*BOUNDS_COLUMNS, "updated_at"]]
                        ).withColumn("_fit", F.lit(True))
    joined = cur.join(fit, (cur[KEY] == fit["_fk"]) & (cur["method"] == fit["_fm"]), "full")
    matched_or_kept = joined.filter(F.col("_cur").isNotNull()).select(
        "id", KEY, "method",
        *[F.when(F.col("_fit").isNotNull(), F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c)
          for c in [*BOUNDS_COLUMNS, "updated_at"]])
    fresh = joined.filter(F.col("_cur").isNull()).select(
        F.col("_fk").alias(KEY), F.col("_fm").alias("method"),
        *[F.col(f"_f_{c}").alias(c) for c in [*BOUNDS_COLUMNS, "updated_at"]])
    top = current.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")).scalar()
    fresh_ids = dense_numbers(fresh, [KEY, "method"], top + F.lit(1), "id")
    return matched_or_kept.unionByName(fresh_ids.select("id", KEY, "method", *BOUNDS_COLUMNS, "updated_at"))
