"""Fitting jobs: lookback windows, per-machine ranges, staging and upsert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from plantwatch.operators import bounds as B
from plantwatch.operators.sliding import sliding_quantiles
from plantwatch.schemas import BOUNDS_COLUMNS
from plantwatch.session import work_path
from plantwatch.sources import tables
from plantwatch.sources.snapshots import SnapshotTable
from plantwatch.functions.times import as_datetime, ntz

FIT_TIME = "2026-03-16 00:00:00"
AS_OF = "2026-03-15 00:00:00"
DAY = 86400.0
RANGES_COLUMNS = ["id", "machine_id", "method", *BOUNDS_COLUMNS, "updated_at"]


def lookback_filter(spark: SparkSession, root: str, as_of=AS_OF, seconds: float = DAY) -> DataFrame:
    """Readings sent within ``seconds`` before ``as_of``, with no upper limit."""
    return B.lookback(tables.readings(spark, root), as_of, seconds)


def quantile_bounds(spark: SparkSession, root: str, now=FIT_TIME) -> DataFrame:
    """Exact 0.1 % / 99.9 % ranges per machine over all readings."""
    return B.quantile_bounds(tables.readings(spark, root), now, exact=True)


def quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact first and third quartiles per machine over all readings."""
    return B.quartiles(tables.readings(spark, root), exact=True)


def iqr_bounds(spark: SparkSession, root: str, now=FIT_TIME, k: float = B.IQR_K) -> DataFrame:
    """Exact IQR fences per machine over all readings."""
    return B.iqr_bounds(B.quartiles(tables.readings(spark, root), exact=True), now, k)


def quantile_bounds_approx(spark: SparkSession, root: str, now=FIT_TIME,
                           accuracy: int = B.DEFAULT_ACCURACY) -> DataFrame:
    """Quantile ranges from mergeable sketches (rank error at most n / accuracy)."""
    return B.quantile_bounds(tables.readings(spark, root), now, exact=False, accuracy=accuracy)


def iqr_bounds_approx(spark: SparkSession, root: str, now=FIT_TIME,
                      accuracy: int = B.DEFAULT_ACCURACY, k: float = B.IQR_K) -> DataFrame:
    """IQR fences from sketched quartiles."""
    q = B.quartiles(tables.readings(spark, root), exact=False, accuracy=accuracy)
    return B.iqr_bounds(q, now, k)


def bounds_union(spark: SparkSession, root: str, now=FIT_TIME) -> DataFrame:
    """Both methods' exact fits stacked, two rows per machine.

    The two methods share one quantile pass over one scan.
    """
    return B.fit_bounds(tables.readings(spark, root), now, exact=True)


def _window_fit(spark, root, as_of, exact: bool, until=None) -> DataFrame:
    recent = B.lookback(tables.readings(spark, root), as_of, DAY, until=until)
    return B.fit_bounds(recent, as_of, exact=exact)


def write_staging(fit: DataFrame, path: str) -> DataFrame:
    """Replace the staging table at ``path`` with ``fit`` and read it back.

    The staging table is a snapshot table: the new fit becomes the current
    version and earlier fits are no longer read.
    """
    return SnapshotTable(fit.sparkSession, path).commit(fit)


def bounds_staging_sink(spark: SparkSession, root: str, as_of=AS_OF, previous_as_of="2026-03-14 00:00:00",
                        staging: str | None = None) -> DataFrame:
    """Stage the trailing-day fit; a second run replaces the first run's rows."""
    staging = staging or work_path(spark, "bounds-staging")
    write_staging(_window_fit(spark, root, previous_as_of, exact=False), staging)
    return write_staging(_window_fit(spark, root, as_of, exact=False), staging)


def bounds_upsert(spark: SparkSession, root: str, fit_start="2026-03-14 00:00:00",
                  fit_end="2026-03-15 00:00:00", ranges_path: str | None = None) -> DataFrame:
    """Merge an exact fit of [fit_start, fit_end) into the ranges table."""
    recent = B.between_times(tables.readings(spark, root), fit_start, fit_end)
    fit = B.fit_bounds(recent, fit_end, exact=True)
    table = SnapshotTable(spark, ranges_path or work_path(spark, "ranges"))
    current = table.latest() or tables.bounds(spark, root)
    return table.commit(B.upsert_bounds(current, fit)).select(*RANGES_COLUMNS)


def bounds_method_filter(spark: SparkSession, root: str) -> DataFrame:
    """Ranges rows of the two known methods."""
    return B.known_methods(tables.bounds(spark, root)).select("id", "machine_id", "method", *BOUNDS_COLUMNS)


def latest_bounds_per_method(spark: SparkSession, root: str) -> DataFrame:
    """The newest ranges row of each known method, whichever machine owns it."""
    return B.latest_per_method(tables.bounds(spark, root))


def refresh(spark: SparkSession, root: str, as_of, exact: bool, ranges: SnapshotTable,
            staging: str, until=None) -> DataFrame:
    """One scheduled refit: stage the trailing-day fit, then upsert it.

    Only readings inside the lookback are read (the filter reaches the
    scan). The new ranges table is a new snapshot, so a failed run leaves
    the previous table in place.
    """
    fit = write_staging(_window_fit(spark, root, as_of, exact, until=until), staging)
    current = ranges.latest() or tables.bounds(spark, root)
    return ranges.commit(B.upsert_bounds(current, fit)).select(*RANGES_COLUMNS)


def bounds_refresh(spark: SparkSession, root: str, as_of=AS_OF, ranges_path: str | None = None) -> DataFrame:
    """Refit every machine from the last day with sketched quantiles and upsert."""
    ranges = SnapshotTable(spark, ranges_path or work_path(spark, "ranges"))
    return refresh(spark, root, as_of, False, ranges, work_path(spark, "bounds-staging"))


def bounds_refresh_exact(spark: SparkSession, root: str, as_of=AS_OF, ranges_path: str | None = None) -> DataFrame:
    """As :func:`bounds_refresh` with exact quantiles."""
    ranges = SnapshotTable(spark, ranges_path or work_path(spark, "ranges"))
    return refresh(spark, root, as_of, True, ranges, work_path(spark, "bounds-staging"))


def bounds_refresh_replay(spark: SparkSession, root: str, first_run="2026-03-14 00:00:00",
                          runs: int = 13, every_seconds: int = 300,
                          ranges_path: str | None = None) -> DataFrame:
    """Replay the five-minute refresh schedule, each run on the previous table.

    Each run fits exactly over [as_of - 1 day, as_of). The fits do not
    depend on each other, so all runs are fitted in one pass over counts that
    their windows share. The upserts then apply in run order, each on the table
    the previous run committed. Output: one row per run and fitted key with
    the ids after that run.
    """
    ranges = SnapshotTable(spark, ranges_path or work_path(spark, "ranges"))
    start = as_datetime(first_run)
    as_ofs = [start + timedelta(seconds=every_seconds * i) for i in range(runs)]
    fits = _scheduled_fits(spark, root, start, runs, every_seconds).checkpoint()
    outputs = []
    for i, as_of in enumerate(as_ofs):
        fit = fits.filter(F.col("run") == i).drop("run").withColumn("updated_at", ntz(as_of))
        current = ranges.latest() or tables.bounds(spark, root)
        table = ranges.commit(B.upsert_bounds(current, fit)).select(*RANGES_COLUMNS)
        outputs.append(table.join(fit.select("machine_id", "method"), ["machine_id", "method"], "left_semi")
                       .select(F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz").alias("as_of"),
                               "id", "machine_id", "method", *BOUNDS_COLUMNS))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


def _scheduled_fits(spark: SparkSession, root: str, first_run, runs: int, every_seconds: int) -> DataFrame:
    """Both methods' exact bounds of every run's trailing day, by ``machine_id``, ``run`` and ``method``."""
    quantiles = sliding_quantiles(tables.readings(spark, root), B.MEASURES, B.FIT_PROBS, first_run, runs, every_seconds)
    return B.bounds_of_quantiles(quantiles, ["machine_id", "run"])


def bounds_drift(spark: SparkSession, root: str, first_run="2026-03-03 00:00:00", last_run="2026-03-16 00:00:00",
                 every_seconds: int = 300) -> DataFrame:
    """How far each scheduled refit moves each machine's bounds from its fit before, to spot unstable fits.

    Every run fits the day before it. A machine that was silent for some runs is compared with its last fit.
    """
    first = as_datetime(first_run)
    runs = int((as_datetime(last_run) - first).total_seconds()) // every_seconds + 1
    fits = _scheduled_fits(spark, root, first, runs, every_seconds)
    before = Window.partitionBy("machine_id", "method").orderBy("run")  # a row per run, however many readings there are
    at = lambda run: F.timestamp_add("SECOND", run * every_seconds, ntz(first))
    shifts = {"min_temp": "min_temp_shift", "max_temp": "max_temp_shift", "min_humidity": "min_humidity_shift",
              "max_humidity": "max_humidity_shift"}
    return fits.select(at(F.col("run")).alias("as_of"), "machine_id", "method", at(F.lag("run").over(before)).alias("previous_as_of"),
                       *[(F.col(c) - F.lag(c).over(before)).alias(name) for c, name in shifts.items()])
