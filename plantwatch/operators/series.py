"""Chart-ready series: readings, anomaly markers and their overlays.

Time ranges are inclusive at both ends and are literals, so they reach the
Parquet scan as pushed filters; a null time never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantwatch.functions.times import ntz

FLAG_OF = {"temperature": "temp_anomaly", "humidity": "hum_anomaly"}
MARKER_SUFFIX = " (anomaly)"


def _in_range(start, end, time_col: str = "sent_time"):
    return (F.col(time_col) >= ntz(start)) & (F.col(time_col) <= ntz(end))


def measure_series(readings: DataFrame, measure: str, start, end, machine: str | None = None) -> DataFrame:
    """(time, value, machine_id) of one measure; one machine when ``machine`` is given."""
    cond = _in_range(start, end)
    if machine is not None:
        cond = cond & (F.col("machine_id") == F.lit(machine))
    return readings.filter(cond).select(F.col("sent_time").alias("time"), F.col(measure).alias("value"), "machine_id")


def anomaly_points(log: DataFrame, measure: str, start, end, machine: str | None = None) -> DataFrame:
    """(time, value, metric) markers of logged anomalies of one measure.

    One marker per log row: a reading flagged by both methods gives two.
    """
    cond = _in_range(start, end) & F.col(FLAG_OF[measure])
    if machine is not None:
        cond = cond & (F.col("machine_id") == F.lit(machine))
    return log.filter(cond).select(F.col("sent_time").alias("time"), F.col(measure).alias("value"),
                                   F.concat(F.col("machine_id"), F.lit(MARKER_SUFFIX)).alias("metric"))


def overlay(series: DataFrame, points: DataFrame) -> DataFrame:
    """A series and its markers as one (time, value, metric) set, in time order."""
    lines = series.select("time", "value", F.col("machine_id").alias("metric"))
    return lines.unionByName(points.select("time", "value", "metric")).orderBy("time")


def dashboard_panels(readings: DataFrame, log: DataFrame, start, end) -> DataFrame:
    """Every machine's readings and markers for both panels, one scan of each table."""
    pairs = F.array(*[F.struct(F.lit(m).alias("panel"), F.col(m).alias("value")) for m in FLAG_OF])
    lines = (readings.filter(_in_range(start, end))
             .select(F.col("machine_id").alias("series"), F.col("sent_time").alias("time"), F.inline(pairs)))
    marks = F.array(*[F.struct(F.lit(m).alias("panel"), F.col(m).alias("value"), F.col(f).alias("_on"))
                      for m, f in FLAG_OF.items()])
    markers = (log.filter(_in_range(start, end))
               .select(F.concat(F.col("machine_id"), F.lit(MARKER_SUFFIX)).alias("series"),
                       F.col("sent_time").alias("time"), F.inline(marks))
               .filter(F.col("_on")).drop("_on"))
    return (lines.unionByName(markers).select("panel", "series", "time", "value")
            .orderBy("panel", "series", "time"))
