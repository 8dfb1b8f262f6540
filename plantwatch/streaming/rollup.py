"""Minute, hour and day summaries of readings that late readings correct.

Each micro-batch is summarised by minute and merged into the stored minutes of the days it touches; hours
and days follow from the minutes. The result for these days is written anew, and a small table notes which batch holds
each day's newest rows. Counts, extremes and sums merge in any order, so neither the order of the readings nor
the cut into batches changes a summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plantwatch import schemas
from plantwatch.functions.numeric import is_finite
from plantwatch.streaming.sinks import BatchTable, read_stream, run_available

LEVELS = ("minute", "hour", "day")
#: Column names of each measure's summary: values, smallest, largest, mean.
MEASURES = {"temperature": ("temp_values", "min_temp", "max_temp", "mean_temp"),
            "humidity": ("hum_values", "min_humidity", "max_humidity", "mean_humidity")}
#: Values below this are added up as decimals, which is exact in any order; larger ones as floating-point numbers.
EXACT_BELOW = 1e12
_KEY = ["machine_id", "start"]


def _summaries(rows: DataFrame, level: str, first: bool) -> DataFrame:
    """Summaries at ``level`` of readings, if ``first``, or of finer summaries."""
    merged: list[Column] = [(F.count("*") if first else F.sum("readings")).alias("readings")]
    for measure, (values, least, most, _) in MEASURES.items():
        if first:
            x = F.when(is_finite(F.col(measure)), F.col(measure))
            small = F.abs(x) < EXACT_BELOW
            inputs = F.when(x.isNotNull(), 1).otherwise(0), x, x, F.when(small, x).cast("decimal(28,15)"), F.when(~small, x)
        else:
            inputs = tuple(map(F.col, (values, least, most, f"{measure}_sum", f"{measure}_rest")))
        n, low, high, exact, rest = inputs
        merged += [F.sum(n).alias(values), F.min(low).alias(least), F.max(high).alias(most),
                   F.sum(exact).cast("decimal(38,15)").alias(f"{measure}_sum"), F.sum(rest).alias(f"{measure}_rest")]
    start = F.date_trunc(level, F.col("sent_time" if first else "start")).cast("timestamp_ntz")
    return rows.groupBy("machine_id", start.alias("start")).agg(*merged)


class RollupSink:
    """Stored summaries below ``path``. Batches come in the order of their ids, from 0 on without gaps."""

    def __init__(self, spark: SparkSession, path: str):
        self.summaries = BatchTable(spark, f"{path.rstrip('/')}/summaries")
        self.newest = BatchTable(spark, f"{path.rstrip('/')}/newest")

    def _stored(self, newest: DataFrame, level: str | None = None) -> DataFrame | None:
        """The rows that ``newest`` (``day, batch_id``) points to."""
        batches = [r.batch_id for r in newest.select("batch_id").distinct().collect()]
        if not batches:
            return None
        rows = newest.sparkSession.read.parquet(*[self.summaries.marks.location(b) for b in batches])
        if level:
            rows = rows.filter(F.col("level") == level)
        return rows.join(newest, ["day", "batch_id"], "left_semi")

    def write(self, readings: DataFrame, batch_id: int) -> None:
        """Merge a batch of readings; those without a send time are left out. Writing a batch again changes nothing."""
        if self.newest.published(batch_id):
            return
        new = _summaries(readings.filter("sent_time is not null"), "minute", True).persist()
        try:
            days = new.select(F.to_date("start").alias("day")).distinct()
            before = self.newest.batch(batch_id - 1) if batch_id else None
            if batch_id and before is None:
                raise ValueError(f"{self.newest.path} does not hold batch {batch_id - 1}")
            minutes, kept = new, None
            if before is not None:
                kept = before.join(days, "day", "left_anti")
                stored = self._stored(before.join(days, "day", "left_semi"), "minute")
                if stored is not None:
                    minutes = _summaries(stored.select(*new.columns).unionByName(new), "minute", False)
            minutes = minutes.persist()
            levels = [minutes if level == "minute" else _summaries(minutes, level, False) for level in LEVELS]
            rows = [df.select(F.lit(level).alias("level"), F.to_date("start").alias("day"), F.lit(batch_id).alias("batch_id"), *new.columns)
                    for level, df in zip(LEVELS, levels)]
            self.summaries.publish(rows[0].union(rows[1]).union(rows[2]), batch_id)
            touched = days.select("day", F.lit(batch_id).alias("batch_id"))
            self.newest.publish(touched if kept is None else touched.unionByName(kept), batch_id)
            minutes.unpersist()
        finally:
            new.unpersist()

    def read(self) -> DataFrame:
        """All summaries as of the last batch: ``level, machine_id, start, readings`` and each measure's columns."""
        last = max(self.newest.marks.locations(), default=None)
        if last is None:
            raise FileNotFoundError(f"nothing published at {self.newest.path}")
        rows = self._stored(self.newest.batch(last))
        if rows is None:  # no reading had a send time
            rows = self.summaries.batch(last)
        columns = []
        for measure, (values, least, most, mean) in MEASURES.items():
            total = F.coalesce(F.col(f"{measure}_sum").cast("double"), F.lit(0.0)) + F.coalesce(f"{measure}_rest", F.lit(0.0))
            columns += [values, least, most, F.when(F.col(values) > 0, total / F.col(values)).alias(mean)]
        return rows.select("level", *_KEY, "readings", *columns)


def run_rollup(spark: SparkSession, source: str, sink: RollupSink, checkpoint: str, max_files: int | None = None) -> None:
    """Summarise every reading available now, resuming from ``checkpoint``."""
    readings = read_stream(spark, source, schemas.READINGS, max_files)
    run_available(readings.writeStream.foreachBatch(sink.write).option("checkpointLocation", checkpoint))
