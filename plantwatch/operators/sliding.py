"""Exact quantiles over many overlapping windows, from counts that the windows share.

A schedule that refits the last day every five minutes uses each reading in 288 fits. Copying it
to each would multiply the data, so every reading is counted once, in its own slot of time:

1. Sketches give each machine value edges, which cut its values into bins. Counts per slot and bin are small
   whatever the number of readings.
2. Adding up the slots of a window tells in which bin each wanted rank lies, and at which place in it.
3. Only the values of those bins are looked at, a bin and a stretch of the schedule at a time.

A stretch is as long as a window, so a reading takes part in two at most. A machine with most of
the readings is spread over its bins and stretches.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from plantwatch.functions.numeric import is_finite
from plantwatch.functions.times import as_datetime, epoch_micros, ntz
from plantwatch.session import work_path

KEY = "machine_id"
#: Bins of equal share, besides narrow ones around the wanted quantiles.
EVEN_BINS = 32
#: Rows that share a task.
TASK_ROWS = 250_000
#: Numbers of a table of runs by values that are worked on at a time.
TABLE_CELLS = 4_000_000


def _edges(values: DataFrame, probs: Sequence) -> tuple[DataFrame, int]:
    """``machine_id, measure, edges`` with ascending values, and how many edges there are."""
    wanted = [float(p) for p in probs]
    shares = sorted({i / EVEN_BINS for i in range(1, EVEN_BINS)}
                    | {p * f for p in wanted for f in (0.5, 2) if 0 < p < 0.1} | {1 - (1 - p) * f for p in wanted for f in (0.5, 2) if 0.9 < p < 1})
    edges = values.filter("value is not null").groupBy(KEY, "measure").agg(F.percentile_approx("value", shares, 1000).alias("edges"))
    return edges, len(shares)


def _grouped(frame: pd.DataFrame, columns: list[str]):
    return frame.groupby(columns, sort=False, dropna=False).indices.items()


def _locate(probs: Sequence[Fraction], slots: int, runs: int, bins: int):
    """For every run and quantile of a machine's stretch: the bin that holds it and its place there."""
    def locate(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        columns = {c: frame[c].to_numpy() for c in frame.columns}
        for (machine, measure, stretch), rows in _grouped(frame, [KEY, "measure", "stretch"]):
            first = int(stretch) * slots
            counts = np.zeros((2 * slots + 1, bins + 1), np.int64)  # bin 0 counts values that take no part
            np.add.at(counts, (columns["slot"][rows] - first + 1, columns["bin"][rows]), columns["n"][rows])
            sums = counts.cumsum(0)
            inside = sums[slots:2 * slots] - sums[:slots]
            run = np.flatnonzero((inside.sum(1) > 0) & (first + np.arange(slots) < runs))
            reached = inside[run, 1:].cumsum(1)
            n = reached[:, -1]
            for place, p in enumerate(probs):
                rank = np.maximum(1, -(-n * p.numerator // p.denominator))
                at = (reached < rank[:, None]).sum(1)
                before = np.where(at > 0, reached[np.arange(len(run)), np.maximum(at - 1, 0)], 0)
                found.append(pd.DataFrame({KEY: machine, "measure": measure, "stretch": stretch, "run": first + run, "place": place,
                                           "bin": np.where(n > 0, at + 1, 0), "rank": rank - before}))
        return pd.concat(found) if found else pd.DataFrame(columns=[KEY, "measure", "stretch", "run", "place", "bin", "rank"])
    return locate


def _pick(slots: int):
    """The value at each wanted place of a bin."""
    def pick(wanted: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        by = [KEY, "measure", "stretch", "bin"]
        parts = dict(_grouped(values, by)) if len(values) else {}
        picked = np.full(len(wanted), np.nan)
        slot, value, n = (values[c].to_numpy() for c in ("slot", "value", "n"))
        run, rank = wanted["run"].to_numpy(), wanted["rank"].to_numpy()
        for cell, asks in _grouped(wanted, by) if len(wanted) else ():
            rows = parts[cell]
            rows = rows[np.argsort(value[rows], kind="stable")]
            for some in np.array_split(asks, -(-len(asks) * len(rows) // TABLE_CELLS)):
                first = run[some, None]
                reached = np.where((slot[rows] >= first) & (slot[rows] < first + slots), n[rows], 0).cumsum(1)
                picked[some] = value[rows[(reached < rank[some, None]).sum(1)]]
        return wanted[[KEY, "measure", "run", "place"]].assign(value=picked)
    return pick


def sliding_quantiles(readings: DataFrame, measures: Sequence[str], probs: Sequence, first: str | datetime, runs: int,
                      every_seconds: int = 300, window_seconds: int = 86400, time_col: str = "sent_time") -> DataFrame:
    """``machine_id, run`` and ``<measure>_q<i>`` per measure and probability, exact.

    Run ``i`` looks at the readings sent in the ``window_seconds`` before ``first`` plus ``i`` times ``every_seconds``. It has a
    row for each machine with a reading there. A quantile is the smallest finite value with at least
    that share of the finite values at or below it, and null without any. The window is a multiple of the interval.
    """
    slots, rest = divmod(window_seconds, every_seconds)
    if rest:
        raise ValueError("the window must be a multiple of the interval")
    start = as_datetime(first) - timedelta(seconds=window_seconds)
    end = as_datetime(first) + timedelta(seconds=every_seconds * (runs - 1))
    since = epoch_micros(F.col(time_col)) - epoch_micros(ntz(start))
    pairs = F.array(*[F.struct(F.lit(i).alias("measure"), F.when(is_finite(F.col(m)), F.col(m) + 0.0).alias("value"))
                      for i, m in enumerate(measures)])
    values = (readings.filter((F.col(time_col) >= ntz(start)) & (F.col(time_col) < ntz(end)) & F.col(KEY).isNotNull())
              .select(KEY, F.floor(since / (every_seconds * 1_000_000)).cast("int").alias("slot"), F.inline(pairs)))
    edges, n_edges = _edges(values, probs)
    path = work_path(readings.sparkSession, "edges")
    edges.write.parquet(path)  # a row per machine and measure; with its size known, readings need not move to meet it
    edges = readings.sparkSession.read.schema(edges.schema).parquet(path)
    below = F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    entries = (values.groupBy(KEY, "measure", "slot", "value").agg(F.count("*").alias("n")).join(edges, [KEY, "measure"], "left")
               .select(KEY, "measure", "slot", F.when(F.col("value").isNull(), 0).otherwise(below + 1).alias("bin"), "value", "n")
               .checkpoint())

    # Stretch k has the runs from k * slots on; a run looks at its own slot and the slots - 1 behind it.
    last = (runs - 1) // slots
    stretches = F.sequence(F.greatest(F.floor((F.col("slot") - slots + 1) / slots).cast("int"), F.lit(0)),
                           F.least(F.floor(F.col("slot") / slots).cast("int"), F.lit(last)))
    spread = entries.withColumn("stretch", F.explode(stretches))
    task = lambda count, *by: F.pmod(F.xxhash64(*by), F.lit(max(1, -(-count // TASK_ROWS)))).alias("task")
    counts = spread.groupBy(KEY, "measure", "stretch", "slot", "bin").agg(F.sum("n").alias("n"), F.count("*").alias("entries")).checkpoint()
    exact = [Fraction(str(p)) for p in probs]
    located = (counts.drop("entries").groupBy(task(counts.count(), KEY, "measure", "stretch"))
               .applyInPandas(_locate(exact, slots, runs, n_edges + 2),
                              f"{KEY} string, measure int, stretch int, run int, place int, bin int, rank long").checkpoint())
    cell = [KEY, "measure", "stretch", "bin"]
    wanted = located.filter("bin > 0")
    cells = wanted.select(*cell).distinct()
    needed = spread.join(cells, cell, "left_semi")
    # The places asked for depend on the schedule alone, the values to look at grow with the readings.
    n_needed = counts.join(cells, cell, "left_semi").agg(F.coalesce(F.sum("entries"), F.lit(0))).first()[0]
    by = task(wanted.count() + n_needed, *cell)
    picked = (wanted.groupBy(by).cogroup(needed.groupBy(by))
              .applyInPandas(_pick(slots), f"{KEY} string, measure int, run int, place int, value double"))
    found = picked.unionByName(located.filter("bin = 0").select(KEY, "measure", "run", "place", F.lit(None).cast("double").alias("value")))
    return found.groupBy(KEY, "run").agg(*[
        F.max(F.when((F.col("measure") == i) & (F.col("place") == k), F.col("value"))).alias(f"{m}_q{k}")
        for i, m in enumerate(measures) for k in range(len(probs))])
