"""Physical plans: pushed filters, pruned columns, one scan per fit, no Python in decoding."""

import contextlib
import io
import re

from plantwatch.operators import bounds as B
from plantwatch.plans import fitting
from plantwatch.sources import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_lookback_reaches_the_scan(spark, sf001):
    assert "GreaterThanOrEqual(sent_time,2026-03-14" in plan(fitting.lookback_filter(spark, sf001))


def test_sketched_fit_scans_readings_once(spark, sf001):
    fit = B.fit_bounds(B.lookback(tables.readings(spark, sf001), "2026-03-15"), "2026-03-15", exact=False)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan(fit), re.M)) == 1


def test_exact_fit_is_stored_once_for_all_who_read_it(spark, sf0001):
    fit = B.fit_bounds(tables.readings(spark, sf0001), "2026-03-15", exact=True)
    assert "Scan parquet" not in plan(fit)
