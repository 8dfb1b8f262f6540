"""The command-line runner lists every job and runs one."""

import os
import tempfile

from plantwatch.__main__ import main


def test_run_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["run", "latest_bounds_per_method", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 2
