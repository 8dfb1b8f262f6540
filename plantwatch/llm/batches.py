"""Helpers for Arrow-batched work on text columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plantwatch.session import work_path

#: Text bytes that one step of a Python worker holds at a time.
SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def text_or_empty(column: str) -> Column:
    """A text column in which a null counts as an empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batches: Iterable[pa.RecordBatch], column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each; a single row is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or that name with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a fresh folder below the shared work folder and read them from there.

    Later steps start from the files, also after executors are lost.
    """
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
