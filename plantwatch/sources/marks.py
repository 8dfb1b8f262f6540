"""Commit marks: a small table recording which writes finished, and where.

Spark's own ``_SUCCESS`` files are hidden from file listings, and writers
here never delete or overwrite anything, so each finished write records
one row (its key and the folder it wrote) in a marks table next to the
data, only after the data write has committed. Every mark, and every
attempt's data, goes to a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession, functions as F


def fresh_folder(parent: str, prefix: str) -> str:
    """A new, never used folder name below ``parent``."""
    return f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex[:16]}"


class Marks:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _key_folder(self, key: int | str) -> str:
        return f"{self.path}/key={key}"

    def add(self, key: int | str, location: str) -> None:
        (self.spark.range(1).select(F.lit(str(key)).alias("mark"), F.lit(location).alias("location"))
         .coalesce(1).write.mode("errorifexists").parquet(fresh_folder(self._key_folder(key), "mark-")))

    def _read(self, path: str) -> dict[str, str]:
        try:
            rows = (self.spark.read.option("recursiveFileLookup", "true").parquet(path).groupBy("mark")
                    .agg(F.min("location").alias("location")).collect())
        except AnalysisException:
            return {}
        return {r.mark: r.location for r in rows}

    def location(self, key: int | str) -> str | None:
        """The folder a finished key wrote, or None; reads only that key's marks."""
        return self._read(self._key_folder(key)).get(str(key))

    def named(self) -> dict[str, str]:
        """Finished keys and the folder each wrote (the first one, if written twice)."""
        return self._read(self.path)

    def locations(self) -> dict[int, str]:
        """As :meth:`named`, for integer keys such as versions and batch ids."""
        return {int(k): v for k, v in self.named().items()}

    def newest(self) -> tuple[int, str] | None:
        """The highest of the keys 1, 2, 3, ... and its folder, if keys are marked in that order.

        Only a few keys are looked up: doubling steps pass the highest one, halving steps return to it.
        """
        top, folder, step = 0, None, 1
        while found := self.location(top + step):
            top, folder, step = top + step, found, 2 * step
        while step > 1:
            step //= 2
            if found := self.location(top + step):
                top, folder = top + step, found
        return (top, folder) if folder else None
