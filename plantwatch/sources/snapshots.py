"""A Parquet table replaced atomically by writing immutable versions.

Each write goes to a new folder and never touches older ones. A version
counts once its commit mark is written, after the data write has
committed, and readers take the highest marked version, so a failed or
half-written run leaves the table exactly as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.sources.marks import Marks, fresh_folder


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.marks = Marks(spark, f"{self.path}/commits")

    def latest(self) -> DataFrame | None:
        """The current table, or None before the first commit."""
        newest = self.marks.newest()
        return self.spark.read.parquet(newest[1]) if newest else None

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it as read back."""
        newest = self.marks.newest()
        version = newest[0] + 1 if newest else 1
        target = fresh_folder(f"{self.path}/data", f"v={version:08d}-")
        df.write.mode("errorifexists").parquet(target)
        self.marks.add(version, target)
        return self.spark.read.parquet(target)
