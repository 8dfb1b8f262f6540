"""Read a table over JDBC in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str = "id",
              num_partitions: int = 64, properties: dict[str, str] | None = None,
              where: str | None = None) -> DataFrame:
    """Read ``table`` (optionally filtered by ``where``) as ``num_partitions`` range scans.

    The column's bounds come from one small pushed-down query; Spark then
    issues one range query per partition, so no single connection reads
    the whole table. Timestamps without a zone stay naive.
    """
    props = dict(properties or {})
    source = f"(SELECT * FROM {table} WHERE {where}) AS src" if where else table
    limits = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}")
              .load().first())
    reader = (spark.read.format("jdbc").options(url=url, **props)
              .option("dbtable", source).option("preferTimestampNTZ", "true"))
    if limits is None or limits["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(limits["lo"])).option("upperBound", str(int(limits["hi"]) + 1))
            .option("numPartitions", str(num_partitions)).load())


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Write ``df`` with batched inserts from every partition."""
    (df.write.format("jdbc").options(url=url, **(properties or {}))
     .option("dbtable", table).option("batchsize", str(batch_size)).mode(mode).save())
