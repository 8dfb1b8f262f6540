"""Stored tables as Parquet folders below one warehouse root.

Each table is read with its declared schema, so a file written with
other column types or extra columns still yields the declared shape, and
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch import schemas

TABLE_SCHEMAS = {
    "sensor_data": schemas.READINGS,
    "anomaly_range": schemas.BOUNDS,
    "anomaly_log": schemas.ANOMALY_LOG,
    "metric_samples": schemas.SAMPLES,
    "sensor_messages": schemas.MESSAGES,
    "mqtt_capture": schemas.CAPTURE,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table and cast it to its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_data")


def bounds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "anomaly_range")


def anomaly_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "anomaly_log")


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_messages")


def capture(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mqtt_capture")
