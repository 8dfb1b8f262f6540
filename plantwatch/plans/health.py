"""Fleet health: how often each machine's readings are flagged, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.sources import tables


def daily_health(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Per machine and send day: readings stored and anomaly log rows per method.

    Both sides are partially aggregated before their shuffle, so a busy
    machine costs no more than a quiet one; the two small per-day tables
    are then joined. Rows without a send time have no day and are left out.
    """
    day = F.to_date("sent_time").alias("day")
    stored = (readings.filter(F.col("sent_time").isNotNull()).groupBy("machine_id", day)
              .agg(F.count("*").alias("readings")))
    flagged = (log.filter(F.col("sent_time").isNotNull()).groupBy("machine_id", day)
               .agg(F.count(F.when(F.col("method") == "quantile", 1)).alias("quantile_anomalies"),
                    F.count(F.when(F.col("method") == "iqr", 1)).alias("iqr_anomalies")))
    joined = stored.join(flagged, ["machine_id", "day"], "full")
    return joined.select("machine_id", "day",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("readings", "quantile_anomalies", "iqr_anomalies")])


def machine_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily reading and anomaly counts for every machine."""
    return daily_health(tables.readings(spark, root), tables.anomaly_log(spark, root))
