"""Check stored tables against their declared rules.

Repeated values are found with a partially aggregated count per value,
so a value repeated many times never gathers its rows in one task; the
(usually tiny) set of repeated values is then joined back to list every
offending row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _violation(df: DataFrame, table: str, row_id, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), row_id.cast("bigint").alias("row_id"), F.lit(rule).alias("rule"))


def _repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    dupes = present.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select(*keys)
    return present.join(dupes, keys, "left_semi")


def id_rules(df: DataFrame, table: str) -> DataFrame:
    """id_null and id_repeated rows of one table."""
    nulls = _violation(df.filter(F.col("id").isNull()), table, F.col("id"), "id_null")
    repeats = _violation(_repeated(df, ["id"]), table, F.col("id"), "id_repeated")
    return nulls.unionByName(repeats)


def conform_violations(readings: DataFrame, ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Every breaking row and rule across the three stored tables."""
    out = id_rules(readings, "sensor_data")
    out = out.unionByName(_violation(readings.filter(F.col("machine_id").isNull()), "sensor_data",
                                     F.col("id"), "machine_null"))
    out = out.unionByName(id_rules(ranges, "anomaly_range"))
    out = out.unionByName(_violation(_repeated(ranges, ["machine_id", "method"]), "anomaly_range",
                                     F.col("id"), "key_repeated"))
    return out.unionByName(id_rules(log, "anomaly_log"))
