"""Audit-table maintenance: ensure, batched appends, reset, and their row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.sources import audit_tables as audit


def audit_table_stats(spark: SparkSession, tables: audit.AuditTables) -> DataFrame:
    """``(table_name, row_count, column_count)`` of both audit tables."""
    out = None
    for name, table in (("process_log", tables.process_table), ("error_log", tables.error_table)):
        df = spark.table(table)
        stats = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast(T.IntegerType()).alias("column_count"),
        )
        out = stats if out is None else out.unionByName(stats)
    return out


def append_in_batches(
    spark: SparkSession,
    tables: audit.AuditTables,
    records: DataFrame,
    log: str,
    batches: int = 4,
) -> None:
    """Append ``records`` to the process or error log in ``batches`` commits.

    Records are split by a hash of their values, so every batch is a distributed write and
    the number of commits does not depend on the number of records.
    """
    split = F.abs(F.xxhash64(*[F.col(c) for c in records.columns])) % F.lit(batches)
    tagged = records.withColumn("__batch", split)
    for b in range(batches):
        part = tagged.where(F.col("__batch") == b).drop("__batch")
        if log == "process":
            audit.append_process_records(spark, tables, part)
        else:
            audit.append_error_records(spark, tables, part)
