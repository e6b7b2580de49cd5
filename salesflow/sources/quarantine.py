"""Quarantine tables: rows set aside by a run, kept whole, tagged with the run id so they
can be fixed and replayed. Each quarantine is a Parquet folder partitioned by run id, so
reading one run's rows prunes every other run's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quarantine(df: DataFrame, path: str, run_id: str) -> DataFrame:
    """Write ``df`` to the quarantine at ``path`` under ``run_id``; returns that run's rows.

    Rerunning with the same run id replaces that run's rows instead of doubling them.
    """
    (
        df.withColumn("uuid", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("uuid")
        .parquet(path)
    )
    return read_quarantine(df.sparkSession, path, run_id, df.schema)


def quarantine_runs(df: DataFrame, path: str) -> DataFrame:
    """Write rows of many runs, told apart by their ``uuid``, to the quarantine at ``path``; returns
    what it holds of them. Runs written again are replaced."""
    (
        df.hint("rebalance", "uuid")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("uuid")
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_quarantine(
    spark: SparkSession, path: str, run_id: str, schema: T.StructType
) -> DataFrame:
    """One run's quarantined rows (``schema`` without the run id column)."""
    full = T.StructType(list(schema.fields) + [T.StructField("uuid", T.StringType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        df = spark.createDataFrame([], full)
    return df.where(F.col("uuid") == F.lit(run_id)).drop("uuid")
