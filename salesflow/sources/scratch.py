"""Fresh working folders under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach, so outputs
written there by the named queries are shared, never machine-local.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed.

    A cluster must name a shared folder. Only a ``local`` session without one gets a fresh
    temporary folder, since its executors share the driver's disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            import tempfile

            sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesflow-checkpoints-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a folder all executors share")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/salesflow/{label}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back: computed once, and of known size.

    What Spark shuffled to compute them is deleted right after, not when the job ends, so a job of many
    steps needs disk for its largest step only.
    """
    spark, path = rows.sparkSession, new_folder(rows.sparkSession, label)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)


ROW = "__row"


def numbered_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with a number of its own for each in ``ROW``.

    Written once, since rows evaluated again may come in another order and get other numbers.
    """
    folder = new_folder(rows.sparkSession, "numbered-rows")
    rows.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def new_name(label: str) -> str:
    """A catalog-safe identifier unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
