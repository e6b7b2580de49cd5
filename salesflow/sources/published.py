"""The published table: cleansed order rows as Parquet, one folder per report month.

Rows without a month land in Spark's default partition folder and read back as NULL. With
adaptive execution on, the writers rebalance on the partition column before writing, so each
task writes few month folders and a month too large for one task is split into several files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.constants import DATA_COLUMNS, ORDER_TIME_COLUMN, REPORT_MONTH_COLUMN


def published_schema(ntz: bool = True, columns: Sequence[str] = DATA_COLUMNS) -> T.StructType:
    """Schema of the published table: the raw text columns, the order time, the month."""
    ts = T.TimestampNTZType() if ntz else T.TimestampType()
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField(ORDER_TIME_COLUMN, ts), T.StructField(REPORT_MONTH_COLUMN, T.StringType())]
    )


def read_published(
    spark: SparkSession, path: str, schema: T.StructType | None = None, missing_ok: bool = False
) -> DataFrame:
    """The published table; an explicit schema lets an empty output read back too.

    With ``missing_ok`` a folder that does not exist yet reads as an empty table.
    """
    schema = schema or published_schema()
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_months(
    spark: SparkSession, path: str, months: Sequence[str], schema: T.StructType | None = None
) -> DataFrame:
    """Only the given months; the filter on the partition column prunes the other folders."""
    return read_published(spark, path, schema).where(F.col(REPORT_MONTH_COLUMN).isin(list(months)))


def write_months(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    dynamic: bool = False,
    partition_column: str = REPORT_MONTH_COLUMN,
) -> int:
    """Write ``df`` partitioned by month and return the number of rows written.

    ``overwrite`` replaces the whole folder; with ``dynamic`` only the months present in
    ``df`` are replaced. A missing partition column is rejected before anything is deleted.
    """
    if partition_column not in df.columns:
        raise ValueError(f"partition column {partition_column!r} is missing")
    observed = Observation()
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    # Rebalancing on the month needs adaptive execution to split a large month over several
    # tasks; without it the hint would put each month in a single task, so it is skipped.
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    if adaptive:
        counted = counted.hint("rebalance", partition_column)
    writer = counted.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_column).parquet(path)
    try:
        return int(observed.get["rows"])
    except Exception:
        # An input with no partitions runs no task, so no metric is reported; it is empty
        # or tiny, and counting it directly is cheap.
        return int(df.count())


def in_months(months: Sequence[str | None]) -> Column:
    """True for rows of ``months``, where None stands for the rows without a month."""
    named = F.col(REPORT_MONTH_COLUMN).isin([m for m in months if m is not None])
    return named | F.col(REPORT_MONTH_COLUMN).isNull() if None in months else named


def replace_months(rows: DataFrame, path: str, months: Sequence[str | None]) -> None:
    """Make ``rows`` the whole content of ``months``; other months keep their files.

    ``rows`` must be stored elsewhere, since they are read twice.
    """
    write_months(rows, path, dynamic=True)
    full = {r[0] for r in rows.select(REPORT_MONTH_COLUMN).distinct().collect()}
    for month in set(months) - full:
        # A month without rows is overwritten with an empty file, since writing by month
        # leaves months alone that the written rows do not have.
        name = "__HIVE_DEFAULT_PARTITION__" if month is None else month
        empty = rows.limit(0).drop(REPORT_MONTH_COLUMN)
        empty.write.mode("overwrite").parquet(f"{path}/{REPORT_MONTH_COLUMN}={name}")


def not_published(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    schema: T.StructType | None = None,
    key: Sequence[str] = DATA_COLUMNS,
    months: Sequence[str | None] | None = None,
) -> DataFrame:
    """The rows of ``new_rows`` whose key values are not in the published table, NULL equal to NULL.

    When ``months`` lists the months the new rows can fall in (the month follows from the order
    date, part of the key), only those partitions of the table are read for the comparison.
    """
    existing = read_published(spark, path, schema or published_schema(), missing_ok=True)
    if months is not None:
        existing = existing.where(in_months(months))
    existing = existing.select(*[F.col(c).alias(f"__old_{c}") for c in key])
    cond = None
    for c in key:
        term = new_rows[c].eqNullSafe(existing[f"__old_{c}"])
        cond = term if cond is None else cond & term
    return new_rows.join(existing, cond, "left_anti")


def insert_new_rows(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    schema: T.StructType | None = None,
    key: Sequence[str] = DATA_COLUMNS,
    months: Sequence[str | None] | None = None,
) -> int:
    """Append to the published table only rows whose key values are not there yet.

    Existing files are never rewritten; the new rows are appended into their month folders.
    The new rows are deduplicated first, so running the same merge twice inserts nothing the
    second time. ``months`` is that of ``not_published``.
    """
    schema = schema or published_schema()
    fresh = not_published(spark, new_rows.dropDuplicates(list(key)), path, schema, key, months)
    return write_months(fresh.select(*schema.fieldNames()), path, mode="append")


def month_diff(published: DataFrame, batch: DataFrame, key: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Per month: published rows, batch rows, rows in both, only published, only batch.

    Both sides are reduced to distinct (key, month) rows and matched with one full outer
    join on key and month, NULL equal to NULL.
    """
    left = published.select(*key, REPORT_MONTH_COLUMN).dropDuplicates().withColumn("__p", F.lit(1))
    right = (
        batch.select(*[F.col(c).alias(f"__b_{c}") for c in key], F.col(REPORT_MONTH_COLUMN).alias("__b_month"))
        .dropDuplicates()
        .withColumn("__b", F.lit(1))
    )
    cond = left[REPORT_MONTH_COLUMN].eqNullSafe(right["__b_month"])
    for c in key:
        cond = cond & left[c].eqNullSafe(right[f"__b_{c}"])
    joined = left.join(right, cond, "full_outer")
    month = F.coalesce(F.col(REPORT_MONTH_COLUMN), F.col("__b_month"))
    in_p = F.col("__p").isNotNull()
    in_b = F.col("__b").isNotNull()
    return joined.groupBy(month.alias(REPORT_MONTH_COLUMN)).agg(
        F.count_if(in_p).cast("bigint").alias("published_rows"),
        F.count_if(in_b).cast("bigint").alias("batch_rows"),
        F.count_if(in_p & in_b).cast("bigint").alias("common_rows"),
        F.count_if(in_p & ~in_b).cast("bigint").alias("only_published"),
        F.count_if(~in_p & in_b).cast("bigint").alias("only_batch"),
    )


def write_months_for_lookup(
    df: DataFrame, path: str, key: str = "order_id", values_per_file: int = 1_000_000, row_group_bytes: int = 32 << 20
) -> None:
    """Write the published table so that rows with given values of ``key`` are found without
    reading most of it.

    Files are sorted by ``key``, so a value lies in few row groups, and each row group has a Bloom
    filter of its values, sized for ``values_per_file``.
    """
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (
        df.repartitionByRange(int(n), REPORT_MONTH_COLUMN, key)
        .sortWithinPartitions(REPORT_MONTH_COLUMN, key)
        .write.mode("overwrite")
        .option(f"parquet.bloom.filter.enabled#{key}", "true")
        .option(f"parquet.bloom.filter.expected.ndv#{key}", str(values_per_file))
        .option("parquet.block.size", str(row_group_bytes))
        .partitionBy(REPORT_MONTH_COLUMN)
        .parquet(path)
    )


def find_rows(
    spark: SparkSession, path: str, values: Sequence[str], key: str = "order_id", schema: T.StructType | None = None
) -> DataFrame:
    """Published rows whose ``key`` is one of ``values``, in whatever month.

    Each value is an equality that Parquet checks against a row group's range and Bloom filter.
    """
    wanted = F.lit(False)
    for value in values:
        wanted = wanted | (F.col(key) == F.lit(value))
    return read_published(spark, path, schema).where(wanted)
