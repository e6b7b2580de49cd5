"""A quality profile of all landed rows that is kept current file by file.

For each file the store holds its row count and, per column, its NULLs, a theta sketch of its distinct
values and, for number columns, a KLL sketch of its numbers. Sketches of different files merge, so
the profile of everything comes from a few kilobytes per file, and no row is read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.constants import DATA_COLUMNS
from salesflow.sources.published import read_published

NUMBER_COLUMNS = ("quantity_ordered", "price_each")
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
# Sketch sizes: about 0.8 % standard error of distinct values, 0.4 % of a value's rank.
THETA_LOG_SIZE, KLL_SIZE = 14, 800


def _store_schema(columns: Sequence[str], numbers: Sequence[str]) -> str:
    per_column = [f"nulls_{c} long, distinct_{c} binary" for c in columns]
    return ", ".join(["source_file string, rows long", *per_column, *[f"numbers_{c} binary" for c in numbers]])


def _stored(spark: SparkSession, path: str, columns: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    schema = spark.createDataFrame([], _store_schema(columns, numbers)).schema
    return read_published(spark, path, schema, missing_ok=True)


def profile_new_files(
    rows: DataFrame, store: str, columns: Sequence[str] = DATA_COLUMNS, numbers: Sequence[str] = NUMBER_COLUMNS
) -> None:
    """Add the files in ``rows`` to the profile at ``store``, except those that it has already.

    Files are told apart by ``source_file``. Each is stored whole, in a row of its own, so a run that
    stops midway is simply repeated.
    """
    known = _stored(rows.sparkSession, store, columns, numbers).select("source_file")
    new = rows.select("source_file").distinct().join(known, "source_file", "left_anti")

    def number(c: str):
        return F.when(F.col(c).rlike(PLAIN_NUMBER), F.col(c).try_cast("double"))

    figures = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        figures += [F.count_if(F.col(c).isNull()).alias(f"nulls_{c}"), F.theta_sketch_agg(c, THETA_LOG_SIZE).alias(f"distinct_{c}")]
    figures += [F.kll_sketch_agg_double(number(c), KLL_SIZE).alias(f"numbers_{c}") for c in numbers]
    rows.join(new, "source_file", "left_semi").groupBy("source_file").agg(*figures).write.mode("append").parquet(store)


def read_profile(
    spark: SparkSession, store: str, columns: Sequence[str] = DATA_COLUMNS, numbers: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """``column_name, rows, nulls, distinct_values, median`` over all files profiled so far.

    Distinct values and medians are estimates; the median is NULL for columns without numbers.
    """
    merged = _stored(spark, store, columns, numbers).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        *[F.coalesce(F.sum(f"nulls_{c}"), F.lit(0)).alias(f"nulls_{c}") for c in columns],
        *[F.theta_union_agg(f"distinct_{c}", THETA_LOG_SIZE).alias(f"distinct_{c}") for c in columns],
        *[F.kll_merge_agg_double(f"numbers_{c}", KLL_SIZE).alias(f"numbers_{c}") for c in numbers],
    )

    def median(c: str):
        if c not in numbers:
            return F.lit(None).cast("double")
        sketch = F.col(f"numbers_{c}")
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))

    lines = [
        F.struct(
            F.lit(c).alias("column_name"), "rows", F.col(f"nulls_{c}").alias("nulls"),
            F.theta_sketch_estimate(f"distinct_{c}").alias("distinct_values"), median(c).alias("median"),
        )
        for c in columns
    ]
    return merged.select(F.inline(F.array(*lines)))
