"""Maintaining the published table: merge new rows, compact month partitions, erase customers' data."""

from __future__ import annotations

import datetime as dt
import uuid as uuidlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.constants import DATA_COLUMNS, DEST_PARQUET, PROCESS_NAME, REPORT_MONTH_COLUMN, STEP_WRITE
from salesflow.operators.transforms import cleanse
from salesflow.sources import audit_tables as audit
from salesflow.sources.published import (
    in_months,
    insert_new_rows,
    published_schema,
    read_published,
    replace_months,
    write_months,
)
from salesflow.sources.scratch import stored

STEP_INSERT = "insert new rows"
STEP_COMPACT = "compact months"
STEP_ERASE = "erase orders"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def merge_new_rows(
    spark: SparkSession,
    rows: DataFrame,
    published_path: str,
    tables: audit.AuditTables,
    run_id: str | None = None,
    ntz: bool = True,
) -> int:
    """Cleanse ``rows`` and insert those not yet published; log the inserted count.

    Published files are never rewritten or deleted, and a rerun inserts nothing.
    """
    run_id = run_id or str(uuidlib.uuid4())
    audit.ensure_audit_tables(spark, tables)
    start = _now()
    batch = cleanse(rows.select(*DATA_COLUMNS), DATA_COLUMNS, ntz=ntz)
    inserted = insert_new_rows(spark, batch, published_path, published_schema(ntz=ntz))
    audit.append_process_rows(spark, tables, [(
        run_id, audit.process_time_text(start), audit.process_time_text(_now()), PROCESS_NAME,
        STEP_INSERT, DEST_PARQUET, inserted, len(batch.columns),
    )])
    return inserted


def write_published(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    tables: audit.AuditTables,
    run_id: str | None = None,
    dynamic: bool = False,
) -> int:
    """Write a cleansed table by month (replacing the folder, or only its months when
    ``dynamic``) and log the write step with the written row count."""
    run_id = run_id or str(uuidlib.uuid4())
    audit.ensure_audit_tables(spark, tables)
    start = _now()
    written = write_months(df, path, dynamic=dynamic)
    audit.append_process_rows(spark, tables, [(
        run_id, audit.process_time_text(start), audit.process_time_text(_now()), PROCESS_NAME,
        STEP_WRITE, DEST_PARQUET, written, len(df.columns),
    )])
    return written


def rewrite_months(
    spark: SparkSession, table: str, new_location: str, target_file_bytes: int = 128 * 1024 * 1024
) -> int:
    """Compact a partitioned catalog table into evenly sized files per month.

    The rows are rewritten into ``new_location`` first; only then is the table pointed at
    it, so readers of the table see either the old files or the complete new ones.
    """
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size, None)
    spark.conf.set(size, str(target_file_bytes))
    try:
        written = write_months(spark.table(table), new_location)
    finally:
        if before is None:
            spark.conf.unset(size)
        else:
            spark.conf.set(size, before)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {audit.sql_string(new_location)}")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return written


def _take_out(gone: DataFrame, kept: DataFrame, path: str) -> int:
    """Rewrite the months of the ``gone`` rows with what is ``kept`` of them; the number of rows gone."""
    counts = gone.groupBy(REPORT_MONTH_COLUMN).count().collect()
    if counts:
        months = [r[REPORT_MONTH_COLUMN] for r in counts]
        replace_months(stored(kept.where(in_months(months)), "kept-rows"), path, months)
    return sum(r["count"] for r in counts)


def erase_orders(
    spark: SparkSession,
    path: str,
    order_ids: Sequence[str],
    tables: audit.AuditTables,
    run_id: str | None = None,
    ntz: bool = True,
) -> int:
    """Erase the given orders and every other row with one of their addresses; log how many rows went.

    Only months that hold such rows are rewritten. The orders themselves go last: until then they
    name the addresses, so a run that stops halfway can be repeated and misses nothing.
    """
    run_id = run_id or str(uuidlib.uuid4())
    audit.ensure_audit_tables(spark, tables)
    start = _now()
    rows = read_published(spark, path, published_schema(ntz=ntz))
    requested = F.coalesce(F.col("order_id").isin(list(order_ids)), F.lit(False))
    addresses = rows.where(requested).select(F.col("purchase_address").alias("address")).distinct()
    same_customer = (F.col("purchase_address") == F.col("address")) & ~requested
    erased = _take_out(
        rows.join(addresses, same_customer, "left_semi"), rows.join(addresses, same_customer, "left_anti"), path
    )
    rows = read_published(spark, path, published_schema(ntz=ntz))
    erased += _take_out(rows.where(requested), rows.where(~requested), path)
    audit.append_process_rows(spark, tables, [(
        run_id, audit.process_time_text(start), audit.process_time_text(_now()), PROCESS_NAME,
        STEP_ERASE, DEST_PARQUET, erased, len(rows.columns),
    )])
    return erased
