"""Incremental publish of landing files in arrival order, restartable at any batch.

Deliveries (one row per file arrival) are grouped into one batch per calendar day of
arrival and processed in time order. Each batch inserts only rows not yet published, then records
its arrival ids in a commit table. Every batch is its own audited run; the audit rows are appended
in one commit when the loop ends. A restarted job skips committed arrivals. If it stopped after
writing a batch but before committing it, the batch runs again and inserts nothing twice, because
pending rows are compared with the rows already published (only in the months they fall in).

The rows of all pending files are read, cleansed and compared once, and staged by the day that first
brings them. The loop then runs two small jobs per batch: it appends the day's rows and commits its
arrivals. What reaches the driver is bounded: the pending days with their row counts, and the months.
"""

from __future__ import annotations

import datetime as dt
import uuid as uuidlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.constants import (
    DATA_COLUMNS,
    DEST_DATAFRAME,
    DEST_PARQUET,
    PROCESS_NAME,
    REPORT_MONTH_COLUMN,
    STEP_LOAD,
    STEP_WRITE,
)
from salesflow.operators.transforms import with_order_time, with_report_month
from salesflow.sources import audit_tables as audit
from salesflow.sources import scratch
from salesflow.sources.published import not_published, published_schema, read_published, write_months
from salesflow.sources.tables import read_table

_DAY = "first_day"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("batch_day", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("inserted_rows", T.LongType()),
    ]
)


@dataclass
class IngestProgress:
    batches_run: int
    rows_inserted: int
    pending_after: int


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def committed_arrivals(spark: SparkSession, commit_path: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(commit_path)
    except Exception:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def ingest_by_arrival(
    spark: SparkSession,
    rows: DataFrame,
    arrivals: DataFrame,
    output_path: str,
    commit_path: str,
    tables: audit.AuditTables,
    max_batches: int | None = None,
    ntz: bool = False,
) -> IngestProgress:
    """Process pending deliveries, one arrival day per batch, at most ``max_batches``."""
    audit.ensure_audit_tables(spark, tables)
    schema = published_schema(ntz=ntz)
    deliveries = arrivals.select(
        "arrival_id", "source_file", F.to_date(F.col("arrived_at").cast("timestamp_ntz")).alias("batch_day")
    )
    done = committed_arrivals(spark, commit_path).select("arrival_id")
    pending = deliveries.join(done, "arrival_id", "left_anti")
    days = [r["batch_day"] for r in pending.select("batch_day").distinct().orderBy("batch_day").collect()]
    run = days if max_batches is None else days[:max_batches]
    if not run:
        return IngestProgress(0, 0, 0)
    start = _now()
    due = scratch.stored(pending.where(F.col("batch_day").isin(run)), "due-deliveries")
    loaded_rows, fresh_rows, staged = _stage_new_rows(spark, rows, due, output_path, ntz)
    loaded = _now()
    inserted_total = 0
    audit_rows: list[tuple] = []
    try:
        for day in run:
            run_id = str(uuidlib.uuid4())
            begun = _now()
            # A day whose files hold no new rows still commits its arrivals and audits the run, but
            # has nothing to write.
            inserted = fresh_rows.get(day, 0)
            if inserted:
                (
                    spark.read.schema(schema).parquet(f"{staged}/{_DAY}={day.isoformat()}")
                    .write.mode("append").partitionBy(REPORT_MONTH_COLUMN).parquet(output_path)
                )
            due.where(F.col("batch_day") == F.lit(day)).select(
                F.col("arrival_id").cast("bigint"), "batch_day", F.lit(run_id).alias("run_id"),
                F.lit(inserted).cast("bigint").alias("inserted_rows"),
            ).write.mode("append").parquet(commit_path)
            audit_rows += [
                (run_id, audit.process_time_text(start), audit.process_time_text(loaded), PROCESS_NAME,
                 STEP_LOAD, DEST_DATAFRAME, loaded_rows.get(day, 0), len(DATA_COLUMNS)),
                (run_id, audit.process_time_text(begun), audit.process_time_text(_now()), PROCESS_NAME,
                 STEP_WRITE, DEST_PARQUET, inserted, len(schema.fields)),
            ]
            inserted_total += inserted
    finally:
        # Each batch is its own audited run; the rows are appended in one commit at the end,
        # after the batches' data and arrival commits, even when a batch fails.
        audit.append_process_rows(spark, tables, audit_rows)
    return IngestProgress(len(run), inserted_total, len(days) - len(run))


def _stage_new_rows(
    spark: SparkSession, rows: DataFrame, due: DataFrame, output_path: str, ntz: bool
) -> tuple[dict[dt.date, int], dict[dt.date, int], str]:
    """Write the cleansed rows that the ``due`` deliveries add to the published table to a fresh
    folder, each under the first day that brings it.

    Returns the rows delivered per day, the rows added per day, and the folder.
    """
    # File names mostly follow the calendar, so their range lets the Parquet scan skip row groups
    # that hold other files.
    span = due.agg(F.min("source_file").alias("first"), F.max("source_file").alias("last")).first()
    rows = rows.where(F.col("source_file").between(F.lit(span["first"]), F.lit(span["last"])))
    per_file = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    per_day = due.select("batch_day", "source_file").distinct().join(per_file, "source_file")
    loaded = {r[0]: int(r[1]) for r in per_day.groupBy("batch_day").agg(F.sum("rows")).collect()}

    first_day = due.groupBy("source_file").agg(F.min("batch_day").alias(_DAY))
    arrived = rows.join(first_day, "source_file").groupBy(*DATA_COLUMNS).agg(F.min(_DAY).alias(_DAY))
    arrived = scratch.stored(with_report_month(with_order_time(arrived, ntz=ntz)), "arrived-rows")
    months = [r[0] for r in arrived.select(REPORT_MONTH_COLUMN).distinct().collect()]
    fresh = not_published(spark, arrived, output_path, published_schema(ntz=ntz), months=months)
    staged = scratch.new_folder(spark, "new-rows")
    write_months(fresh, staged, partition_column=_DAY)
    added = spark.read.parquet(staged).groupBy(_DAY).count().collect() if loaded else []
    return loaded, {r[0]: int(r[1]) for r in added}, staged


def incremental_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landing files batch by batch in arrival order; returns the final table."""
    output = scratch.new_folder(spark, "published")
    commits = scratch.new_folder(spark, "commits")
    ingest_by_arrival(
        spark,
        read_table(spark, tables_dir, "order_rows"),
        read_table(spark, tables_dir, "file_arrivals"),
        output,
        commits,
        audit.fresh_audit_tables(spark),
    )
    return read_published(spark, output, published_schema(ntz=False), missing_ok=True)
