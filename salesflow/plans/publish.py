"""The publish job: check, deduplicate, parse and publish order rows by month, with audit.

Steps, in order, each leaving one audit row (a process row when it succeeds, an error row
when it fails or finds a problem):

1. ``load csv from source``   - obtain the input; failure is always fatal.
2. ``check missing_columns``  - every contract column present; fatal in fail-fast mode.
3. ``check null_columns``     - NULLs are reported as a warning; rows are kept.
4. ``remove duplicate``       - repeated rows are reported (``check duplicates``) and removed.
5. ``cast order date``        - add the strictly parsed order time.
6. ``convert to date only``   - add the ``yyyy-MM`` report month.
7. ``write parquet``          - replace the output with one folder per month.

Every figure the checks log comes from one grouping of the input by all its values; the
same grouping, kept across the two jobs, supplies the distinct rows that are written, so
the input is scanned and shuffled once per run. Audit rows are buffered and appended at the end, one
commit per log, in a ``finally`` block so a failed run still records why; ``flush_each_step``
trades commits for durability when the driver might die mid-run.

In ``fail`` mode a fatal step stores its error row and then raises ``PublishFailed``; the
output folder is untouched because the write is the last step. In ``continue`` mode a failed
step is logged and the next one still runs, except after a failed load, which leaves
nothing to run on.
"""

from __future__ import annotations

import datetime as dt
import uuid as uuidlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.constants import (
    CSV_HEADER_NAMES,
    DEST_DATAFRAME,
    DEST_PARQUET,
    MSG_DUPLICATES,
    MSG_MISSING_COLUMNS,
    MSG_NULL_COLUMNS,
    ORDER_TIME_COLUMN,
    PROCESS_NAME,
    REPORT_MONTH_COLUMN,
    STEP_CAST_ORDER_DATE,
    STEP_CHECK_DUPLICATES,
    STEP_LOAD,
    STEP_MISSING_COLUMNS,
    STEP_MONTH,
    STEP_NULL_COLUMNS,
    STEP_REMOVE_DUPLICATE,
    STEP_WRITE,
    table_column_name,
)
from salesflow.functions.dates import parse_order_time, report_month
from salesflow.functions.fingerprints import concat_sha256
from salesflow.sources import audit_tables as audit
from salesflow.sources.published import write_months


class PublishFailed(RuntimeError):
    """A fatal step failed; its error row is stored. ``result`` describes the run."""

    def __init__(self, message: str, result: PublishResult):
        super().__init__(message)
        self.result = result


@dataclass
class Profile:
    rows: int
    distinct_rows: int
    digest_duplicate_groups: int
    null_counts: dict[str, int]


@dataclass
class PublishResult:
    run_id: str
    output_path: str
    status: str = "running"
    written_rows: int | None = None
    columns: list[str] = field(default_factory=list)
    failures: list[str] = field(default_factory=list)


def group_rows(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with their multiplicity ``__n``; repeats collapse map-side."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))


def profile_grouped(grouped: DataFrame) -> Profile:
    """Rows, distinct rows, NULLs per column and repeated joined-text digests of the rows
    behind ``grouped`` (distinct rows with multiplicity ``__n``), in one job.

    The distinct rows are grouped once more by the ``||`` digest that the duplicate warning
    reports; that grouping is over distinct rows, not raw ones.
    """
    columns = [c for c in grouped.columns if c != "__n"]
    by_digest = grouped.groupBy(concat_sha256([f"`{c}`" for c in columns]).alias("__h")).agg(
        F.sum("__n").alias("__rows"),
        F.count(F.lit(1)).alias("__distinct"),
        *[F.sum(F.when(F.col(f"`{c}`").isNull(), F.col("__n"))).alias(f"__null{i}") for i, c in enumerate(columns)],
    )
    totals = by_digest.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).alias("distinct_rows"),
        F.count_if(F.col("__rows") > 1).alias("digest_groups"),
        *[F.coalesce(F.sum(f"__null{i}"), F.lit(0)).alias(f"n{i}") for i in range(len(columns))],
    ).first()
    return Profile(
        rows=int(totals["rows"]),
        distinct_rows=int(totals["distinct_rows"]),
        digest_duplicate_groups=int(totals["digest_groups"]),
        null_counts={c: int(totals[f"n{i}"]) for i, c in enumerate(columns)},
    )


def profile_rows(df: DataFrame) -> Profile:
    """``profile_grouped`` of ``df``: one scan, one grouping by all values."""
    return profile_grouped(group_rows(df))


class _AuditBuffer:
    def __init__(self, spark: SparkSession, tables: audit.AuditTables, run_id: str,
                 clock: Callable[[], dt.datetime], process_name: str, flush_each_step: bool):
        self.spark, self.tables, self.run_id = spark, tables, run_id
        self.clock, self.process_name, self.flush_each_step = clock, process_name, flush_each_step
        self.process: list[tuple] = []
        self.errors: list[tuple] = []

    def step(self, name: str, start: dt.datetime, end: dt.datetime, destination: str,
             rows: int | None, columns: int | None) -> None:
        self.process.append((
            self.run_id, audit.process_time_text(start), audit.process_time_text(end),
            self.process_name, name, destination, rows, columns,
        ))
        if self.flush_each_step:
            self.flush()

    def error(self, name: str, destination: str, message: str) -> None:
        self.errors.append((
            audit.error_time_text(self.clock()), self.run_id, self.process_name, name,
            destination, message,
        ))
        if self.flush_each_step:
            self.flush()

    def flush(self) -> None:
        process, errors = self.process, self.errors
        self.process, self.errors = [], []
        audit.append_process_rows(self.spark, self.tables, process)
        audit.append_error_rows(self.spark, self.tables, errors)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def publish_orders(
    spark: SparkSession,
    source: DataFrame | Callable[[], DataFrame],
    output_path: str,
    tables: audit.AuditTables,
    *,
    run_id: str | None = None,
    required: Sequence[str] = CSV_HEADER_NAMES,
    column_of: Callable[[str], str] = table_column_name,
    date_column: str = "order_date",
    on_error: str = "fail",
    source_label: str = "",
    process_name: str = PROCESS_NAME,
    clock: Callable[[], dt.datetime] = _utc_now,
    ntz: bool = False,
    dynamic_overwrite: bool = False,
    flush_each_step: bool = False,
) -> PublishResult:
    """Run the publish job once; see the module docstring for the steps and policies.

    ``required`` lists contract names; ``column_of`` maps each to its table column (lower
    case with underscores by default, ``lambda n: n`` for raw CSV header names).
    """
    if on_error not in ("fail", "continue"):
        raise ValueError("on_error must be 'fail' or 'continue'")
    run_id = run_id or str(uuidlib.uuid4())
    result = PublishResult(run_id=run_id, output_path=output_path)
    audit.ensure_audit_tables(spark, tables)
    log = _AuditBuffer(spark, tables, run_id, clock, process_name, flush_each_step)

    def fail(step: str, destination: str, message: str) -> None:
        log.error(step, destination, message)
        result.failures.append(step)
        if on_error == "fail":
            result.status = "failed"
            raise PublishFailed(f"{step}: {message}", result)

    grouped = None
    try:
        start = clock()
        try:
            df = source() if callable(source) else source
            columns = list(df.columns)
            missing = [name for name in required if column_of(name) not in columns]
            if missing and on_error == "fail":
                # The run stops at the column check, so the load row needs only a count.
                rows_in = df.count()
            else:
                # The grouping by all values feeds both the profile and the written rows,
                # so it is kept (spilling to disk as needed) and the input is scanned once.
                grouped = group_rows(df).persist(StorageLevel.MEMORY_AND_DISK)
                prof = profile_grouped(grouped)
                rows_in = prof.rows
        except Exception as exc:  # the read failed: nothing to continue with
            log.error(STEP_LOAD, source_label or DEST_DATAFRAME, str(exc))
            result.failures.append(STEP_LOAD)
            result.status = "failed"
            raise PublishFailed(f"{STEP_LOAD}: {exc}", result) from exc
        width = len(columns)
        log.step(STEP_LOAD, start, clock(), DEST_DATAFRAME, rows_in, width)

        start = clock()
        if missing:
            fail(STEP_MISSING_COLUMNS, DEST_DATAFRAME, MSG_MISSING_COLUMNS + "|".join(missing))
        else:
            log.step(STEP_MISSING_COLUMNS, start, clock(), DEST_DATAFRAME, prof.rows, width)

        start = clock()
        with_nulls = [c for c in columns if prof.null_counts[c] > 0]
        if with_nulls:
            log.error(STEP_NULL_COLUMNS, DEST_DATAFRAME, MSG_NULL_COLUMNS + "|".join(with_nulls))
        else:
            log.step(STEP_NULL_COLUMNS, start, clock(), DEST_DATAFRAME, prof.rows, width)

        start = clock()
        data = grouped.drop("__n")
        if prof.digest_duplicate_groups > 0:
            log.error(STEP_CHECK_DUPLICATES, DEST_DATAFRAME,
                      f"{MSG_DUPLICATES}{prof.digest_duplicate_groups}")
        else:
            log.step(STEP_REMOVE_DUPLICATE, start, clock(), DEST_DATAFRAME, prof.rows, width)

        start = clock()
        try:
            data = data.withColumn(ORDER_TIME_COLUMN, parse_order_time(F.col(f"`{date_column}`"), ntz=ntz))
            width = len(data.columns)
            log.step(STEP_CAST_ORDER_DATE, start, clock(), DEST_DATAFRAME, prof.distinct_rows, width)
        except Exception as exc:
            fail(STEP_CAST_ORDER_DATE, DEST_DATAFRAME, str(exc))

        start = clock()
        try:
            data = data.withColumn(REPORT_MONTH_COLUMN, report_month(F.col(ORDER_TIME_COLUMN)))
            width = len(data.columns)
            log.step(STEP_MONTH, start, clock(), DEST_DATAFRAME, prof.distinct_rows, width)
        except Exception as exc:
            fail(STEP_MONTH, DEST_DATAFRAME, str(exc))

        start = clock()
        try:
            written = write_months(data, output_path, dynamic=dynamic_overwrite)
            result.written_rows = written
            log.step(STEP_WRITE, start, clock(), DEST_PARQUET, written, len(data.columns))
        except Exception as exc:
            fail(STEP_WRITE, DEST_PARQUET, str(exc))
        result.columns = list(data.columns)
        result.status = "complete" if not result.failures else "completed_with_errors"
        return result
    finally:
        log.flush()
        if grouped is not None:
            grouped.unpersist()


def run_audit_rows(spark: SparkSession, tables: audit.AuditTables, run_id: str) -> DataFrame:
    """One run's audit rows from both logs as ``(log, process_name, sub_process_name,
    table_destination, record_insert, column_length, error_message)``."""
    steps = audit.read_process_log(spark, tables).where(F.col("uuid") == F.lit(run_id)).select(
        F.lit("process").alias("log"), "process_name", "sub_process_name", "table_destination",
        F.col("record_insert").cast("bigint"), F.col("column_length").cast("int"),
        F.lit(None).cast("string").alias("error_message"),
    )
    errors = audit.read_error_log(spark, tables).where(F.col("uuid") == F.lit(run_id)).select(
        F.lit("error").alias("log"), "process_name", "sub_process_name", "table_destination",
        F.lit(None).cast("bigint").alias("record_insert"), F.lit(None).cast("int").alias("column_length"),
        "error_message",
    )
    return steps.unionByName(errors)
