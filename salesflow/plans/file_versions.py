"""Keep the published table equal to the latest accepted version of every file.

Senders mend files and send them again. A resent file replaces everything that its earlier version
brought in, but a row goes only if no other file holds it. An index beside the published table
says which file holds which distinct row:

* ``holdings``: one row per file version and distinct row (a digest of its values), in folders by
  report month;
* ``loads``: one row per applied file version with the digest of its lines. The latest load of a
  file is the version in force, and holdings count only through it.

Applying files compares only the rows of those files with their earlier holdings, looks up the rows
that changed hands in the months concerned, and rewrites only months that gain or lose rows. The
appended ``loads`` commit the change, as the last step. A run that stops earlier is repeated with the
same files: it finds the index as it was, and brings the same months to the same state.
"""

from __future__ import annotations

import datetime as dt
import uuid as uuidlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.constants import (
    DATA_COLUMNS,
    DEST_PARQUET,
    PROCESS_NAME,
    REPORT_MONTH_COLUMN,
    STEP_LOAD,
)
from salesflow.functions.fingerprints import json_sha256
from salesflow.operators import csv_lines
from salesflow.operators.transforms import with_order_time, with_report_month
from salesflow.sources import audit_tables as audit
from salesflow.sources.published import in_months, published_schema, read_published, replace_months
from salesflow.sources.scratch import new_folder

STEP_WITHDRAW = "withdraw replaced rows"
STEP_ADD = "add rows of files"
_HOLDINGS = "row_key binary, source_file string, load_id string, report_month string"
_LOADS = "source_file string, load_id string, content string, position long"


@dataclass(frozen=True)
class VersionedTable:
    """The published folder and the folder of its index of files and rows."""

    published: str
    index: str


@dataclass
class AppliedFiles:
    run_id: str
    applied: int
    skipped: int
    rejected: int
    added: int = 0
    removed: int = 0
    months: tuple[str | None, ...] = ()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_published(spark, path, spark.createDataFrame([], schema).schema, missing_ok=True)


def _written(rows: DataFrame) -> DataFrame:
    path = new_folder(rows.sparkSession, "file-versions")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _contents(lines: DataFrame) -> DataFrame:
    """Each file's header and a digest of its lines and their order, without gathering them."""
    parts = [F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in (1, 2)]
    return lines.groupBy("source_file").agg(
        F.lit(1).alias("line_no"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("line"),
        F.concat_ws("-", F.count(F.lit(1)), *parts).alias("content"),
    )


def files_in_force(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """``source_file, load_id, content`` of the version of each file that counts."""
    loads = _read(spark, f"{table.index}/loads", _LOADS)
    latest = F.max(F.struct("position", "load_id", "content"))
    return loads.groupBy("source_file").agg(latest.alias("v")).select("source_file", "v.load_id", "v.content", "v.position")


def _changes(new: DataFrame, held: DataFrame, in_force: DataFrame, replaced: DataFrame) -> DataFrame:
    """``row_key, report_month, added`` of the rows that appear in the table or leave it.

    ``held`` are all holdings; ``replaced`` the loads in force of the files that are applied.
    """
    old = held.join(replaced.select("source_file", "load_id"), ["source_file", "load_id"], "left_semi")
    sides = new.select("row_key", REPORT_MONTH_COLUMN, F.lit(1).alias("side")).unionAll(
        old.select("row_key", REPORT_MONTH_COLUMN, F.lit(-1).alias("side"))
    )
    moved = _written(
        sides.groupBy("row_key", REPORT_MONTH_COLUMN)
        .agg(F.min("side").alias("least"), F.max("side").alias("most"))
        .where("least = most")
        .select("row_key", REPORT_MONTH_COLUMN, (F.col("most") == 1).alias("added"))
    )
    months = [r[0] for r in moved.select(REPORT_MONTH_COLUMN).distinct().collect()]
    others = in_force.join(replaced, "source_file", "left_anti").select("source_file", "load_id")
    elsewhere = held.where(in_months(months)).join(others, ["source_file", "load_id"], "left_semi")
    return _written(moved.join(elsewhere, "row_key", "left_anti"))


def _rewrite_months(
    spark: SparkSession, table: VersionedTable, new: DataFrame, changes: DataFrame, months: Sequence[str | None], ntz: bool
) -> None:
    """Bring ``months`` of the published table up to date; other months keep their files."""
    schema = published_schema(ntz=ntz)
    before = read_published(spark, table.published, schema, missing_ok=True).where(in_months(months))
    # Rows to be added are taken out first, so that a repeated run does not double them.
    kept = before.withColumn("row_key", F.unhex(json_sha256(DATA_COLUMNS))).join(changes, "row_key", "left_anti")
    added = new.join(changes.where("added"), "row_key", "left_semi").dropDuplicates(["row_key"])
    after = _written(kept.select(*schema.names).unionByName(added.select(*schema.names)))
    replace_months(after, table.published, months)


def apply_files(
    spark: SparkSession,
    lines: DataFrame,
    contract: Sequence[str],
    table: VersionedTable,
    tables: audit.AuditTables,
    run_id: str | None = None,
    ntz: bool = False,
) -> AppliedFiles:
    """Make the files in ``lines`` (``source_file, line_no, line``) the versions in force.

    Files whose header differs from ``contract`` are logged and leave the earlier version in force;
    files that equal the version in force are skipped. The run logs how many rows left the table and
    how many were added.
    """
    run_id = run_id or str(uuidlib.uuid4())
    audit.ensure_audit_tables(spark, tables)
    now = lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start = now()
    in_force = files_in_force(spark, table)
    known = in_force.select("source_file", "load_id", F.col("content").alias("held"), "position")
    # All files are judged before anything is written, and once.
    files = _written(_contents(lines).join(known, "source_file", "left"))
    rejected = csv_lines.rejected_files(files, contract)
    fitting = files.join(rejected, "source_file", "left_anti").where("line IS NOT NULL")
    fresh = fitting.where("held IS NULL OR held <> content")
    result = AppliedFiles(run_id, fresh.count(), 0, rejected.count())
    result.skipped = fitting.count() - result.applied
    stamp = audit.error_time_text(start)
    audit.append_error_records(spark, tables, rejected.select(
        F.lit(stamp).alias("timestamp"), F.lit(run_id).alias("uuid"), F.lit(PROCESS_NAME).alias("process_name"),
        F.lit(STEP_LOAD).alias("sub_process_name"), F.col("source_file").alias("table_destination"),
        F.concat(F.lit("Header does not match the column contract: "), "header_line").alias("error_message"),
    ))

    if result.applied:
        records = csv_lines.parse_records(lines, DATA_COLUMNS, fresh.select("source_file"))
        rows = with_report_month(with_order_time(records.drop("line_no").distinct(), ntz=ntz))
        new = _written(rows.withColumn("row_key", F.unhex(json_sha256(DATA_COLUMNS))))
        held = _read(spark, f"{table.index}/holdings", _HOLDINGS)
        load_id = F.lit(str(uuidlib.uuid4())).alias("load_id")
        replaced = fresh.where("load_id IS NOT NULL").select("source_file", "load_id")
        changes = _changes(new, held, in_force, replaced)
        counts = changes.groupBy(REPORT_MONTH_COLUMN, "added").count().collect()
        result.added = sum(r["count"] for r in counts if r["added"])
        result.removed = sum(r["count"] for r in counts if not r["added"])
        result.months = tuple({r[REPORT_MONTH_COLUMN] for r in counts})
        new.select("row_key", "source_file", load_id, REPORT_MONTH_COLUMN).hint(
            "rebalance", REPORT_MONTH_COLUMN
        ).write.mode("append").partitionBy(REPORT_MONTH_COLUMN).parquet(f"{table.index}/holdings")
        if counts:
            _rewrite_months(spark, table, new, changes, result.months, ntz)
        fresh.select(
            "source_file", load_id, "content", (F.coalesce("position", F.lit(0)) + 1).alias("position")
        ).coalesce(1).write.mode("append").parquet(f"{table.index}/loads")
    audit.append_process_rows(spark, tables, [
        (run_id, audit.process_time_text(start), audit.process_time_text(now()), PROCESS_NAME, step, DEST_PARQUET,
         rows, len(DATA_COLUMNS) + 2)
        for step, rows in ((STEP_WITHDRAW, result.removed), (STEP_ADD, result.added))
    ])
    return result
