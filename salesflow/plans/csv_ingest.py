"""Ingest a folder of CSV files: scan under the column contract, quarantine rejected files,
audit the load, and optionally run the publish job on the accepted rows."""

from __future__ import annotations

import datetime as dt
import uuid as uuidlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.constants import (
    DATA_COLUMNS,
    DEST_DATAFRAME,
    MSG_MISSING_COLUMNS,
    PROCESS_NAME,
    STEP_LOAD,
    STEP_MISSING_COLUMNS,
)
from salesflow.operators import csv_lines
from salesflow.plans.publish import PublishFailed, PublishResult, publish_orders
from salesflow.sources import audit_tables as audit
from salesflow.sources.csv_folder import read_csv_files, read_csv_lines, scan_lines


@dataclass
class ScanResult:
    run_id: str
    rows: DataFrame
    rejected_path: str
    row_count: int
    rejected_count: int


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_csv_folder(
    spark: SparkSession,
    folder: str,
    contract: Sequence[str],
    tables: audit.AuditTables,
    quarantine_path: str,
    run_id: str | None = None,
    columns: Sequence[str] = DATA_COLUMNS,
    landed_path: str | None = None,
) -> ScanResult:
    """Scan ``folder``, write rejected files and their headers to ``quarantine_path``
    (with the run id), log one load row with the accepted row and column counts, and log
    one error row per rejected file.

    With ``landed_path`` the accepted rows are written there once as Parquet and returned read
    back, so the CSV text is parsed a single time; without it they are parsed again when used.
    """
    run_id = run_id or str(uuidlib.uuid4())
    audit.ensure_audit_tables(spark, tables)
    start = _now()
    lines = read_csv_lines(spark, folder)
    rows, rejected = scan_lines(lines, list(contract), list(columns))
    rejected.withColumn("uuid", F.lit(run_id)).write.mode("append").parquet(quarantine_path)
    quarantined = spark.read.parquet(quarantine_path).where(F.col("uuid") == run_id)
    rejected_count = quarantined.count()
    if landed_path is not None:
        rows.write.mode("overwrite").parquet(landed_path)
        rows = spark.read.schema(rows.schema).parquet(landed_path)
        row_count = rows.count()
    else:
        row_count = rows.count()
    audit.append_process_rows(spark, tables, [(
        run_id, audit.process_time_text(start), audit.process_time_text(_now()), PROCESS_NAME,
        STEP_LOAD, DEST_DATAFRAME, row_count, len(columns),
    )])
    if rejected_count:
        stamp = audit.error_time_text(_now())
        audit.append_error_records(spark, tables, quarantined.select(
            F.lit(stamp).alias("timestamp"), F.lit(run_id).alias("uuid"),
            F.lit(PROCESS_NAME).alias("process_name"), F.lit(STEP_LOAD).alias("sub_process_name"),
            F.col("source_file").alias("table_destination"),
            F.concat(F.lit("Header does not match the column contract: "), F.col("header_line")).alias(
                "error_message"
            ),
        ))
    return ScanResult(run_id, rows, quarantine_path, row_count, rejected_count)


def _inside(child: str, parent: str) -> bool:
    child, parent = child.rstrip("/") + "/", parent.rstrip("/") + "/"
    return child.startswith(parent)


def _exact_binding(headers: DataFrame, lines: DataFrame, contract: list[str]) -> tuple[DataFrame, DataFrame]:
    """Records of the files whose header equals the contract, and a finding per other file."""
    rows = csv_lines.parse_records(lines, DATA_COLUMNS, csv_lines.accepted_files(headers, contract))
    found = csv_lines.rejected_files(headers, contract).select(
        "source_file",
        F.lit(STEP_LOAD).alias("step"),
        F.concat(F.lit("Header does not match the column contract: "), "header_line").alias("error_message"),
    )
    return rows, found


def _binding_by_name(headers: DataFrame, lines: DataFrame, contract: list[str]) -> tuple[DataFrame, DataFrame]:
    """Records of the files whose header names every contract column once, and a finding per
    other file."""
    bound = csv_lines.bind_columns(headers, contract)
    fits = (F.size("missing") == 0) & (F.size("repeated") == 0)
    rows = csv_lines.parse_by_name(lines, bound.where(fits).select("source_file", "places"), DATA_COLUMNS)
    lacking = F.concat(F.lit(MSG_MISSING_COLUMNS), F.array_join("missing", "|"))
    found = bound.where(~fits).select(
        "source_file",
        F.lit(STEP_MISSING_COLUMNS).alias("step"),
        F.when(F.size("missing") > 0, lacking)
        .otherwise(F.concat(F.lit("Repeated columns: "), F.array_join("repeated", "|")))
        .alias("error_message"),
    )
    return rows, found


def publish_csv_folder(
    spark: SparkSession,
    folder: str,
    contract: Sequence[str],
    output_path: str,
    tables: audit.AuditTables,
    run_id: str | None = None,
    on_error: str = "fail",
    by_name: bool = False,
) -> PublishResult:
    """The whole job from files: read the folder under the contract (rejected files are
    logged), then check, deduplicate, parse and publish the accepted rows by month.

    A file's header must equal the contract. With ``by_name`` it only has to name all of the
    contract's columns, each once, in any order and among others; byte-order marks and Windows line
    ends are accepted then. When no file fits the contract the run fails before it writes, so the
    output keeps what it held; the columns each file lacks are logged.
    """
    run_id = run_id or str(uuidlib.uuid4())
    if _inside(output_path, folder) or _inside(folder, output_path):
        raise ValueError("the output folder must not contain the input folder or lie inside it")
    audit.ensure_audit_tables(spark, tables)
    headers, lines = read_csv_files(spark, folder)
    n_files = headers.count()
    if n_files == 0:
        audit.append_error_rows(spark, tables, [(
            audit.error_time_text(_now()), run_id, PROCESS_NAME, STEP_LOAD, folder,
            f"No CSV file found in {folder}",
        )])
        return PublishResult(run_id=run_id, output_path=output_path, status="failed",
                             failures=[STEP_LOAD])
    bind = _binding_by_name if by_name else _exact_binding
    rows, findings = bind(headers, lines, list(contract))
    stopped = findings.count() == n_files
    if stopped and not by_name:
        without_bom = headers.withColumn("line", F.regexp_replace("line", "^\ufeff", ""))
        missing = csv_lines.missing_columns_messages(without_bom, list(contract))
        findings = missing.select(
            "source_file", F.lit(STEP_MISSING_COLUMNS).alias("step"), "error_message"
        ).unionByName(findings.join(missing, "source_file", "left_anti"))
    stamp = audit.error_time_text(_now())
    audit.append_error_records(spark, tables, findings.select(
        F.lit(stamp).alias("timestamp"), F.lit(run_id).alias("uuid"),
        F.lit(PROCESS_NAME).alias("process_name"), F.col("step").alias("sub_process_name"),
        F.col("source_file").alias("table_destination"), "error_message",
    ))
    if stopped:
        return PublishResult(run_id=run_id, output_path=output_path, status="failed",
                             failures=[STEP_MISSING_COLUMNS])
    try:
        return publish_orders(
            spark, rows.select(*DATA_COLUMNS), output_path, tables, run_id=run_id,
            required=contract, on_error=on_error, source_label=folder,
        )
    except PublishFailed as failed:
        return failed.result


def log_missing_columns(
    spark: SparkSession,
    lines: DataFrame,
    contract: Sequence[str],
    tables: audit.AuditTables,
    run_id: str,
) -> None:
    """One error row ``Missing columns: a|b`` per file whose header lacks contract names.

    A missing column is fatal for that file's run, so each file gets its own run id,
    derived from ``run_id`` and the file name. All rows go in with one commit.
    """
    audit.ensure_audit_tables(spark, tables)
    stamp = audit.error_time_text(_now())
    messages = csv_lines.missing_columns_messages(lines, list(contract))
    audit.append_error_records(spark, tables, messages.select(
        F.lit(stamp).alias("timestamp"),
        F.sha2(F.concat(F.lit(run_id + "/"), F.col("source_file")), 256).substr(1, 32).alias("uuid"),
        F.lit(PROCESS_NAME).alias("process_name"),
        F.lit(STEP_MISSING_COLUMNS).alias("sub_process_name"),
        F.lit(DEST_DATAFRAME).alias("table_destination"),
        "error_message",
    ))
