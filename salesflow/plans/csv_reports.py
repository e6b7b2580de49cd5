"""Queries over landed CSV lines (``order_csv_lines``) and the column contracts.

The lines table has one row per line of each landed file, which is exactly what reading the
files gives, so these queries run the same operators a folder scan uses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.constants import SALES_CONTRACT
from salesflow.operators import csv_lines
from salesflow.plans.csv_ingest import log_missing_columns
from salesflow.sources import scratch
from salesflow.sources.audit_tables import fresh_audit_tables
from salesflow.sources.quarantine import quarantine, quarantine_runs
from salesflow.sources.tables import read_table


def contract_names(spark: SparkSession, tables_dir: str, contract: str = SALES_CONTRACT) -> list[str]:
    """Required header names of ``contract`` in position order.

    A contract is a handful of names, so it is read to the driver once and used as a
    literal array; it never grows with the data.
    """
    rows = (
        read_table(spark, tables_dir, "column_contracts")
        .where(F.col("contract") == F.lit(contract))
        .select("position", "column_name")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [r["column_name"] for r in rows]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_csv_lines")


def file_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's header classified against the sales_orders contract."""
    return csv_lines.classify_headers(
        _lines(spark, tables_dir), contract_names(spark, tables_dir)
    )


FILE_HEADER_CHECK_SQL = """
WITH c AS (SELECT list(column_name ORDER BY position) AS names FROM column_contracts WHERE contract = 'sales_orders'),
h AS (SELECT source_file, string_split(line, ',') AS header FROM order_csv_lines WHERE line_no = 1)
SELECT source_file, len(header)::INT AS header_columns,
       len(list_filter(c.names, lambda x: NOT list_contains(header, x)))::INT AS missing_columns,
       len(list_filter(header, lambda x: NOT list_contains(c.names, x)))::INT AS extra_columns,
       header = c.names AS exact_match
FROM h, c
"""


def missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, the contract columns its header lacks.

    Each failing file's run is also audited: one ``Missing columns: a|b`` error row per
    file goes to a fresh error log.
    """
    lines = _lines(spark, tables_dir)
    contract = contract_names(spark, tables_dir)
    log_missing_columns(spark, lines, contract, fresh_audit_tables(spark), str(uuid.uuid4()))
    return csv_lines.missing_columns_per_file(lines, contract)


MISSING_COLUMNS_SQL = """
WITH c AS (SELECT DISTINCT position, column_name FROM column_contracts WHERE contract = 'sales_orders'),
h AS (SELECT source_file, string_split(line, ',') AS header FROM order_csv_lines WHERE line_no = 1)
SELECT h.source_file, c.position::INT AS position, c.column_name
FROM h, c WHERE NOT list_contains(h.header, c.column_name)
"""


def csv_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count differs from their file's header.

    The lines are kept whole in a quarantine table under a new run id before any reader
    pads or truncates them; the report lists their positions and counts.
    """
    run_id = str(uuid.uuid4())
    path = scratch.new_folder(spark, "malformed-lines")
    stored = quarantine(csv_lines.malformed_lines(_lines(spark, tables_dir)), path, run_id)
    return stored.select(
        "source_file", "line_no", "field_count", "header_field_count"
    )


def rejected_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose header breaks the sales_orders contract, with the header line:
    the quarantine list a folder scan produces, so someone can fix and resend them."""
    return csv_lines.rejected_files(_lines(spark, tables_dir), contract_names(spark, tables_dir))


REJECTED_CSV_FILES_SQL = """
WITH c AS (SELECT list(column_name ORDER BY position) AS names FROM column_contracts WHERE contract = 'sales_orders')
SELECT source_file, line AS header_line FROM order_csv_lines, c
WHERE line_no = 1 AND string_split(line, ',') <> c.names
"""


def quarantined_rows_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that a run set aside, with the run and the reason, to replay it after a fix.

    Each file version is judged once and then handed to the runs that read it. The lines are kept in a
    quarantine table with a folder per run.
    """
    version = ["source_file", "attempt"]
    lines = _lines(spark, tables_dir).withColumn("attempt", F.lit(1)).unionByName(
        read_table(spark, tables_dir, "resent_csv_lines").withColumn("attempt", F.lit(2))
    )
    aside = csv_lines.lines_set_aside(lines, contract_names(spark, tables_dir), "Order Date", version)
    loads = read_table(spark, tables_dir, "file_loads").select("uuid", *version).distinct()
    stored = quarantine_runs(loads.join(aside, version), scratch.new_folder(spark, "quarantine"))
    return stored.select("uuid", "source_file", F.col("attempt").cast("int"), "line_no", "line", "reason")
