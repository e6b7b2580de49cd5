"""Command line: run the publish job on a CSV folder, or show one run's audit rows.

    python -m salesflow publish --input DIR --output DIR --audit-location DIR [options]
    python -m salesflow history --audit-location DIR --run-id ID [--limit N]

Under spark-submit the session comes from the submit configuration. ``publish`` exits with
status 1 when a fatal step failed (its error row is stored first), 0 otherwise.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from salesflow.constants import CSV_HEADER_NAMES
from salesflow.operators.audit import run_history_errors, run_history_steps
from salesflow.plans.csv_ingest import publish_csv_folder
from salesflow.sources.audit_tables import AuditTables, ensure_audit_tables


def _tables(args: argparse.Namespace) -> AuditTables:
    return AuditTables(args.process_table, args.error_table, args.audit_location, args.provider)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m salesflow")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("publish", "history"):
        p = sub.add_parser(name)
        p.add_argument("--audit-location", required=True, help="folder holding both audit tables")
        p.add_argument("--process-table", default="salesflow_audit.process_log")
        p.add_argument("--error-table", default="salesflow_audit.error_log")
        p.add_argument("--provider", default="parquet", help="table provider of the audit tables")
    publish = sub.choices["publish"]
    publish.add_argument("--input", required=True, help="folder of CSV files, read recursively")
    publish.add_argument("--output", required=True, help="folder of the month-partitioned output")
    publish.add_argument("--on-error", choices=("fail", "continue"), default="fail")
    publish.add_argument("--run-id", default=None)
    publish.add_argument(
        "--contract", default=",".join(CSV_HEADER_NAMES), help="required header names, comma-separated"
    )
    history = sub.choices["history"]
    publish.add_argument(
        "--exact-header", action="store_true",
        help="take only files whose header equals the contract, instead of binding columns by name",
    )
    history.add_argument("--run-id", required=True)
    history.add_argument("--limit", type=int, default=None, help="show only the first rows")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("salesflow").getOrCreate()
    tables = _tables(args)
    if args.command == "publish":
        result = publish_csv_folder(
            spark, args.input, args.contract.split(","), args.output, tables,
            run_id=args.run_id, on_error=args.on_error, by_name=not args.exact_header,
        )
        print(json.dumps({"run_id": result.run_id, "status": result.status,
                          "written_rows": result.written_rows, "failures": result.failures}))
        return 1 if result.status == "failed" else 0
    ensure_audit_tables(spark, tables)
    steps = run_history_steps(spark.table(tables.process_table), args.run_id, args.limit)
    errors = run_history_errors(spark.table(tables.error_table), args.run_id, args.limit)
    steps.orderBy("seq").show(truncate=False)
    errors.orderBy("seq").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
