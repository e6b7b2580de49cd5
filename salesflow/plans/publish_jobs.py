"""Named queries that run the publish job, compare batches and ingest incrementally.

Jobs that write run into fresh folders under the session's checkpoint directory and fresh
audit tables, then return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesflow.constants import DATA_COLUMNS, ORDER_TIME_COLUMN, REPORT_MONTH_COLUMN
from salesflow.operators.transforms import cleanse
from salesflow.plans.csv_reports import contract_names
from salesflow.plans.file_versions import VersionedTable, apply_files
from salesflow.plans.publish import PublishFailed, publish_orders, run_audit_rows
from salesflow.plans.duckdb_sql import DATA, order_time_sql, report_month_sql
from salesflow.sources import scratch
from salesflow.sources.audit_tables import fresh_audit_tables
from salesflow.sources.published import month_diff, published_schema, read_published
from salesflow.sources.tables import read_table


def publish_fail_fast_run(
    spark: SparkSession, source: DataFrame, required: Sequence[str], ntz: bool = False
):
    """Run the fail-fast publish of ``source`` into fresh folders; returns the run details."""
    output = scratch.new_folder(spark, "published")
    tables = fresh_audit_tables(spark)
    try:
        result = publish_orders(spark, source, output, tables, required=required, ntz=ntz)
    except PublishFailed as failed:
        result = failed.result
    return result, tables


def orders_publish_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job over the order rows' six data columns; returns the published table."""
    source = read_table(spark, tables_dir, "order_rows").select(*DATA_COLUMNS)
    result, _ = publish_fail_fast_run(spark, source, contract_names(spark, tables_dir))
    return read_published(spark, result.output_path, published_schema(ntz=False)).select(
        *DATA_COLUMNS, ORDER_TIME_COLUMN, REPORT_MONTH_COLUMN
    )


def resent_files_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landed files, then replace those that were sent again; returns the table."""
    contract, tables = contract_names(spark, tables_dir), fresh_audit_tables(spark)
    table = VersionedTable(scratch.new_folder(spark, "published"), scratch.new_folder(spark, "file-index"))
    for name in ("order_csv_lines", "resent_csv_lines"):
        apply_files(spark, read_table(spark, tables_dir, name), contract, table, tables)
    return read_published(spark, table.published, published_schema(ntz=False), missing_ok=True)


def orders_publish_audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows one fail-fast publish over the order rows writes to both logs."""
    source = read_table(spark, tables_dir, "order_rows").select(*DATA_COLUMNS)
    result, tables = publish_fail_fast_run(spark, source, contract_names(spark, tables_dir))
    return run_audit_rows(spark, tables, result.run_id)


def cleansed_batch(rows: DataFrame, ntz: bool = True) -> DataFrame:
    """A batch cleansed as the publish job does: distinct rows, order time, month."""
    return cleanse(rows, DATA_COLUMNS, ntz=ntz)


def publish_diff_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month: rows kept, added and lost if the new batch replaced the published table."""
    published = read_table(spark, tables_dir, "published_orders")
    batch = cleansed_batch(read_table(spark, tables_dir, "order_rows"))
    return month_diff(published, batch)


PUBLISH_DIFF_BY_MONTH_SQL = f"""
WITH p AS (SELECT DISTINCT {DATA}, report_month FROM published_orders),
b AS (SELECT DISTINCT {DATA}, {report_month_sql()} AS report_month FROM order_rows),
j AS (SELECT coalesce(p.report_month, b.report_month) AS report_month,
             p_flag AS in_p,
             b_flag AS in_b
      FROM (SELECT *, true AS p_flag FROM p) p FULL OUTER JOIN (SELECT *, true AS b_flag FROM b) b
        ON p.order_id IS NOT DISTINCT FROM b.order_id AND p.product IS NOT DISTINCT FROM b.product
       AND p.quantity_ordered IS NOT DISTINCT FROM b.quantity_ordered AND p.price_each IS NOT DISTINCT FROM b.price_each
       AND p.order_date IS NOT DISTINCT FROM b.order_date AND p.purchase_address IS NOT DISTINCT FROM b.purchase_address
       AND p.report_month IS NOT DISTINCT FROM b.report_month)
SELECT report_month,
       count(*) FILTER (WHERE coalesce(in_p, false))::BIGINT AS published_rows,
       count(*) FILTER (WHERE coalesce(in_b, false))::BIGINT AS batch_rows,
       count(*) FILTER (WHERE coalesce(in_p, false) AND coalesce(in_b, false))::BIGINT AS common_rows,
       count(*) FILTER (WHERE coalesce(in_p, false) AND NOT coalesce(in_b, false))::BIGINT AS only_published,
       count(*) FILTER (WHERE NOT coalesce(in_p, false) AND coalesce(in_b, false))::BIGINT AS only_batch
FROM j GROUP BY 1
"""


ORDERS_PUBLISH_FAIL_FAST_SQL = f"""
SELECT DISTINCT {DATA}, {order_time_sql()} AS order_date_new, {report_month_sql()} AS report_month
FROM order_rows
"""
