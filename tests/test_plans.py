"""Physical-plan properties: pruning reaches the scan and hot paths stay JVM-side."""

import pytest

from salesflow.operators import quality
from salesflow.plans import audit_reports, order_reports, publish_jobs
from salesflow.sources.published import published_schema, read_months, write_months


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query",
    [
        order_reports.monthly_distinct_lines,
        order_reports.quality_profile,
        order_reports.per_file_quality_report,
        order_reports.monthly_revenue,
        order_reports.top_products_by_month,
        order_reports.duplicate_count,
        order_reports.cross_file_duplicates,
        order_reports.late_order_rows,
        audit_reports.run_outcomes,
        audit_reports.step_duration_stats,
        publish_jobs.publish_diff_by_month,
    ],
)
def test_no_python_in_hot_paths(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = _plan(order_reports.parse_timestamp(spark, sf001))
    assert "ReadSchema: struct<source_file:string,line_no:int,order_date:string>" in plan


def test_filters_reach_the_scan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_rows.parquet")
    assert "PushedFilters: [IsNotNull(order_date)]" in _plan(quality.bad_date_rows(raw))
    plan = _plan(order_reports.repeated_header_rows(spark, sf001))
    assert "EqualTo(order_id,Order ID)" in plan


def test_month_read_prunes_partitions(spark, sf001, scratch):
    df = spark.read.parquet(f"{sf001}/published_orders.parquet")
    write_months(df, f"{scratch}/pub")
    months = read_months(spark, f"{scratch}/pub", ["2024-03", "2024-04"], published_schema())
    plan = _plan(months)
    assert "PartitionFilters: [isnotnull(report_month" in plan or "PartitionFilters: [report_month" in plan
    assert "2024-03" in plan.split("PartitionFilters")[1][:200]
    assert months.count() == df.where("report_month IN ('2024-03', '2024-04')").count()


def test_top_products_limits_before_the_shuffle(spark, sf001):
    plan = _plan(order_reports.top_products_by_month(spark, sf001))
    assert "WindowGroupLimit" in plan
