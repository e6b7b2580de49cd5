"""Erasing customers' rows from the published table."""

import glob

import pytest

from salesflow.plans import published_jobs
from salesflow.plans.published_jobs import erase_orders
from salesflow.sources.audit_tables import fresh_audit_tables
from salesflow.sources.published import published_schema, read_published, write_months

# Made-up orders: (order, address, month). Order 1 shares its address with 3 and 5.
ROWS = [
    ("1", "A", "2024-01"), ("2", "B", "2024-01"), ("3", "A", "2024-02"), ("4", None, "2024-03"),
    ("5", "A", None), ("6", None, None), (None, "B", "2024-04"), ("7", None, "2024-05"),
]
LEFT = {"2", "4", "6", None}


@pytest.fixture
def published(spark, scratch):
    rows = [(o, "Cup", "1", "2.50", "text", a, None, m) for o, a, m in ROWS]
    write_months(spark.createDataFrame(rows, published_schema()), f"{scratch}/published")
    return f"{scratch}/published"


def orders(spark, path):
    return {r["order_id"] for r in read_published(spark, path).collect()}


def test_orders_and_their_addresses_go_and_other_months_keep_their_files(spark, published):
    files = lambda: {f for m in ("03", "04") for f in glob.glob(f"{published}/report_month=2024-{m}/*.parquet")}
    before, tables = files(), fresh_audit_tables(spark)
    assert erase_orders(spark, published, ["1", "7", "none"], tables) == 4
    assert orders(spark, published) == LEFT
    assert erase_orders(spark, published, ["1", "7", "none"], tables) == 0
    assert orders(spark, published) == LEFT and files() == before


def test_a_stopped_run_can_be_repeated(spark, published, monkeypatch):
    replace, calls = published_jobs.replace_months, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        replace(*args)

    monkeypatch.setattr(published_jobs, "replace_months", stop_at_second)
    with pytest.raises(RuntimeError):
        erase_orders(spark, published, ["1", "7"], fresh_audit_tables(spark))
    assert "1" in orders(spark, published)
    erase_orders(spark, published, ["1", "7"], fresh_audit_tables(spark))
    assert orders(spark, published) == LEFT
