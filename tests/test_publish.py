import pytest

from salesflow.constants import CSV_HEADER_NAMES, DATA_COLUMNS
from salesflow.plans import publish_jobs as q
from salesflow.plans.publish import PublishFailed, publish_orders, run_audit_rows
from salesflow.sources.audit_tables import AuditTables
from tests.oracle import assert_same, duck


def _tables(scratch, tag):
    return AuditTables(f"t_{tag}.process_log", f"t_{tag}.error_log", f"{scratch}/audit")


def test_fail_fast_publish_matches_distinct_rows(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assert_same(q.orders_publish_fail_fast(spark, tables), tables, q.ORDERS_PUBLISH_FAIL_FAST_SQL)


def test_publish_diff_by_month(spark, data_root):
    tables = f"{data_root}/odd"
    assert_same(q.publish_diff_by_month(spark, tables), tables, q.PUBLISH_DIFF_BY_MONTH_SQL)


def test_audit_rows_of_a_dirty_run(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = {(r["log"], r["sub_process_name"]): r for r in q.orders_publish_audit_rows(spark, tables).collect()}
    _, counts = duck(tables, "SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT order_id, product, quantity_ordered, price_each, order_date, purchase_address FROM order_rows)) FROM order_rows")
    total, distinct = counts[0]
    assert rows[("process", "load csv from source")]["record_insert"] == total
    assert rows[("process", "check missing_columns")]["column_length"] == 6
    assert rows[("process", "cast order date")]["record_insert"] == distinct
    assert rows[("process", "cast order date")]["column_length"] == 7
    assert rows[("process", "write parquet")]["record_insert"] == distinct
    assert rows[("process", "write parquet")]["table_destination"] == "spark parquet"
    assert rows[("error", "check null_columns")]["error_message"].startswith("Null columns: order_id|")
    assert rows[("error", "check duplicates")]["error_message"].startswith("Duplicate rows found: ")
    assert len(rows) == 7


def test_missing_column_stops_before_the_write(spark, scratch):
    # Made-up order rows for the test.
    df = spark.createDataFrame([("1", "a", "2", "3.00", "01/02/24 10:00")], DATA_COLUMNS[:5])
    tables = _tables(scratch, "missing")
    with pytest.raises(PublishFailed) as info:
        publish_orders(spark, df, f"{scratch}/out", tables)
    result = info.value.result
    rows = sorted(tuple(r) for r in run_audit_rows(spark, tables, result.run_id).collect())
    assert rows == [
        ("error", "ETL ADLS", "check missing_columns", "spark dataframe", None, None,
         "Missing columns: Purchase Address"),
        ("process", "ETL ADLS", "load csv from source", "spark dataframe", 1, 5, None),
    ]
    import os
    assert not os.path.exists(f"{scratch}/out")


def test_clean_input_logs_seven_steps(spark, scratch):
    # Made-up order rows for the test.
    df = spark.createDataFrame(
        [("1", "a", "2", "3.00", "01/02/24 10:00", "x st"), ("2", "b", "1", "1.00", "bad", "y st")],
        DATA_COLUMNS,
    )
    tables = _tables(scratch, "clean")
    result = publish_orders(spark, df, f"{scratch}/out", tables, run_id="run-clean")
    rows = run_audit_rows(spark, tables, "run-clean").orderBy("sub_process_name").collect()
    assert result.status == "complete"
    assert [r["log"] for r in rows] == ["process"] * 7
    durations = spark.table(tables.process_table).select("duration_seconds").collect()
    assert all(d[0] is not None and d[0] >= 0 for d in durations)
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted(r["report_month"] or "" for r in back.collect()) == ["", "2024-01"]


def test_continue_mode_runs_every_step(spark, scratch):
    # Made-up order rows without an address column, with a NULL and a repeated row.
    df = spark.createDataFrame(
        [("1", "a", None, "3.00", "01/02/24 10:00"), ("1", "a", None, "3.00", "01/02/24 10:00")],
        "order_id string, product string, quantity_ordered string, price_each string, order_date string",
    )
    tables = _tables(scratch, "cont")
    result = publish_orders(spark, df, f"{scratch}/out", tables, run_id="r", on_error="continue")
    got = sorted((r["log"], r["sub_process_name"]) for r in run_audit_rows(spark, tables, "r").collect())
    assert got == [
        ("error", "check duplicates"), ("error", "check missing_columns"), ("error", "check null_columns"),
        ("process", "cast order date"), ("process", "convert to date only"),
        ("process", "load csv from source"), ("process", "write parquet"),
    ]
    assert result.written_rows == 1


def test_empty_folder_fails_the_load(spark, scratch):
    import os

    from salesflow.plans.csv_ingest import publish_csv_folder

    os.makedirs(f"{scratch}/landing")
    tables = _tables(scratch, "empty")
    result = publish_csv_folder(spark, f"{scratch}/landing", list(CSV_HEADER_NAMES), f"{scratch}/out", tables)
    assert result.status == "failed"
    assert spark.table(tables.process_table).count() == 0
    errors = spark.table(tables.error_table).collect()
    assert [(e["sub_process_name"], e["table_destination"]) for e in errors] == [
        ("load csv from source", f"{scratch}/landing")
    ]
    assert not os.path.exists(f"{scratch}/out")


def test_output_inside_input_is_rejected(spark, scratch):
    from salesflow.plans.csv_ingest import publish_csv_folder

    with pytest.raises(ValueError):
        publish_csv_folder(spark, f"{scratch}/in", list(CSV_HEADER_NAMES), f"{scratch}/in/out", _tables(scratch, "nest"))


def test_continue_without_order_date_leaves_output_untouched(spark, scratch):
    import os

    # Made-up order rows without a date column, with a NULL and a repeated row.
    df = spark.createDataFrame(
        [("1", "a", "2", "3.00", None), ("1", "a", "2", "3.00", None), ("2", "b", "1", "1.00", "x st")],
        "order_id string, product string, quantity_ordered string, price_each string, purchase_address string",
    )
    os.makedirs(f"{scratch}/out/report_month=2024-01")
    tables = _tables(scratch, "nodate")
    publish_orders(spark, df, f"{scratch}/out", tables, run_id="nd", on_error="continue")
    got = sorted((r["log"], r["sub_process_name"]) for r in run_audit_rows(spark, tables, "nd").collect())
    assert got == [
        ("error", "cast order date"), ("error", "check duplicates"), ("error", "check missing_columns"),
        ("error", "check null_columns"), ("error", "convert to date only"), ("error", "write parquet"),
        ("process", "load csv from source"),
    ]
    assert os.listdir(f"{scratch}/out") == ["report_month=2024-01"]


def test_audit_table_failure_stops_before_reading(spark, scratch):
    import os

    read = []

    def source():
        read.append(True)
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in DATA_COLUMNS))

    tables = AuditTables("bad.process_log", "bad.error_log", f"{scratch}/audit", provider="no_such_format")
    with pytest.raises(Exception) as info:
        publish_orders(spark, source, f"{scratch}/out", tables)
    assert not isinstance(info.value, PublishFailed)
    assert read == [] and not os.path.exists(f"{scratch}/out")


def test_audit_tables_find_their_rows_again(spark, scratch):
    from salesflow.sources import audit_tables as audit

    tables = _tables(scratch, "again")
    audit.ensure_audit_tables(spark, tables)
    audit.append_error_rows(spark, tables, [("2024-01-01T00:00:00", "r", "p", "s", "d", "m")])
    audit.append_process_rows(spark, tables, [("r", "2024-01-01 00:00:00", "2024-01-01 00:00:01.5", "p", "s", "d", 3, 6)])
    # A new session knows nothing of the tables; dropping the catalog entries keeps the files.
    spark.sql(f"DROP TABLE {tables.process_table}")
    spark.sql(f"DROP TABLE {tables.error_table}")
    audit.ensure_audit_tables(spark, tables)
    audit.ensure_audit_tables(spark, tables)
    row = spark.table(tables.process_table).first()
    assert row["duration_seconds"] == 1.5 and row["record_insert"] == 3
    assert spark.table(tables.error_table).count() == 1


def test_audit_rows_on_odd_rows(spark, data_root):
    tables = f"{data_root}/odd"
    rows = {(r["log"], r["sub_process_name"]): r for r in q.orders_publish_audit_rows(spark, tables).collect()}
    _, counts = duck(tables, """
        SELECT count(*),
               (SELECT count(*) FROM (SELECT DISTINCT order_id, product, quantity_ordered, price_each, order_date, purchase_address FROM order_rows)),
               (SELECT count(*) FROM (SELECT sha256(concat_ws('||', order_id, product, quantity_ordered, price_each, order_date, purchase_address)) h
                                      FROM order_rows GROUP BY 1 HAVING count(*) > 1))
        FROM order_rows""")
    total, distinct, digests = counts[0]
    assert rows[("process", "load csv from source")]["record_insert"] == total
    assert rows[("process", "write parquet")]["record_insert"] == distinct
    assert rows[("error", "check duplicates")]["error_message"] == f"Duplicate rows found: {digests}"
    assert ("process", "remove duplicate") not in rows and ("process", "check null_columns") not in rows
