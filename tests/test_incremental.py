import datetime as dt

from salesflow.plans.incremental import ingest_by_arrival
from salesflow.plans.publish_jobs import ORDERS_PUBLISH_FAIL_FAST_SQL
from salesflow.sources.audit_tables import AuditTables
from salesflow.sources.published import published_schema, read_published
from tests.oracle import assert_same


def test_restarted_ingest_equals_batch_publish(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{tables_dir}/order_rows.parquet")
    arrivals = spark.read.parquet(f"{tables_dir}/file_arrivals.parquet")
    audit = AuditTables("inc.process_log", "inc.error_log", f"{scratch}/audit")
    out, commits = f"{scratch}/out", f"{scratch}/commits"
    first = ingest_by_arrival(spark, rows, arrivals, out, commits, audit, max_batches=3)
    assert first.batches_run == 3 and first.pending_after > 0
    second = ingest_by_arrival(spark, rows, arrivals, out, commits, audit)
    assert second.pending_after == 0
    again = ingest_by_arrival(spark, rows, arrivals, out, commits, audit)
    assert again.batches_run == 0 and again.rows_inserted == 0
    result = read_published(spark, out, published_schema(ntz=False))
    assert_same(result, tables_dir, ORDERS_PUBLISH_FAIL_FAST_SQL)
    runs = spark.table(audit.process_table).groupBy("uuid").count().collect()
    assert len(runs) == first.batches_run + second.batches_run
    assert {r["count"] for r in runs} == {2}
    committed = spark.read.parquet(commits).select("arrival_id").distinct().count()
    assert committed == arrivals.count()


def test_jobs_per_day_stay_few(spark, scratch):
    # Made-up order lines: one file a day, each repeating the line of the day before.
    columns = ["source_file", "order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address"]

    def jobs(days):
        line = ("Lamp", "1", "9.99", "01/05/24 10:00", "1 Main St")
        rows = [(f"f{d:02}.csv", str(d - back), *line) for d in range(days) for back in (0, 1)]
        arrivals = [(d, f"f{d:02}.csv", dt.datetime(2024, 1, 1 + d)) for d in range(days)]
        at = f"{scratch}/{days}"
        spark.sparkContext.setJobGroup(at, "ingest")
        progress = ingest_by_arrival(
            spark, spark.createDataFrame(rows, columns), spark.createDataFrame(arrivals, ["arrival_id", "source_file", "arrived_at"]),
            f"{at}/out", f"{at}/commits", AuditTables(f"inc{days}.process_log", f"inc{days}.error_log", f"{at}/audit"),
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert progress.rows_inserted == days + 1
        added = {r["arrival_id"]: r["inserted_rows"] for r in spark.read.parquet(f"{at}/commits").collect()}
        assert added == {d: 1 + (d == 0) for d in range(days)}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(at))

    assert jobs(8) - jobs(3) <= 5 * 3
