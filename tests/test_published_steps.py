"""File-level behaviour of the published-table writers."""

import os

from pyspark.sql import functions as F

from salesflow.constants import DATA_COLUMNS
from salesflow.operators.transforms import cleanse
from salesflow.plans.published_jobs import rewrite_months
from salesflow.sources.published import insert_new_rows, published_schema, read_published, write_months


def _files(root):
    out = {}
    for folder in sorted(os.listdir(root)):
        path = os.path.join(root, folder)
        if os.path.isdir(path):
            out[folder] = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    return out


def _published(spark, sf001):
    return spark.read.parquet(f"{sf001}/published_orders.parquet").select(*published_schema().fieldNames())


def test_one_folder_per_month_and_default_partition(spark, sf001, scratch):
    df = _published(spark, sf001)
    written = write_months(df, f"{scratch}/pub")
    folders = set(_files(f"{scratch}/pub"))
    months = {r[0] for r in df.select("report_month").distinct().collect()}
    want = {f"report_month={m}" for m in months if m is not None} | (
        {"report_month=__HIVE_DEFAULT_PARTITION__"} if None in months else set()
    )
    assert folders == want
    assert written == df.count()
    back = read_published(spark, f"{scratch}/pub")
    assert back.where(F.col("report_month").isNull()).count() == df.where(F.col("report_month").isNull()).count()


def test_dynamic_overwrite_keeps_untouched_months(spark, sf001, scratch):
    df = _published(spark, sf001)
    write_months(df, f"{scratch}/pub")
    before = _files(f"{scratch}/pub")
    batch = df.where(F.col("report_month") == "2024-03")
    write_months(batch, f"{scratch}/pub", dynamic=True)
    after = _files(f"{scratch}/pub")
    assert after.keys() == before.keys()
    for folder, files in before.items():
        if folder != "report_month=2024-03":
            assert after[folder] == files
    assert after["report_month=2024-03"] != before["report_month=2024-03"]


def test_static_overwrite_replaces_everything(spark, sf001, scratch):
    df = _published(spark, sf001)
    write_months(df, f"{scratch}/pub")
    write_months(df.where(F.col("report_month") == "2024-03"), f"{scratch}/pub")
    assert set(_files(f"{scratch}/pub")) == {"report_month=2024-03"}


def test_insert_never_rewrites_existing_files(spark, sf001, scratch):
    df = _published(spark, sf001)
    write_months(df, f"{scratch}/pub")
    before = _files(f"{scratch}/pub")
    new = cleanse(spark.read.parquet(f"{sf001}/order_rows.parquet"), DATA_COLUMNS, ntz=True)
    inserted = insert_new_rows(spark, new, f"{scratch}/pub")
    after = _files(f"{scratch}/pub")
    for folder, files in before.items():
        assert set(files) <= set(after[folder])
    assert insert_new_rows(spark, new, f"{scratch}/pub") == 0
    assert read_published(spark, f"{scratch}/pub").count() == df.count() + inserted


def test_compaction_leaves_few_files_per_month(spark, sf001, scratch):
    df = _published(spark, sf001)
    df.repartition(16).write.partitionBy("report_month").parquet(f"{scratch}/pub")
    assert max(len(v) for v in _files(f"{scratch}/pub").values()) > 1
    spark.sql(f"CREATE TABLE compact_t USING parquet LOCATION '{scratch}/pub'")
    spark.sql("ALTER TABLE compact_t RECOVER PARTITIONS")
    rewrite_months(spark, "compact_t", f"{scratch}/compacted")
    assert max(len(v) for v in _files(f"{scratch}/compacted").values()) == 1
    got = sorted(map(tuple, spark.table("compact_t").select(*published_schema().fieldNames()).collect()), key=str)
    assert got == sorted(map(tuple, df.collect()), key=str)
    spark.sql("DROP TABLE compact_t")
