"""Queries without DuckDB SQL, checked against plain Python over the same rows."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from salesflow.constants import DATA_COLUMNS
from salesflow.plans import audit_reports, order_reports
from salesflow.operators import quality


def _norm(v):
    return None if v is None else unicodedata.normalize("NFC", v).strip().lower()


def _near_duplicates(rows):
    distinct = set(rows)
    groups = defaultdict(list)
    for r in distinct:
        groups[tuple(_norm(v) for v in r)].append(r)
    return {r + (len(g),) for g in groups.values() if len(g) > 1 for r in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicate_rows(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = [tuple(r) for r in spark.read.parquet(f"{tables}/order_rows.parquet").select(*DATA_COLUMNS).collect()]
    got = {tuple(r) for r in order_reports.near_duplicate_rows(spark, tables).collect()}
    assert got == _near_duplicates(raw)


def test_near_duplicates_on_made_up_rows(spark):
    # Made-up order rows: case, padding and NFD/NFC spellings of the same line.
    rows = [
        ("1", "Café Lamp", "1", "2.00", "01/02/24 10:00", "A St"),
        ("1", "café lamp ", "1", "2.00", "01/02/24 10:00", "A St"),
        ("1", unicodedata.normalize("NFD", "Café Lamp"), "1", "2.00", "01/02/24 10:00", "A St"),
        ("2", None, "1", "2.00", "01/02/24 10:00", None),
        ("2", None, "1", "2.00", "01/02/24 10:00", None),
        ("3", "x", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, list(DATA_COLUMNS))
    got = {tuple(r) for r in quality.near_duplicate_rows(df).collect()}
    assert got == _near_duplicates(rows)
    assert {r[-1] for r in got} == {3}


def test_approx_distinct_orders_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    approx = {r[0]: r[1] for r in order_reports.approx_distinct_orders_by_month(spark, tables).collect()}
    exact = {r[0]: r[1] for r in order_reports.monthly_distinct_lines(spark, tables).collect()}
    assert set(approx) == set(exact)
    from pyspark.sql import functions as F
    from salesflow.functions.dates import parse_order_time, report_month
    orders = spark.read.parquet(f"{tables}/order_rows.parquet").select(
        report_month(parse_order_time(F.col("order_date"))).alias("m"), "order_id"
    ).groupBy("m").agg(F.countDistinct("order_id").alias("n")).collect()
    for m, n in orders:
        assert abs(approx[m] - n) <= 0.05 * n + 1e-9, (m, approx[m], n)


def test_approx_duplicate_estimate_within_two_percent(spark, data_root):
    tables = f"{data_root}/odd"
    row = order_reports.approx_duplicate_estimate(spark, tables).first()
    raw = spark.read.parquet(f"{tables}/order_rows.parquet")
    assert row["rows"] == raw.count()
    exact = raw.select(*DATA_COLUMNS).distinct().count()
    assert abs(row["approx_distinct_rows"] - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_step_percentiles_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r[0]: (r[1], r[2]) for r in audit_reports.approx_step_duration_percentiles(spark, tables).collect()}
    rows = spark.read.parquet(f"{tables}/process_log.parquet").distinct().collect()
    by_step = defaultdict(list)
    for r in rows:
        by_step[r["sub_process_name"]].append(r["duration_seconds"])
    for step, values in by_step.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.95), got[step]):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (step, q)


def test_dedup_laws_on_odd_rows(spark, data_root):
    tables = f"{data_root}/odd"
    raw = spark.read.parquet(f"{tables}/order_rows.parquet")
    once = order_reports.drop_duplicate_rows(spark, tables)
    twice = once.dropDuplicates()
    assert once.count() == twice.count()
    profile = quality.quality_profile(raw).first()
    assert raw.count() - once.count() == profile["surplus_rows"]
    counts = Counter(tuple(r) for r in raw.select(*DATA_COLUMNS).collect())
    assert profile["duplicate_groups"] == sum(1 for n in counts.values() if n > 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_name_variants(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = {tuple(r) for r in spark.read.parquet(f"{tables}/order_rows.parquet").select(*DATA_COLUMNS).collect()}
    lines = Counter(r[1] for r in raw if r[1] is not None)
    groups = defaultdict(list)
    for product in lines:
        groups[_norm(product)].append(product)
    want = {(k, p, lines[p], len(v)) for k, v in groups.items() if len(v) > 1 for p in v}
    got = {tuple(r) for r in order_reports.product_name_variants(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_file_lineage(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{tables}/order_rows.parquet").collect()
    files = defaultdict(set)
    for r in raw:
        files[tuple(r[c] for c in DATA_COLUMNS)].add(r["source_file"])
    got = order_reports.source_file_lineage(spark, tables).collect()
    assert len(got) == len(files)
    for r in got:
        assert r["source_file"] in files[tuple(r[c] for c in DATA_COLUMNS)]
