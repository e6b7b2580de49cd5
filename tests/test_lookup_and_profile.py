"""The incremental profile, look-ups by order number, and rows that differ by a typing error."""

import collections

import pytest
from pyspark.sql import functions as F

from salesflow.constants import DATA_COLUMNS
from salesflow.operators.quality import mistyped_rows
from salesflow.plans import order_reports as q
from salesflow.plans.incremental_profile import PLAIN_NUMBER, profile_new_files, read_profile
from salesflow.sources.published import find_rows, write_months_for_lookup


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_profile_stays_close_to_the_rows(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{tables}/order_rows.parquet").select(*DATA_COLUMNS)
    found = {r["column_name"]: r for r in q.incremental_quality_profile(spark, tables).collect()}
    assert list(found) == list(DATA_COLUMNS)
    for c, r in found.items():
        values = [v[0] for v in rows.select(c).collect()]
        held = [v for v in values if v is not None]
        assert (r["rows"], r["nulls"]) == (len(values), len(values) - len(held))
        assert abs(r["distinct_values"] - len(set(held))) <= 0.05 * len(set(held))
        if c in ("quantity_ordered", "price_each"):
            numbers = [v[0] for v in rows.where(F.col(c).rlike(PLAIN_NUMBER)).select(F.col(c).cast("double")).collect()]
            assert sum(v <= r["median"] for v in numbers) >= 0.48 * len(numbers) <= sum(v >= r["median"] for v in numbers)
        else:
            assert r["median"] is None


def test_profiled_files_are_not_profiled_again(spark, scratch):
    # Made-up rows of two files.
    schema = "source_file string, order_id string, price_each string"
    rows = spark.createDataFrame([("a", "1", "2"), ("a", None, "x"), ("b", "1", None)], schema)
    args = (f"{scratch}/profile", ["order_id", "price_each"], ["price_each"])
    assert [tuple(r) for r in read_profile(spark, *args).collect()] == [("order_id", 0, 0, 0, None), ("price_each", 0, 0, 0, None)]
    want = [("order_id", 3, 1, 1, None), ("price_each", 3, 1, 2, 2.0)]
    profile_new_files(rows.where("source_file = 'b'"), *args)
    for _ in range(2):
        profile_new_files(rows, *args)
        assert [tuple(r) for r in read_profile(spark, *args).collect()] == want


def test_lookup_skips_most_row_groups(spark, scratch):
    # Made-up orders; number 77777 lies between others in every file, but only one month has it.
    df = spark.range(200_000).select(
        F.concat(F.lit("7"), (F.col("id") % 50_000 * 2).cast("string")).alias("order_id"),
        *[F.sha2(F.concat(F.lit(c), F.col("id").cast("string")), 256).alias(c) for c in DATA_COLUMNS[1:]],
        F.lit(None).cast("timestamp_ntz").alias("order_date_new"),
        F.when(F.col("id") >= 50_000, F.format_string("2024-%02d", (F.col("id") / 50_000).cast("int"))).alias("report_month"),
    )
    df = df.unionAll(df.limit(1).withColumn("order_id", F.lit("77777")))
    write_months_for_lookup(df, f"{scratch}/published", values_per_file=20_000, row_group_bytes=1 << 20)

    def rows_read(found):
        rows = found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return rows, scan.metrics().get("numOutputRows").get().value()

    rows, read = rows_read(find_rows(spark, f"{scratch}/published", ["77777"]))
    assert len(rows) == 1 and rows[0]["report_month"] is None and 0 < read < 20_000
    rows, read = rows_read(find_rows(spark, f"{scratch}/published", ["711111", "no such order"]))
    assert not rows and read < 20_000
    assert find_rows(spark, f"{scratch}/published", ["70", "72"]).count() == 8
    assert find_rows(spark, f"{scratch}/published", []).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def plain_pairs(rows):
    found = set()
    for i, name in enumerate(DATA_COLUMNS):
        groups = collections.defaultdict(list)
        for r in set(rows):
            if r[i] is not None:
                groups[r[:i] + r[i + 1 :]].append(r)
        for group in groups.values():
            for a in group:
                found |= {(*a, name, b[i]) for b in group if a[i] < b[i] and one_edit(a[i], b[i])}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mistyped_rows_match_comparing_all_pairs(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/order_rows.parquet").select(*DATA_COLUMNS).collect()]
    got = [tuple(r) for r in q.mistyped_order_rows(spark, tables).collect()]
    want = plain_pairs(rows)
    assert want and len(got) == len(want) and set(got) == want


def test_mistyped_values_of_all_kinds(spark):
    # Made-up values: repeated characters, swapped ones, none at all, and others than Latin ones.
    values = ["", "a", "aa", "aab", "aba", "ab", "b", "é", "é", "😀a", "😀b", "x" * 3000, "x" * 2999, None, "A"]
    rows = [("1", v, None, "2", None, "3") for v in values] + [(v, None, None, None, "1", "") for v in values]
    got = [tuple(r) for r in mistyped_rows(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DATA_COLUMNS))).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_pairs(rows)
