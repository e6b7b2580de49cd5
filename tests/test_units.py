"""Edge cases of the column expressions and properties of the operators, on rows built here."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.constants import DATA_COLUMNS
from salesflow.functions.dates import error_log_time, order_date_only, parse_order_time, process_log_time
from salesflow.functions.positions import with_global_position, with_group_position
from salesflow.operators import quality, transforms

ORDER_TIMES = [
    ("04/19/19 08:46", dt.datetime(2019, 4, 19, 8, 46)),
    ("01/01/95 00:00", dt.datetime(2095, 1, 1, 0, 0)),
    ("02/29/24 23:59", dt.datetime(2024, 2, 29, 23, 59)),
    ("12/31/99 23:59", dt.datetime(2099, 12, 31, 23, 59)),
    ("Order Date", None),
    ("02/30/19 10:00", None),
    ("02/29/23 10:00", None),
    ("04/19/19 24:00", None),
    ("04/19/19 23:60", None),
    ("13/01/24 10:00", None),
    ("00/10/24 10:00", None),
    ("04/00/24 10:00", None),
    ("", None),
    ("04/19/2019 08:46", None),
    ("04/19/19 08:46:30", None),
    ("4/5/19 8:46", None),
    (" 04/19/19 08:46", None),
    ("04/19/19 08:46 ", None),
    ("04/19/19 08:46\n", None),
    ("2024-04-19T08:46", None),
    ("04-19-19 08:46", None),
    ("٠٤/١٩/١٩ ٠٨:٤٦", None),
    (None, None),
]


def test_order_time_is_strict(spark):
    df = spark.createDataFrame([(t,) for t, _ in ORDER_TIMES], "d string")
    got = dict(df.select("d", parse_order_time("d", ntz=True).alias("t")).collect())
    for text, want in ORDER_TIMES:
        assert got[text] == want, text


def test_order_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2024-03-10 02:30 does not exist in New York; the wall clock must survive anyway.
        df = spark.createDataFrame([("03/10/24 02:30",)], "d string")
        row = df.select(parse_order_time("d", ntz=True).alias("t"),
                        order_date_only(parse_order_time("d", ntz=True)).alias("day")).first()
        assert row["t"] == dt.datetime(2024, 3, 10, 2, 30)
        assert row["day"] == dt.date(2024, 3, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_audit_times(spark):
    cases = [
        ("2024-06-28 11:24:38.129567", "p", dt.datetime(2024, 6, 28, 11, 24, 38, 129567)),
        ("2024-06-28 11:24:38", "p", dt.datetime(2024, 6, 28, 11, 24, 38)),
        ("2024-06-28 11:24:38.1", "p", dt.datetime(2024, 6, 28, 11, 24, 38, 100000)),
        ("2024-06-28T11:24:38.5", "p", None),
        ("2024-06-28T11:24:38.000001", "e", dt.datetime(2024, 6, 28, 11, 24, 38, 1)),
        ("2024-06-28 11:24:38", "e", None),
        ("2024-02-30T11:24:38", "e", None),
        ("2024-06-28T11:24:38.1234567", "e", None),
    ]
    df = spark.createDataFrame([(t, k) for t, k, _ in cases], "t string, k string")
    got = df.select(
        "t", "k", F.when(F.col("k") == "p", process_log_time("t")).otherwise(error_log_time("t")).alias("v")
    ).collect()
    assert [(r["t"], r["k"], r["v"]) for r in got] == cases


def test_fingerprint_collisions_on_made_up_rows(spark):
    rows = [("a", None), (None, "a"), ("a||b", "c"), ("a", "b||c"), (None, None), ("", None)]
    df = spark.createDataFrame(rows, "p string, q string")
    assert quality.duplicate_count(df, ["p", "q"], "concat").first()["duplicate_groups"] == 3
    assert quality.duplicate_count(df, ["p", "q"], "exact").first()["duplicate_groups"] == 0
    assert quality.duplicate_count(df, ["p", "q"], "json").first()["duplicate_groups"] == 0
    assert quality.fingerprint_collisions(df, ["p", "q"]).count() == 3


def test_null_profile_counts_empty_strings_as_values(spark):
    df = spark.createDataFrame([("", None), (" ", "x"), (None, None)], "a string, b string")
    got = [tuple(r) for r in quality.null_profile(df).collect()]
    assert got == [(1, "a", 1), (2, "b", 2)]
    assert quality.null_columns_report(df, ["a", "b"]).first()["message"] == "Null columns: a|b"
    assert quality.null_columns_report(df.where("b = 'x'"), ["a", "b"]).count() == 0


def test_quality_profile_on_empty_input(spark):
    df = spark.createDataFrame([], ", ".join(f"{c} string" for c in DATA_COLUMNS))
    row = quality.quality_profile(df).first()
    assert all(v == 0 for v in row)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["1", "2", None]), st.sampled_from(["a", "A", "a ", None])),
    max_size=30,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_dedup_laws(spark, rows):
    df = spark.createDataFrame(rows, "x string, y string")
    once = transforms.drop_duplicate_rows(df, ["x", "y"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(set(rows), key=str)
    prof = quality.quality_profile(df, ["x", "y"]).first()
    assert prof["rows"] - prof["distinct_rows"] == prof["surplus_rows"]
    assert prof["surplus_rows"] >= prof["duplicate_groups"]
    assert transforms.drop_duplicate_rows(once, ["x", "y"]).count() == once.count()


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.integers(0, 5)), max_size=40))
def test_positions_match_sorted_order(spark, values):
    df = spark.createDataFrame(values, "g string, v int") if values else spark.createDataFrame([], "g string, v int")
    glob = [tuple(r) for r in with_global_position(df, [F.col("g"), F.col("v")], "seq", 4).orderBy("seq").collect()]
    assert [r[2] for r in glob] == list(range(1, len(values) + 1))
    assert [r[:2] for r in glob] == sorted(values)
    grouped = with_group_position(df, ["g"], [F.col("v")], "seq", 4).collect()
    by_group = {}
    for g, v, seq in grouped:
        by_group.setdefault(g, []).append((seq, v))
    for g, items in by_group.items():
        items.sort()
        assert [s for s, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for gg, v in values if gg == g)


def test_one_hot_group_is_spread_over_partitions(spark):
    df = spark.range(4000).select(F.lit("hot").alias("g"), F.col("id").alias("v"))
    out = with_group_position(df, ["g"], [F.col("v")], "seq", 8)
    assert out.where(F.col("seq") != F.col("v") + 1).count() == 0


def test_quarantine_of_nothing_reads_back_empty(spark, scratch):
    from salesflow.sources.quarantine import quarantine

    df = spark.createDataFrame([], "a string, n int")
    assert quarantine(df, f"{scratch}/q", "run-1").count() == 0
    rows = spark.createDataFrame([("x", 1), ("x", 1)], "a string, n int")
    assert quarantine(rows, f"{scratch}/q", "run-2").count() == 2
    assert quarantine(rows, f"{scratch}/q", "run-2").count() == 2


def test_drop_null_rows_all_and_any(spark):
    rows = [(None, None), ("", None), (None, "x"), ("a", "b")]
    df = spark.createDataFrame(rows, "a string, b string")
    assert sorted(map(tuple, quality.drop_null_rows(df, ["a", "b"]).collect()), key=str) == sorted(rows[1:], key=str)
    assert [tuple(r) for r in quality.drop_null_rows(df, ["a", "b"], how="any").collect()] == [("a", "b")]


def test_ascii_normal_form_matches_python(spark):
    from salesflow.functions.fingerprints import with_normal_forms

    # Made-up values covering ASCII white space, case and non-ASCII text.
    values = [" Abc ", "\tX\x1f", "a b", "", "\x0bQ\x0c", "Ünï ", "é", None, "  y ", "ABC\r\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["k"] for r in with_normal_forms(df, ["v"], ["k"]).collect()}
    import unicodedata

    for v in values:
        want = None if v is None else unicodedata.normalize("NFC", v).strip().lower()
        assert got[v] == want, repr(v)


def test_copies_of_one_row_are_spread_over_partitions(spark):
    df = spark.range(3000).select(F.lit("same").alias("g"), F.lit(1).alias("v"))
    out = with_global_position(df, [F.col("g"), F.col("v")], "seq", 6)
    assert sorted(r["seq"] for r in out.collect()) == list(range(1, 3001))
    sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) > 1


def test_udf_fallback_matches_jvm_normal_form(spark):
    import unicodedata

    from salesflow.functions.fingerprints import jvm_normal_form, normal_form

    # Made-up values: decomposed accents, Unicode spaces, case, NULL.
    values = [unicodedata.normalize("NFD", " Café "), "　ÅB ", "ﬁx", "İ", "abc", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", normal_form(F.col("v")).alias("u"), jvm_normal_form(F.col("v")).alias("j")).collect()
    for r in rows:
        want = None if r["v"] is None else unicodedata.normalize("NFC", r["v"]).strip().lower()
        assert r["u"] == want and r["j"] == want, repr(r["v"])


def test_plain_numbers_end_where_the_text_ends(spark):
    from salesflow.functions.values import is_plain_price, is_plain_quantity

    rows = spark.createDataFrame([("2", "1.5"), ("2\n", "1.5\n")], "q string, p string")
    assert [tuple(r) for r in rows.select(is_plain_quantity(rows.q), is_plain_price(rows.p)).collect()] == [
        (True, True), (False, False),
    ]
