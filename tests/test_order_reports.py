import pytest

from salesflow.constants import DATA_COLUMNS
from salesflow.functions.positions import with_previous_row
from salesflow.operators import quality, sales
from salesflow.plans import order_reports as q
from tests.oracle import assert_same

CASES = [
    ("monthly_distinct_lines", q.monthly_distinct_lines, q.MONTHLY_DISTINCT_LINES_SQL),
    ("published_month_counts", q.published_month_counts, q.PUBLISHED_MONTH_COUNTS_SQL),
    ("order_totals", q.order_totals, q.ORDER_TOTALS_SQL),
    ("products_bought_together", q.products_bought_together, q.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("null_profile", q.null_profile, q.NULL_PROFILE_SQL),
    ("null_columns_report", q.null_columns_report, q.NULL_COLUMNS_REPORT_SQL),
    ("table_shape", q.table_shape, q.TABLE_SHAPE_SQL),
    ("quality_profile", q.quality_profile, q.QUALITY_PROFILE_SQL),
    ("drop_null_rows", q.drop_null_rows, q.DROP_NULL_ROWS_SQL),
    ("row_fingerprint", q.row_fingerprint, q.ROW_FINGERPRINT_SQL),
    ("row_fingerprint_json", q.row_fingerprint_json, q.ROW_FINGERPRINT_JSON_SQL),
    ("duplicate_groups", q.duplicate_groups, q.DUPLICATE_GROUPS_SQL),
    ("duplicate_groups_exact", q.duplicate_groups_exact, q.DUPLICATE_GROUPS_EXACT_SQL),
    ("duplicate_count", q.duplicate_count, q.DUPLICATE_COUNT_SQL),
    ("drop_duplicate_rows", q.drop_duplicate_rows, q.DROP_DUPLICATE_ROWS_SQL),
    ("fingerprint_collisions", q.fingerprint_collisions, q.FINGERPRINT_COLLISIONS_SQL),
    ("cross_file_duplicates", q.cross_file_duplicates, q.CROSS_FILE_DUPLICATES_SQL),
    ("per_file_quality_report", q.per_file_quality_report, q.PER_FILE_QUALITY_REPORT_SQL),
    ("repeated_header_rows", q.repeated_header_rows, q.REPEATED_HEADER_ROWS_SQL),
    ("parse_timestamp", q.parse_timestamp, q.PARSE_TIMESTAMP_SQL),
    ("report_month", q.report_month, q.REPORT_MONTH_SQL),
    ("order_date_only", q.order_date_only, q.ORDER_DATE_ONLY_SQL),
    ("bad_date_quarantine", q.bad_date_quarantine, q.BAD_DATE_QUARANTINE_SQL),
    ("late_order_rows", q.late_order_rows, q.LATE_ORDER_ROWS_SQL),
    ("monthly_revenue", q.monthly_revenue, q.MONTHLY_REVENUE_SQL),
    ("top_products_by_month", q.top_products_by_month, q.TOP_PRODUCTS_BY_MONTH_SQL),
    ("sales_by_month_state_product", q.sales_by_month_state_product, q.SALES_BY_MONTH_STATE_PRODUCT_SQL),
    ("month_restatements", q.month_restatements, q.MONTH_RESTATEMENTS_SQL),
    ("product_price_changes", q.product_price_changes, q.PRODUCT_PRICE_CHANGES_SQL),
    ("invalid_number_values", q.invalid_number_values, q.INVALID_NUMBER_VALUES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder, name, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same(query(spark, tables), tables, sql)


ROW = "order_id string, product string, quantity_ordered string, price_each string, order_date string, purchase_address string"


def test_absurd_quantities_leave_other_totals_alone(spark):
    # Made-up lines; three quantities are too long for a sum of whole numbers.
    lines = [(str(i), p, n, "2.50", f"0{m}/05/24 10:00", "Here") for i, (p, n, m) in enumerate(
        [("Cup", "3", 1), ("Cup", "4", 1), ("Pen", "9" * 20, 2), ("Cup", "5", 2), ("Pen", "9" * 30, 3), ("Pen", "9" * 45, 4)]
    )]
    df = spark.createDataFrame(lines, ROW)
    months = {r["report_month"][-1]: (r["lines"], r["units"], r["invalid_lines"]) for r in sales.monthly_revenue(df).collect()}
    assert months == {"1": (2, 7, 0), "2": (2, None, 0), "3": (1, None, 0), "4": (1, None, 0)}
    orders = {r["order_id"]: (r["units"], r["invalid_lines"]) for r in sales.order_totals(df).collect()}
    assert orders == {"0": (3, 0), "1": (4, 0), "2": (None, 0), "3": (5, 0), "4": (None, 0), "5": (None, 0)}
    top = sorted((r["report_month"][-1], r["rank"], r["product"], r["units"]) for r in sales.top_products_by_month(df).collect())
    assert top == [("1", 1, "Cup", 7), ("2", 1, "Pen", None), ("2", 2, "Cup", 5), ("3", 1, "Pen", None), ("4", 1, "Pen", None)]


def test_subtotals_differ_from_lines_without_a_value(spark):
    # Made-up lines, one without month, state and product.
    df = spark.createDataFrame(
        [("1", "Cup", "2", "1.00", "01/05/24 10:00", "1 Main St, Town, TX 75001"), ("1", None, "3", "1", None, None)], ROW
    )
    got = {tuple(r)[:4]: tuple(r)[4:6] for r in sales.sales_by_month_state_product(df).collect()}
    assert got == {
        ("product", "2024-01", "TX", "Cup"): (1, 2), ("product", None, None, None): (1, 3),
        ("state", "2024-01", "TX", None): (1, 2), ("state", None, None, None): (1, 3),
        ("month", "2024-01", None, None): (1, 2), ("month", None, None, None): (1, 3),
        ("total", None, None, None): (1, 5),
    }


def test_previous_rows_pass_from_one_range_to_the_next(spark):
    rows = [("hot" if i % 3 else "", i, i * i) for i in range(3000)] + [(None, 5, 1), (None, 9, 2)]
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(5)
    want, last = {}, {}
    for g, t, v in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        want[g, t] = last.get(g)
        last[g] = (t, v)
    found = with_previous_row(df, ["g"], "t", num_partitions=40).collect()
    assert {(r["g"], r["t"]): r["previous"] and tuple(r["previous"][1:]) for r in found} == want


def test_only_rows_with_a_like_row_are_indexed_for_typing_errors(spark):
    # Made-up order lines: 50 that differ in most columns, and one of them with a typing error.
    rows = [(str(1000 + 7 * i), f"Lamp {i}", "1", f"{i}.99", "01/05/24 10:00", f"{i} Main St") for i in range(50)]
    rows.append((*rows[3][:5], "3 Main Sst"))
    found = quality.mistyped_rows(spark.createDataFrame(rows, list(DATA_COLUMNS)))
    assert spark.read.parquet(*found.inputFiles()).select(*DATA_COLUMNS).distinct().count() == 2
    assert [(r["column_name"], r["other_value"]) for r in found.collect()] == [("purchase_address", "3 Main St")]
