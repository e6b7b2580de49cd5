"""Queries over the raw order rows (``order_rows``) and the published output.

Each function takes the session and the folder holding the tables and returns a lazy
DataFrame with the query's columns. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.constants import (
    DATA_COLUMNS,
    DEST_DATAFRAME,
    MSG_DUPLICATES,
    ORDER_TIME_COLUMN,
    PROCESS_NAME,
    REPORT_MONTH_COLUMN,
    STEP_CHECK_DUPLICATES,
    STEP_NULL_COLUMNS,
)
from salesflow.operators import quality, sales, transforms
from salesflow.plans.duckdb_sql import DATA, order_time_sql, report_month_sql
from salesflow.plans.incremental_profile import profile_new_files, read_profile
from salesflow.sources import audit_tables as audit
from salesflow.sources import scratch
from salesflow.sources.quarantine import quarantine
from salesflow.sources.tables import read_table

RAW_COLUMNS = ("source_file", "line_no", *DATA_COLUMNS)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_rows")


def _log_warning(spark: SparkSession, messages: DataFrame, step: str) -> None:
    """Append warnings about the raw rows to a fresh error log."""
    stamp = audit.error_time_text(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    tables = audit.fresh_audit_tables(spark)
    audit.ensure_audit_tables(spark, tables)
    audit.append_error_records(spark, tables, messages.select(
        F.lit(stamp).alias("timestamp"), F.lit(str(uuid.uuid4())).alias("uuid"),
        F.lit(PROCESS_NAME).alias("process_name"), F.lit(step).alias("sub_process_name"),
        F.lit(DEST_DATAFRAME).alias("table_destination"), F.col("message").alias("error_message"),
    ))


# --- end-to-end slice -----------------------------------------------------------------


def monthly_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sales lines per report month: read, deduplicate, parse, bucket."""
    return sales.monthly_distinct_lines(_orders(spark, tables_dir))


MONTHLY_DISTINCT_LINES_SQL = f"""
SELECT {report_month_sql()} AS report_month, count(*)::BIGINT AS line_count
FROM (SELECT DISTINCT {DATA} FROM order_rows) GROUP BY 1
"""


def published_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per month partition of the published output, the NULL month included."""
    return (
        read_table(spark, tables_dir, "published_orders")
        .groupBy(REPORT_MONTH_COLUMN)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


PUBLISHED_MONTH_COUNTS_SQL = """
SELECT report_month, count(*)::BIGINT AS rows FROM published_orders GROUP BY 1
"""


# --- nulls, shape, profile ------------------------------------------------------------


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the raw order rows, zeros included."""
    return quality.null_profile(_orders(spark, tables_dir))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i}::INT AS position, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM order_rows"
    for i, c in enumerate(RAW_COLUMNS, start=1)
)


def null_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The null warning naming the data columns that hold NULLs, in table order.

    The warning is also written to a fresh error log, as the publish job does.
    """
    scratch.checkpoint_root(spark)
    report = quality.null_columns_report(_orders(spark, tables_dir)).checkpoint()
    _log_warning(spark, report.select(F.col("message")), STEP_NULL_COLUMNS)
    return report


NULL_COLUMNS_REPORT_SQL = f"""
WITH f AS (SELECT {", ".join(f"bool_or({c} IS NULL) AS {c}" for c in DATA_COLUMNS)} FROM order_rows),
n AS (SELECT concat_ws('|', {", ".join(f"CASE WHEN {c} THEN '{c}' END" for c in DATA_COLUMNS)}) AS names,
             ({" + ".join(f"coalesce({c}, false)::INT" for c in DATA_COLUMNS)}) AS k FROM f)
SELECT 'Null columns: ' || names AS message, k::INT AS null_columns FROM n WHERE k > 0
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the raw order table."""
    return quality.table_shape(_orders(spark, tables_dir))


TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS row_count, 8::INT AS column_count FROM order_rows"


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, duplicate groups, surplus rows and per-column NULLs in one pass."""
    return quality.quality_profile(_orders(spark, tables_dir))


QUALITY_PROFILE_SQL = f"""
WITH g AS (SELECT {DATA}, count(*) AS n FROM order_rows GROUP BY ALL)
SELECT coalesce(sum(n), 0)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_groups,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
       {", ".join(f"coalesce(sum(n) FILTER (WHERE {c} IS NULL), 0)::BIGINT AS null_{c}" for c in DATA_COLUMNS)}
FROM g
"""


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows except those with all six data columns NULL."""
    return quality.drop_null_rows(_orders(spark, tables_dir)).select(*RAW_COLUMNS)


DROP_NULL_ROWS_SQL = f"""
SELECT * FROM order_rows WHERE coalesce({DATA}) IS NOT NULL
"""


# --- fingerprints and duplicates ------------------------------------------------------


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row with the SHA-256 of its data values joined by ``||``."""
    return quality.with_fingerprint(_orders(spark, tables_dir), mode="concat").select(
        "source_file", "line_no", "row_sha256"
    )


ROW_FINGERPRINT_SQL = f"""
SELECT source_file, line_no, sha256(concat_ws('||', {DATA})) AS row_sha256 FROM order_rows
"""


def row_fingerprint_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row with the collision-safe SHA-256 of its values as a JSON object."""
    return quality.with_fingerprint(_orders(spark, tables_dir), mode="json").select(
        "source_file", "line_no", "row_sha256"
    )


ROW_FINGERPRINT_JSON_SQL = f"""
SELECT source_file, line_no,
       sha256(to_json({{{", ".join(f"'{c}': {c}" for c in DATA_COLUMNS)}}})) AS row_sha256
FROM order_rows
"""


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined-text fingerprints held by more than one raw row."""
    return quality.duplicate_groups(_orders(spark, tables_dir), mode="concat")


DUPLICATE_GROUPS_SQL = f"""
SELECT sha256(concat_ws('||', {DATA})) AS row_sha256, count(*)::BIGINT AS row_count
FROM order_rows GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_groups_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of the six values held by more than one raw row."""
    return quality.duplicate_groups(_orders(spark, tables_dir), mode="exact")


DUPLICATE_GROUPS_EXACT_SQL = f"""
SELECT {DATA}, count(*)::BIGINT AS row_count FROM order_rows GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate warning figures: repeated fingerprints and surplus rows.

    When there are any, the warning is also written to a fresh error log.
    """
    scratch.checkpoint_root(spark)
    figures = quality.duplicate_count(_orders(spark, tables_dir), mode="concat").checkpoint()
    repeated = figures.where("duplicate_groups > 0")
    message = F.concat(F.lit(MSG_DUPLICATES), F.col("duplicate_groups").cast("string"))
    _log_warning(spark, repeated.select(message.alias("message")), STEP_CHECK_DUPLICATES)
    return figures


DUPLICATE_COUNT_SQL = f"""
WITH g AS (SELECT sha256(concat_ws('||', {DATA})) AS h, count(*) AS n FROM order_rows GROUP BY 1 HAVING count(*) > 1)
SELECT count(*)::BIGINT AS duplicate_groups, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows FROM g
"""


def drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each raw row, compared by value."""
    return transforms.drop_duplicate_rows(_orders(spark, tables_dir))


DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {DATA} FROM order_rows"


def fingerprint_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined-text fingerprints shared by different rows (false duplicates)."""
    return quality.fingerprint_collisions(_orders(spark, tables_dir))


FINGERPRINT_COLLISIONS_SQL = f"""
SELECT sha256(concat_ws('||', {DATA})) AS row_sha256, count(*)::BIGINT AS distinct_rows
FROM (SELECT DISTINCT {DATA} FROM order_rows) GROUP BY 1 HAVING count(*) > 1
"""


def near_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows equal to another after NFC, trimming and lower-casing."""
    return quality.near_duplicate_rows(_orders(spark, tables_dir))


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in more than one file."""
    return quality.cross_file_duplicates(_orders(spark, tables_dir))


CROSS_FILE_DUPLICATES_SQL = f"""
SELECT {DATA}, count(DISTINCT source_file)::BIGINT AS file_count FROM order_rows
GROUP BY ALL HAVING count(DISTINCT source_file) > 1
"""


def per_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scorecard per landed file."""
    return quality.per_file_quality_report(_orders(spark, tables_dir))


PER_FILE_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT source_file, {DATA}, count(*) AS n FROM order_rows GROUP BY ALL)
SELECT source_file, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE coalesce({DATA}) IS NULL), 0)::BIGINT AS all_null_rows,
       coalesce(sum(n) FILTER (WHERE order_id = 'Order ID' AND product = 'Product'
            AND quantity_ordered = 'Quantity Ordered' AND price_each = 'Price Each'
            AND order_date = 'Order Date' AND purchase_address = 'Purchase Address'), 0)::BIGINT AS header_rows,
       count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS duplicate_rows,
       coalesce(sum(n) FILTER (WHERE order_date IS NOT NULL AND ({order_time_sql()}) IS NULL), 0)::BIGINT AS bad_dates
FROM g GROUP BY source_file
"""


def repeated_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header lines concatenated into the data."""
    return quality.repeated_header_rows(_orders(spark, tables_dir)).select(
        "source_file", "line_no"
    )


REPEATED_HEADER_ROWS_SQL = """
SELECT source_file, line_no FROM order_rows
WHERE order_id = 'Order ID' AND product = 'Product' AND quantity_ordered = 'Quantity Ordered'
  AND price_each = 'Price Each' AND order_date = 'Order Date' AND purchase_address = 'Purchase Address'
"""


# --- dates ----------------------------------------------------------------------------


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its strictly parsed order time."""
    df = transforms.with_order_time(_orders(spark, tables_dir))
    return df.select("source_file", "line_no", "order_date", ORDER_TIME_COLUMN)


PARSE_TIMESTAMP_SQL = f"""
SELECT source_file, line_no, order_date, {order_time_sql()} AS order_date_new FROM order_rows
"""


def report_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its parsed order time and report month."""
    df = transforms.with_report_month(transforms.with_order_time(_orders(spark, tables_dir)))
    return df.select("source_file", "line_no", "order_date", ORDER_TIME_COLUMN, REPORT_MONTH_COLUMN)


REPORT_MONTH_SQL = f"""
SELECT source_file, line_no, order_date, {order_time_sql()} AS order_date_new,
       {report_month_sql()} AS report_month FROM order_rows
"""


def order_date_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with the calendar date of its parsed order time."""
    df = transforms.with_order_date_only(
        transforms.with_order_time(_orders(spark, tables_dir), ntz=True)
    )
    return df.select("source_file", "line_no", "order_date", "order_date_only")


ORDER_DATE_ONLY_SQL = f"""
SELECT source_file, line_no, order_date, ({order_time_sql()})::DATE AS order_date_only FROM order_rows
"""


def bad_date_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose order date is present but unparseable, all columns unchanged.

    The rows are written to a quarantine table under a new run id (a fresh folder under
    the checkpoint directory) and returned as stored there.
    """
    run_id = str(uuid.uuid4())
    path = scratch.new_folder(spark, "bad-dates")
    rows = quality.bad_date_rows(_orders(spark, tables_dir)).select(*RAW_COLUMNS)
    return quarantine(rows, path, run_id).select(*RAW_COLUMNS)


BAD_DATE_QUARANTINE_SQL = f"""
SELECT * FROM order_rows WHERE order_date IS NOT NULL AND ({order_time_sql()}) IS NULL
"""


def late_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows whose file first arrived more than a week after the order time."""
    return sales.late_order_rows(
        _orders(spark, tables_dir), read_table(spark, tables_dir, "file_arrivals")
    )


LATE_ORDER_ROWS_SQL = f"""
WITH f AS (SELECT source_file, min(arrived_at) AS first_arrival FROM file_arrivals GROUP BY 1),
r AS (SELECT source_file, line_no, {order_time_sql()} AS order_date_new FROM order_rows)
SELECT r.source_file, r.line_no, r.order_date_new, f.first_arrival,
       date_diff('microsecond', r.order_date_new, f.first_arrival) / 3600000000.0 AS lag_hours
FROM r JOIN f USING (source_file)
WHERE r.order_date_new IS NOT NULL AND r.order_date_new < f.first_arrival - INTERVAL 7 DAY
"""


# --- reports --------------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines, units and exact revenue of valid cleansed lines."""
    return sales.monthly_revenue(_orders(spark, tables_dir))


MONTHLY_REVENUE_SQL = f"""
WITH l AS (SELECT DISTINCT {DATA} FROM order_rows),
m AS (SELECT *, {report_month_sql()} AS report_month,
             coalesce(regexp_full_match(quantity_ordered, '[0-9]+') AND TRY_CAST(quantity_ordered AS DECIMAL(38,0)) >= 1
                      AND regexp_full_match(price_each, '[0-9]+(\\.[0-9]{{1,2}})?'), false) AS valid
      FROM l)
SELECT report_month, count(*) FILTER (WHERE valid)::BIGINT AS lines,
       coalesce(sum(TRY_CAST(quantity_ordered AS DECIMAL(20,0))) FILTER (WHERE valid), 0)::BIGINT AS units,
       coalesce(sum(TRY_CAST(quantity_ordered AS DECIMAL(20,0)) * TRY_CAST(price_each AS DECIMAL(22,2))) FILTER (WHERE valid), 0)::DECIMAL(24,2) AS revenue,
       count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_lines
FROM m WHERE report_month IS NOT NULL GROUP BY 1
"""


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with its units, revenue and whether its lines agree."""
    return sales.order_totals(_orders(spark, tables_dir))


ORDER_TOTALS_SQL = f"""
WITH l AS (SELECT DISTINCT {DATA} FROM order_rows WHERE order_id IS NOT NULL AND order_id <> 'Order ID'),
m AS (SELECT *, {order_time_sql()} AS t,
             coalesce(regexp_full_match(quantity_ordered, '[0-9]+') AND TRY_CAST(quantity_ordered AS DECIMAL(38,0)) >= 1
                      AND regexp_full_match(price_each, '[0-9]+(\\.[0-9]{{1,2}})?'), false) AS valid
      FROM l)
SELECT order_id, count(*)::BIGINT AS lines, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_lines,
       min(t) AS ordered_at,
       coalesce(sum(TRY_CAST(quantity_ordered AS DECIMAL(20,0))) FILTER (WHERE valid), 0)::BIGINT AS units,
       coalesce(sum(TRY_CAST(quantity_ordered AS DECIMAL(20,0)) * TRY_CAST(price_each AS DECIMAL(22,2))) FILTER (WHERE valid), 0)::DECIMAL(24,2) AS revenue,
       count(DISTINCT t) < 2 AND count(DISTINCT purchase_address) < 2 AS consistent
FROM m GROUP BY 1
"""


def top_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling products of each month by units."""
    return sales.top_products_by_month(_orders(spark, tables_dir), top=3)


TOP_PRODUCTS_BY_MONTH_SQL = f"""
WITH l AS (SELECT DISTINCT {DATA} FROM order_rows),
m AS (SELECT {report_month_sql()} AS report_month, product, quantity_ordered FROM l
      WHERE product IS NOT NULL AND regexp_full_match(quantity_ordered, '[0-9]+')
        AND TRY_CAST(quantity_ordered AS DECIMAL(38,0)) >= 1),
u AS (SELECT report_month, product, sum(quantity_ordered::DECIMAL(20,0))::BIGINT AS units
      FROM m WHERE report_month IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY report_month ORDER BY units DESC, product) AS rank FROM u)
SELECT report_month, rank::INT AS rank, product, units FROM r WHERE rank <= 3
"""


def approx_distinct_orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct order ids per report month."""
    return sales.approx_distinct_orders_by_month(_orders(spark, tables_dir))


def approx_duplicate_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and estimated distinct rows of the raw order table."""
    return sales.approx_duplicate_estimate(_orders(spark, tables_dir))


def source_file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows tagged with one file that holds them; lineage never splits a row.

    The file name is carried as an aggregate (``min``) of the value grouping rather than
    as part of its key, so copies in different files still collapse to one row.
    """
    raw = _orders(spark, tables_dir)
    lines = raw.groupBy(*DATA_COLUMNS).agg(F.min("source_file").alias("source_file"))
    out = transforms.with_report_month(transforms.with_order_time(lines))
    return out.select(*DATA_COLUMNS, ORDER_TIME_COLUMN, REPORT_MONTH_COLUMN, "source_file")


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product spellings differing only in case, surrounding spaces or Unicode form."""
    return quality.product_name_variants(_orders(spark, tables_dir))


def invalid_number_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities and prices that are not plain numbers, by the shape of the text."""
    return quality.invalid_number_values(_orders(spark, tables_dir))


INVALID_NUMBER_VALUES_SQL = """
WITH v AS (
  SELECT 'quantity_ordered' AS column_name, quantity_ordered AS value FROM order_rows
  WHERE quantity_ordered IS NOT NULL AND NOT coalesce(regexp_full_match(quantity_ordered, '[0-9]+')
        AND TRY_CAST(quantity_ordered AS DECIMAL(38,0)) >= 1, false)
  UNION ALL
  SELECT 'price_each', price_each FROM order_rows
  WHERE price_each IS NOT NULL AND NOT regexp_full_match(price_each, '[0-9]+(\\.[0-9]{1,2})?'))
SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS value_shape,
       count(*)::BIGINT AS rows, count(DISTINCT value)::BIGINT AS distinct_values, min(value) AS example
FROM v GROUP BY 1, 2
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products found in the same orders, to plan bundles and offers."""
    return sales.products_bought_together(_orders(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product FROM order_rows
           WHERE order_id IS NOT NULL AND product IS NOT NULL AND order_id <> 'Order ID'),
n AS (SELECT product, count(*) AS n FROM h GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*)::BIGINT AS orders,
       any_value(na.n)::BIGINT AS orders_a, any_value(nb.n)::BIGINT AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM h)
         / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM h a JOIN h b ON a.order_id = b.order_id AND a.product < b.product
JOIN n na ON na.product = a.product JOIN n nb ON nb.product = b.product
GROUP BY a.product, b.product
"""


def sales_by_month_state_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by month, state and product, with subtotals."""
    return sales.sales_by_month_state_product(_orders(spark, tables_dir))


_COUNTABLE = f"""SELECT DISTINCT {DATA}, {report_month_sql()} AS report_month, quantity_ordered::BIGINT AS units,
  (quantity_ordered::BIGINT * price_each::DECIMAL(11,2))::DECIMAL(38,2) AS revenue
FROM order_rows WHERE CASE WHEN regexp_full_match(quantity_ordered, '[0-9]{{1,9}}')
  AND regexp_full_match(price_each, '[0-9]{{1,9}}(\\.[0-9]{{1,2}})?') THEN quantity_ordered::BIGINT >= 1 END"""

SALES_BY_MONTH_STATE_PRODUCT_SQL = f"""
WITH l AS ({_COUNTABLE}),
s AS (SELECT *, nullif(regexp_extract(purchase_address, ', ([A-Z]{{2}}) [0-9]{{5}}', 1), '') AS state FROM l)
SELECT CASE grouping(report_month, state, product) WHEN 0 THEN 'product' WHEN 1 THEN 'state' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       report_month, state, product, count(DISTINCT order_id) AS orders, sum(units)::BIGINT AS units,
       sum(revenue)::DECIMAL(38,2) AS revenue
FROM s GROUP BY GROUPING SETS ((report_month, state, product), (report_month, state), (report_month), ())
"""


def month_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's reported sales changed as late files arrived."""
    return sales.month_restatements(_orders(spark, tables_dir), read_table(spark, tables_dir, "file_arrivals"))


MONTH_RESTATEMENTS_SQL = f"""
WITH f AS (SELECT source_file, min(arrived_at)::DATE AS day FROM file_arrivals GROUP BY 1),
l AS ({_COUNTABLE}),
k AS (SELECT {", ".join(f"r.{c}" for c in DATA_COLUMNS)}, min(day) AS as_of FROM order_rows r JOIN f USING (source_file) GROUP BY ALL),
d AS (SELECT l.report_month, k.as_of, count(*) AS new_lines, sum(l.revenue) AS new_revenue
      FROM l JOIN k ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM k.{c}" for c in DATA_COLUMNS)}
      WHERE l.report_month IS NOT NULL GROUP BY ALL)
SELECT *, sum(new_lines) OVER w AS lines, sum(new_revenue) OVER w AS revenue
FROM d WINDOW w AS (PARTITION BY report_month ORDER BY as_of)
"""


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product's price changed, from what to what."""
    found = sales.product_price_changes(_orders(spark, tables_dir))
    return found.withColumns({c: F.col(c).cast("timestamp") for c in ("changed_at", "previous_sale_at")})


PRODUCT_PRICE_CHANGES_SQL = f"""
WITH s AS (SELECT product, {order_time_sql()} AS t,
                  CASE WHEN regexp_full_match(price_each, '[0-9]{{1,9}}(\\.[0-9]{{1,2}})?') THEN price_each::DECIMAL(11,2) END AS p
           FROM order_rows),
m AS (SELECT product, t, min(p) AS p FROM s WHERE product IS NOT NULL AND t IS NOT NULL AND p IS NOT NULL GROUP BY ALL),
w AS (SELECT product, t AS changed_at, lag(t) OVER o AS previous_sale_at, lag(p) OVER o AS old_price, p AS new_price
      FROM m WINDOW o AS (PARTITION BY product ORDER BY t))
SELECT * FROM w WHERE old_price <> new_price
"""


def mistyped_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of order lines that differ by a single character."""
    return quality.mistyped_rows(_orders(spark, tables_dir))


def incremental_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of all landed rows, built up folder by folder as they arrive."""
    rows, store = read_table(spark, tables_dir, "order_rows"), scratch.new_folder(spark, "profile")
    folder = F.regexp_extract("source_file", "^.*/", 0)
    # One folder a month: their names stay few, and each prefix reaches the scan.
    for (name,) in sorted(rows.select(folder).distinct().collect()):
        profile_new_files(rows.where(F.col("source_file").startswith(name)), store)
    return read_profile(spark, store)
