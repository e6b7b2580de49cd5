"""Reports over cleansed order lines: monthly counts, revenue, best sellers, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.constants import DATA_COLUMNS, ORDER_TIME_COLUMN, REPORT_MONTH_COLUMN
from salesflow.functions.dates import parse_order_time, report_month
from salesflow.functions.positions import with_previous_row
from salesflow.functions.values import exact_total, is_plain_price, is_plain_quantity
from salesflow.operators.transforms import cleanse, with_order_time, with_report_month


def monthly_distinct_lines(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Distinct order lines per report month, the NULL month included as its own row."""
    return (
        cleanse(df, columns, ntz=True)
        .groupBy(REPORT_MONTH_COLUMN)
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def monthly_revenue(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Per month: valid lines, units and exact revenue, and the month's other lines.

    A line is valid when its quantity is a whole number of at least 1 written with digits
    only and its price is digits with at most two decimals. Lines without a month are left
    out. Revenue is summed in DECIMAL, so no cent is lost to floating point. A total that does not
    fit its column is NULL.
    """
    lines = cleanse(df, columns, ntz=True).where(F.col(REPORT_MONTH_COLUMN).isNotNull())
    valid = is_plain_quantity(F.col("quantity_ordered")) & is_plain_price(F.col("price_each"))
    valid = F.coalesce(valid, F.lit(False))
    qty = F.col("quantity_ordered").try_cast("decimal(38,0)")
    price = F.col("price_each").try_cast("decimal(38,2)")
    return lines.groupBy(REPORT_MONTH_COLUMN).agg(
        F.count_if(valid).cast("bigint").alias("lines"),
        exact_total(valid, qty, "bigint").alias("units"),
        exact_total(valid, F.try_multiply(qty, price), "decimal(24,2)").alias("revenue"),
        F.count_if(~valid).cast("bigint").alias("invalid_lines"),
    )


def order_totals(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """One row per order over its distinct lines: counts, first order time, units and revenue.

    ``consistent`` is false when an order's lines hold two different order times or addresses,
    which points to a reused order number or a changed resend. Repeated header lines and lines
    without an order number are left out. A total that does not fit its column is NULL.
    """
    lines = cleanse(df, columns, ntz=True).where(
        F.col("order_id").isNotNull() & (F.col("order_id") != "Order ID")
    )
    valid = is_plain_quantity(F.col("quantity_ordered")) & is_plain_price(F.col("price_each"))
    valid = F.coalesce(valid, F.lit(False))
    qty = F.col("quantity_ordered").try_cast("decimal(38,0)")
    price = F.col("price_each").try_cast("decimal(38,2)")

    def one_value(name: str) -> Column:
        return F.min(name).eqNullSafe(F.max(name))

    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("invalid_lines"),
        F.min(ORDER_TIME_COLUMN).cast("timestamp").alias("ordered_at"),
        exact_total(valid, qty, "bigint").alias("units"),
        exact_total(valid, F.try_multiply(qty, price), "decimal(24,2)").alias("revenue"),
        (one_value(ORDER_TIME_COLUMN) & one_value("purchase_address")).alias("consistent"),
    )


def products_bought_together(df: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (``lift``).

    An order holds few products, so pairing them within orders stays small even for a product
    that is in a tenth of all orders.
    """
    held = (
        df.where("order_id IS NOT NULL AND product IS NOT NULL AND order_id <> 'Order ID'")
        .select("order_id", "product")
        .distinct()
    )
    a, b = held.toDF("order_id", "product_a"), held.toDF("order_id", "product_b")
    pairs = (
        a.join(b, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    sold = held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.count_distinct("order_id")).scalar()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders",
            "orders_a",
            "orders_b",
            (F.col("orders").cast("double") * total / chance).alias("lift"),
        )
    )


def top_products_by_month(
    df: DataFrame, top: int = 3, columns: Sequence[str] = DATA_COLUMNS
) -> DataFrame:
    """The ``top`` products of each month by units, ties broken by product name.

    Units are summed per (month, product) first, so the ranking window sees one row per
    product and month; the ``rank <= top`` filter lets Spark keep only the leaders of each
    map partition before that window's shuffle. Units too many for their column are NULL, and rank
    first.
    """
    lines = cleanse(df, columns, ntz=True).where(
        F.col(REPORT_MONTH_COLUMN).isNotNull()
        & F.col("product").isNotNull()
        & F.coalesce(is_plain_quantity(F.col("quantity_ordered")), F.lit(False))
    )
    quantity = F.col("quantity_ordered").try_cast("decimal(38,0)")
    units = lines.groupBy(REPORT_MONTH_COLUMN, "product").agg(
        exact_total(F.lit(True), quantity, "decimal(38,0)").alias("units")
    )
    w = Window.partitionBy(REPORT_MONTH_COLUMN).orderBy(F.desc_nulls_first("units"), F.asc("product"))
    return (
        units.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(REPORT_MONTH_COLUMN, F.col("rank").cast("int"), "product", F.col("units").try_cast("bigint"))
    )


def approx_distinct_orders_by_month(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order ids per report month (HyperLogLog++, ``rsd`` relative error).

    Runs on raw rows without deduplication: one partially aggregated pass with a
    fixed-size sketch per month.
    """
    month = report_month(parse_order_time(F.col("order_date"), ntz=True))
    return (
        df.select(month.alias(REPORT_MONTH_COLUMN), "order_id")
        .groupBy(REPORT_MONTH_COLUMN)
        .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"))
    )


def approx_duplicate_estimate(
    df: DataFrame, columns: Sequence[str] = DATA_COLUMNS, rsd: float = 0.005
) -> DataFrame:
    """Exact row count and estimated distinct rows, to decide whether deduplication pays.

    Each value is paired with a NULL flag before hashing, so rows that differ only in where
    their NULLs sit are still told apart by the sketch.
    """
    key = F.struct(
        *[F.struct(F.coalesce(F.col(c), F.lit("")), F.col(c).isNull()) for c in columns]
    )
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_distinct_rows"),
    )


def late_order_rows(
    rows: DataFrame, arrivals: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Order rows that landed more than ``max_lag_days`` after they were placed.

    A file's first arrival is its earliest delivery; files never delivered are skipped.
    The arrivals table has one row per delivery, so the per-file minimum is small next to
    the order rows and adaptive execution can broadcast it once its size is measured.
    """
    first = arrivals.groupBy("source_file").agg(
        F.min(F.col("arrived_at").cast("timestamp_ntz")).alias("first_arrival")
    )
    parsed = rows.select(
        "source_file", "line_no", parse_order_time(F.col("order_date"), ntz=True).alias(ORDER_TIME_COLUMN)
    ).where(F.col(ORDER_TIME_COLUMN).isNotNull())
    joined = parsed.join(first, "source_file")
    lag_micros = F.timestamp_diff("MICROSECOND", F.col(ORDER_TIME_COLUMN), F.col("first_arrival"))
    return joined.where(
        F.col(ORDER_TIME_COLUMN) < F.col("first_arrival") - F.expr(f"INTERVAL {int(max_lag_days)} DAYS")
    ).select(
        "source_file",
        "line_no",
        F.col(ORDER_TIME_COLUMN).cast("timestamp").alias(ORDER_TIME_COLUMN),
        "first_arrival",
        (lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours"),
    )


# Amounts that reports can add up exactly: quantities and prices of at most nine digits.
_QUANTITY = r"^[0-9]{1,9}\z"
_PRICE = r"^[0-9]{1,9}(\.[0-9]{1,2})?\z"


def countable_lines(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Distinct order lines with a usable quantity and price, as ``units`` and ``revenue``."""
    return _with_amounts(cleanse(df, columns, ntz=True))


def _with_amounts(lines: DataFrame) -> DataFrame:
    units = F.when(F.col("quantity_ordered").rlike(_QUANTITY), F.col("quantity_ordered").try_cast("bigint"))
    price = F.when(F.col("price_each").rlike(_PRICE), F.col("price_each").try_cast("decimal(11,2)"))
    return lines.select(
        "*", units.alias("units"), (units.cast("decimal(9,0)") * price).cast("decimal(22,2)").alias("revenue")
    ).where("units >= 1 AND revenue IS NOT NULL")


def sales_by_month_state_product(df: DataFrame) -> DataFrame:
    """Orders, units and revenue by month, state and product, with subtotals in the same table.

    ``level`` names the columns that a row is grouped by, which tells a subtotal from a group of
    lines without a month, state or product. Lines are summed per order first, so the subtotals are
    computed from those sums and not from the lines again.
    """
    state = F.regexp_extract("purchase_address", ", ([A-Z]{2}) [0-9]{5}", 1)
    per_order = (
        countable_lines(df)
        .groupBy(REPORT_MONTH_COLUMN, F.when(state != "", state).alias("state"), "product", "order_id")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    month, by_state, product = (F.col(c) for c in (REPORT_MONTH_COLUMN, "state", "product"))
    levels = [[month, by_state, product], [month, by_state], [month], []]
    level = F.element_at(
        F.create_map(*[F.lit(x) for pair in ((0, "product"), (1, "state"), (3, "month"), (7, "total")) for x in pair]),
        F.grouping_id().cast("int"),
    )
    found = per_order.groupingSets(levels, month, by_state, product).agg(
        level.alias("level"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    return found.where("units IS NOT NULL").select("level", REPORT_MONTH_COLUMN, "state", "product", "orders", "units", "revenue")


def month_restatements(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How each month's reported sales grew, day by day, as its files arrived.

    A line counts from the day its first file arrived, so a file that is sent again changes nothing;
    rows of files that never arrived are left out. Totals run over one row per month and day.
    """
    first = arrivals.groupBy("source_file").agg(F.to_date(F.min("arrived_at").cast("timestamp_ntz")).alias("as_of"))
    known = rows.join(first, "source_file").groupBy(*DATA_COLUMNS).agg(F.min("as_of").alias("as_of"))
    lines = _with_amounts(with_report_month(with_order_time(known, ntz=True))).where(F.col(REPORT_MONTH_COLUMN).isNotNull())
    daily = lines.groupBy(REPORT_MONTH_COLUMN, "as_of").agg(
        F.count(F.lit(1)).alias("new_lines"), F.sum("revenue").cast("decimal(38,2)").alias("new_revenue")
    )
    so_far = Window.partitionBy(REPORT_MONTH_COLUMN).orderBy("as_of")
    return daily.select(
        "*",
        F.sum("new_lines").over(so_far).alias("lines"),
        F.sum("new_revenue").over(so_far).cast("decimal(38,2)").alias("revenue"),
    )


def product_price_changes(df: DataFrame) -> DataFrame:
    """When each product's price changed, from what to what.

    A product's price at a minute is its lowest one then. Each minute with sales is compared with the
    product's last earlier one; a product that holds much of the table is spread over many tasks.
    """
    price = F.when(F.col("price_each").rlike(_PRICE), F.col("price_each").try_cast("decimal(11,2)"))
    prices = (
        df.select("product", parse_order_time("order_date", ntz=True).alias("changed_at"), price.alias("new_price"))
        .dropna()
        .groupBy("product", "changed_at")
        .agg(F.min("new_price").alias("new_price"))
    )
    return (
        with_previous_row(prices, ["product"], "changed_at")
        .where("new_price <> previous.new_price")
        .select(
            "product", "changed_at", F.col("previous.changed_at").alias("previous_sale_at"),
            F.col("previous.new_price").alias("old_price"), "new_price",
        )
    )
