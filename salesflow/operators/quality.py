"""Data-quality checks on raw order rows.

Every check is a lazy DataFrame, so its result can be stored, compared or logged. The checks
that need whole-table figures compute them in one aggregation; ``quality_profile`` supplies
every number the publish job logs with a single grouping of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.constants import CSV_HEADER_NAMES, DATA_COLUMNS, MSG_NULL_COLUMNS
from salesflow.functions.dates import parse_order_time
from salesflow.functions.fingerprints import concat_sha256, json_sha256, with_normal_forms
from salesflow.functions.values import is_plain_price, is_plain_quantity
from salesflow.sources.scratch import new_folder, stored

_N = "__rows"


def _q(name: str) -> Column:
    """Column by exact name, even when it holds spaces or dots."""
    return F.col(f"`{name}`")


# --- contract -------------------------------------------------------------------------


def missing_columns(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    """Required names absent from ``columns``, in contract order; case-sensitive.

    Extra columns, their order and their types do not matter. No data is read.
    """
    present = set(columns)
    return [name for name in required if name not in present]


def missing_columns_frame(
    spark: SparkSession, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """``missing_columns`` as a DataFrame of ``(position, column_name)``."""
    rows = [
        (pos, name) for pos, name in enumerate(required, start=1) if name not in set(columns)
    ]
    schema = T.StructType(
        [T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType())]
    )
    return spark.createDataFrame(rows, schema)


# --- nulls ----------------------------------------------------------------------------


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(position, column_name, null_count)`` for every column, zeros included, one scan."""
    columns = list(columns or df.columns)
    counts = df.agg(
        *[F.count_if(_q(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(entries))


def null_columns_report(
    df: DataFrame,
    columns: Sequence[str] = DATA_COLUMNS,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """The null warning: one row ``(message, null_columns)`` when a column holds a NULL.

    ``message`` is ``'Null columns: '`` plus the names (``labels`` when given) joined by
    ``|`` in table order. No rows are removed; the job only logs this.
    """
    labels = list(labels or columns)
    flags = df.agg(*[F.max(_q(c).isNull()).alias(f"f{i}") for i, c in enumerate(columns)])
    flagged = [F.coalesce(F.col(f"f{i}"), F.lit(False)) for i in range(len(columns))]
    names = F.concat_ws(
        "|", *[F.when(f, F.lit(label)) for f, label in zip(flagged, labels)]
    )
    count = sum((f.cast("int") for f in flagged), F.lit(0))
    return flags.select(
        F.concat(F.lit(MSG_NULL_COLUMNS), names).alias("message"),
        count.cast("int").alias("null_columns"),
    ).where(F.col("null_columns") > 0)


def drop_null_rows(
    df: DataFrame, columns: Sequence[str] = DATA_COLUMNS, how: str = "all"
) -> DataFrame:
    """Remove rows whose ``columns`` are all NULL (``how="all"``) or hold any NULL
    (``how="any"``); other columns do not count, empty strings are values.

    Written as plain ``IS NOT NULL`` tests so the Parquet scan receives them.
    """
    if how not in ("all", "any"):
        raise ValueError("how must be 'all' or 'any'")
    keep = None
    for c in columns:
        term = _q(c).isNotNull()
        if keep is None:
            keep = term
        else:
            keep = keep | term if how == "all" else keep & term
    return df.where(keep)


# --- fingerprints and duplicates ------------------------------------------------------


def with_fingerprint(
    df: DataFrame,
    columns: Sequence[str] = DATA_COLUMNS,
    mode: str = "concat",
    name: str = "row_sha256",
) -> DataFrame:
    """Add a SHA-256 row fingerprint: ``concat`` (joined by ``||``) or ``json`` (collision-safe)."""
    if mode == "concat":
        return df.withColumn(name, concat_sha256(columns))
    if mode == "json":
        return df.withColumn(name, json_sha256(columns))
    raise ValueError(f"unknown fingerprint mode: {mode}")


def duplicate_groups(
    df: DataFrame, columns: Sequence[str] = DATA_COLUMNS, mode: str = "exact"
) -> DataFrame:
    """Groups of rows sharing all values (``exact``, the default) or a fingerprint
    (``concat``, the joined-text digest the duplicate warning reports; ``json``, the
    collision-safe digest).

    ``exact`` returns the values and ``row_count``; the digest modes return ``row_sha256``
    and ``row_count``. Only groups of two or more rows are kept.
    """
    if mode == "exact":
        grouped = df.groupBy(*[_q(c) for c in columns]).agg(F.count(F.lit(1)).alias("row_count"))
    else:
        hashed = with_fingerprint(df.select(*[_q(c) for c in columns]), columns, mode)
        grouped = hashed.groupBy("row_sha256").agg(F.count(F.lit(1)).alias("row_count"))
    return grouped.where(F.col("row_count") > 1)


def duplicate_count(
    df: DataFrame, columns: Sequence[str] = DATA_COLUMNS, mode: str = "exact"
) -> DataFrame:
    """One row: ``duplicate_groups`` (three copies count once) and ``surplus_rows``."""
    groups = duplicate_groups(df, columns, mode)
    return groups.agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def fingerprint_collisions(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Joined-text digests shared by different rows: the false duplicates of ``concat`` mode."""
    distinct = df.select(*[_q(c) for c in columns]).dropDuplicates()
    return (
        with_fingerprint(distinct, columns, "concat")
        .groupBy("row_sha256")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") > 1)
    )


def near_duplicate_rows(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Distinct rows that share their normal form (NFC, trimmed, lower case) with another.

    The normal form is computed once per distinct row, on the JVM. Group sizes come from a partially
    aggregated ``groupBy`` joined back on the normal form, so a large group is not funnelled
    into one window task.
    """
    keys = [f"__nf_{i}" for i in range(len(columns))]
    distinct = df.select(*[_q(c) for c in columns]).dropDuplicates()
    normal = with_normal_forms(distinct, columns, keys)
    size_keys = [f"__size_{i}" for i in range(len(columns))]
    sizes = (
        normal.groupBy(*[F.col(k).alias(s) for k, s in zip(keys, size_keys)])
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    cond = None
    for k, s in zip(keys, size_keys):
        term = F.col(k).eqNullSafe(F.col(s))
        cond = term if cond is None else cond & term
    return normal.join(sizes, cond).select(*[_q(c) for c in columns], "group_size")


def cross_file_duplicates(
    df: DataFrame, columns: Sequence[str] = DATA_COLUMNS, file_column: str = "source_file"
) -> DataFrame:
    """Rows found in two or more different files, with ``file_count``.

    Pairs of (row, file) are deduplicated first, so rows repeated inside one file, or a
    value held by many rows of one file, collapse before the second grouping.
    """
    per_file = df.select(*[_q(c) for c in columns], _q(file_column)).dropDuplicates()
    return (
        per_file.groupBy(*[_q(c) for c in columns])
        .agg(F.count(F.lit(1)).alias("file_count"))
        .where(F.col("file_count") > 1)
    )


# --- shape and profile ----------------------------------------------------------------


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def quality_profile(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Every figure of the quality steps from one grouping of the data.

    The rows are grouped by all ``columns`` to get each distinct row's multiplicity; a second,
    one-row aggregation then yields rows, distinct rows, duplicate groups, surplus rows and
    the NULL count of each column (counted before deduplication). All are 0 on empty input.
    """
    grouped = df.groupBy(*[_q(c) for c in columns]).agg(F.count(F.lit(1)).alias(_N))
    zero = F.lit(0).cast("bigint")
    aggs = [
        F.coalesce(F.sum(_N), zero).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col(_N) > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col(_N) - 1), zero).alias("surplus_rows"),
    ]
    aggs += [
        F.coalesce(F.sum(F.when(_q(c).isNull(), F.col(_N))), zero).alias(f"null_{c}")
        for c in columns
    ]
    return grouped.agg(*aggs).select(*[F.col(a).cast("bigint") for a in
                                       ["rows", "distinct_rows", "duplicate_groups",
                                        "surplus_rows", *[f"null_{c}" for c in columns]]])


# --- suspicious rows ------------------------------------------------------------------


def is_header_row(
    columns: Sequence[str] = DATA_COLUMNS, header_names: Sequence[str] = CSV_HEADER_NAMES
) -> Column:
    """True when every data column holds its own CSV header text exactly."""
    cond = F.lit(True)
    for c, name in zip(columns, header_names):
        cond = cond & (_q(c) == F.lit(name))
    return F.coalesce(cond, F.lit(False))


def repeated_header_rows(
    df: DataFrame,
    columns: Sequence[str] = DATA_COLUMNS,
    header_names: Sequence[str] = CSV_HEADER_NAMES,
) -> DataFrame:
    """Rows that are header lines concatenated into the data.

    Plain equalities, so the Parquet scan can skip row groups whose statistics rule out
    the header text.
    """
    cond = None
    for c, name in zip(columns, header_names):
        term = _q(c) == F.lit(name)
        cond = term if cond is None else cond & term
    return df.where(cond)


def is_bad_date(date_column: str = "order_date") -> Column:
    """True when the order date is present but does not read as ``MM/dd/yy HH:mm``."""
    c = _q(date_column)
    return c.isNotNull() & parse_order_time(c, ntz=True).isNull()


def bad_date_rows(df: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Rows whose order date is present but unparseable; NULL dates are not included."""
    return df.where(is_bad_date(date_column))


def per_file_quality_report(
    df: DataFrame,
    columns: Sequence[str] = DATA_COLUMNS,
    file_column: str = "source_file",
    header_names: Sequence[str] = CSV_HEADER_NAMES,
) -> DataFrame:
    """Scorecard per file: rows, all-NULL rows, header rows, distinct and duplicate rows,
    unparseable dates. One grouping by (file, row) gives multiplicities; a second, partially
    aggregated grouping by file sums them, so a huge file never sits in one task."""
    grouped = df.groupBy(_q(file_column), *[_q(c) for c in columns]).agg(
        F.count(F.lit(1)).alias(_N)
    )
    all_null = F.coalesce(*[_q(c) for c in columns]).isNull()

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(_N))), F.lit(0))

    report = grouped.groupBy(_q(file_column)).agg(
        F.sum(_N).alias("rows"),
        weighted(all_null).alias("all_null_rows"),
        weighted(is_header_row(columns, header_names)).alias("header_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(is_bad_date("order_date")).alias("bad_dates"),
    )
    return report.select(
        _q(file_column),
        F.col("rows").cast("bigint"),
        F.col("all_null_rows").cast("bigint"),
        F.col("header_rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.col("bad_dates").cast("bigint"),
    )


# --- value-level reports --------------------------------------------------------------


def product_name_variants(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Product spellings that share a normal form (NFC, trimmed, lower case) with another.

    Lines are distinct six-value rows. Lines per spelling come from a partially aggregated
    grouping (a best seller holding a tenth of all rows collapses map-side); the normal form
    is then computed once per spelling, not per row.
    """
    spellings = (
        df.select(*[_q(c) for c in columns])
        .dropDuplicates()
        .where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    spellings = with_normal_forms(spellings, ["product"], ["product_key"])
    groups = (
        spellings.groupBy(F.col("product_key").alias("__key"))
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") > 1)
    )
    return spellings.join(groups, spellings["product_key"] == groups["__key"]).select(
        "product_key", "product", F.col("lines").cast("bigint"), F.col("spellings").cast("bigint")
    )


def value_shape(c: Column) -> Column:
    """The pattern of a text value: digits become 9, letters a, other characters stay."""
    return F.regexp_replace(F.regexp_replace(c, "[0-9]", "9"), "[A-Za-z]", "a")


def invalid_number_values(df: DataFrame) -> DataFrame:
    """Quantities and prices that are not plain numbers, grouped by the shape of the text.

    ``rows`` counts raw rows (repeats included); ``example`` is the smallest such value.
    NULLs are not values and are left to the NULL profile.
    """
    checks = [
        ("quantity_ordered", is_plain_quantity(F.col("quantity_ordered"))),
        ("price_each", is_plain_price(F.col("price_each"))),
    ]
    entries = F.array(
        *[
            F.when(F.col(name).isNotNull() & ~ok, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
            for name, ok in checks
        ]
    )
    bad = df.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select("e.*")
    return bad.groupBy("column_name", value_shape(F.col("value")).alias("value_shape")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("value").cast("bigint").alias("distinct_values"),
        F.min("value").alias("example"),
    )


def mistyped_rows(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Pairs of distinct rows that differ in one column, there by a single character: inserted,
    deleted or replaced.

    Values are not compared with each other. Each is indexed by itself and by every text that
    deleting one character leaves: a replaced character shows as the same text left at the same place,
    an inserted one as a text left that equals the other value. Only values with other company in
    their column, all else equal, are indexed at all. Rows found by hash are verified.

    Two rows that differ in one column agree in the whole first or the whole second half of the
    columns, so rows that share neither half with another row are left out first, by two hashes each.
    """
    path = new_folder(df.sparkSession, "distinct-rows")
    df.select(*columns).distinct().withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)

    middle = len(columns) // 2
    halves = [
        F.xxhash64(F.lit(i), F.concat(F.lit(""), *[F.col(c).isNull().cast("string") for c in half]), *half)
        for i, half in enumerate((columns[:middle], columns[middle:]))
    ]
    shared = rows.select("id", F.explode(F.array(*halves)).alias("half"))
    met = shared.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    alike = stored(shared.join(met, "half", "left_semi").select("id").distinct(), "rows-sharing-half")
    rows = stored(rows.join(alike, "id", "left_semi"), "rows-to-compare")

    def others(column: str) -> Column:
        rest = [c for c in columns if c != column]
        return F.xxhash64(F.lit(column), F.concat(*[F.col(c).isNull().cast("string") for c in rest]), *rest)

    entries = rows.select(
        "id",
        F.inline(F.array(*[F.struct(F.lit(i).alias("at"), others(c).alias("rest"), F.col(c).alias("value")) for i, c in enumerate(columns)])),
    ).where("value IS NOT NULL")
    company = entries.groupBy("rest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    left = F.transform(
        F.sequence(F.lit(1), F.length("value")),
        lambda i: F.struct(
            i.alias("place"),
            F.xxhash64("rest", F.concat(F.substring("value", F.lit(1), i - 1), F.substr("value", i + 1))).alias("text"),
        ),
    )
    whole = F.struct(F.lit(0).alias("place"), F.xxhash64("rest", "value").alias("text"))
    # A value without characters has no text left; a sequence from 1 to 0 would count down.
    indexed = entries.join(company, "rest", "left_semi").select(
        "id", "at", F.inline(F.concat(F.array(whole), F.when(F.length("value") > 0, left).otherwise(F.array())))
    )
    other = indexed.select(F.col("id").alias("other_id"), F.col("place").alias("other_place"), "text")
    pairs = (
        indexed.where("place > 0")
        .join(other, "text")
        .where("(other_place = 0 AND id <> other_id) OR (other_place = place AND id < other_id)")
        .select(F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id"), "at")
        .distinct()
    )
    b = rows.select(F.col("id").alias("other_id"), F.struct(*columns).alias("b"))
    met = pairs.join(rows.select("id", F.struct(*columns).alias("a")), "id").join(b, "other_id")
    found = []
    for i, c in enumerate(columns):
        same = F.lit(True)
        for o in columns:
            if o != c:
                same = same & F.col("a")[o].eqNullSafe(F.col("b")[o])
        one = F.levenshtein(F.col("a")[c], F.col("b")[c], 1) == 1
        first = F.when(F.col("a")[c] < F.col("b")[c], F.col("a")).otherwise(F.col("b"))
        found.append(F.when((F.col("at") == i) & same & one, F.struct(
            first.alias("row"), F.lit(c).alias("column_name"), F.greatest(F.col("a")[c], F.col("b")[c]).alias("other_value"),
        )))
    return met.select(F.coalesce(*found).alias("p")).where("p IS NOT NULL").select("p.row.*", "p.column_name", "p.other_value")
