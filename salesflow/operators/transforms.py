"""Cleansing steps: parse the order time, derive the report month, deduplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.constants import (
    DATA_COLUMNS,
    ORDER_DATE_ONLY_COLUMN,
    ORDER_TIME_COLUMN,
    REPORT_MONTH_COLUMN,
)
from salesflow.functions.dates import order_date_only, parse_order_time, report_month


def with_order_time(
    df: DataFrame,
    source: str = "order_date",
    target: str = ORDER_TIME_COLUMN,
    ntz: bool = False,
) -> DataFrame:
    """Add ``target``, the strictly parsed order time; keeps every row and the original text."""
    return df.withColumn(target, parse_order_time(F.col(source), ntz=ntz))


def with_report_month(
    df: DataFrame, source: str = ORDER_TIME_COLUMN, target: str = REPORT_MONTH_COLUMN
) -> DataFrame:
    """Add ``target`` = ``yyyy-MM`` of the parsed order time, NULL when it is NULL."""
    return df.withColumn(target, report_month(F.col(source)))


def with_order_date_only(
    df: DataFrame, source: str = ORDER_TIME_COLUMN, target: str = ORDER_DATE_ONLY_COLUMN
) -> DataFrame:
    """Add ``target`` = calendar date of the parsed order time."""
    return df.withColumn(target, order_date_only(F.col(source)))


def drop_duplicate_rows(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``columns``; NULL equals NULL, text compares exactly.

    Rows are compared by value, never by digest. The aggregation is partial on the map
    side, so repeated rows, however many, collapse before the shuffle.
    """
    return df.select(*columns).dropDuplicates()


def cleanse(
    df: DataFrame,
    columns: Sequence[str] = DATA_COLUMNS,
    ntz: bool = False,
    date_column: str = "order_date",
) -> DataFrame:
    """The publish job's transform: distinct rows, then order time and report month."""
    out = drop_duplicate_rows(df, columns)
    if date_column in columns:
        out = with_order_time(out, date_column, ntz=ntz)
    else:
        out = out.withColumn(
            ORDER_TIME_COLUMN, F.lit(None).cast("timestamp_ntz" if ntz else "timestamp")
        )
    return with_report_month(out)
