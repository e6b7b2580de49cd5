"""The two audit tables: the process log (one row per successful step) and the error log
(one row per failure or quality finding).

Both are catalog tables with a fixed ``LOCATION``, so a later session that recreates them
with ``CREATE TABLE IF NOT EXISTS`` finds the same rows. The provider is a parameter; Parquet
is the default since it needs no extra jar. Records are appended as DataFrames, so a batch of
any size is one table commit, and columns are matched by name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.dates import process_log_time, seconds_between
from salesflow.sources import scratch

PROCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("ts_start", T.StringType()),
        T.StructField("ts_end", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("process_name", T.StringType()),
        T.StructField("sub_process_name", T.StringType()),
        T.StructField("table_destination", T.StringType()),
        T.StructField("record_insert", T.LongType()),
        T.StructField("column_length", T.IntegerType()),
    ]
)
ERROR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("process_name", T.StringType()),
        T.StructField("sub_process_name", T.StringType()),
        T.StructField("table_destination", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)
PROCESS_RECORD_SCHEMA = T.StructType(
    [f for f in PROCESS_LOG_SCHEMA.fields if f.name != "duration_seconds"]
)


@dataclass(frozen=True)
class AuditTables:
    """Where the two logs live: catalog names, a folder for their files, a provider."""

    process_table: str
    error_table: str
    location: str
    provider: str = "parquet"

    @property
    def process_location(self) -> str:
        return f"{self.location.rstrip('/')}/process_log"

    @property
    def error_location(self) -> str:
        return f"{self.location.rstrip('/')}/error_log"


def fresh_audit_tables(spark: SparkSession) -> AuditTables:
    """A new pair of audit tables in their own namespace and folder under the checkpoint
    directory, for jobs that should not share a log with earlier runs."""
    namespace = scratch.new_name("salesflow_audit")
    return AuditTables(
        process_table=f"{namespace}.process_log",
        error_table=f"{namespace}.error_log",
        location=scratch.new_folder(spark, "audit"),
    )


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal, quotes and backslashes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _namespace(table: str) -> str | None:
    parts = table.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def ensure_audit_tables(spark: SparkSession, tables: AuditTables) -> None:
    """Create both logs with their fixed schemas if absent; existing rows are kept.

    Any failure here propagates, so a job stops before it reads data it could not audit.
    """
    for table, schema, location in (
        (tables.process_table, PROCESS_LOG_SCHEMA, tables.process_location),
        (tables.error_table, ERROR_LOG_SCHEMA, tables.error_location),
    ):
        namespace = _namespace(table)
        if namespace:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) "
            f"USING {tables.provider} LOCATION {sql_string(location)}"
        )


def process_time_text(value: dt.datetime) -> str:
    """Process-log time text: ``yyyy-MM-dd HH:mm:ss[.ffffff]``, no fraction when it is zero."""
    return value.isoformat(sep=" ")


def error_time_text(value: dt.datetime) -> str:
    """Error-log time text: ``yyyy-MM-ddTHH:mm:ss[.ffffff]``, no fraction when it is zero."""
    return value.isoformat()


def with_durations(records: DataFrame) -> DataFrame:
    """Process records in table order, ``duration_seconds`` derived from start and end text."""
    duration = seconds_between(process_log_time("ts_start"), process_log_time("ts_end"))
    return records.select(
        *[
            duration.alias(f.name) if f.name == "duration_seconds" else F.col(f.name).cast(f.dataType)
            for f in PROCESS_LOG_SCHEMA.fields
        ]
    )


def append_process_records(spark: SparkSession, tables: AuditTables, records: DataFrame) -> None:
    """Append step records (any number, one commit), deriving each step's duration."""
    with_durations(records).write.mode("append").saveAsTable(tables.process_table)


def append_error_records(spark: SparkSession, tables: AuditTables, records: DataFrame) -> None:
    """Append error records (any number, one commit); time stamps are kept as given."""
    records.select(
        *[F.col(f.name).cast(f.dataType) for f in ERROR_LOG_SCHEMA.fields]
    ).write.mode("append").saveAsTable(tables.error_table)


def append_process_rows(
    spark: SparkSession, tables: AuditTables, rows: Sequence[tuple] | Iterable[tuple]
) -> None:
    """Append Python step tuples in ``PROCESS_RECORD_SCHEMA`` order as one commit."""
    rows = list(rows)
    if rows:
        append_process_records(spark, tables, spark.createDataFrame(rows, PROCESS_RECORD_SCHEMA))


def append_error_rows(
    spark: SparkSession, tables: AuditTables, rows: Sequence[tuple] | Iterable[tuple]
) -> None:
    """Append Python error tuples in ``ERROR_LOG_SCHEMA`` order as one commit."""
    rows = list(rows)
    if rows:
        append_error_records(spark, tables, spark.createDataFrame(rows, ERROR_LOG_SCHEMA))


def reset_process_log(spark: SparkSession, tables: AuditTables) -> None:
    """Empty the process log, keeping its schema and location; the error log is untouched.

    Overwriting with zero rows replaces the old files, which a ``DROP TABLE`` of an external
    table would leave behind to be found again.
    """
    spark.createDataFrame([], PROCESS_LOG_SCHEMA).write.insertInto(
        tables.process_table, overwrite=True
    )


def read_process_log(spark: SparkSession, tables: AuditTables) -> DataFrame:
    return spark.table(tables.process_table)


def read_error_log(spark: SparkSession, tables: AuditTables) -> DataFrame:
    return spark.table(tables.error_table)
