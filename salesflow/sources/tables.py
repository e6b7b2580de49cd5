"""Reading the Parquet tables a deployment keeps in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``; any Hadoop URI works as the folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``; columns are pruned at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` as a stream of its files, with the table's present columns."""
    # A stream takes a folder or a pattern; the braces make one that also fits a table of one file.
    path = f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
    return spark.readStream.schema(read_table(spark, tables_dir, name).schema).parquet(path)
