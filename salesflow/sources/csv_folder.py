"""Reading a folder of CSV files as numbered lines, and the positional reader.

``read_csv_lines`` keeps every file splittable: each Spark task reads one split of a file
as text, and a line's number is its index inside the split plus the number of lines in the
file's earlier splits. Those counts form a table with one row per split.

The text reader drops a UTF-8 byte-order mark at the start of a file, but header checks must see
it. A file with such a mark is three bytes longer than its lines and line breaks are together, so
the counts tell, on any storage that Spark reads, and the mark is put back in front of line 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.constants import DATA_COLUMNS
from salesflow.operators import csv_lines
from salesflow.sources.scratch import new_folder

BOM = "\ufeff"


def _decoded(path: Column) -> Column:
    """A file's path as it was given; Spark reports it with ``%20`` for a space and the like."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _root_prefix(folder: str) -> str:
    path = folder
    if "://" in path:
        path = "/" + path.split("://", 1)[1].partition("/")[2]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/") + "/"


def _raw_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(folder)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("__path"),
            F.col("_metadata.file_size").alias("__size"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__mid"),
        )
    )


def _splits(raw: DataFrame, folder: str) -> DataFrame:
    """One row per split: its file, the lines before it, and its first line."""
    whole = Window.partitionBy("__path")
    earlier = whole.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    counted = raw.groupBy("__path", "__block").agg(
        F.min("__mid").alias("__first"),
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.octet_length("line") + 1).alias("__bytes"),
        F.max("__size").alias("__size"),
        F.min_by("line", "__mid").alias("__line"),
    )
    path, prefix = _decoded(F.col("__path")), _root_prefix(folder)
    start = F.locate(prefix, path)
    # The last line may lack its line break, so the mark's three bytes show as two or three.
    marked = (F.col("__block") == 0) & (F.col("__size") - F.sum("__bytes").over(whole) >= 2)
    return counted.select(
        "__path",
        "__block",
        "__first",
        F.when(start > 0, F.substr(path, start + F.lit(len(prefix)))).otherwise(path).alias("source_file"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
        F.when(marked, BOM).otherwise("").alias("__mark"),
        "__line",
    )


def _numbered(raw: DataFrame, splits: DataFrame) -> DataFrame:
    number = F.col("__before") + F.col("__mid") - F.col("__first") + 1
    line = F.when(number == 1, F.concat("__mark", "line")).otherwise(F.col("line"))
    return raw.join(splits.drop("__line"), ["__path", "__block"]).select(
        "source_file", number.cast("int").alias("line_no"), line.alias("line")
    )


def read_csv_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """All lines of the files under ``folder`` (recursively) as ``(source_file, line_no, line)``.

    ``source_file`` is the path relative to ``folder``; ``line_no`` starts at 1 with the
    header. Lines are split on ``\\n`` only, so a stray ``\\r`` stays part of its line.
    """
    raw = _raw_lines(spark, folder, pattern)
    return _numbered(raw, _splits(raw, folder))


def read_csv_files(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> tuple[DataFrame, DataFrame]:
    """The first lines of all files, and all lines, both in the shape of ``read_csv_lines``.

    The counts behind the line numbers are written once, first lines included, so whoever looks at
    the headers first and at the lines then reads the text twice in all.
    """
    raw = _raw_lines(spark, folder, pattern)
    path = new_folder(spark, "csv-splits")
    _splits(raw, folder).write.parquet(path)
    splits = spark.read.parquet(path)
    headers = splits.where("__before = 0 AND __block = 0").select(
        "source_file", F.lit(1).alias("line_no"), F.concat("__mark", "__line").alias("line")
    )
    return headers, _numbered(raw, splits)


def scan_csv_folder(
    spark: SparkSession,
    folder: str,
    contract: tuple[str, ...] | list[str],
    columns: tuple[str, ...] | list[str] = DATA_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV folder, keeping only files whose header matches ``contract`` exactly.

    Returns ``(rows, rejected)``: all-text records with ``source_file`` and ``line_no``,
    and the rejected files with their header line, for a quarantine table.
    """
    lines = read_csv_lines(spark, folder)
    return scan_lines(lines, contract, columns)


def scan_lines(
    lines: DataFrame,
    contract: tuple[str, ...] | list[str],
    columns: tuple[str, ...] | list[str] = DATA_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """``scan_csv_folder`` over lines already numbered."""
    rows = csv_lines.parse_records(lines, columns, csv_lines.accepted_files(lines, contract))
    return rows, csv_lines.rejected_files(lines, contract)


def read_csv_positional(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Every CSV file of ``folder`` bound by position to one header, as Spark's reader does.

    Names come from one file's header; other files' fields are bound by position whatever
    their own header says, short rows are padded with NULL and surplus fields dropped.
    Columns stay text (no type inference) and each row keeps its file path. ``options``
    are passed to the reader: ``{"enforceSchema": "false"}`` makes a header that differs
    from the first file's fail once columns are read instead of binding silently.
    """
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(folder).withColumn("source_file", F.col("_metadata.file_path"))
