"""CSV checks and parsing over numbered text lines ``(source_file, line_no, line)``.

A folder of CSV files read by ``salesflow.sources.csv_folder.read_csv_lines`` and a table
of already landed lines have this same shape, so every check here works on either. Line 1
of a file is its header. Records are parsed JVM-side with ``from_csv``: comma separator,
double-quote quoting with ``""`` as an escaped quote, empty fields NULL, no trimming, short
records padded with NULL and surplus fields ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.constants import MSG_MISSING_COLUMNS
from salesflow.functions.dates import parse_order_time

# A quoted field at the start of a field: it runs to its closing quote, '""' being a
# literal quote; without a closing quote it runs to the end of the line.
QUOTED_FIELD_PATTERN = r'(^|,)"(?:[^"]|"")*+("|$)'

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def file_headers(lines: DataFrame) -> DataFrame:
    """``(source_file, header)``: line 1 of each file split on commas into names."""
    return lines.where(F.col("line_no") == 1).select(
        "source_file", F.split(F.col("line"), ",", -1).alias("header")
    )


def classify_headers(lines: DataFrame, contract: Sequence[str]) -> DataFrame:
    """Each file's header against the contract: names, missing, extra, exact match.

    Names compare exactly: case, spaces and invisible characters such as a byte-order
    mark all count. Extra names are counted per occurrence.
    """
    names = F.array(*[F.lit(n) for n in contract])
    header = F.col("header")
    return file_headers(lines).select(
        "source_file",
        F.size(header).cast("int").alias("header_columns"),
        F.size(F.array_except(names, header)).cast("int").alias("missing_columns"),
        F.size(F.filter(header, lambda h: ~F.array_contains(names, h)))
        .cast("int")
        .alias("extra_columns"),
        (header == names).alias("exact_match"),
    )


def missing_columns_per_file(lines: DataFrame, contract: Sequence[str]) -> DataFrame:
    """``(source_file, position, column_name)`` for every contract name a header lacks."""
    names = F.array(*[F.lit(n) for n in contract])
    return (
        file_headers(lines)
        .select("source_file", "header", F.posexplode(names).alias("pos", "column_name"))
        .where(~F.array_contains(F.col("header"), F.col("column_name")))
        .select("source_file", (F.col("pos") + 1).cast("int").alias("position"), "column_name")
    )


def missing_columns_messages(lines: DataFrame, contract: Sequence[str]) -> DataFrame:
    """``(source_file, error_message)``: the fatal ``Missing columns: a|b`` finding per file."""
    missing = missing_columns_per_file(lines, contract)
    return missing.groupBy("source_file").agg(
        F.concat(
            F.lit(MSG_MISSING_COLUMNS),
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("position", "column_name"))),
                    lambda s: s["column_name"],
                ),
                "|",
            ),
        ).alias("error_message")
    )


def field_count(line: Column) -> Column:
    """Number of fields of one RFC 4180 record: commas outside quoted fields, plus one."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD_PATTERN, "$1")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines whose field count differs from their file's header.

    The header counts form a table with one row per file, joined to the lines; adaptive
    execution broadcasts it when its measured size is small.
    """
    headers = file_headers(lines).select(
        "source_file", F.size("header").cast("int").alias("header_field_count")
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit(""))).select(
        "source_file", "line_no", "line", field_count(F.col("line")).alias("field_count")
    )
    return data.join(headers, "source_file").where(
        F.col("field_count") != F.col("header_field_count")
    )


def accepted_files(lines: DataFrame, contract: Sequence[str]) -> DataFrame:
    """Files whose header equals the contract exactly, in order."""
    names = F.array(*[F.lit(n) for n in contract])
    return file_headers(lines).where(F.col("header") == names).select("source_file")


def rejected_files(lines: DataFrame, contract: Sequence[str]) -> DataFrame:
    """``(source_file, header_line)`` of files whose header breaks the contract."""
    names = F.array(*[F.lit(n) for n in contract])
    return lines.where(
        (F.col("line_no") == 1) & (F.split(F.col("line"), ",", -1) != names)
    ).select("source_file", F.col("line").alias("header_line"))


def parse_records(
    lines: DataFrame,
    columns: Sequence[str],
    files: DataFrame | None = None,
) -> DataFrame:
    """Every non-blank data line of ``files`` (all files when None) as a text record.

    A repeated header line or a line of commas is an ordinary record. The kept files join
    as a semi-join on ``source_file``, one row per file.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))
    if files is not None:
        data = data.join(files, "source_file", "left_semi")
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    parsed = data.select(
        "source_file", "line_no", F.from_csv(F.col("line"), schema, CSV_OPTIONS).alias("r")
    )
    return parsed.select("source_file", "line_no", *[F.col("r")[c].alias(c) for c in columns])


def _header_names() -> Column:
    """Names in a header line, whatever its line end and with or without a byte-order mark."""
    return F.split(F.regexp_replace("line", "^\ufeff|\r$", ""), ",", -1)


def bind_columns(headers: DataFrame, contract: Sequence[str]) -> DataFrame:
    """Where each file keeps the contract's columns: ``source_file``, ``places`` (0-based field
    positions in contract order) and the contract names that its header lacks or repeats."""
    names = F.array(*[F.lit(n) for n in contract])
    found = headers.select("source_file", _header_names().alias("header"))
    times = lambda n: F.size(F.filter("header", lambda h: h == n))
    return found.select(
        "source_file",
        F.transform(names, lambda n: F.array_position("header", n).cast("int") - 1).alias("places"),
        F.array_except(names, "header").alias("missing"),
        F.filter(names, lambda n: times(n) > 1).alias("repeated"),
    )


def parse_by_name(lines: DataFrame, bound: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Records of the files in ``bound``, each field under the column that its file's header names.

    Columns may come in any order and among others, and lines may end in ``\\r``. Else as
    ``parse_records``.
    """
    widest = bound.agg(F.max(F.array_max("places"))).first()[0]
    fields = [f"_{i}" for i in range((widest or 0) + 1)]
    schema = ", ".join(f"{f} STRING" for f in fields)
    text = F.regexp_replace("line", "\r$", "")
    parsed = (
        lines.where((F.col("line_no") > 1) & (text != ""))
        .join(bound, "source_file")
        .select("source_file", "line_no", "places", F.from_csv(text, schema, CSV_OPTIONS).alias("r"))
        .select("source_file", "line_no", "places", F.array(*[F.col("r")[f] for f in fields]).alias("r"))
    )
    return parsed.select(
        "source_file", "line_no", *[F.get("r", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(columns)]
    )


def lines_set_aside(
    lines: DataFrame, contract: Sequence[str], date_name: str, file: Sequence[str] = ("source_file",)
) -> DataFrame:
    """The lines that an ingest run cannot use, unchanged, each with the first ``reason`` that applies.

    ``rejected file``: the file's header differs from ``contract`` (all its lines); ``malformed line``:
    another number of fields than the contract has; ``bad date``: the field of ``date_name`` is
    neither empty nor a valid order time. ``file`` names the columns that tell files apart.
    """
    names = F.array(*[F.lit(n) for n in contract])
    headers = lines.where("line_no = 1").select(*file, (F.split("line", ",", -1) == names).alias("accepted"))
    schema = ", ".join(f"_{i} STRING" for i in range(len(contract)))
    date = F.from_csv("line", schema, CSV_OPTIONS)[f"_{list(contract).index(date_name)}"]
    reason = (
        F.when(~F.coalesce("accepted", F.lit(False)), "rejected file")
        .when((F.col("line_no") == 1) | (F.col("line") == ""), None)
        .when(field_count(F.col("line")) != len(contract), "malformed line")
        .when(date.isNotNull() & parse_order_time(date, ntz=True).isNull(), "bad date")
    )
    judged = lines.join(headers, list(file), "left").withColumn("reason", reason)
    return judged.where("reason IS NOT NULL").select(*file, "line_no", "line", "reason")
