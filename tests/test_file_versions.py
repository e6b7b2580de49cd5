"""Replacing files by later versions, against plain Python over the versions in force."""

import csv
import os

import pytest

from salesflow.constants import CSV_HEADER_NAMES, DATA_COLUMNS
from salesflow.plans import file_versions
from salesflow.plans.file_versions import VersionedTable, apply_files
from salesflow.plans.publish_jobs import resent_files_republish
from salesflow.sources.audit_tables import AuditTables
from salesflow.sources.published import published_schema, read_published

HEADER = ",".join(CSV_HEADER_NAMES)


def plain_rows(*deliveries):
    """Distinct records of the latest accepted version of every file."""
    in_force = {}
    for files in deliveries:
        in_force |= {f: lines for f, lines in files.items() if lines[0] == HEADER}
    found = set()
    for lines in in_force.values():
        for line in filter(None, lines[1:]):
            fields = [f or None for f in next(csv.reader([line], strict=False))]
            found.add(tuple((fields + [None] * 6)[:6]))
    return found


def by_file(rows):
    files = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        files.setdefault(r["source_file"], []).append(r["line"])
    return files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resent_files_replace_their_first_versions(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    deliveries = [by_file(spark.read.parquet(f"{tables}/{n}_csv_lines.parquet").collect()) for n in ("order", "resent")]
    got = resent_files_republish(spark, tables).collect()
    assert {tuple(r[:6]) for r in got} == plain_rows(*deliveries)
    assert len({tuple(r[:6]) for r in got}) == len(got)


class Table:
    def __init__(self, spark, root, name):
        self.spark, self.root = spark, root
        self.table = VersionedTable(f"{root}/published", f"{root}/index")
        self.logs = AuditTables(f"{name}.process_log", f"{name}.error_log", f"{root}/audit")

    def apply(self, files, run_id=None):
        rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)]
        lines = self.spark.createDataFrame(rows, "source_file string, line_no int, line string")
        return apply_files(self.spark, lines, CSV_HEADER_NAMES, self.table, self.logs, run_id)

    def rows(self):
        found = read_published(self.spark, self.table.published, published_schema(ntz=False)).collect()
        assert all((r["report_month"] or "") == ("20" + r["order_date"][6:8] + "-" + r["order_date"][:2] if r["order_date"] else "") for r in found)
        return sorted((tuple(r[c] for c in DATA_COLUMNS) for r in found), key=str)

    def files(self, month):
        folder = f"{self.root}/published/report_month={month}"
        return {(f, os.stat(f"{folder}/{f}").st_mtime_ns) for f in os.listdir(folder)}


def line(order, month, product="Lamp"):
    return f"{order},{product},1,9.99,{month}/05/24 10:00,Here"


# Made-up deliveries: rows shared by files, a month that empties, a wrong header, an equal resend.
FIRST = {
    "a.csv": [HEADER, line(1, "01"), line(2, "02"), line(2, "02"), line(3, "03")],
    "b.csv": [HEADER, line(2, "02"), line(4, "04"), ",,,,,"],
    "c.csv": [HEADER, line(5, "05")],
    "d.csv": ["Order ID,Product", "9,Cup"],
}
SECOND = {
    "a.csv": [HEADER, line(1, "01"), line(3, "03", "Cup"), line(6, "06")],
    "b.csv": ["Order ID", "1"],
    "c.csv": FIRST["c.csv"],
    "d.csv": [HEADER, line(9, "01")],
}


def test_only_months_with_changes_are_rewritten(spark, scratch):
    table = Table(spark, scratch, "versions1")
    first = table.apply(FIRST)
    assert (first.applied, first.skipped, first.rejected, first.added, first.removed) == (3, 0, 1, 6, 0)
    before = {m: table.files(f"2024-{m}") for m in ("01", "02", "03", "04", "05")}
    second = table.apply(SECOND, "second")
    # Order 2 stays, since b.csv still holds it.
    assert (second.applied, second.skipped, second.rejected, second.added, second.removed) == (2, 1, 1, 3, 1)
    assert set(second.months) == {"2024-01", "2024-03", "2024-06"}
    assert table.rows() == sorted(plain_rows(FIRST, SECOND), key=str)
    for month in ("02", "04", "05"):
        assert table.files(f"2024-{month}") == before[month]
    steps = spark.table(table.logs.process_table).where("uuid = 'second'").collect()
    assert {r["sub_process_name"]: r["record_insert"] for r in steps} == {"withdraw replaced rows": 1, "add rows of files": 3}
    errors = spark.table(table.logs.error_table).where("uuid = 'second'").collect()
    assert [r["table_destination"] for r in errors] == ["b.csv"]

    state = {m: table.files(f"2024-{m}") for m in ("01", "03", "06")}
    again = table.apply(SECOND)
    assert (again.applied, again.added, again.removed) == (0, 0, 0)
    assert {m: table.files(f"2024-{m}") for m in state} == state
    table.apply(FIRST)
    assert table.rows() == sorted(plain_rows(FIRST, SECOND, FIRST), key=str)  # June is empty again


def test_a_stopped_run_can_be_repeated(spark, scratch, monkeypatch):
    table = Table(spark, scratch, "versions2")
    table.apply(FIRST)
    whole = file_versions._rewrite_months

    def stop_after(*args):
        whole(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(file_versions, "_rewrite_months", stop_after)
    with pytest.raises(RuntimeError):
        table.apply(SECOND)
    monkeypatch.undo()
    assert table.apply(SECOND).added == 3
    assert table.rows() == sorted(plain_rows(FIRST, SECOND), key=str)
