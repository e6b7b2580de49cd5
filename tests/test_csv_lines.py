import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from salesflow.operators import csv_lines
from salesflow.plans import csv_reports as q
from salesflow.sources.csv_folder import read_csv_files, read_csv_lines, scan_csv_folder
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_header_check(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(q.file_header_check(spark, tables), tables, q.FILE_HEADER_CHECK_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_columns(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(q.missing_columns(spark, tables), tables, q.MISSING_COLUMNS_SQL)


def rfc4180_field_count(line: str) -> int:
    """Brute-force field counter: a field that starts with a quote runs to its closing quote."""
    count, i, n = 1, 0, len(line)
    at_field_start = True
    while i < n:
        ch = line[i]
        if at_field_start and ch == '"':
            i += 1
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        i += 2
                        continue
                    break
                i += 1
            i += 1
            at_field_start = False
            continue
        if ch == ",":
            count += 1
            at_field_start = True
        else:
            at_field_start = False
        i += 1
    return count


def test_field_count_matches_brute_force(spark):
    # Made-up CSV lines covering quoting edge cases.
    samples = [
        "a,b,c", ",,", "", '1,"x, y",3', '"a""b",c', '"abc,def', 'a,b 27" x,c',
        '15,"he said ""hi"", ok",16', '"a"",b', '"ab""', '"q"tail,z', '"",""', "x\r",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = {r["line"]: r["n"] for r in df.select("line", csv_lines.field_count(F.col("line")).alias("n")).collect()}
    for s in samples:
        assert got[s] == rfc4180_field_count(s), s


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_malformed_lines_match_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {(r[0], r[1], r[2], r[3]) for r in q.csv_malformed_lines(spark, tables).collect()}
    lines = spark.read.parquet(f"{tables}/order_csv_lines.parquet").collect()
    header = {r["source_file"]: len(r["line"].split(",")) for r in lines if r["line_no"] == 1}
    want = set()
    for r in lines:
        if r["line_no"] > 1 and r["line"] != "" and r["source_file"] in header:
            n = rfc4180_field_count(r["line"])
            if n != header[r["source_file"]]:
                want.add((r["source_file"], r["line_no"], n, header[r["source_file"]]))
    assert got == want


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_folder_scan_rejects_bad_headers_and_numbers_lines(spark, scratch):
    # Made-up sales lines for the test.
    good = "A,B,C\n1,\"x, y\",3\n\n,,\nA,B,C\n4,\"\",6\n7,8\n9,10,11,12\n15,\"he said \"\"hi\"\", ok\",16"
    _write(f"{scratch}/in/2024-01/good.csv", good)
    _write(f"{scratch}/in/2024-01/bom.csv", "﻿A,B,C\n1,2,3")
    _write(f"{scratch}/in/2024-02/reordered.csv", "B,A,C\n1,2,3")
    lines = read_csv_lines(spark, f"{scratch}/in")
    got_lines = {(r[0], r[1]): r[2] for r in lines.collect()}
    assert got_lines[("2024-01/bom.csv", 1)] == "﻿A,B,C"
    assert got_lines[("2024-01/good.csv", 9)].startswith("15,")
    rows, rejected = scan_csv_folder(spark, f"{scratch}/in", ["A", "B", "C"], ["a", "b", "c"])
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("2024-01/good.csv", 2, "1", "x, y", "3"),
        ("2024-01/good.csv", 4, None, None, None),
        ("2024-01/good.csv", 5, "A", "B", "C"),
        ("2024-01/good.csv", 6, "4", None, "6"),
        ("2024-01/good.csv", 7, "7", "8", None),
        ("2024-01/good.csv", 8, "9", "10", "11"),
        ("2024-01/good.csv", 9, "15", 'he said "hi", ok', "16"),
    ]
    assert sorted(r[0] for r in rejected.collect()) == ["2024-01/bom.csv", "2024-02/reordered.csv"]


@pytest.mark.parametrize("folder", ["plain", "a b%20+é 5%"])
@pytest.mark.parametrize("ending", ["", "\n"])
def test_any_file_name_and_byte_order_marks(spark, scratch, folder, ending):
    # Made-up files; only two start with a byte-order mark.
    texts = {"x 5%.csv": "\ufeffA,B\n1,2", "y+z#é.csv": "A,é\n1,ü", "2024-01/p%20q.csv": "\ufeffA", "r.csv": "AB\r\n\r"}
    for name, text in texts.items():
        _write(f"{scratch}/{folder}/{name}", text + ending)
    for uri in ("", "file://"):
        headers, lines = read_csv_files(spark, f"{uri}{scratch}/{folder}")
        want = {(f, i): line for f, text in texts.items() for i, line in enumerate(text.split("\n"), 1)}
        assert {(r[0], r[1]): r[2] for r in lines.collect()} == want
        assert {(r[0], r[1]): r[2] for r in headers.collect()} == {k: v for k, v in want.items() if k[1] == 1}


def test_fields_go_to_the_columns_that_headers_name(spark):
    # Made-up files: other orders, columns of no interest, a missing and a repeated name.
    files = {
        "a": ["B,A", '1,"x, 2"', "", "3", "4,5,6"],
        "b": ["\ufeffX,A,Y,B\r", 'p,1,q,"2 "\r', ",,,\r", "\r", "p,7\r"],
        "c": ["A,X", "1,2"],
        "d": ["A,B,A", "1,2,3"],
        "e": ["a,B,A "],
    }
    lines = spark.createDataFrame([(f, i, t) for f, v in files.items() for i, t in enumerate(v, 1)], "source_file string, line_no int, line string")
    bound = csv_lines.bind_columns(lines.where("line_no = 1"), ["A", "B"])
    found = {r["source_file"]: (r["missing"], r["repeated"]) for r in bound.collect()}
    assert found == {"a": ([], []), "b": ([], []), "c": (["B"], []), "d": ([], ["A"]), "e": (["A"], [])}
    rows = csv_lines.parse_by_name(lines, bound.where("source_file IN ('a', 'b')"), ["a", "b"])
    assert sorted(map(tuple, rows.collect()), key=str) == [
        ("a", 2, "x, 2", "1"), ("a", 4, None, "3"), ("a", 5, "5", "4"), ("b", 2, "1", "2 "), ("b", 3, None, None), ("b", 5, "7", None)
    ]


def test_line_numbers_survive_split_files(spark, scratch):
    n = 20000
    body = "\n".join(["H1,H2"] + [f"{i},v{i}" for i in range(2, n + 1)])
    _write(f"{scratch}/big/part.csv", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        lines = read_csv_lines(spark, f"{scratch}/big")
        bad = lines.where(
            (F.col("line_no") > 1) & (F.split("line", ",")[0].cast("int") != F.col("line_no"))
        ).count()
        assert lines.count() == n and bad == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_csv_files(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(q.rejected_csv_files(spark, tables), tables, q.REJECTED_CSV_FILES_SQL)


def test_missing_columns_are_logged_per_file(spark, data_root, scratch):
    from salesflow.plans.csv_ingest import log_missing_columns
    from salesflow.sources.audit_tables import AuditTables

    tables_dir = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{tables_dir}/order_csv_lines.parquet")
    tables = AuditTables("miss.process_log", "miss.error_log", f"{scratch}/audit")
    contract = q.contract_names(spark, tables_dir)
    log_missing_columns(spark, lines, contract, tables, "run")
    logged = {r["error_message"] for r in spark.table(tables.error_table).collect()}
    missing = q.missing_columns(spark, tables_dir).collect()
    by_file = {}
    for r in sorted(missing, key=lambda r: r["position"]):
        by_file.setdefault(r["source_file"], []).append(r["column_name"])
    assert logged == {"Missing columns: " + "|".join(v) for v in by_file.values()}
    assert spark.table(tables.error_table).count() == len(by_file)


def test_positional_reader_binds_by_position_or_fails_on_drift(spark, scratch):
    from salesflow.sources.csv_folder import read_csv_positional

    # Made-up files whose headers drift.
    _write(f"{scratch}/drift/1.csv", "A,B,C\n1,2,3")
    _write(f"{scratch}/drift/2.csv", "B,A,C\n4,5,6")
    _write(f"{scratch}/drift/3.csv", "A,B\n7,8")
    df = read_csv_positional(spark, f"{scratch}/drift")
    rows = sorted(tuple(r[:3]) for r in df.collect())
    assert rows == [("1", "2", "3"), ("4", "5", "6"), ("7", "8", None)]
    strict = read_csv_positional(spark, f"{scratch}/drift", options={"enforceSchema": "false"})
    with pytest.raises(Exception):
        strict.collect()


def test_ingest_lands_rows_once_and_audits_the_load(spark, scratch):
    from salesflow.plans.csv_ingest import ingest_csv_folder
    from salesflow.sources.audit_tables import AuditTables

    # Made-up files: one accepted, one with a drifting header.
    _write(f"{scratch}/in/ok.csv", "A,B,C\n1,2,3\n4,5,6")
    _write(f"{scratch}/in/bad.csv", "A,C,B\n7,8,9")
    tables = AuditTables("land.process_log", "land.error_log", f"{scratch}/audit")
    result = ingest_csv_folder(
        spark, f"{scratch}/in", ["A", "B", "C"], tables, f"{scratch}/quarantine",
        run_id="r", columns=["a", "b", "c"], landed_path=f"{scratch}/landed",
    )
    assert result.row_count == 2 and result.rejected_count == 1
    assert sorted(tuple(r) for r in result.rows.collect()) == [("ok.csv", 2, "1", "2", "3"), ("ok.csv", 3, "4", "5", "6")]
    load = spark.table(tables.process_table).first()
    assert (load["sub_process_name"], load["record_insert"], load["column_length"]) == ("load csv from source", 2, 3)
    assert [r["table_destination"] for r in spark.table(tables.error_table).collect()] == ["bad.csv"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantined_rows_by_run_match_plain_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    contract = q.contract_names(spark, tables)
    versions = {}
    for attempt, name in ((1, "order_csv_lines"), (2, "resent_csv_lines")):
        for r in spark.read.parquet(f"{tables}/{name}.parquet").collect():
            versions.setdefault((r["source_file"], attempt), []).append((r["line_no"], r["line"]))

    def reason(accepted, number, line):
        if not accepted:
            return "rejected file"
        if number == 1 or line == "":
            return None
        if rfc4180_field_count(line) != len(contract):
            return "malformed line"
        date = next(csv.reader([line], strict=False))[4]
        if date == "":
            return None
        fits = re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}", date)
        try:
            fits = fits and dt.datetime.strptime("20" + date[6:8] + date[:6] + date[8:], "%Y%m/%d/ %H:%M")
        except ValueError:
            fits = None
        return None if fits else "bad date"

    want = set()
    for r in spark.read.parquet(f"{tables}/file_loads.parquet").collect():
        lines = versions.get((r["source_file"], r["attempt"]), [])
        accepted = (1, ",".join(contract)) in lines
        for number, line in lines:
            why = reason(accepted, number, line)
            if why:
                want.add((r["uuid"], r["source_file"], r["attempt"], number, line, why))
    got = [tuple(r) for r in q.quarantined_rows_by_run(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want and {w[-1] for w in want} == {"rejected file", "malformed line", "bad date"}
