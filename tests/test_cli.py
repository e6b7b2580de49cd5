import json
import os

from salesflow.__main__ import main


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_publish_and_history_from_the_command_line(spark, scratch, capsys):
    # Made-up order files for the test.
    header = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address"
    _write(f"{scratch}/in/a.csv", header + '\n1,Lamp,1,9.99,01/05/24 10:00,"1 Main St, Town"\n1,Lamp,1,9.99,01/05/24 10:00,"1 Main St, Town"')
    _write(f"{scratch}/in/b.csv", header + "\n2,Cup,2,1.00,02/05/24 11:00,")
    common = ["--audit-location", f"{scratch}/audit", "--process-table", "cli.process_log",
              "--error-table", "cli.error_log"]
    code = main(["publish", "--input", f"{scratch}/in", "--output", f"{scratch}/out",
                 "--run-id", "cli-run", *common], spark)
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and report["status"] == "complete" and report["written_rows"] == 2
    assert main(["history", "--run-id", "cli-run", *common], spark) == 0
    shown = capsys.readouterr().out
    assert "write parquet" in shown and "Duplicate rows found: 1" in shown


def test_run_without_an_accepted_file_keeps_the_published_rows(spark, scratch, capsys):
    # Made-up order files: a good one with Windows line ends, then one lacking the address.
    good = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address\r\n1,Lamp,1,9.99,01/05/24 10:00,Here\r\n"
    _write(f"{scratch}/good/a.csv", good)
    _write(f"{scratch}/in/a.csv", "Order ID,Product,Quantity Ordered,Price Each,Order Date\n1,Lamp,1,9.99,01/05/24 10:00")
    common = ["--audit-location", f"{scratch}/audit", "--process-table", "cli2.process_log",
              "--error-table", "cli2.error_log", "--output", f"{scratch}/out"]
    assert main(["publish", "--input", f"{scratch}/good", *common], spark) == 0
    before = spark.read.parquet(f"{scratch}/out").collect()
    assert [r["purchase_address"] for r in before] == ["Here"]
    assert main(["publish", "--input", f"{scratch}/in", "--run-id", "r1", *common], spark) == 1
    assert spark.read.parquet(f"{scratch}/out").collect() == before
    errors = spark.table("cli2.error_log").where("uuid = 'r1'").collect()
    assert [(e["table_destination"], e["error_message"]) for e in errors] == [("a.csv", "Missing columns: Purchase Address")]
    assert spark.table("cli2.process_log").where("uuid = 'r1'").count() == 0
    os.makedirs(f"{scratch}/empty")
    assert main(["publish", "--input", f"{scratch}/empty", *common], spark) == 1
    assert spark.read.parquet(f"{scratch}/out").collect() == before
