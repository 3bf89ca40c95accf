"""Order exports taken in as a stream. All file contents are made up for the tests."""

import os
import tempfile

import pytest

from channelmix.sources.file_tables import order_lines_from_files
from channelmix.sources.tables import load_table
from channelmix.streaming import intake

HEAD = "Order Item ID,Order Date,Market Place,ASIN,Price,Qty,Refunded,Sales Channel,Customer Pays"
GOOD = "7,2019-01-05,UK,B0A,£5.00,2,No,NA,£5.00"


def _land(folder: str, **contents: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in contents.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="latin-1", newline="") as f:
            f.write(text)


def test_faulty_files_and_records_are_set_aside_once(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="intake-")
    landing, table, checkpoint = f"{base}/landing", f"{base}/table", f"{base}/checkpoint"
    faulty = ["7,2019-01-05,UK,B0A,£5.00,two,No,NA,£5.00", "7.5,2019-01-05,UK,B0A,£5.00,2,No,NA,£5.00", "7,2019-01-05", GOOD + ",more"]
    _land(landing, mixed="\n".join([HEAD, GOOD, *faulty, "", GOOD.replace("7,", ",", 1).replace(",2,", ",nan,")]) + "\n")
    _land(landing, short="ASIN,Qty,Price\r\nB0A,1,$1\r\nB0B,x\r\n", empty="\n", header=HEAD)
    run = lambda: intake.take_in_exports(intake.csv_files(spark, landing, 1), table, checkpoint)

    write, calls = intake.write_batch, []

    def stop(*args):
        write(*args)
        calls.append(args)
        if len(calls) == 5:  # inside the second batch, after its lines are written
            raise RuntimeError("made-up stop")

    with monkeypatch.context() as patched:
        patched.setattr(intake, "write_batch", stop)
        with pytest.raises(Exception, match="made-up stop"):
            run()
    run()
    run()
    lacking = [h for h in intake.REQUIRED_HEADERS if h not in ("ASIN", "Qty", "Price")]
    report = {r.source_file: tuple(r)[1:] for r in intake.intake_report(spark, table).collect()}
    assert report == {
        "mixed.csv": ("loaded", [], 2, 4),
        "short.csv": ("rejected", lacking, 0, 2),
        "empty.csv": ("rejected", list(intake.REQUIRED_HEADERS), 0, 0),
        "header.csv": ("loaded", [], 0, 0),
    }
    lines = {r.file_row: r for r in intake.taken_in_lines(spark, table).collect()}
    assert set(lines) == {1, 6} and (lines[1].order_item_id, lines[1].price, lines[1].sales_channel) == (7, "£5.00", None)
    assert (lines[6].order_item_id, lines[6].qty) == (None, None) and lines[6].exported_at is not None
    reasons = {(r.source_file, r.file_row): r.reason for r in spark.read.parquet(f"{table}/rejected").collect()}
    assert reasons["mixed.csv", 2] == "qty" and reasons["mixed.csv", 3] == "order item id"
    assert reasons["mixed.csv", 4] == reasons["mixed.csv", 5] == "number of fields" and reasons["short.csv", 1] == "missing columns"


def test_good_files_give_the_lines_of_the_batch_reader(spark, sf_small):
    files = load_table(spark, sf_small, "order_export_files")
    base = tempfile.mkdtemp(prefix="intake-")
    files.repartition(3).write.parquet(f"{base}/landing")
    intake.take_in_exports(intake.stored_files(spark, f"{base}/landing", 1), f"{base}/t", f"{base}/c")
    got, want = intake.taken_in_lines(spark, f"{base}/t"), order_lines_from_files(files)
    columns = [c for c in want.columns if c != "exported_at"]
    set_aside = spark.read.schema(intake.REJECTED_SCHEMA).parquet(f"{base}/t/rejected").select("source_file", "file_row")
    want = want.join(set_aside, ["source_file", "file_row"], "left_anti").select(*columns)
    assert got.count() == want.count() and got.select(*columns).exceptAll(want).count() == 0
