"""Tables written as files and read back, and CSV files read in splits. All values
and file contents are made up for the tests."""

import os
import random
import tempfile

import pytest

from channelmix.plans.file_run import inputs_from_files
from channelmix.plans.inputs import Inputs
from channelmix.schemas import INPUT_TABS, MissingColumnsError
from channelmix.sources import csv_records
from channelmix.sources.csv_records import read_csv_exports
from channelmix.sources.files import read_inventory_reports, read_tab, workbook_files
from channelmix.sources.landing import land_reports, land_tabs
from channelmix.sources.tables import load_table
from channelmix.sources.xlsx import sheet_rows, workbook_bytes


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tabs_and_reports_read_back_unchanged(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tabs = {tab: load_table(spark, data, tab) for tab in INPUT_TABS}
    landed = land_tabs(tabs, f"{tempfile.mkdtemp(prefix='tabs-')}/w", sheet_rows=1000)
    assert workbook_files(spark, landed).count() > 1
    for tab, df in tabs.items():
        assert rows_of(read_tab(spark, landed, tab).select(df.columns)) == rows_of(df), tab
    reports = load_table(spark, data, "stock_reports")
    landed = land_reports(reports, f"{tempfile.mkdtemp(prefix='reports-')}/r")
    assert sorted(os.listdir(landed)) == sorted({f for r in reports.collect() for f in (r.source_file, f".{r.source_file}.crc")})
    assert rows_of(read_inventory_reports(spark, landed).select(reports.columns)) == rows_of(reports)


def test_cells_keep_every_character(spark):
    texts = ["", " a ", "<&>\"'", "two\nlines\r\n", "tab\t\x01", "_x000D_ _x", "漢字 ü", None, "NA", "1.0"]
    tab = spark.createDataFrame([(t, "s", i) for i, t in enumerate(texts)], "asin string, sku string, row_no long")
    empty = spark.createDataFrame([], "sku string, brand string, product_group string, row_no long")
    landed = land_tabs({"asin_sku_map": tab, "sku_products": empty}, f"{tempfile.mkdtemp(prefix='tabs-')}/w")
    assert [r.asin for r in read_tab(spark, landed, "asin_sku_map").orderBy("row_no").collect()] == texts
    assert read_tab(spark, landed, "sku_products").count() == 0


def test_sheets_are_found_by_name():
    book = workbook_bytes({"note": ({"a": False}, [["x"]]), "rules": ({"b": True, "c": False}, [["12345678901234567", None], [None, "y"]])})
    assert list(sheet_rows(book)) == [["a"], ["x"]]
    assert list(sheet_rows(book, "rules")) == [["b", "c"], [12345678901234567], [None, "y"]]
    assert list(sheet_rows(book, "absent")) == []


def test_a_large_file_in_splits_reads_as_in_one(spark):
    rng = random.Random(2)
    fields = ["plain", "", "NA", "two\nlines", "\n\n", 'say "hi"', "a,b\r\nc", "lone\rreturn", "x" * 60, "é"]
    quote = lambda f: '"' + f.replace('"', '""') + '"' if set(f) & set(',"\n') else f
    folder, expected = tempfile.mkdtemp(prefix="splits-"), []
    for name in ("one.csv", "b two.csv"):
        with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as f:
            f.write('"B\nside",A,Extra\r\n' if name == "one.csv" else "A,B side\n")
            for row in range(1, 400):
                a, b = rng.choice(fields), rng.choice(fields)
                f.write(f"{quote(b)},{quote(a)},z\r\n" if name == "one.csv" else f"{quote(a)},{quote(b)}\n" + "\n" * (row % 7 == 0))
                expected.append((name, row, *[None if x in csv_records.MISSING else x for x in (a, b)]))
    columns = {"a": "string", "b_side": "string", "other": "string"}
    read = lambda: [(r.source_file, r.file_row, r.a, r.b_side) for r in read_csv_exports(spark, folder, columns, ("a",)).collect()]
    whole = sorted(read(), key=repr)
    size, cost = (spark.conf.get(f"spark.sql.files.{c}") for c in ("maxPartitionBytes", "openCostInBytes"))
    for split in ("3000b", "97b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            assert sorted(read(), key=repr) == whole
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", cost)
    assert whole == sorted(expected, key=repr)


def test_inputs_from_files_name_faulty_files(spark, sf_small):
    root = tempfile.mkdtemp(prefix="faulty-")
    tables = Inputs.load(spark, sf_small).as_dict()
    reports = land_reports(tables["stock_reports"], f"{root}/r")
    tabs = {tab: tables[tab] for tab in INPUT_TABS}
    orders, ads = load_table(spark, sf_small, "order_export_files"), load_table(spark, sf_small, "ad_workbook_files")
    partial = land_tabs(tabs | {"price_rules": tables["price_rules"].drop("normal_price")}, f"{root}/a")
    with pytest.raises(MissingColumnsError, match=r"inputs 0.*xlsx lacks required columns: price_rules.normal_price"):
        inputs_from_files(spark, orders, ads, reports, partial)
    absent = land_tabs({t: df for t, df in tabs.items() if t != "promotions"}, f"{root}/b")
    with pytest.raises(MissingColumnsError, match="no workbook has a sheet named promotions"):
        inputs_from_files(spark, orders, ads, reports, absent)
    whole = land_tabs(tabs, f"{root}/c")
    short = spark.createDataFrame([("short.csv", bytearray(b"ASIN,Qty\nB0A,1\n"))], "source_file string, content binary")
    with pytest.raises(MissingColumnsError, match="short.csv lacks required columns: order_date"):
        inputs_from_files(spark, orders.select("source_file", "content").unionByName(short), ads, reports, whole)
