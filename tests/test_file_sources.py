"""Reading raw export files: CSV exports with reordered headers and Latin-1
text, and ``.xlsx`` workbooks. All file contents are made up for the tests."""

import os
import tempfile
import zipfile

import pytest

from channelmix.schemas import MissingColumnsError
from channelmix.sources.exports import read_ppc_workbooks
from channelmix.sources.files import read_ad_workbooks, read_inventory_reports, read_order_exports


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(text)


def test_order_exports_align_by_header(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    _write(
        os.path.join(folder, "ORDERS week one.csv"),
        "Order Item Id,Order Date,Market Place,ASIN,Price,Qty,Refunded,Sales Channel,Customer Pays\n"
        '1,2019-01-05 10:00:00,UK,B0A,"£1,234.50",2,No,Amazon UK,"£1,234.50"\n'
        "2,2019-01-06 10:00:00,US,B0B,$5.00,NA,Yes,,$5.00\n",
    )
    _write(
        os.path.join(folder, "ORDERS week two.csv"),
        "ASIN,Qty,Price,Customer Pays,Sales Channel,Refunded,Market Place,Order Date,Order Item Id\n"
        "B0C,3,$9.00,$9.00,Non-Amazon,No,US,01/07/2019 13:22,3\n",
    )
    rows = read_order_exports(spark, folder).orderBy("order_item_id").collect()
    assert [(r.source_file, r.file_row, r.asin, r.price, r.qty, r.sales_channel) for r in rows] == [
        ("ORDERS week one.csv", 1, "B0A", "£1,234.50", 2.0, "Amazon UK"),
        ("ORDERS week one.csv", 2, "B0B", "$5.00", None, None),
        ("ORDERS week two.csv", 1, "B0C", "$9.00", 3.0, "Non-Amazon"),
    ]
    assert rows[2].order_date == "01/07/2019 13:22" and rows[2].market_place == "US"


def test_order_exports_keep_quoted_line_breaks_and_need_their_columns(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    head = "Order Item Id,Order Date,Market Place,ASIN,Product Name,Price,Qty,Refunded,Sales Channel,Customer Pays\n"
    _write(
        os.path.join(folder, "a.csv"),
        head + '1,2019-01-05,US,B0A,"two\nlines",$5.00,1,No,Amazon US,$5.00\n2,2019-01-05,US,B0B,x,$6.00,1,No,Amazon US,$6.00\n',
    )
    rows = read_order_exports(spark, folder).orderBy("file_row").collect()
    assert [(r.asin, r.product_name) for r in rows] == [("B0A", "two\nlines"), ("B0B", "x")]
    _write(os.path.join(folder, "b.csv"), "Order Item Id,ASIN,Qty\n3,B0C,1\n")
    with pytest.raises(MissingColumnsError, match="order_date, market_place, price"):
        read_order_exports(spark, folder)


def test_inventory_reports(spark):
    folder = tempfile.mkdtemp(prefix="stock-")
    _write(
        os.path.join(folder, "INVENTORY Health Report FEBRUARY 2019 - US batch 001.csv"),
        "Market Place,ASIN,Out of stock days,Fulfillable Qty\nUS,B0A,3,10\nUS,B0B,,4\n",
    )
    rows = read_inventory_reports(spark, folder).orderBy("file_row").collect()
    assert [(r.asin, r.out_of_stock_days) for r in rows] == [("B0A", 3.0), ("B0B", None)]
    assert rows[0].source_file == "INVENTORY Health Report FEBRUARY 2019 - US batch 001.csv"


def _xlsx(path: str, rows: list[list[tuple[str, str, str | None]]]) -> None:
    """A minimal workbook: ``rows`` of (cell ref, kind, value); kind is
    's' (shared string), 'inline', 'n' (number) or 'date' (number with a date
    style)."""
    shared: list[str] = []
    sheet_rows = []
    for i, row in enumerate(rows, start=1):
        cells = []
        for ref, kind, value in row:
            if kind == "s":
                shared.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif kind == "inline":
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            elif kind == "date":
                cells.append(f'<c r="{ref}" s="1"><v>{value}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        sheet_rows.append(f'<row r="{i}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/></Relationships>',
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="ads-")
    _xlsx(
        os.path.join(folder, "SALESPERDAY January 2019 batch000.xlsx"),
        [
            [("B1", "s", "Date"), ("C1", "s", "Market Place"), ("D1", "s", "ASIN"), ("E1", "s", "PPC Orders")],
            [("A2", "n", "0"), ("B2", "date", "43470"), ("C2", "s", "US"), ("D2", "inline", "B0A"), ("E2", "n", "4")],
            [("A3", "n", "1"), ("B3", "date", "43471"), ("C3", "s", "US"), ("D3", "s", "B0B")],
        ],
    )
    _xlsx(
        os.path.join(folder, "SALESPERDAY February 2019 batch000.xlsx"),
        [
            [("B1", "s", "Year"), ("C1", "s", "Month"), ("D1", "s", "Day"), ("E1", "s", "Market Place"),
             ("F1", "s", "ASIN"), ("G1", "s", "PPC Orders")],
            [("A2", "n", "0"), ("B2", "n", "2019"), ("C2", "s", "February"), ("D2", "n", "4"), ("E2", "s", "UK"),
             ("F2", "s", "B0C"), ("G2", "n", "5")],
        ],
    )
    raw = read_ad_workbooks(spark, folder)
    got = sorted(
        (r.year, r.month, r.day, r.marketplace, r.asin, r.ppc_orders) for r in read_ppc_workbooks(raw).collect()
    )
    assert got == [
        (2019, "February", 4, "UK", "B0C", 5.0),
        (2019, "January", 5, "US", "B0A", 4.0),
        (2019, "January", 6, "US", "B0B", None),
    ]
    dates = {r.date for r in raw.collect()}
    assert "2019-01-05 00:00:00" in dates


def test_table_falls_back_when_primary_is_absent(spark):
    from channelmix.sources.tables import input_table_report, load_table

    folder = tempfile.mkdtemp(prefix="tabs-")
    fallback = os.path.join(folder, "rules.csv")
    _write(fallback, "sku,year,month,normal_price,liquidation_limit\nA,2019,January,30,0.2\n")
    rules = load_table(spark, folder, "price_rules", fallback=fallback)
    assert rules.count() == 1 and rules.columns[:2] == ["sku", "year"]
    empty = spark.createDataFrame([], "sku string, market_place string, year int, month string, day int, qty int, unit_price double")
    tabs = {
        "asin_sku_map": spark.createDataFrame([("B0A", None)], "asin string, sku string"),
        "sku_products": spark.createDataFrame([("A", "B")], "sku string, brand string"),
        "price_rules": rules,
        "promotions": empty,
        "shopify_orders": empty,
        "wholesale_orders": empty,
    }
    report = {r.table_name: (r.row_count, list(r.missing_columns)) for r in input_table_report(tabs).collect()}
    assert report["sku_products"] == (1, ["product_group"])
    assert report["promotions"] == (0, [])
    assert report["price_rules"] == (1, [])
