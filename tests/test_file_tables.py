"""Order exports delivered as table rows. All file contents are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelmix.sources import csv_records
from channelmix.sources.file_tables import order_lines_from_files

HEAD = "Order Item ID,Order Date,Market Place,ASIN,Product Name,Price,Qty,Refunded,Sales Channel,Customer Pays,Note\r\n"
MOMENT = dt.datetime(2019, 1, 8, 4, 5, 6)


def _files(spark, **contents):
    rows = [(f"{name}.csv", MOMENT, bytearray(text.encode("latin-1"))) for name, text in contents.items()]
    return spark.createDataFrame(rows, "source_file string, exported_at timestamp_ntz, content binary")


def test_records_bind_by_header_and_keep_their_text(spark):
    files = _files(
        spark,
        a=HEAD + '7,2019-01-05,UK,B0A,"Cup, 5"" tall\nblue ",£5.00,2,No, NA,N/A,x\r\n8,2019-01-05,UK,B0B,,nan,,No,n/a,£1,x\r\n',
        b="Customer Pays,Sales Channel,Refunded,Qty,Price,ASIN,Market Place,Order Date\n$3,Amazon US,No,1,$3,B0C,US,01/05/2019 10:00\n",
        c=HEAD,
    )
    rows = order_lines_from_files(files).orderBy("source_file", "file_row").collect()
    assert [(r.source_file, r.file_row, r.order_item_id, r.exported_at) for r in rows] == [
        ("a.csv", 1, 7, MOMENT), ("a.csv", 2, 8, MOMENT), ("b.csv", 1, None, MOMENT)
    ]
    assert rows[0].product_name == 'Cup, 5" tall\nblue ' and rows[0].sales_channel == " NA" and rows[0].customer_pays is None
    assert (rows[0].price, rows[0].qty) == ("£5.00", 2.0)
    assert (rows[1].product_name, rows[1].price, rows[1].qty, rows[1].sales_channel) == (None, None, None, "n/a")
    assert (rows[2].asin, rows[2].price, rows[2].order_id) == ("B0C", "$3", None)


def test_large_files_reach_python_in_pieces(spark, monkeypatch):
    body = "".join(f'{i},2019-01-05,UK,B{i},"Cup\r{i}\r\n""tall""",£{i},2,No,Amazon UK,£1,x\r\n' for i in range(40))
    files = _files(spark, a=HEAD + body, b=HEAD + body, c=HEAD.strip())
    whole = order_lines_from_files(files).orderBy("source_file", "file_row").collect()
    monkeypatch.setattr(csv_records, "PIECE_BYTES", 50)
    pieces = csv_records.in_pieces(files)
    assert pieces.agg(F.max(F.octet_length("piece"))).first()[0] == 50
    assert pieces.agg(F.sum(F.octet_length("piece"))).first() == files.agg(F.sum(F.octet_length("content"))).first()
    assert order_lines_from_files(files).orderBy("source_file", "file_row").collect() == whole
    assert len(whole) == 80 and whole[3].product_name == 'Cup\r3\r\n"tall"'


def test_a_missing_column_fails_by_file_and_name(spark):
    files = _files(spark, short="Order Date,ASIN,Qty\n2019-01-05,B0A,1\n")
    with pytest.raises(Exception, match="short.csv lacks required columns: market_place, price"):
        order_lines_from_files(files).collect()
