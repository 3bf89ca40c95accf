"""Streaming jobs: restart without loss or repeats, order-independent and
idempotent merges. Export rows are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from channelmix.operators.daily import daily_sales
from channelmix.operators.orders import amazon_orders
from channelmix.operators.products import mapped_orders
from channelmix.operators.orders import parse_orders
from channelmix.schemas import AD_ORDERS_SCHEMA, ORDER_LINES_SCHEMA, STOCK_REPORTS_SCHEMA
from channelmix.streaming import orders as order_streams
from channelmix.streaming import reports as report_streams
from channelmix.streaming.changelog import write_batch


def _line(item, source, row, exported, day, asin="B0A", price="$10.00", qty=1.0, channel="Amazon US"):
    return (item, "o", source, row, exported, day, "US", asin, "n", price, qty, "No", channel, price)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def test_order_ingest_restart_and_repeats(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    t1, t2 = dt.datetime(2019, 1, 8), dt.datetime(2019, 1, 15)
    first = [_line(1, "ORDERS_a.csv", 1, t1, "2019-01-05 10:00:00"), _line(1, "ORDERS_a.csv", 1, t1, "2019-01-05 10:00:00"),
             _line(2, "ORDERS_a.csv", 2, t1, "2019-01-06 10:00:00")]
    _land(spark, first, ORDER_LINES_SCHEMA, f"{landing}/w1")
    order_streams.ingest_order_exports(spark, landing, table, ckpt)
    assert order_streams.ingested_orders(spark, table).count() == 2
    # A restart with nothing new adds nothing.
    order_streams.ingest_order_exports(spark, landing, table, ckpt)
    assert order_streams.ingested_orders(spark, table).count() == 2
    # A later export repeats line 2 in another file and brings a line from
    # months before its export time.
    second = [_line(2, "ORDERS_b.csv", 1, t2, "2019-01-06 10:00:00"), _line(3, "ORDERS_b.csv", 2, t2, "2018-10-01 10:00:00")]
    _land(spark, second, ORDER_LINES_SCHEMA, f"{landing}/w2")
    order_streams.ingest_order_exports(spark, landing, table, ckpt)
    rows = order_streams.ingested_orders(spark, table)
    assert rows.count() == 4
    assert rows.where("order_item_id = 3").first().sale_date == dt.date(2018, 10, 1)
    latest_base = tempfile.mkdtemp(prefix="latest-")
    order_streams.merge_latest_order_lines(spark, landing, f"{latest_base}/t", f"{latest_base}/c")
    latest = {r.order_item_id: r.source_file for r in order_streams.latest_order_lines(spark, f"{latest_base}/t").collect()}
    assert latest == {1: "ORDERS_a.csv", 2: "ORDERS_b.csv", 3: "ORDERS_b.csv"}


def test_streaming_daily_sales_equals_batch(spark, sf_small):
    base = tempfile.mkdtemp(prefix="daily-")
    lines = spark.read.parquet(os.path.join(sf_small, "order_lines.parquet"))
    asin_map = spark.read.parquet(os.path.join(sf_small, "asin_sku_map.parquet"))
    early = lines.where("exported_at < timestamp'2018-07-01'")
    late = lines.where("exported_at >= timestamp'2018-07-01'")
    early.write.parquet(f"{base}/landing/w1")
    order_streams.stream_daily_amazon_sales(spark, f"{base}/landing", asin_map, f"{base}/t", f"{base}/c")
    late.write.parquet(f"{base}/landing/w2")
    order_streams.stream_daily_amazon_sales(spark, f"{base}/landing", asin_map, f"{base}/t", f"{base}/c")
    got = {(r.sku, r.marketplace, r.sale_date): (r.qty, round(r.unit_price, 6))
           for r in order_streams.daily_amazon_sales_view(spark, f"{base}/t").collect()}
    batch = daily_sales(amazon_orders(mapped_orders(parse_orders(lines), asin_map)))
    want = {(r.sku, r.marketplace, r.sale_date): (r.qty, round(r.unit_price, 6)) for r in batch.collect()}
    assert got == want


def test_stock_and_ppc_merges_are_idempotent(spark):
    base = tempfile.mkdtemp(prefix="merge-")
    name = "INVENTORY_2019_March_US batch 000.csv"
    reports = [(name, 1, "US", "B0A", 4.0, 1), (name, 2, "US", "B0A", 2.0, 1), (name, 3, "US", "B0B", None, 1)]
    _land(spark, reports, STOCK_REPORTS_SCHEMA, f"{base}/stock/w1")
    _land(spark, reports, STOCK_REPORTS_SCHEMA, f"{base}/stock/w2")
    report_streams.merge_stock_reports(spark, f"{base}/stock", f"{base}/st", f"{base}/sc")
    got = {(r.asin, r.out_of_stock_days) for r in report_streams.stockout_table(spark, f"{base}/st").collect()}
    assert got == {("B0A", 2.0), ("B0B", None)}
    ads = [("SALESPERDAY March 2019 batch000.xlsx", 0, "2019-03-01 00:00:00", None, None, None, "US", "B0A", 3.0),
           ("SALESPERDAY March 2019 batch000.xlsx", 1, None, 2019, "March", 1, "US", "B0A", 4.0)]
    _land(spark, ads, AD_ORDERS_SCHEMA, f"{base}/ads/w1")
    _land(spark, ads[:1], AD_ORDERS_SCHEMA, f"{base}/ads/w2")
    report_streams.merge_ppc_workbooks(spark, f"{base}/ads", f"{base}/pt", f"{base}/pc")
    got = sorted(r.ppc_orders for r in report_streams.ppc_daily_table(spark, f"{base}/pt").collect())
    assert got == [3.0, 4.0]


def test_daily_sales_resume_after_a_stop_inside_a_batch(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="stopped-")
    moment = dt.datetime(2019, 1, 8)
    asin_map = spark.createDataFrame([("B0A", "SKU1")], "asin string, sku string")
    run = (spark, f"{base}/landing", asin_map, f"{base}/t", f"{base}/c", 1)
    for n in range(3):
        rows = [_line(n, f"ORDERS_2019-01-0{n + 1}_x.csv", 1, moment, "2019-01-05 10:00:00", qty=float(n + 1))]
        _land(spark, rows, ORDER_LINES_SCHEMA, f"{base}/landing/w{n}")

    def stop(df, table, batch_id, partition_by=()):
        write_batch(df, table, batch_id, partition_by)
        if batch_id == 1:  # written, but not yet recorded as done
            raise RuntimeError("made-up stop")

    with monkeypatch.context() as patched:
        patched.setattr(order_streams, "write_batch", stop)
        with pytest.raises(Exception, match="made-up stop"):
            order_streams.stream_daily_amazon_sales(*run)
    order_streams.stream_daily_amazon_sales(*run)
    day = order_streams.daily_amazon_sales_view(spark, f"{base}/t").collect()
    assert [(r.sku, r.qty) for r in day] == [("SKU1", 6.0)]


def test_group_totals_continue_after_a_restart(spark):
    base = tempfile.mkdtemp(prefix="groups-")
    asin_map = spark.createDataFrame([("B0A", "A"), ("B0B", "B"), ("B0C", "C")], "asin string, sku string")
    products = spark.createDataFrame([("A", "x", "g"), ("B", "x", "g"), ("C", None, "g")], "sku string, brand string, product_group string")
    row = lambda asin, day, n: ("SALESPERDAY March 2019 batch000.xlsx", 0, f"2019-03-0{day} 00:00:00", None, None, None, "US", asin, n)
    waves = [[row("B0A", 1, 3.0), row("B0C", 1, 9.0)], [row("B0A", 1, 3.0), row("B0A", 1, 4.0), row("B0B", 2, 1.0)], []]
    for wave, total in zip(waves, (3.0, 8.0, 8.0)):  # the second repeats a row and restates it
        if wave:
            _land(spark, wave, AD_ORDERS_SCHEMA, f"{base}/ads/{total}")
        report_streams.merge_ppc_workbooks(spark, f"{base}/ads", f"{base}/t", f"{base}/c", 1)
        got = report_streams.group_ppc_table(spark, f"{base}/t", asin_map, products).collect()
        assert [(r.brand, r.product_group, r.ppc_orders) for r in got] == [("x", "g", total)]
