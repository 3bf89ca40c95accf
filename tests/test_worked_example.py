"""A hand-worked run: two SKUs of one product group in one market over two
months, covering a liquidation at exactly the limit, a null channel, a
promotion, a non-Amazon sale, an unmapped listing, an unpriced line,
smoothing and half-to-even rounding."""

import pytest

from channelmix.plans.attribution_job import AttributionJob
from tests.builders import make_inputs, order_row


@pytest.fixture(scope="module")
def job(spark):
    orders = [
        order_row(1, "2019-01-05 10:00:00", "a1", "$180.00", 6.0, "Amazon US"),
        order_row(2, "2019-01-05T23:30:00-08:00", "a2", "$48.00", 2.0, "Amazon US"),
        order_row(3, "01/09/2019 13:22", "b1", "$90.00", 3.0, None),
        order_row(4, "2019-02-03 09:00:00", "a1", "$59.00", 2.0, "Amazon US"),
        order_row(5, "2019-02-04 09:00:00", "b1", "$183.00", 6.0, "Amazon US"),
        order_row(6, "2019-02-04 11:00:00", "b1", "$1,200.00", 40.0, "Non-Amazon"),
        order_row(7, "2019-02-05 11:00:00", "zz", "$30.00", 1.0, "Amazon US"),
        order_row(8, "2019-02-06 11:00:00", "a1", "", 1.0, "Amazon US"),
    ]
    ads = [
        ("SALESPERDAY January 2019 batch000.xlsx", 0, "2019-01-05 00:00:00", None, None, None, "US", "a1", 4.0),
        ("SALESPERDAY February 2019 batch000.xlsx", 0, None, 2019, "February", 4, "US", "b1", 5.0),
    ]
    stock = [
        ("INVENTORY Health Report JANUARY 2019 - US batch 000.csv", 1, "US", "a1", 5.0, 10),
        ("INVENTORY_2019_january_US batch 001.csv", 1, "US", "a1", 3.0, 10),
        ("INVENTORY_2019_january_US batch 001.csv", 2, "US", "a2", 1.0, 10),
    ]
    asin_map = [("a1", "A", 2), ("a2", "A", 3), ("b1", "B", 4)]
    products = [("A", "Brand", "Group", 2), ("B", "Brand", "Group", 3)]
    rules = [(s, 2019, m, 30.0, 0.2, i) for i, (s, m) in enumerate([(s, m) for s in "AB" for m in ("January", "February")])]
    promotions = [("B", "US", 2019, "January", 9, 1, 10.0, 2)]
    inputs = make_inputs(spark, orders, ads, stock, asin_map, products, rules, promotions)
    return AttributionJob(inputs)


def test_reallocation(job):
    rows = {(r.sku, r.month): r for r in job.reallocate_ppc.collect()}
    assert (rows["A", "January"].ppc_orders, rows["A", "January"].organic_orders) == (3.0, 3.0)
    assert (rows["B", "January"].ppc_orders, rows["B", "January"].organic_orders) == (1.0, 1.0)
    assert (rows["A", "February"].ppc_orders, rows["A", "February"].organic_orders) == (2.0, 0.0)
    assert (rows["B", "February"].ppc_orders, rows["B", "February"].organic_orders) == (2.0, 4.0)
    assert rows["A", "February"].avg_sale_price == 30.0 and rows["B", "February"].avg_sale_price == 30.0


def test_summary(job):
    got = sorted(
        (r.sales_type, r.sku, r.date, r.sales_qty, r.out_of_stock_days, r.avg_sale_price, r.revenue, r.sales_channel)
        for r in job.sales_summary.collect()
    )
    expected = sorted(
        [
            ("Liquidations", "A", "01/01/2019", 2.0, 3.0, 24.0, 48.0, "Amazon"),
            ("Promotions", "B", "01/01/2019", 1.0, 0.0, 10.0, 10.0, "Amazon"),
            ("Non-Amazon", "B", "02/01/2019", 40.0, 0.0, 30.0, 1200.0, "Amazon"),
            ("PPC", "A", "01/01/2019", 3.0, 3.0, 27.0, 81.0, "Amazon"),
            ("PPC", "B", "01/01/2019", 1.0, 0.0, 30.0, 30.0, "Amazon"),
            ("PPC", "A", "02/01/2019", 2.0, 0.0, 30.0, 60.0, "Amazon"),
            ("PPC", "B", "02/01/2019", 2.0, 0.0, 30.0, 60.0, "Amazon"),
            ("Organic", "A", "01/01/2019", 3.0, 3.0, 27.0, 81.0, "Amazon"),
            ("Organic", "B", "01/01/2019", 1.0, 0.0, 30.0, 30.0, "Amazon"),
            ("Organic", "A", "02/01/2019", 0.0, 0.0, 30.0, 0.0, "Amazon"),
            ("Organic", "B", "02/01/2019", 4.0, 0.0, 30.0, 120.0, "Amazon"),
        ]
    )
    assert got == expected


def test_rejected_rows(job):
    counts = {r.check_name: r.row_count for r in job.data_quality_counts.collect()}
    assert counts == {
        "orders_without_price": 1,
        "orders_without_unit_price": 0,
        "unmapped_asins": 1,
        "skus_without_product": 0,
        "orders_without_limit": 0,
    }
    assert [r.asin for r in job.unmapped_asins.collect()] == ["zz"]


def test_offset_dates_keep_the_written_day(job):
    days = {r.day for r in job.daily_liquidation_sales.collect()}
    assert days == {5}


def test_fast_daily_path_equals_row_level(job):
    from channelmix.operators.daily import daily_sales

    for fast, rows in (
        (job.daily_amazon_sales, job.amazon_orders),
        (job.daily_non_amazon_sales, job.non_amazon_orders),
        (job.daily_liquidation_sales, job.liquidation_orders),
    ):
        assert sorted(fast.collect()) == sorted(daily_sales(rows).collect())
