from channelmix.operators.products import product_lookup
"""Unit cases for the scalar rules and single operators."""

import pytest
from pyspark.errors import PySparkException

from channelmix.functions import money, order_date_to_date, period_month, period_year
from channelmix.operators.attribution import smooth_share, smooth_share_positional
from channelmix.operators.liquidation import generate_limits


def test_money(spark):
    cases = [
        ("$1,234.50", 1234.5),
        ("£34.99", 34.99),
        ("12,50", 1250.0),
        (" $7.00 ", 7.0),
        ("€12.00", None),
        ("", None),
        (None, None),
        ("1.5d", None),
        ("Infinity", None),
        ("-$3.00", -3.0),
        ("$-3.00", -3.0),
    ]
    df = spark.createDataFrame(cases, "text string, expected double")
    got = df.select("expected", money("text").alias("got")).collect()
    assert all(r.got == r.expected for r in got), got


def test_order_dates(spark):
    cases = [
        ("2019-01-05 13:22:11", "2019-01-05"),
        ("2019-01-05T23:10:00-08:00", "2019-01-05"),
        ("2019-01-05T01:10:00+09:00", "2019-01-05"),
        ("01/05/2019 13:22", "2019-01-05"),
        ("2019-02-30 10:00:00", None),
        ("yesterday", None),
    ]
    df = spark.createDataFrame(cases, "text string, expected string")
    got = df.select("expected", order_date_to_date("text").cast("string").alias("got")).collect()
    assert all(r.got == r.expected for r in got), got


def test_period_from_file_name(spark):
    names = [
        ("reports/2018/INVENTORY Health Report FEBRUARY 2019 - US batch 003.csv", 2019, "February"),
        ("INVENTORY_2019_february_US batch 001.csv", 2019, "February"),
        ("INVENTORY 12019 may 2020.csv", 2020, "May"),
    ]
    df = spark.createDataFrame(names, "f string, y int, m string")
    got = df.select("y", "m", period_year("f").alias("gy"), period_month("f").alias("gm")).collect()
    assert all(r.y == r.gy and r.m == r.gm for r in got), got


def test_period_missing_fails_naming_file(spark):
    df = spark.createDataFrame([("INVENTORY undated.csv",)], "f string")
    with pytest.raises(PySparkException, match="INVENTORY undated.csv"):
        df.select(period_year("f")).collect()


def test_generate_limits_months(spark):
    products = spark.createDataFrame([("A",), ("A",), ("B",)], "sku string")
    rows = generate_limits(products, "2020-06-15", "2021-03-01").collect()
    assert len(rows) == 27
    months = {(r.year, r.month) for r in rows}
    assert months == {(2020, m) for m in ("June", "July", "August", "September", "October", "November", "December")} | {
        (2021, "January"),
        (2021, "February"),
    }
    assert {(r.normal_price, r.liquidation_limit) for r in rows} == {(29.97, 0.2)}
    end_of_month = generate_limits(products.limit(1), "2020-01-31", "2020-05-01").collect()
    assert [(r.year, r.month) for r in end_of_month] == [
        (2020, "January"),
        (2020, "February"),
        (2020, "March"),
        (2020, "April"),
    ]
    assert generate_limits(products, "2021-03-01", "2020-06-15").count() == 0


def test_smoothing_across_markets(spark):
    share = spark.createDataFrame(
        [("S", "UK", 2019, "January", 0.2), ("S", "US", 2019, "January", 0.6),
         ("S", "UK", 2019, "February", 0.4), ("S", "US", 2019, "February", 1.0)],
        "sku string, marketplace string, year int, month string, portion double",
    )
    keyed = smooth_share(share)
    got = {(r.marketplace, r.month): round(r.smoothed_portion, 9) for r in keyed.collect()}
    assert got == {("UK", "January"): 0.2, ("UK", "February"): 0.3, ("US", "January"): 0.6, ("US", "February"): 0.8}
    positional = smooth_share_positional(keyed)
    got = {(r.marketplace, r.month): round(r.smoothed_portion, 9) for r in positional.collect()}
    assert got == {("UK", "January"): 0.2, ("US", "January"): 0.3, ("UK", "February"): 0.6, ("US", "February"): 0.8}


def test_smoothing_skips_missing_months(spark):
    share = spark.createDataFrame(
        [("S", "US", 2019, "January", 0.2), ("S", "US", 2019, "April", 0.6), ("S", "US", 2018, "December", 1.0)],
        "sku string, marketplace string, year int, month string, portion double",
    )
    got = {(r.year, r.month): round(r.smoothed_portion, 9) for r in smooth_share(share).collect()}
    assert got == {(2018, "December"): 1.0, (2019, "January"): 0.6, (2019, "April"): 0.4}


def test_round_half_even(spark):
    from channelmix.operators.attribution import whole

    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,), (3.4999992,), (2.5000009,), (1.49,)], "x double")
    assert [r[0] for r in df.select(whole("x")).collect()] == [2.0, 4.0, 0.0, 4.0, 2.0, 1.0]


def test_missing_columns_are_named(spark):
    from channelmix.schemas import MissingColumnsError, require_columns

    df = spark.createDataFrame([("B0A",)], "asin string")
    with pytest.raises(MissingColumnsError, match="asin_sku_map lacks required columns: sku"):
        require_columns(df, "asin_sku_map")


def test_calendar_parts_of_any_column(spark):
    import datetime as dt

    from channelmix.operators.orders import with_calendar_parts

    df = spark.createDataFrame([(dt.datetime(2019, 2, 28, 23, 0),)], "end timestamp")
    row = with_calendar_parts(df, "end").first()
    assert (row.year, row.month, row.day) == (2019, "February", 28)


def test_published_csv_has_header(spark):
    import glob
    import tempfile

    from channelmix.plans.publish import publish_tables

    out = tempfile.mkdtemp(prefix="csv-")
    publish_tables(spark, {"t": spark.createDataFrame([(1, "a")], "n int, s string")}, out, fmt="csv").collect()
    text = "".join(open(p).read() for p in glob.glob(f"{out}/runs/*/t/*.csv"))
    assert text.splitlines()[0] == "n,s"


def test_lowest_row_wins_when_row_numbers_are_text(spark):
    rows = [("S", "ten", "g", "10"), ("S", "nine", "g", "9")]
    tab = spark.createDataFrame(rows, "sku string, brand string, product_group string, row_no string")
    assert product_lookup(tab).first()["brand"] == "nine"
