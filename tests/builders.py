"""Small input tables built in the tests, in the raw export layout.

All values are made up for the tests."""

import datetime as dt

from pyspark.sql import SparkSession

from channelmix.plans.inputs import Inputs
from channelmix.schemas import AD_ORDERS_SCHEMA, ORDER_LINES_SCHEMA, STOCK_REPORTS_SCHEMA

HISTORY_SCHEMA = "sku string, market_place string, year int, month string, day int, qty int, unit_price double, row_no bigint"


def order_row(i, day, asin, price, qty, channel, market="US", pays=None, source="ORDERS_2019-03-01_batch000.csv"):
    pays = price if pays is None else pays
    return (
        1000 + i,
        f"111-{i:07d}-0000000",
        source,
        i,
        dt.datetime(2019, 3, 2, 8, 0, 0),
        day,
        market,
        asin,
        "Test listing",
        price,
        qty,
        "No",
        channel,
        pays,
    )


def make_inputs(
    spark: SparkSession,
    orders,
    ads=(),
    stock=(),
    asin_map=(),
    products=(),
    rules=(),
    promotions=(),
    shopify=(),
    wholesale=(),
) -> Inputs:
    return Inputs(
        order_lines=spark.createDataFrame(list(orders), ORDER_LINES_SCHEMA),
        ad_orders_daily=spark.createDataFrame(list(ads), AD_ORDERS_SCHEMA),
        stock_reports=spark.createDataFrame(list(stock), STOCK_REPORTS_SCHEMA),
        asin_sku_map=spark.createDataFrame(list(asin_map), "asin string, sku string, row_no bigint"),
        sku_products=spark.createDataFrame(list(products), "sku string, brand string, product_group string, row_no bigint"),
        price_rules=spark.createDataFrame(
            list(rules), "sku string, year int, month string, normal_price double, liquidation_limit double, row_no bigint"
        ),
        promotions=spark.createDataFrame(list(promotions), HISTORY_SCHEMA),
        shopify_orders=spark.createDataFrame(list(shopify), HISTORY_SCHEMA),
        wholesale_orders=spark.createDataFrame(list(wholesale), HISTORY_SCHEMA),
    )
