"""Rejected-row lists: the rows each cleaning step leaves out, so they can
be fixed at the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.functions import money
from channelmix.operators.liquidation import usable_limits
from channelmix.operators.orders import is_non_amazon
from channelmix.operators.products import complete_products, sku_map

RAW_COLUMNS = (
    "order_item_id",
    "source_file",
    "file_row",
    "order_date",
    "marketplace",
    "asin",
    "price",
    "customer_pays",
    "qty",
)

CHECKS = (
    "orders_without_price",
    "orders_without_unit_price",
    "unmapped_asins",
    "skus_without_product",
    "orders_without_limit",
)


def _raw(order_lines: DataFrame) -> DataFrame:
    return order_lines.select(
        F.col("order_item_id").cast("bigint"),
        "source_file",
        F.col("file_row").cast("bigint"),
        F.col("order_date").cast("string"),
        F.col("market_place").alias("marketplace"),
        "asin",
        F.col("price").cast("string"),
        F.col("customer_pays").cast("string"),
        F.col("qty").cast("double"),
    )


def _no_price():
    return money("price").isNull()


def _no_unit_price():
    return (
        money("price").isNotNull()
        & money("customer_pays").isNotNull()
        & (F.col("qty").isNull() | (F.col("qty") == 0))
    )


def orders_without_price(order_lines: DataFrame) -> DataFrame:
    """Order lines whose price cannot be read, as raw text."""
    return _raw(order_lines).where(_no_price())


def orders_without_unit_price(order_lines: DataFrame) -> DataFrame:
    """Priced order lines whose quantity is zero or missing, as raw text."""
    return _raw(order_lines).where(_no_unit_price())


def listing_months(parsed: DataFrame) -> DataFrame:
    """Clean order lines counted per listing, channel class and month."""
    return parsed.groupBy("asin", is_non_amazon().alias("non_amazon"), "year", "month").agg(F.count(F.lit(1)).alias("n"))


def lines_without_limit(months: DataFrame, limits: DataFrame) -> DataFrame:
    """How many Amazon lines, counted per SKU and month in ``months``, have no
    usable liquidation rule; one row."""
    keys = usable_limits(limits).select("sku", "year", "month")
    left = months.join(keys, ["sku", "year", "month"], "left_anti")
    return left.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"))


def unmapped_asins(parsed: DataFrame, asin_sku_map: DataFrame) -> DataFrame:
    """Distinct listing ids of clean order lines that have no SKU."""
    return parsed.select("asin").distinct().join(sku_map(asin_sku_map).select("asin"), "asin", "left_anti")


def skus_without_product(sold: DataFrame, lookup: DataFrame) -> DataFrame:
    """SKUs of ``sold`` without a complete product row."""
    return sold.select("sku").distinct().join(complete_products(lookup).select("sku"), "sku", "left_anti")


def data_quality_counts(
    order_lines: DataFrame, unmapped: DataFrame, without_product: DataFrame, lines_without_limit: DataFrame
) -> DataFrame:
    """Row count of each rejected-row list, all five always present.

    ``lines_without_limit`` is already a count. The two order-line checks
    share one scan with conditional counts."""
    lines = order_lines.agg(
        F.count_if(_no_price()).alias("orders_without_price"),
        F.count_if(_no_unit_price()).alias("orders_without_unit_price"),
    ).select(F.expr("stack(2, 'orders_without_price', orders_without_price, "
                    "'orders_without_unit_price', orders_without_unit_price) as (check_name, row_count)"))
    parts = [lines]
    for name, rows in (
        ("unmapped_asins", unmapped),
        ("skus_without_product", without_product),
    ):
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("check_name"), "row_count"))
    parts.append(lines_without_limit.select(F.lit("orders_without_limit").alias("check_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("check_name").cast("string"), F.col("row_count").cast("bigint"))
