"""Listing-to-SKU and SKU-to-product lookups.

Both maps are dimensions that grow with the catalogue, not with sales. Joins
against them are plain equi-joins: Spark broadcasts a map while AQE measures
it under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and falls back to
a shuffle join (with skew splitting) beyond that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.schemas import ORDER_COLUMNS


def sku_map(asin_sku_map: DataFrame) -> DataFrame:
    """Usable listing-to-SKU rows: those with a SKU. Repeats are kept, so a
    listing mapped twice fans out."""
    return asin_sku_map.where(F.col("sku").isNotNull()).select("asin", "sku")


def map_asin_to_sku(rows: DataFrame, asin_sku_map: DataFrame) -> DataFrame:
    """Replace ``asin`` by ``sku``; rows whose listing has no SKU are dropped.

    Listings compare exactly as written (case and spaces matter)."""
    return rows.join(sku_map(asin_sku_map), "asin", "inner").drop("asin")


def mapped_orders(parsed: DataFrame, asin_sku_map: DataFrame) -> DataFrame:
    """Clean order lines with their SKU in place of the listing id."""
    return map_asin_to_sku(parsed, asin_sku_map).select(*ORDER_COLUMNS)


def product_lookup(sku_products: DataFrame) -> DataFrame:
    """One brand and product group per SKU, from its lowest ``row_no`` row.

    Without ``row_no`` the lowest (brand, product group) pair is taken so the
    choice never depends on row order.
    """
    if "row_no" in sku_products.columns:
        pick = F.min_by(F.struct("brand", "product_group"), F.col("row_no").cast("bigint"))
    else:
        pick = F.min(F.struct("brand", "product_group"))
    return sku_products.groupBy("sku").agg(pick.alias("p")).select(
        "sku", F.col("p.brand").alias("brand"), F.col("p.product_group").alias("product_group")
    )


def complete_products(lookup: DataFrame) -> DataFrame:
    """Lookup rows that have both a brand and a product group."""
    return lookup.where(F.col("brand").isNotNull() & F.col("product_group").isNotNull())


def enrich_product(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add brand and product group; SKUs without a product row keep nulls.

    Identical input rows collapse to one, as the original tables did."""
    return rows.distinct().join(lookup, "sku", "left").select(*rows.columns, "brand", "product_group")


def with_complete_products(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add brand and product group, keeping only SKUs that have both."""
    return rows.join(complete_products(lookup), "sku", "inner")
