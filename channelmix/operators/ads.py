"""Daily ad (PPC) orders: dedupe, map to SKUs, total per product group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.operators.products import map_asin_to_sku

PPC_KEY = ("marketplace", "asin", "year", "month", "day", "ppc_orders")
PPC_SKU_KEY = ("marketplace", "sku", "year", "month", "day", "ppc_orders")
GROUP_KEY = ("marketplace", "year", "month", "brand", "product_group")


def dedupe_ppc(workbook_rows: DataFrame) -> DataFrame:
    """One row per distinct (market, listing, day, count).

    Overlapping workbooks repeat rows; a day restated with another count
    keeps both values. Nulls compare equal."""
    return workbook_rows.select(*PPC_KEY).distinct()


def ppc_by_sku(deduped: DataFrame, asin_sku_map: DataFrame) -> DataFrame:
    """Daily ad orders per SKU; equal counts of two listings of one SKU on
    one day count once."""
    return map_asin_to_sku(deduped, asin_sku_map).select(*PPC_SKU_KEY).distinct()


def ppc_by_product_group(enriched: DataFrame) -> DataFrame:
    """Ad orders per market, month, brand and product group.

    SKUs without a complete product row are left out; nulls are skipped and
    an all-null group totals 0."""
    complete = enriched.where(F.col("brand").isNotNull() & F.col("product_group").isNotNull())
    return complete.groupBy(*GROUP_KEY).agg(
        F.coalesce(F.sum("ppc_orders"), F.lit(0.0)).alias("ppc_orders")
    )
