"""Monthly stock-out days and units in stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.functions import period_month, period_year
from channelmix.operators.products import sku_map


def dedupe_stockouts(stockouts: DataFrame) -> DataFrame:
    """Smallest stock-out count per market, listing and month across reports.

    Null only when every copy is null. ``min`` is a partial aggregate, so
    each report is reduced on its own executor before the shuffle."""
    return stockouts.groupBy("marketplace", "asin", "year", "month").agg(
        F.min("out_of_stock_days").alias("out_of_stock_days")
    )


def stockouts_by_sku(deduped: DataFrame, asin_sku_map: DataFrame) -> DataFrame:
    """One stock-out count per market, SKU and month.

    The count of the SKU's alphabetically first listing wins, even when it
    is null or another listing's count is smaller."""
    mapped = deduped.join(sku_map(asin_sku_map), "asin", "inner")
    return mapped.groupBy("marketplace", "sku", "year", "month").agg(
        F.min_by("out_of_stock_days", "asin").alias("out_of_stock_days")
    )


def attach_stockout_days(daily: DataFrame, by_sku: DataFrame) -> DataFrame:
    """Add the month's stock-out days to SKU rows; unknown counts become 0,
    and so does every other null number in the row."""
    joined = daily.join(by_sku, ["sku", "marketplace", "year", "month"], "left")
    cols = [c for c in daily.columns] + ["out_of_stock_days"]
    numeric = [f.name for f in joined.schema.fields if f.dataType.typeName() in ("double", "integer", "long")]
    return joined.select(*cols).fillna(0, subset=[c for c in cols if c in numeric])


def stock_units(stock_reports: DataFrame, asin_sku_map: DataFrame) -> DataFrame:
    """Units in stock per SKU, market and month: the smallest count reported for
    each listing in the month, added up over the SKU's listings."""
    listings = asin_sku_map.where("sku is not null").select("asin", "sku").distinct()
    least = stock_reports.groupBy(
        F.col("market_place").alias("marketplace"), "asin", period_year("source_file").alias("year"), period_month("source_file").alias("month")
    ).agg(F.min("fulfillable_qty").alias("units"))
    return least.join(listings, "asin").groupBy("sku", "marketplace", "year", "month").agg(F.sum("units").alias("stock_units"))
