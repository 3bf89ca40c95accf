"""Promotion, Shopify and wholesale history tabs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.schemas import HISTORY_TABS, require_columns

HISTORY_COLUMNS = ("row_no", "sku", "marketplace", "year", "month", "day", "qty", "unit_price")


def _whole(col: str):
    # Whole numbers: read through double so "3.0" and 3.7 become 3 (toward zero).
    return F.col(col).try_cast("double").try_cast("int")


def type_history(tab: DataFrame, table: str) -> DataFrame:
    """Type one history tab: year, day and quantity as whole numbers, unit
    price as a double; an empty tab is valid."""
    require_columns(tab, table)
    row_no = F.col("row_no").cast("bigint") if "row_no" in tab.columns else F.lit(None).cast("bigint")
    return tab.select(
        row_no.alias("row_no"),
        F.col("sku").cast("string"),
        F.col("market_place").cast("string").alias("marketplace"),
        _whole("year").alias("year"),
        F.col("month").cast("string"),
        _whole("day").alias("day"),
        _whole("qty").alias("qty"),
        F.col("unit_price").try_cast("double").alias("unit_price"),
    )


def parse_history(tabs: dict[str, DataFrame]) -> DataFrame:
    """All three history tabs in one table tagged by ``source``."""
    parts = [
        type_history(tabs[name], name).select(F.lit(tag).alias("source"), *HISTORY_COLUMNS)
        for name, tag in HISTORY_TABS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
