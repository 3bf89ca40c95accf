"""Attribution of monthly net Amazon units to ad-driven (PPC) and organic.

    share     = SKU net units / product-group net units   per market, month
    smoothed  = mean(share, previous present month's share)
    PPC       = group ad orders * smoothed share
    Organic   = net units - PPC

Group totals are computed as a grouped aggregate and joined back rather than
with a window over the group: their size is bounded by markets x months x
brands x groups, so the join is a broadcast and no task has to hold a whole
product group. Smoothing is a window over (SKU, market), which holds one row
per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmix.functions import month_start
from channelmix.operators.ads import GROUP_KEY
from channelmix.operators.products import with_complete_products

MONTH_KEY = ("sku", "marketplace", "year", "month")


def whole(col: str):
    """Round to a whole number, halves to even; values within 1e-6 of a
    half count as the half, so summation order cannot flip a tie."""
    half = F.floor(col) + 0.5
    near = F.abs(F.col(col) - half) <= 1e-6
    return F.bround(F.when(near, half).otherwise(F.col(col)), 0) + F.lit(0.0)


def monthly_net_sales(net: DataFrame, lookup: DataFrame) -> DataFrame:
    """Net units and mean daily price per SKU, market and month, for SKUs
    with a complete product row."""
    return (
        with_complete_products(net, lookup)
        .groupBy(*MONTH_KEY, "brand", "product_group")
        .agg(F.sum("qty").alias("product_sum"), F.avg("unit_price").alias("avg_sale_price"))
        .select(*MONTH_KEY, "brand", "product_group", "product_sum", "avg_sale_price")
    )


def sku_share_with_groups(monthly: DataFrame) -> DataFrame:
    """Monthly rows with ``portion``, the SKU's share of its group total
    (0 when the total is 0)."""
    totals = monthly.groupBy(*GROUP_KEY).agg(F.sum("product_sum").alias("group_sum"))
    return monthly.join(totals, list(GROUP_KEY), "inner").withColumn(
        "portion", F.coalesce(F.try_divide("product_sum", "group_sum"), F.lit(0.0))
    )


def sku_share(monthly: DataFrame) -> DataFrame:
    """Each SKU's share of its product group's monthly net units."""
    return sku_share_with_groups(monthly).select(*MONTH_KEY, "portion")


def sku_share_report(monthly: DataFrame) -> DataFrame:
    """The unsmoothed share table with brand and product group."""
    return sku_share_with_groups(monthly).select(*MONTH_KEY, "portion", "brand", "product_group")


def smooth_share(share: DataFrame) -> DataFrame:
    """Mean of each month's share and the previous present month's share of
    the same SKU and market; the first month keeps its own share. Other
    input columns are carried along."""
    ordered = Window.partitionBy("sku", "marketplace").orderBy(month_start("year", "month")).rowsBetween(-1, 0)
    return share.select(*share.columns, F.avg("portion").over(ordered).alias("smoothed_portion"))


def smooth_share_positional(smoothed: DataFrame) -> DataFrame:
    """Smoothed shares handed out by row position across markets.

    Per SKU, the i-th smoothed value in (market, month) order goes to the
    i-th row in (month, market) order. This reproduces the numbers of the
    original spreadsheet job, whose smoothing was assigned by position; for
    a SKU sold in one market it equals ``smooth_share``."""
    first = month_start("year", "month")
    by_market = Window.partitionBy("sku").orderBy("marketplace", first)
    by_month = Window.partitionBy("sku").orderBy(first, "marketplace")
    carried = [c for c in smoothed.columns if c != "smoothed_portion"]
    values = smoothed.select("sku", F.row_number().over(by_market).alias("pos"), F.col("smoothed_portion"))
    rows = smoothed.select(*carried, F.row_number().over(by_month).alias("pos"))
    return rows.join(values, ["sku", "pos"], "inner").select(*carried, "smoothed_portion")


def reallocate_ppc(smoothed: DataFrame, group_ppc: DataFrame) -> DataFrame:
    """Split monthly net units into PPC and organic units.

    ``smoothed`` is monthly net sales with ``smoothed_portion`` (as returned
    by ``smooth_share`` over ``sku_share_with_groups``). When the group has
    no ad-order row both are null. Values are rounded after the split, so
    PPC plus organic need not equal the net units. The group totals are
    bounded by markets x months x brands x groups, so the join broadcasts."""
    joined = smoothed.join(group_ppc.withColumnRenamed("ppc_orders", "group_ppc"), list(GROUP_KEY), "left")
    split = joined.withColumn("ppc_raw", F.col("group_ppc") * F.col("smoothed_portion")).withColumn(
        "organic_raw", F.col("product_sum") - F.col("ppc_raw")
    )
    return split.select(
        *MONTH_KEY,
        whole("product_sum").alias("product_sum"),
        whole("avg_sale_price").alias("avg_sale_price"),
        whole("ppc_raw").alias("ppc_orders"),
        whole("organic_raw").alias("organic_orders"),
    )


def split_ppc_organic(reallocated: DataFrame) -> DataFrame:
    """One PPC row and one Organic row per SKU-month, sharing ``qty``."""
    return reallocated.unpivot(
        ids=[*MONTH_KEY, "avg_sale_price"],
        values=["ppc_orders", "organic_orders"],
        variableColumnName="kind",
        valueColumnName="qty",
    ).select(
        *MONTH_KEY,
        F.when(F.col("kind") == "ppc_orders", F.lit("PPC")).otherwise(F.lit("Organic")).alias("sales_type"),
        "qty",
        "avg_sale_price",
    )


def groups_without_ppc(monthly: DataFrame, group_ppc: DataFrame) -> DataFrame:
    """Group-months with net units but no ad-order row; their units drop
    out of PPC and Organic."""
    return (
        monthly.join(group_ppc.select(*GROUP_KEY), list(GROUP_KEY), "left_anti")
        .groupBy(*GROUP_KEY)
        .agg(F.count(F.lit(1)).alias("skus"), F.sum("product_sum").alias("product_sum"))
    )
