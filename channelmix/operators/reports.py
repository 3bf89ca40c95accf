"""Published report tables: daily reports, monthly sales-type summaries and
the final summary.

Labels follow the tables the sales team has always used: in the summary
only Shopify and Wholesale carry channel ``Non-Amazon`` (the ``Non-Amazon``
sales type is listed under channel ``Amazon``); daily reports use sales type
``Liquidation`` (singular) and an empty type for the channel reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmix.functions import first_of_month_text, us_date_text
from channelmix.operators.products import with_complete_products
from channelmix.operators.stock import attach_stockout_days
from channelmix.schemas import (
    DAILY_REPORT_COLUMNS,
    MONTHLY_REPORT_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_PART_COLUMNS,
)

AMAZON = "Amazon"
NON_AMAZON = "Non-Amazon"


def daily_report(daily: DataFrame, stock_by_sku: DataFrame, lookup: DataFrame, sales_type: str, channel: str) -> DataFrame:
    """Daily units, price, revenue and stock-out days per SKU and country.

    SKUs without a product row are kept with a null brand and group."""
    rows = attach_stockout_days(daily, stock_by_sku).join(lookup, "sku", "left")
    return rows.select(
        "brand",
        F.col("marketplace").alias("country"),
        F.lit(channel).alias("sales_channel"),
        "product_group",
        "sku",
        F.lit(sales_type).alias("sales_type"),
        us_date_text("sale_date").alias("date"),
        "year",
        "month",
        "day",
        "qty",
        "out_of_stock_days",
        "unit_price",
        (F.col("qty") * F.col("unit_price")).alias("revenue"),
    ).select(*DAILY_REPORT_COLUMNS)


def total_daily_sales(amazon_report: DataFrame, non_amazon_report: DataFrame) -> DataFrame:
    """Amazon and non-Amazon daily report rows stacked, not re-aggregated."""
    return amazon_report.unionByName(non_amazon_report).select(*DAILY_REPORT_COLUMNS)


def reallocated_report(
    reallocated: DataFrame, qty_column: str, stock_by_sku: DataFrame, lookup: DataFrame, sales_type: str
) -> DataFrame:
    """Monthly PPC or organic units per SKU and country with stock-out days
    and revenue; unknown numbers (groups without ad orders) become 0."""
    base = reallocated.select(
        "sku", "marketplace", "year", "month", F.col(qty_column).alias("qty"), "avg_sale_price"
    )
    rows = attach_stockout_days(base, stock_by_sku).join(lookup, "sku", "left")
    return rows.select(
        "brand",
        F.col("marketplace").alias("country"),
        F.lit(AMAZON).alias("sales_channel"),
        "product_group",
        "sku",
        F.lit(sales_type).alias("sales_type"),
        first_of_month_text("year", "month").alias("date"),
        "year",
        "month",
        "qty",
        "out_of_stock_days",
        "avg_sale_price",
        (F.col("qty") * F.col("avg_sale_price")).alias("revenue"),
    ).select(*MONTHLY_REPORT_COLUMNS)


def _monthly_rollup(rows: DataFrame, lookup: DataFrame, sales_type: str, channel: str) -> DataFrame:
    grouped = (
        with_complete_products(rows, lookup)
        .groupBy("sku", "marketplace", "year", "month", "brand", "product_group")
        .agg(
            F.coalesce(F.sum("qty").cast("double"), F.lit(0.0)).alias("sales_qty"),
            F.avg("unit_price").alias("avg_sale_price"),
        )
    )
    return _label(grouped.withColumn("revenue", F.col("sales_qty") * F.col("avg_sale_price")), sales_type, channel)


def _label(rows: DataFrame, sales_type: str | None, channel: str) -> DataFrame:
    """Summary columns; ``sales_type`` None keeps the rows' own type."""
    return rows.select(
        "brand",
        F.col("marketplace").alias("country"),
        F.lit(channel).alias("sales_channel"),
        "product_group",
        "sku",
        F.col("sales_type") if sales_type is None else F.lit(sales_type).alias("sales_type"),
        first_of_month_text("year", "month").alias("date"),
        "year",
        "month",
        "sales_qty",
        "avg_sale_price",
        "revenue",
    ).select(*SUMMARY_PART_COLUMNS)


def summarize_daily(daily: DataFrame, lookup: DataFrame, sales_type: str, channel: str = AMAZON) -> DataFrame:
    """Monthly units, mean of daily prices and revenue from daily rows."""
    return _monthly_rollup(daily.select("sku", "marketplace", "year", "month", "qty", "unit_price"), lookup, sales_type, channel)


def summarize_history(history: DataFrame, lookup: DataFrame, sales_type: str, channel: str) -> DataFrame:
    """Monthly units, mean price and revenue from a typed history tab.

    Identical rows count once; a day entered twice with other values counts
    twice."""
    distinct = history.select("sku", "marketplace", "year", "month", "day", "qty", "unit_price").distinct()
    return _monthly_rollup(distinct, lookup, sales_type, channel)


def summarize_reallocated(split: DataFrame, lookup: DataFrame, sales_type: str | None) -> DataFrame:
    """Label PPC or Organic rows (both when ``sales_type`` is None) for the
    summary; no aggregation."""
    rows = split if sales_type is None else split.where(F.col("sales_type") == sales_type)
    rows = rows.join(lookup, "sku", "left")
    labelled = rows.select(
        "sales_type",
        "sku",
        "marketplace",
        "year",
        "month",
        "brand",
        "product_group",
        F.col("qty").alias("sales_qty"),
        "avg_sale_price",
        (F.col("qty") * F.col("avg_sale_price")).alias("revenue"),
    )
    return _label(labelled, None, AMAZON)


def summarize_tagged(parts: dict[str, DataFrame], lookup: DataFrame, labels: dict[str, tuple[str, str]], distinct: bool) -> DataFrame:
    """Several monthly summaries in one aggregate.

    ``parts`` maps a tag to rows with ``sku, marketplace, year, month, qty,
    unit_price`` (and ``day`` when ``distinct``); ``labels`` maps the tag to
    (sales type, channel). Identical rows within one part count once when
    ``distinct``. One shuffle serves all parts instead of one each."""
    cols = ["sku", "marketplace", "year", "month"] + (["day"] if distinct else []) + ["qty", "unit_price"]
    stacked = None
    for tag, rows in parts.items():
        part = rows.select(F.lit(tag).alias("tag"), *[F.col(c) for c in cols])
        stacked = part if stacked is None else stacked.unionByName(part)
    if distinct:
        stacked = stacked.distinct()
    grouped = (
        with_complete_products(stacked, lookup)
        .groupBy("tag", "sku", "marketplace", "year", "month", "brand", "product_group")
        .agg(
            F.coalesce(F.sum("qty").cast("double"), F.lit(0.0)).alias("sales_qty"),
            F.avg("unit_price").alias("avg_sale_price"),
        )
        .withColumn("revenue", F.col("sales_qty") * F.col("avg_sale_price"))
    )
    sales_type = F.lit(None).cast("string")
    channel = F.lit(None).cast("string")
    for tag, (label, chan) in labels.items():
        sales_type = F.when(F.col("tag") == tag, F.lit(label)).otherwise(sales_type)
        channel = F.when(F.col("tag") == tag, F.lit(chan)).otherwise(channel)
    return grouped.withColumns({"sales_type": sales_type, "sales_channel": channel}).select(
        "brand",
        F.col("marketplace").alias("country"),
        "sales_channel",
        "product_group",
        "sku",
        "sales_type",
        first_of_month_text("year", "month").alias("date"),
        "year",
        "month",
        "sales_qty",
        "avg_sale_price",
        "revenue",
    )


def union_sales_types(*summaries: DataFrame) -> DataFrame:
    """Stack monthly sales-type summaries by column name, keeping all rows."""
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out.select(*SUMMARY_PART_COLUMNS)


def sales_summary(union: DataFrame, stock_by_sku: DataFrame) -> DataFrame:
    """The final monthly summary: every sales-type row with its month's
    stock-out days; null measures become 0."""
    stock = stock_by_sku.withColumnRenamed("marketplace", "country")
    joined = union.join(stock, ["sku", "country", "year", "month"], "left")
    return joined.select(*SUMMARY_COLUMNS).fillna(
        0.0, subset=["sales_qty", "out_of_stock_days", "avg_sale_price", "revenue"]
    )


def brand_month_totals(summary: DataFrame) -> DataFrame:
    """Units and revenue per brand, country, month and sales type."""
    return summary.groupBy("brand", "country", "year", "month", "sales_type").agg(
        F.sum("sales_qty").alias("sales_qty"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("skus"),
    )


def sales_type_mix(summary: DataFrame) -> DataFrame:
    """Each sales type's share of a SKU's monthly units in a country.

    The window holds one SKU-month's rows, at most one per sales type, so
    no partition grows with the data. A month whose units total 0 gives
    share 0."""
    month = Window.partitionBy("sku", "country", "year", "month")
    total = F.sum("sales_qty").over(month)
    return summary.select(
        "sku",
        "country",
        "year",
        "month",
        "sales_type",
        "sales_qty",
        total.alias("month_qty"),
        F.coalesce(F.try_divide(F.col("sales_qty"), total), F.lit(0.0)).alias("type_share"),
    )


def channel_revenue(summary: DataFrame) -> DataFrame:
    """Units and revenue per country, month and sales channel."""
    return summary.groupBy("country", "year", "month", "sales_channel").agg(
        F.sum("sales_qty").alias("sales_qty"),
        F.sum("revenue").alias("revenue"),
        F.countDistinct("sku").alias("skus"),
    )


def scenario_totals(summaries: DataFrame) -> DataFrame:
    """Units and revenue per scenario, country, month and sales type; null
    measures count as 0, as in the summary."""
    return (
        summaries.fillna(0.0, subset=["sales_qty", "revenue"])
        .groupBy("limit_pct", "country", "year", "month", "sales_type")
        .agg(F.sum("sales_qty").alias("sales_qty"), F.sum("revenue").alias("revenue"))
    )
