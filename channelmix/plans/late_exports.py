"""Bringing a summary up to date after late order exports.

Lines that arrive late change more than their own SKU-months. They move the share of
every SKU in the same product group, market and month, and with it the smoothed share
of each such SKU's next month with sales. ``recompute`` works out those SKU-months
and computes nothing else: order lines are only summed for the SKU-months that late
lines fall in, and the other months' net units are taken from the run before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmix.functions import month_name, month_start
from channelmix.operators import attribution, orders, products, reports
from channelmix.operators.ads import GROUP_KEY
from channelmix.operators.attribution import MONTH_KEY
from channelmix.operators.daily import order_line_prices
from channelmix.plans.attribution_job import AttributionJob
from channelmix.plans.publish import publish_table, read_published, read_summary_by_year, refresh_summary_by_year
from channelmix.storage import stored

SUMMARY_KEY = ("sku", "country", "year", "month", "sales_type")


@dataclass(frozen=True)
class Changes:
    """What late lines change: the keys of the summary rows they can touch, the new
    rows under those keys, and the monthly net units of all months."""

    keys: DataFrame
    rows: DataFrame
    net: DataFrame


def recompute(job: AttributionJob, late: DataFrame, net_before: DataFrame) -> Changes:
    """The summary rows that the order lines ``late`` change.

    ``job`` is a run over all order lines, the late ones included, and ``net_before`` the
    ``monthly_net_sales`` of the run without them. Other inputs must be the same in both.
    Recomputing with the same late lines again changes nothing."""
    key, group = list(MONTH_KEY), list(GROUP_KEY)
    listings = products.sku_map(job.inputs.asin_sku_map)
    touched = stored(products.map_asin_to_sku(orders.parse_orders(late), job.inputs.asin_sku_map).select(*key).distinct())

    # Order lines of the touched SKU-months, whichever of the SKU's listings they name.
    listed = touched.join(listings, "sku").select("asin", "marketplace", "year", "month").distinct()
    lines = job.parsed_orders.join(listed, ["asin", "marketplace", "year", "month"], "left_semi")
    part = job.with_tables(order_line_prices=order_line_prices(lines))
    months = part.daily_totals.withColumns({"year": F.year("sale_date"), "month": month_name("sale_date")})
    part = job.with_tables(daily_totals=stored(months.join(touched, key, "left_semi").drop("year", "month")))
    net = stored(net_before.join(touched, key, "left_anti").unionByName(part.monthly_net_sales))

    # Product groups whose totals moved, and all months of their SKUs: one narrow row each.
    moved = stored(products.with_complete_products(touched, job.product_lookup).select(*group).distinct())
    near = net.join(moved.select("marketplace", "brand", "product_group").distinct(), ["marketplace", "brand", "product_group"], "left_semi")
    flagged = near.join(moved.withColumn("moved", F.lit(True)), group, "left").withColumn("moved", F.coalesce("moved", F.lit(False)))
    before = F.lag("moved", 1, False).over(Window.partitionBy("sku", "marketplace").orderBy(month_start("year", "month")))
    affected = stored(flagged.withColumn("affected", F.col("moved") | before).where("affected").select(*key))

    smoothed = attribution.smooth_share(attribution.sku_share_with_groups(near)).join(affected, key, "left_semi")
    split = attribution.split_ppc_organic(attribution.reallocate_ppc(smoothed, job.ppc_by_product_group))
    union = reports.union_sales_types(
        part.summary_liquidations, part.summary_non_amazon, reports.summarize_reallocated(split, job.product_lookup, None)
    )
    types = lambda df, *names: df.withColumnRenamed("marketplace", "country").withColumn("sales_type", F.explode(F.array(*map(F.lit, names))))
    keys = types(touched, "Liquidations", "Non-Amazon").unionByName(types(affected, "PPC", "Organic"))
    return Changes(keys.select(*SUMMARY_KEY), reports.sales_summary(union, job.stockouts_by_sku), net)


def restatements(before: DataFrame, changes: Changes, tolerance: float = 0.005) -> DataFrame:
    """The summary figures that changed against the summary ``before``, with old and new values."""
    columns = [*SUMMARY_KEY, "brand", "product_group", "sales_qty", "revenue"]
    old = before.join(changes.keys, list(SUMMARY_KEY), "left_semi").select(*columns).alias("o")
    new = changes.rows.select(*columns).alias("n")
    same = F.lit(True)
    for c in SUMMARY_KEY:
        same = same & (F.col(f"o.{c}") == F.col(f"n.{c}"))
    figures = ("sales_qty", "revenue")
    differs = F.col("o.sku").isNull() | F.col("n.sku").isNull()
    for c in figures:
        differs = differs | (F.abs(F.col(f"o.{c}") - F.col(f"n.{c}")) > tolerance)
    return old.join(new, same, "full_outer").where(differs).select(
        *[F.coalesce(f"n.{c}", f"o.{c}").alias(c) for c in columns[:7]],
        *[F.col(f"{run}.{c}").alias(f"{name}_{c}") for c in figures for run, name in (("o", "old"), ("n", "new"))],
    )


def publish_first(job: AttributionJob, table: str) -> None:
    """Store the whole summary by year at ``table``, and beside it the monthly net
    units that later refreshes start from."""
    refresh_summary_by_year(job.inputs.order_lines.sparkSession, job.sales_summary, table)
    publish_table(job.monthly_net_sales, "monthly_net", f"{table}_net")


def refresh_with(job: AttributionJob, late: DataFrame, table: str) -> list[int]:
    """Bring the summary at ``table`` up to date with the order lines ``late``, which
    ``job`` has among its inputs. Returns the years whose rows changed.

    If it stops half-way, running it again with the same lines completes it."""
    spark: SparkSession = late.sparkSession
    changes = recompute(job, late, read_published(spark, f"{table}_net", "monthly_net"))
    kept = read_summary_by_year(spark, table).join(changes.keys, list(SUMMARY_KEY), "left_anti")
    years = refresh_summary_by_year(spark, kept.unionByName(changes.rows), table)
    publish_table(changes.net, "monthly_net", f"{table}_net")
    return years
