"""Where every exported order line ends up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.operators.liquidation import usable_limits
from channelmix.operators.orders import is_non_amazon, typed_order_lines
from channelmix.operators.products import complete_products, sku_map

GROUP = ("marketplace", "year", "month", "outcome")


def line_outcomes(order_lines: DataFrame, asin_sku_map: DataFrame, lookup: DataFrame, limits: DataFrame) -> DataFrame:
    """Every order line once, with the sales it counts towards or the reason
    why it drops out.

    The maps are first reduced to one row per listing, and per listing and
    month the highest price limit of its SKUs, so no line fans out."""
    complete = complete_products(lookup).select("sku", F.lit(True).alias("complete"))
    mapped = sku_map(asin_sku_map)
    listings = mapped.join(complete, "sku", "left").groupBy("asin").agg(
        F.coalesce(F.max("complete"), F.lit(False)).alias("has_product")
    )
    highest = mapped.join(usable_limits(limits), "sku").groupBy("asin", "year", "month").agg(
        F.max("price_limit").alias("price_limit")
    )
    rows = typed_order_lines(order_lines).join(listings, "asin", "left").join(highest, ["asin", "year", "month"], "left")
    outcome = (
        F.when(F.col("price").isNull(), "no price")
        .when(F.col("customer_pays").isNull(), "no customer pays")
        .when(F.col("qty").isNull() | (F.col("qty") == 0), "no unit price")
        .when(F.col("has_product").isNull(), "unmapped")
        .when(~F.col("has_product"), "no product")
        .when(is_non_amazon(), "non-amazon")
        .when(F.try_divide("price", "qty") <= F.col("price_limit"), "liquidation")
        .otherwise("amazon")
    )
    return rows.select(
        "order_item_id", "exported_at", "source_file", "file_row", "marketplace", "year", "month", outcome.alias("outcome"),
        F.coalesce("qty", F.lit(0.0)).alias("units"),
    )


def reconcile(outcomes: DataFrame) -> DataFrame:
    """Lines and units per market, month and outcome: over all rows, and over
    the newest copy of each line. Both are partial aggregates before any
    shuffle, however often one line was delivered."""
    newest = F.struct(-F.unix_micros(F.col("exported_at").cast("timestamp")), F.col("source_file"), F.col("file_row"))
    latest = outcomes.groupBy("order_item_id").agg(F.min_by(F.struct(*GROUP, "units"), newest).alias("v")).select("v.*")
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    every = outcomes.select(*GROUP, one.alias("n"), "units", zero.alias("latest_n"), F.lit(0.0).alias("latest_u"))
    copies = latest.select(*GROUP, zero.alias("n"), F.lit(0.0).alias("units"), one.alias("latest_n"), F.col("units").alias("latest_u"))
    return every.unionByName(copies).groupBy(*GROUP).agg(
        F.sum("n").alias("lines"), F.sum("units").alias("units"),
        F.sum("latest_n").alias("latest_lines"), F.sum("latest_u").alias("latest_units"),
    )


def ad_order_steps(reported: DataFrame, steps: dict[str, DataFrame]) -> DataFrame:
    """Ad orders per market and month of the ``reported`` workbook rows, and how many
    of them are left after each of ``steps`` (name to rows with ``ppc_orders``)."""
    month = ("marketplace", "year", "month")
    steps = {"reported_orders": reported, **steps}
    parts = [
        rows.select(*month, F.lit(name == "reported_orders").alias("listed"), *[(F.col("ppc_orders") if name == n else F.lit(None).cast("double")).alias(n) for n in steps])
        for name, rows in steps.items()
    ]
    sums = reduce(DataFrame.unionByName, parts).groupBy(*month).agg(
        F.max("listed").alias("listed"), *[F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in steps]
    )
    return sums.where("listed").drop("listed")
