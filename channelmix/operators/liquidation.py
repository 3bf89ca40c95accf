"""Liquidation rules and liquidation orders.

A liquidation is an Amazon order line whose unit price is at or below its
SKU's price limit for the month: ``normal_price * (1 - liquidation_limit)``.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.functions import month_name, month_start
from channelmix.schemas import ORDER_COLUMNS

# Defaults written by the rule generator for every SKU and month.
DEFAULT_NORMAL_PRICE = 29.97
DEFAULT_LIQUIDATION_LIMIT = 0.2


def price_limits(price_rules: DataFrame) -> DataFrame:
    """Each rule row with its price limit; null when an input is null."""
    return price_rules.select(
        F.col("row_no").cast("bigint") if "row_no" in price_rules.columns else F.lit(None).cast("bigint").alias("row_no"),
        "sku",
        F.col("year").cast("int"),
        F.col("month").cast("string"),
        F.col("normal_price").cast("double"),
        F.col("liquidation_limit").cast("double"),
        (F.col("normal_price").cast("double") * (F.lit(1.0) - F.col("liquidation_limit").cast("double"))).alias(
            "price_limit"
        ),
    )


def usable_limits(limits: DataFrame) -> DataFrame:
    """Rule rows that have a price limit, keyed by SKU and month."""
    return limits.where(F.col("price_limit").isNotNull()).select("sku", "year", "month", "price_limit")


def monthly_limits(limits: DataFrame) -> DataFrame:
    """One row per SKU and month with its price limits, ``limits``: an array
    of (price_limit, rules), ``rules`` being how many rule rows set that limit."""
    same = usable_limits(limits).groupBy("sku", "year", "month", "price_limit").agg(F.count(F.lit(1)).alias("rules"))
    return same.groupBy("sku", "year", "month").agg(F.collect_list(F.struct("price_limit", "rules")).alias("limits"))


def liquidation_orders(amazon: DataFrame, limits: DataFrame) -> DataFrame:
    """Amazon lines priced at or below their SKU's limit for the month.

    The rule holds in every market. A SKU-month with two rules can count a
    line twice, once per qualifying rule."""
    rules = usable_limits(limits)
    cond = [
        amazon["sku"] == rules["sku"],
        amazon["year"] == rules["year"],
        amazon["month"] == rules["month"],
        amazon["unit_price"] <= rules["price_limit"],
    ]
    return amazon.join(rules, cond, "inner").select(*[amazon[c] for c in ORDER_COLUMNS])


def orders_without_limit(amazon: DataFrame, limits: DataFrame) -> DataFrame:
    """Amazon lines with no usable rule for their SKU and month."""
    keys = usable_limits(limits).select("sku", "year", "month")
    return amazon.join(keys, ["sku", "year", "month"], "left_anti").select(*ORDER_COLUMNS)


def generate_limits(
    sku_products: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    normal_price: float = DEFAULT_NORMAL_PRICE,
    liquidation_limit: float = DEFAULT_LIQUIDATION_LIMIT,
) -> DataFrame:
    """Default monthly rules for every product-map row from ``start``
    (included) to ``end`` (excluded).

    Months are ``start`` plus 0, 1, 2 ... months, each stepped from the start
    day (so the 31st does not drift to the 28th). Each product row is
    expanded on its own executor; there is no join. A SKU listed twice gets
    its months twice; an empty range gives no rows."""
    start_d = F.to_date(F.lit(str(start)))
    end_d = F.to_date(F.lit(str(end)))
    span = F.greatest(F.ceil(F.months_between(end_d, start_d)).cast("int"), F.lit(0)) + F.lit(1)
    months = sku_products.select(
        "sku", F.explode(F.sequence(F.lit(0), span)).alias("step")
    ).withColumn("first_day", F.add_months(start_d, F.col("step")))
    return months.where(F.col("first_day") < end_d).select(
        "sku",
        F.year("first_day").alias("year"),
        month_name("first_day").alias("month"),
        F.lit(float(normal_price)).alias("normal_price"),
        F.lit(float(liquidation_limit)).alias("liquidation_limit"),
    )


def usual_prices(amazon: DataFrame, months: int = 12) -> DataFrame:
    """Each SKU's median unit price over a month and those before it, ``months`` in all.

    Lines are first counted per SKU, month and price, so the exact median of a SKU that
    sells very much is taken from its distinct prices."""
    first = month_start("year", "month")
    counted = amazon.groupBy("sku", first.alias("first"), "unit_price").agg(F.count(F.lit(1)).alias("n"))
    later = F.explode(F.sequence("first", F.add_months("first", months - 1), F.expr("interval 1 month")))
    return counted.select("sku", later.alias("at"), "unit_price", "n").groupBy("sku", F.year("at").alias("year"), month_name("at").alias("month")).agg(
        F.percentile("unit_price", 0.5, F.col("n")).alias("usual_price")
    )


def price_rules_from_sales(rules: DataFrame, amazon: DataFrame) -> DataFrame:
    """The rules with each SKU's usual price in place of the common one, where it has sold."""
    known = rules.join(usual_prices(amazon), ["sku", "year", "month"], "left")
    return known.withColumn("normal_price", F.coalesce("usual_price", "normal_price")).select(*rules.columns)
