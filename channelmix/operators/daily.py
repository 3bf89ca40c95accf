"""Daily sales per SKU, market and day, and their netting.

``daily_sales`` aggregates mapped order lines of one kind. ``daily_totals`` is
what the attribution job uses: one map join, one rule join and one aggregate
give Amazon, non-Amazon and liquidation sales side by side. Its partial sums
are taken before the shuffle, so a hot listing's days are combined on each
executor. Means are carried as sums and counts, every line (and every map
fan-out) counting once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.functions import month_name
from channelmix.operators.liquidation import monthly_limits
from channelmix.operators.orders import is_non_amazon
from channelmix.operators.products import sku_map
from channelmix.schemas import DAILY_COLUMNS

DAY_KEY = ("sku", "marketplace", "sale_date")


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.select(
        "sku",
        "marketplace",
        "sale_date",
        F.year("sale_date").alias("year"),
        month_name("sale_date").alias("month"),
        F.dayofmonth("sale_date").alias("day"),
        "qty",
        "unit_price",
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Units and plain mean unit price per SKU, market and day."""
    daily = orders.groupBy(*DAY_KEY).agg(
        F.sum("qty").alias("qty"), F.avg("unit_price").alias("unit_price")
    )
    return _with_calendar(daily)


def order_line_prices(parsed: DataFrame) -> DataFrame:
    """What the daily totals need of clean order lines."""
    return parsed.select("asin", "marketplace", "sale_date", is_non_amazon().alias("non_amazon"), "unit_price", "qty")


def daily_totals(
    prices: DataFrame, asin_sku_map: DataFrame, limits: DataFrame, shares: dict[str, float] | None = None
) -> DataFrame:
    """Units, mean unit price and line count of each kind of sale per SKU,
    market and day, in columns ``<kind>_qty``, ``<kind>_price`` and
    ``<kind>_lines`` for the kinds amazon, non_amazon and liquidation.

    An Amazon line counts as a liquidation once for every rule of its month whose
    limit it meets. ``shares`` names several kinds of liquidation instead, each with
    the share of the limits that holds for it; all come from the same aggregate."""
    mapped = prices.join(sku_map(asin_sku_map), "asin", "inner").withColumns(
        {"year": F.year("sale_date"), "month": month_name("sale_date")}
    )

    def met(share: float) -> Column:
        rules = F.filter("limits", lambda rule: F.col("unit_price") <= rule["price_limit"] * F.lit(share))
        return F.coalesce(F.aggregate(rules, F.lit(0).cast("bigint"), lambda total, rule: total + rule["rules"]), F.lit(0))

    sales = {kind: met(share).alias(f"{kind}_met") for kind, share in (shares or {"liquidation": 1.0}).items()}
    lines = mapped.join(monthly_limits(limits), ["sku", "year", "month"], "left").select(
        *DAY_KEY, "non_amazon", "unit_price", "qty", *sales.values()
    )
    kinds = {"amazon": (~F.col("non_amazon"), F.lit(1)), "non_amazon": (F.col("non_amazon"), F.lit(1))}
    kinds |= {kind: (~F.col("non_amazon") & (F.col(f"{kind}_met") > 0), F.col(f"{kind}_met")) for kind in sales}
    sums = []
    for kind, (belongs, times) in kinds.items():
        sums += [
            F.sum(F.when(belongs, F.col("qty") * times)).alias(f"{kind}_qty"),
            F.sum(F.when(belongs, F.col("unit_price") * times)).alias(f"{kind}_price"),
            F.sum(F.when(belongs, times)).alias(f"{kind}_lines"),
        ]
    totals = lines.groupBy(*DAY_KEY).agg(*sums)
    return totals.withColumns({f"{kind}_price": F.col(f"{kind}_price") / F.col(f"{kind}_lines") for kind in kinds})


def sales_of_kind(totals: DataFrame, kind: str) -> DataFrame:
    """The daily sales of one kind from ``daily_totals``."""
    rows = totals.where(F.col(f"{kind}_lines") > 0)
    return _with_calendar(
        rows.select(*DAY_KEY, F.col(f"{kind}_qty").alias("qty"), F.col(f"{kind}_price").alias("unit_price"))
    )


def net_of_liquidations(totals: DataFrame) -> DataFrame:
    """Amazon units minus the same day's liquidation units, from
    ``daily_totals``.

    The unit price stays the Amazon daily mean (liquidations included);
    rows netting to zero or below are kept."""
    left = F.col("amazon_qty") - F.coalesce("liquidation_qty", F.lit(0.0))
    return sales_of_kind(totals.withColumn("amazon_qty", left), "amazon")


def promotion_units(history: DataFrame) -> DataFrame:
    """Promotion units per SKU, market and calendar day.

    Identical promotion rows count once; nulls are skipped and an all-null
    day totals 0. Summing before the join keeps a day with several promotion
    rows from counting the Amazon units more than once."""
    distinct = history.select("sku", "marketplace", "year", "month", "day", "qty", "unit_price").distinct()
    return distinct.groupBy("sku", "marketplace", "year", "month", "day").agg(
        F.coalesce(F.sum("qty").cast("double"), F.lit(0.0)).alias("promo_qty")
    )


def net_of_promotions(net_liquidations: DataFrame, promotions: DataFrame) -> DataFrame:
    """Liquidation-netted units minus the day's promotion units (may go
    negative). Promotions on days without Amazon sales are ignored."""
    promo = promotion_units(promotions)
    return (
        net_liquidations.join(promo, ["sku", "marketplace", "year", "month", "day"], "left")
        .withColumn("qty", F.col("qty") - F.coalesce("promo_qty", F.lit(0.0)))
        .select(*DAILY_COLUMNS)
    )
