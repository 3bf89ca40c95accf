"""Demand per SKU and market: monthly units scaled up to a full month in
stock, and a forecast of the coming months."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.functions import month_name, month_start
from channelmix.operators.attribution import MONTH_KEY

PAIR = ("sku", "marketplace")

#: What the forecast combines: the pair's value a year earlier, its mean over
#: the last year, and that mean and the last quarter's, each moved by the season.
FEATURES = ("year_ago", "year_mean", "seasonal_year", "seasonal_quarter")
#: Weights that the fitted ones are drawn towards when there is little history.
PRIOR = (0.0, 0.0, 1.0, 0.0)
SHRINKAGE = 1e-3


def stockout_adjusted_units(monthly: DataFrame, by_sku: DataFrame) -> DataFrame:
    """Monthly net units as if the SKU had been in stock all month; null for
    months without a day in stock, which say nothing about demand."""
    days = F.dayofmonth(F.last_day(month_start("year", "month"))).cast("double")
    rows = (
        monthly.select(*MONTH_KEY, "product_sum")
        .join(by_sku.select(*MONTH_KEY, "out_of_stock_days"), list(MONTH_KEY), "left")
        .withColumn("out_of_stock_days", F.coalesce("out_of_stock_days", F.lit(0.0)))
        .withColumn("in_stock_days", F.least(F.greatest(days - F.col("out_of_stock_days"), F.lit(0.0)), days))
    )
    adjusted = F.when(F.col("in_stock_days") > 0, F.col("product_sum") * days / F.col("in_stock_days"))
    return rows.select(*MONTH_KEY, "product_sum", "out_of_stock_days", "in_stock_days", adjusted.alias("adjusted_units"))


def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def _by_index(adjusted: DataFrame) -> DataFrame:
    first = month_start("year", "month")
    return adjusted.select(*PAIR, _month_index(F.year(first), F.month(first)).alias("at"), "adjusted_units")


def _features(adjusted: DataFrame, first: dt.date, months: int) -> DataFrame:
    """One row per pair seen before ``first`` and month from then on, from
    earlier months only. The season of a month is its market's total a year
    earlier over that year's monthly mean."""
    start = first.year * 12 + first.month - 1
    past = _by_index(adjusted).where(F.col("at") < start)
    year = F.col("at") >= start - 12
    units = F.coalesce("adjusted_units", F.lit(0.0))
    pairs = past.groupBy(*PAIR).agg(
        (F.coalesce(F.sum(F.when(year, units)), F.lit(0.0)) / 12).alias("year_mean"),
        (F.coalesce(F.sum(F.when(F.col("at") >= start - 3, units)), F.lit(0.0)) / 3).alias("quarter_mean"),
        *[F.coalesce(F.sum(F.when(F.col("at") == start + m - 12, units)), F.lit(0.0)).alias(f"m{m}") for m in range(months)],
    )
    markets = past.where(year).groupBy("marketplace").agg(
        (F.sum(units) / 12).alias("market_mean"),
        (F.sum(F.when(F.col("at") >= start - 3, units)) / 3).alias("market_quarter"),
        *[F.sum(F.when(F.col("at") == start + m - 12, units)).alias(f"s{m}") for m in range(months)],
    )
    steps = F.explode(
        F.array(*[F.struct(F.lit(start + m).alias("at"), F.col(f"m{m}").alias("year_ago"), F.col(f"s{m}").alias("total")) for m in range(months)])
    )
    rows = pairs.join(markets, "marketplace", "left").select("*", steps.alias("step"))
    season = F.coalesce(F.try_divide("step.total", "market_mean"), F.lit(1.0))
    since = F.coalesce(F.try_divide("step.total", "market_quarter"), F.lit(1.0))
    return rows.select(
        *PAIR,
        "step.at",
        "step.year_ago",
        "year_mean",
        (F.col("year_mean") * season).alias("seasonal_year"),
        (F.col("quarter_mean") * since).alias("seasonal_quarter"),
    )


def _with_actual(rows: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Add the month's ``actual`` units: 0 without a sales row. Months
    without a day in stock are left out."""
    actual = _by_index(adjusted).select(*PAIR, "at", F.col("adjusted_units").alias("actual"), F.lit(True).alias("sold"))
    joined = rows.join(actual, [*PAIR, "at"], "left")
    return joined.where("sold is null or actual is not null").withColumn("actual", F.coalesce("actual", F.lit(0.0))).drop("sold")


def _fit_weights(rows: DataFrame) -> list[float]:
    """Least-squares weights of the features; the driver gets only the sums
    of their products."""
    names = [*FEATURES, "actual"]
    sums = rows.agg(
        *[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(f"{a}:{b}") for a in FEATURES for b in names]
    ).first()
    gram = np.array([[sums[f"{a}:{b}"] for b in FEATURES] for a in FEATURES])
    target = np.array([sums[f"{a}:actual"] for a in FEATURES])
    pull = SHRINKAGE * np.trace(gram) / len(FEATURES) + 1e-9
    return [float(w) for w in np.linalg.solve(gram + pull * np.eye(len(FEATURES)), target + pull * np.array(PRIOR))]


def demand_forecast(adjusted: DataFrame, first: dt.date, months: int = 6) -> DataFrame:
    """Monthly demand of every pair sold before ``first``, for ``months``
    months from then on.

    The weights of the features are those that would have forecast the same
    months of the year before best. Nothing from ``first`` on is used."""
    known = adjusted.where(month_start("year", "month") < F.lit(first))
    a_year_ago = first.replace(year=first.year - 1)
    weights = _fit_weights(_with_actual(_features(known, a_year_ago, months), known))
    estimate = sum((F.col(n) * w for n, w in zip(FEATURES, weights)), F.lit(0.0))
    day = F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))
    return _features(known, first, months).select(
        *PAIR, F.year(day).alias("year"), month_name(day).alias("month"), F.greatest(estimate, F.lit(0.0)).alias("forecast_units")
    )


def forecast_errors(adjusted: DataFrame, forecast: DataFrame, first: dt.date, months: int = 6) -> DataFrame:
    """Summed squared errors of a forecast beside two plain ones: the value
    a year earlier, and the mean of the last year."""
    made = month_start("year", "month")
    made = forecast.select(*PAIR, _month_index(F.year(made), F.month(made)).alias("at"), "forecast_units")
    rows = _with_actual(_features(adjusted, first, months).join(made, [*PAIR, "at"]), adjusted)
    error = {"forecast": "forecast_units", "year_ago": "year_ago", "year_mean": "year_mean"}
    return rows.agg(
        F.count(F.lit(1)).alias("pair_months"),
        *[F.sum(F.pow(F.col(c) - F.col("actual"), 2)).alias(f"{name}_error") for name, c in error.items()],
    )


def stock_cover(stock: DataFrame, adjusted: DataFrame, since: dt.date, months: int = 3) -> DataFrame:
    """How many months the stock of each SKU, market and month lasts at the mean
    demand of that month and those before it, ``months`` in all.

    A month without sales counts as no demand. Months without a day in stock, and those
    before ``since``, say nothing and are left out. No demand gives no cover."""
    spread = _by_index(adjusted).select(*PAIR, F.explode(F.sequence("at", F.col("at") + months - 1)).alias("at"), "adjusted_units")
    recent = spread.groupBy(*PAIR, "at").agg(
        F.sum("adjusted_units").alias("units"), F.count_if(F.col("adjusted_units").isNull()).alias("unknown")
    )
    first = month_start("year", "month")
    dated = stock.withColumn("at", _month_index(F.year(first), F.month(first)))
    known = F.least(F.lit(months), F.col("at") - (since.year * 12 + since.month - 1) + 1) - F.coalesce("unknown", F.lit(0))
    demand = F.when(known > 0, F.coalesce("units", F.lit(0.0)) / known)
    return dated.join(recent, [*PAIR, "at"], "left").withColumn("monthly_demand", demand).select(
        *MONTH_KEY, "stock_units", "monthly_demand", F.when(F.col("monthly_demand") > 1e-9, F.col("stock_units") / F.col("monthly_demand")).alias("months_of_cover")
    )
