"""Demand forecast and liquidation-limit scenarios."""

import datetime as dt

from pyspark.sql import functions as F

from channelmix.functions import month_start
from channelmix.operators.demand import demand_forecast, forecast_errors
from channelmix.plans.attribution_job import AttributionJob
from channelmix.plans.inputs import Inputs
from tests.compare import assert_same_rows

FIRST = dt.date(2020, 7, 1)
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")


def _adjusted(spark):
    """Made-up units: a steady SKU that doubles every December, and one never in stock."""
    rows = [("A", "US", y, m, 20.0 if m == "December" else 10.0) for y in (2018, 2019, 2020) for m in MONTHS]
    rows.append(("B", "US", 2019, "March", None))
    return spark.createDataFrame(rows, "sku string, marketplace string, year int, month string, adjusted_units double")


def test_forecast_follows_the_season_and_ignores_later_months(spark):
    adjusted = _adjusted(spark)
    found = {(r.sku, r.month): r.forecast_units for r in demand_forecast(adjusted, FIRST).collect()}
    assert set(found) == {(s, m) for s in "AB" for m in MONTHS[6:]}
    assert abs(found["A", "December"] - 20) < 1 and abs(found["A", "August"] - 10) < 1 and found["B", "July"] == 0
    earlier = adjusted.where(month_start("year", "month") < F.lit(FIRST))
    assert {(r.sku, r.month): r.forecast_units for r in demand_forecast(earlier, FIRST).collect()} == found
    errors = forecast_errors(adjusted, demand_forecast(adjusted, FIRST), FIRST).first()
    assert errors.pair_months == 12 and errors.forecast_error < errors.year_mean_error


def test_scenarios_equal_the_summary_under_changed_rules(spark, sf_small):
    inputs = Inputs.load(spark, sf_small)
    scenarios = AttributionJob(inputs).liquidation_limit_scenarios((10, 40))
    changed = dict(inputs.as_dict(), price_rules=inputs.price_rules.withColumn("liquidation_limit", F.lit(0.4)))
    summary = AttributionJob(Inputs(**changed)).sales_summary.where(F.col("sales_type").isin("Liquidations", "PPC", "Organic"))
    expected = summary.groupBy("country", "year", "month", "sales_type").agg(
        F.sum("sales_qty").alias("sales_qty"), F.sum("revenue").alias("revenue")
    )
    assert_same_rows(scenarios.where("limit_pct = 40").drop("limit_pct"), expected.toPandas())
