"""Named queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds the nine
input tables (``<folder>/<name>.parquet``) and returns a DataFrame; nothing
is collected. They are thin: all work lives in the operators and in
:class:`~channelmix.plans.attribution_job.AttributionJob`.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.functions import month_start, order_date_to_date
from channelmix.operators import daily, demand, history, liquidation, orders, products, stock, titles
from channelmix.plans.attribution_job import AttributionJob
from channelmix.plans.inputs import Inputs
from channelmix.plans.late_exports import recompute, restatements
from channelmix.schemas import INPUT_TABS
from channelmix.sources import exports
from channelmix.sources.file_tables import ad_orders_from_files, order_lines_from_files
from channelmix.sources.tables import input_table_report, load_table
from channelmix.storage import stored

log = logging.getLogger(__name__)

#: First month of the demand forecast.
FORECAST_FROM = dt.date(2020, 7, 1)
#: Day from which order exports count as late for earlier months.
REPORTED_ON = dt.date(2020, 7, 1)


def _job(spark: SparkSession, folder: str, positional: bool = False) -> AttributionJob:
    return AttributionJob(Inputs.load(spark, folder), positional=positional)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


# -- scans and cleaning -----------------------------------------------------
def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_orders(_table(spark, folder, "order_lines"))


def clean_currency(spark: SparkSession, folder: str) -> DataFrame:
    return orders.clean_currency(_table(spark, folder, "order_lines"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return orders.calendar_parts(_table(spark, folder, "order_lines"))


def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.parse_orders(_table(spark, folder, "order_lines"))


def period_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    return exports.period_from_filename(_table(spark, folder, "stock_reports"))


def read_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_stockouts(_table(spark, folder, "stock_reports"))


def read_ppc_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_ppc_workbooks(_table(spark, folder, "ad_orders_daily"))


def price_limits(spark: SparkSession, folder: str) -> DataFrame:
    return liquidation.price_limits(_table(spark, folder, "price_rules"))


def parse_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.parse_history({n: _table(spark, folder, n) for n in history.HISTORY_TABS})


def read_input_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and missing columns of the six input tabs; a tab without a
    table is read from its CSV export, ``<name>.csv``."""
    return input_table_report({n: load_table(spark, folder, n, fallback=f"{folder}/{n}.csv") for n in INPUT_TABS})


# -- orders and daily sales -------------------------------------------------
def map_asin_to_sku(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).mapped_orders


def amazon_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).amazon_orders


def non_amazon_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).non_amazon_orders


def liquidation_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).liquidation_orders


def liquidation_units_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    rows = _job(spark, folder).liquidation_orders
    return rows.groupBy("sku", "marketplace", "year", "month").agg(
        F.sum("qty").alias("units"), F.count(F.lit(1)).alias("lines")
    )


def daily_amazon_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).daily_amazon_sales


def daily_liquidation_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).daily_liquidation_sales


def daily_non_amazon_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).daily_non_amazon_sales


def net_of_liquidations(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).net_of_liquidations


def net_of_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).net_of_promotions


# -- ad orders, products, stock-outs ------------------------------------------
def dedupe_ppc(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).dedupe_ppc


def ppc_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).ppc_by_sku


def enrich_product(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).ppc_enriched


def ppc_by_product_group(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).ppc_by_product_group


def dedupe_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).dedupe_stockouts


def stockouts_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).stockouts_by_sku


def attach_stockout_days(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return stock.attach_stockout_days(job.daily_amazon_sales, job.stockouts_by_sku)


# -- attribution ----------------------------------------------------------
def monthly_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).monthly_net_sales


def sku_share(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).sku_share


def sku_share_report(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).sku_share_report


def smooth_share(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).smooth_share


def smooth_share_positional(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).smooth_share_positional


def reallocate_ppc(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).reallocate_ppc


def split_ppc_organic(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).split_ppc_organic


def groups_without_ppc(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).groups_without_ppc


# -- reports ----------------------------------------------------------------
def daily_amazon_report(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).daily_amazon_report


def daily_liquidation_report(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).daily_liquidation_report


def daily_non_amazon_report(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).daily_non_amazon_report


def total_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).total_daily_sales


def ppc_report(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).ppc_report


def organic_report(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).organic_report


def summary_liquidations(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).summary_liquidations


def summary_non_amazon(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).summary_non_amazon


def summary_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).summary_promotions


def summary_shopify(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).summary_shopify


def summary_wholesale(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).summary_wholesale


def summary_ppc(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).summary_ppc


def summary_organic(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).summary_organic


def union_sales_types(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).union_sales_types


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).sales_summary


def sales_summary_positional(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder, positional=True).sales_summary


def brand_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).brand_month_totals


def sales_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).sales_type_mix


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).channel_revenue


# -- demand and scenarios ---------------------------------------------------
def stockout_adjusted_units(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).stockout_adjusted_units


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """July to December 2020 from earlier months; the log tells its hold-out
    error beside those of two plain forecasts."""
    adjusted = _job(spark, folder).stockout_adjusted_units
    forecast = demand.demand_forecast(adjusted, FORECAST_FROM)
    log.warning("squared forecast errors: %s", demand.forecast_errors(adjusted, forecast, FORECAST_FROM).first().asDict())
    return forecast


def demand_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast's hold-out error beside those of two plain forecasts."""
    adjusted = _job(spark, folder).stockout_adjusted_units
    return demand.forecast_errors(adjusted, demand.demand_forecast(adjusted, FORECAST_FROM), FORECAST_FROM)


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).stock_cover


def liquidation_limit_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).liquidation_limit_scenarios((10, 20, 30, 40, 50))


# -- products from titles ---------------------------------------------------
def listing_products(spark: SparkSession, folder: str) -> DataFrame:
    """Brand and product group of every listing as guessed from its title; the
    log tells the share of known listings guessed right."""
    lines = _table(spark, folder, "order_lines")
    lookup = products.product_lookup(_table(spark, folder, "sku_products"))
    known = titles.known_listings(_table(spark, folder, "asin_sku_map"), lookup)
    guesses = stored(titles.listing_products(lines, orders.parse_orders(lines), known))
    log.warning("guessed products: %s", titles.guess_accuracy(guesses, known).first().asDict())
    return guesses


def recoverable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales of listings without a known product, by guessed product."""
    return titles.recoverable_sales(parse_orders(spark, folder), listing_products(spark, folder))


# -- delivered files --------------------------------------------------------
def order_exports_from_files(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines_from_files(_table(spark, folder, "order_export_files"))


def ad_workbooks_from_files(spark: SparkSession, folder: str) -> DataFrame:
    return ad_orders_from_files(_table(spark, folder, "ad_workbook_files"))


# -- rejected rows ----------------------------------------------------------
def orders_without_price(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).orders_without_price


def orders_without_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).orders_without_unit_price


def unmapped_asins(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).unmapped_asins


def skus_without_product(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).skus_without_product


def orders_without_limit(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).orders_without_limit


def order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).order_line_reconciliation


def data_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).data_quality_counts


# -- rule generation --------------------------------------------------------
def generate_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Default rules for June 2020 to February 2021 (end 2021-03-01 excluded)."""
    return liquidation.generate_limits(_table(spark, folder, "sku_products"), "2020-06-15", "2021-03-01")


# -- late exports ------------------------------------------------------------
def summary_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Summary figures of months before July 2020 that exports from then on
    changed, with the values reported first and those of today."""
    job = _job(spark, folder)
    lines = job.inputs.order_lines
    known = F.col("exported_at") < F.lit(str(REPORTED_ON)).cast(lines.schema["exported_at"].dataType)
    first = job.with_tables(order_line_prices=daily.order_line_prices(orders.parse_orders(lines.where(known))))
    late = lines.where(~known & (order_date_to_date("order_date") < F.lit(REPORTED_ON)))
    changes = recompute(job, late, first.monthly_net_sales)
    return restatements(first.sales_summary, changes).where(month_start("year", "month") < F.lit(REPORTED_ON))


def ad_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).ad_order_reconciliation
