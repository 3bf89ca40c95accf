"""The attribution job as one lazy plan.

``AttributionJob`` builds each intermediate table once, on first use, from
the operators in :mod:`channelmix.operators`. Tables that several outputs
read are checkpointed as the plan is built; the rest runs when an output is
written or collected. The flow is::

    order_lines -> parse -> map listings -> Amazon / non-Amazon daily sales
                                         -> liquidation daily sales
    Amazon daily - liquidations - promotions -> monthly net units
        -> group share -> smoothed share -> PPC / Organic
    ad orders -> dedupe -> map -> product group totals ----^
    inventory reports -> dedupe -> per SKU -> stock-out days on every report
    promotions, Shopify, wholesale tabs -> monthly summaries
    seven monthly summaries -> union -> sales summary
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.operators import (
    ads,
    attribution,
    daily,
    demand,
    history,
    liquidation,
    orders,
    products,
    quality,
    reconciliation,
    reports,
    stock,
)
from channelmix.plans.inputs import Inputs
from channelmix.sources.exports import read_ppc_workbooks, read_stockouts

log = logging.getLogger(__name__)

#: The first month that the inputs cover.
FIRST_MONTH = dt.date(2017, 1, 1)


class AttributionJob:
    """All tables of one attribution run over ``inputs``.

    ``positional=True`` hands out smoothed shares by row position across
    markets, reproducing the figures of the original spreadsheet job."""

    def __init__(self, inputs: Inputs, positional: bool = False, reuse: bool = True):
        self.inputs = inputs
        self.positional = positional
        self.reuse = reuse

    def _shared(self, df: DataFrame) -> DataFrame:
        """Materialize a table that several outputs read.

        Column pruning makes each consumer's copy of a subplan slightly
        different, so Spark would otherwise recompute it (and rescan its
        inputs) once per consumer. A reliable checkpoint writes it once to
        the shared checkpoint folder and cuts the lineage, so a lost
        executor costs a re-read rather than a recomputation.
        Without a checkpoint folder the plan stays lazy, with a warning."""
        if not self.reuse:
            return df
        if not df.sparkSession.sparkContext.getCheckpointDir():
            log.warning("no checkpoint folder is set: shared tables are computed once per output")
            return df
        return df.checkpoint(eager=True)

    def with_tables(self, **tables: DataFrame) -> AttributionJob:
        """The same run with some of its tables given. Tables that order lines
        don't touch are taken over, not built again."""
        other = AttributionJob(self.inputs, self.positional, self.reuse)
        for name in ("product_lookup", "ppc_by_product_group", "stockouts_by_sku"):
            other.__dict__[name] = getattr(self, name)
        other.__dict__.update(tables)
        return other

    # -- orders ---------------------------------------------------------
    @cached_property
    def parsed_orders(self) -> DataFrame:
        return orders.parse_orders(self.inputs.order_lines)

    @cached_property
    def mapped_orders(self) -> DataFrame:
        return products.mapped_orders(self.parsed_orders, self.inputs.asin_sku_map)

    @cached_property
    def amazon_orders(self) -> DataFrame:
        return orders.amazon_orders(self.mapped_orders)

    @cached_property
    def non_amazon_orders(self) -> DataFrame:
        return orders.non_amazon_orders(self.mapped_orders)

    @cached_property
    def price_limits(self) -> DataFrame:
        return liquidation.price_limits(self.inputs.price_rules)

    @cached_property
    def liquidation_orders(self) -> DataFrame:
        return liquidation.liquidation_orders(self.amazon_orders, self.price_limits)

    @cached_property
    def order_line_prices(self) -> DataFrame:
        return daily.order_line_prices(self.parsed_orders)

    @cached_property
    def daily_totals(self) -> DataFrame:
        return self._shared(daily.daily_totals(self.order_line_prices, self.inputs.asin_sku_map, self.price_limits))

    @cached_property
    def daily_amazon_sales(self) -> DataFrame:
        return daily.sales_of_kind(self.daily_totals, "amazon")

    @cached_property
    def daily_non_amazon_sales(self) -> DataFrame:
        return daily.sales_of_kind(self.daily_totals, "non_amazon")

    @cached_property
    def daily_liquidation_sales(self) -> DataFrame:
        return daily.sales_of_kind(self.daily_totals, "liquidation")

    # -- history --------------------------------------------------------
    @cached_property
    def promotions(self) -> DataFrame:
        return history.type_history(self.inputs.promotions, "promotions")

    @cached_property
    def shopify(self) -> DataFrame:
        return history.type_history(self.inputs.shopify_orders, "shopify_orders")

    @cached_property
    def wholesale(self) -> DataFrame:
        return history.type_history(self.inputs.wholesale_orders, "wholesale_orders")

    # -- netting --------------------------------------------------------
    @cached_property
    def net_of_liquidations(self) -> DataFrame:
        return daily.net_of_liquidations(self.daily_totals)

    @cached_property
    def net_of_promotions(self) -> DataFrame:
        return daily.net_of_promotions(self.net_of_liquidations, self.promotions)

    # -- products -------------------------------------------------------
    @cached_property
    def product_lookup(self) -> DataFrame:
        return self._shared(products.product_lookup(self.inputs.sku_products))

    # -- ad orders ------------------------------------------------------
    @cached_property
    def ppc_workbook_rows(self) -> DataFrame:
        return read_ppc_workbooks(self.inputs.ad_orders_daily)

    @cached_property
    def dedupe_ppc(self) -> DataFrame:
        return ads.dedupe_ppc(self.ppc_workbook_rows)

    @cached_property
    def ppc_by_sku(self) -> DataFrame:
        # A distinct over mapped rows already removes listing-level repeats.
        return ads.ppc_by_sku(self.ppc_workbook_rows.select(*ads.PPC_KEY), self.inputs.asin_sku_map)

    @cached_property
    def ppc_enriched(self) -> DataFrame:
        return products.enrich_product(self.ppc_by_sku, self.product_lookup)

    @cached_property
    def ppc_by_product_group(self) -> DataFrame:
        return self._shared(ads.ppc_by_product_group(self.ppc_enriched))

    # -- stock-outs -----------------------------------------------------
    @cached_property
    def stockout_rows(self) -> DataFrame:
        return read_stockouts(self.inputs.stock_reports)

    @cached_property
    def dedupe_stockouts(self) -> DataFrame:
        return stock.dedupe_stockouts(self.stockout_rows)

    @cached_property
    def stockouts_by_sku(self) -> DataFrame:
        return self._shared(stock.stockouts_by_sku(self.dedupe_stockouts, self.inputs.asin_sku_map))

    # -- attribution ----------------------------------------------------
    @cached_property
    def monthly_net_sales(self) -> DataFrame:
        return self._shared(attribution.monthly_net_sales(self.net_of_promotions, self.product_lookup))

    @cached_property
    def _share_rows(self) -> DataFrame:
        return attribution.sku_share_with_groups(self.monthly_net_sales)

    @cached_property
    def _smoothed_rows(self) -> DataFrame:
        return attribution.smooth_share(self._share_rows)

    @cached_property
    def _positional_rows(self) -> DataFrame:
        return attribution.smooth_share_positional(self._smoothed_rows)

    @cached_property
    def sku_share(self) -> DataFrame:
        return self._share_rows.select(*attribution.MONTH_KEY, "portion")

    @cached_property
    def smooth_share(self) -> DataFrame:
        return self._smoothed_rows.select(*attribution.MONTH_KEY, "portion", "smoothed_portion")

    @cached_property
    def smooth_share_positional(self) -> DataFrame:
        return self._positional_rows.select(*attribution.MONTH_KEY, "portion", "smoothed_portion")

    @cached_property
    def reallocate_ppc(self) -> DataFrame:
        smoothed = self._positional_rows if self.positional else self._smoothed_rows
        return self._shared(attribution.reallocate_ppc(smoothed, self.ppc_by_product_group))

    @cached_property
    def split_ppc_organic(self) -> DataFrame:
        return attribution.split_ppc_organic(self.reallocate_ppc)

    @cached_property
    def groups_without_ppc(self) -> DataFrame:
        return attribution.groups_without_ppc(self.monthly_net_sales, self.ppc_by_product_group)

    @cached_property
    def sku_share_report(self) -> DataFrame:
        return attribution.sku_share_report(self.monthly_net_sales)

    # -- reports --------------------------------------------------------
    def _daily_report(self, rows: DataFrame, sales_type: str, channel: str) -> DataFrame:
        return reports.daily_report(rows, self.stockouts_by_sku, self.product_lookup, sales_type, channel)

    @cached_property
    def daily_amazon_report(self) -> DataFrame:
        return self._daily_report(self.daily_amazon_sales, "", reports.AMAZON)

    @cached_property
    def daily_liquidation_report(self) -> DataFrame:
        return self._daily_report(self.daily_liquidation_sales, "Liquidation", reports.AMAZON)

    @cached_property
    def daily_non_amazon_report(self) -> DataFrame:
        return self._daily_report(self.daily_non_amazon_sales, "", reports.NON_AMAZON)

    @cached_property
    def total_daily_sales(self) -> DataFrame:
        return reports.total_daily_sales(self.daily_amazon_report, self.daily_non_amazon_report)

    @cached_property
    def ppc_report(self) -> DataFrame:
        return reports.reallocated_report(
            self.reallocate_ppc, "ppc_orders", self.stockouts_by_sku, self.product_lookup, "PPC"
        )

    @cached_property
    def organic_report(self) -> DataFrame:
        return reports.reallocated_report(
            self.reallocate_ppc, "organic_orders", self.stockouts_by_sku, self.product_lookup, "Organic"
        )

    @cached_property
    def summary_liquidations(self) -> DataFrame:
        return reports.summarize_daily(self.daily_liquidation_sales, self.product_lookup, "Liquidations")

    @cached_property
    def summary_non_amazon(self) -> DataFrame:
        return reports.summarize_daily(self.daily_non_amazon_sales, self.product_lookup, "Non-Amazon")

    @cached_property
    def summary_promotions(self) -> DataFrame:
        return reports.summarize_history(self.promotions, self.product_lookup, "Promotions", reports.AMAZON)

    @cached_property
    def summary_shopify(self) -> DataFrame:
        return reports.summarize_history(self.shopify, self.product_lookup, "Shopify", reports.NON_AMAZON)

    @cached_property
    def summary_wholesale(self) -> DataFrame:
        return reports.summarize_history(self.wholesale, self.product_lookup, "Wholesale", reports.NON_AMAZON)

    @cached_property
    def summary_ppc(self) -> DataFrame:
        return reports.summarize_reallocated(self.split_ppc_organic, self.product_lookup, "PPC")

    @cached_property
    def summary_organic(self) -> DataFrame:
        return reports.summarize_reallocated(self.split_ppc_organic, self.product_lookup, "Organic")

    @cached_property
    def summary_reallocated(self) -> DataFrame:
        return reports.summarize_reallocated(self.split_ppc_organic, self.product_lookup, None)

    @cached_property
    def union_sales_types(self) -> DataFrame:
        daily_types = reports.summarize_tagged(
            {"liquidation": self.daily_liquidation_sales, "non_amazon": self.daily_non_amazon_sales},
            self.product_lookup,
            {"liquidation": ("Liquidations", reports.AMAZON), "non_amazon": ("Non-Amazon", reports.AMAZON)},
            distinct=False,
        )
        history_types = reports.summarize_tagged(
            {"promotions": self.promotions, "shopify": self.shopify, "wholesale": self.wholesale},
            self.product_lookup,
            {
                "promotions": ("Promotions", reports.AMAZON),
                "shopify": ("Shopify", reports.NON_AMAZON),
                "wholesale": ("Wholesale", reports.NON_AMAZON),
            },
            distinct=True,
        )
        return reports.union_sales_types(daily_types, history_types, self.summary_reallocated)

    @cached_property
    def sales_summary(self) -> DataFrame:
        return reports.sales_summary(self.union_sales_types, self.stockouts_by_sku)

    @cached_property
    def brand_month_totals(self) -> DataFrame:
        return reports.brand_month_totals(self.sales_summary)

    @cached_property
    def sales_type_mix(self) -> DataFrame:
        return reports.sales_type_mix(self.sales_summary)

    @cached_property
    def channel_revenue(self) -> DataFrame:
        return reports.channel_revenue(self.sales_summary)

    @cached_property
    def ad_order_reconciliation(self) -> DataFrame:
        group = list(ads.GROUP_KEY)
        steps = {
            "distinct_orders": self.dedupe_ppc,
            "mapped_orders": self.ppc_by_sku,
            "grouped_orders": self.ppc_by_product_group,
            "sold_orders": self.ppc_by_product_group.join(self.monthly_net_sales.select(*group).distinct(), group, "left_semi"),
            "attributed_units": self.reallocate_ppc,
        }
        return reconciliation.ad_order_steps(self.ppc_workbook_rows, steps)

    @cached_property
    def stock_cover(self) -> DataFrame:
        units = products.with_complete_products(stock.stock_units(self.inputs.stock_reports, self.inputs.asin_sku_map), self.product_lookup)
        return demand.stock_cover(units, self.stockout_adjusted_units, FIRST_MONTH)

    @cached_property
    def stockout_adjusted_units(self) -> DataFrame:
        return self._shared(demand.stockout_adjusted_units(self.monthly_net_sales, self.stockouts_by_sku))

    def liquidation_limit_scenarios(self, percents: tuple[int, ...]) -> DataFrame:
        """Units and revenue per country, month and sales type if every
        liquidation limit were each of ``percents``."""
        # Without a reduction, a rule's limit is its normal price.
        normal = liquidation.price_limits(self.inputs.price_rules.withColumn("liquidation_limit", F.lit(0.0)))
        shares = {f"limit_{percent}": 1.0 - percent / 100 for percent in percents}
        totals = self._shared(daily.daily_totals(self.order_line_prices, self.inputs.asin_sku_map, normal, shares))
        parts = []
        for percent in percents:
            own = {f"liquidation_{c}": F.col(f"limit_{percent}_{c}") for c in ("qty", "price", "lines")}
            job = self.with_tables(daily_totals=totals.withColumns(own))
            parts.append(job.rule_dependent_summary.select(F.lit(percent).alias("limit_pct"), "*"))
        return reports.scenario_totals(reduce(DataFrame.unionByName, parts))

    @cached_property
    def rule_dependent_summary(self) -> DataFrame:
        """The summary's liquidation, ad-driven and organic rows."""
        return reports.union_sales_types(self.summary_liquidations, self.summary_reallocated)

    # -- rejected rows --------------------------------------------------
    @cached_property
    def order_line_reconciliation(self) -> DataFrame:
        inputs = self.inputs
        return reconciliation.reconcile(
            reconciliation.line_outcomes(inputs.order_lines, inputs.asin_sku_map, self.product_lookup, self.price_limits)
        )

    @cached_property
    def orders_without_price(self) -> DataFrame:
        return quality.orders_without_price(self.inputs.order_lines)

    @cached_property
    def orders_without_unit_price(self) -> DataFrame:
        return quality.orders_without_unit_price(self.inputs.order_lines)

    @cached_property
    def unmapped_asins(self) -> DataFrame:
        return quality.unmapped_asins(self.listing_months, self.inputs.asin_sku_map)

    @cached_property
    def listing_months(self) -> DataFrame:
        return self._shared(quality.listing_months(self.parsed_orders))

    @cached_property
    def amazon_months(self) -> DataFrame:
        """Line counts per SKU and month with Amazon sales. Netting changes
        units, never the SKUs."""
        return products.map_asin_to_sku(self.listing_months.where(~F.col("non_amazon")), self.inputs.asin_sku_map)

    @cached_property
    def skus_without_product(self) -> DataFrame:
        return quality.skus_without_product(self.amazon_months, self.product_lookup)

    @cached_property
    def orders_without_limit(self) -> DataFrame:
        return liquidation.orders_without_limit(self.amazon_orders, self.price_limits)

    @cached_property
    def data_quality_counts(self) -> DataFrame:
        return quality.data_quality_counts(
            self.inputs.order_lines,
            self.unmapped_asins,
            self.skus_without_product,
            quality.lines_without_limit(self.amazon_months, self.price_limits),
        )

    # -- published tables -----------------------------------------------
    def published_tables(self) -> dict[str, DataFrame]:
        """The nine tables a report run writes, by table name."""
        return {
            "daily_total": self.total_daily_sales,
            "daily_amazon": self.daily_amazon_report,
            "daily_liquidation": self.daily_liquidation_report,
            "daily_non_amazon": self.daily_non_amazon_report,
            "group_ppc": self.ppc_by_product_group,
            "share": self.sku_share_report,
            "ppc_reallocated": self.ppc_report,
            "organic_reallocated": self.organic_report,
            "summary": self.sales_summary,
        }
