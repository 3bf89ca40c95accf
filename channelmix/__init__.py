"""channelmix: marketplace sales attribution on Spark.

The library turns raw marketplace exports (order lines, daily ad-order
workbooks, monthly inventory reports) and a hand-kept input workbook
(listing-to-SKU map, SKU-to-product map, monthly liquidation rules and
promotion, Shopify and wholesale history) into daily and monthly tables of
units and revenue per SKU, country, channel and sales type.

Every operator is a function from DataFrames to a DataFrame, so a whole run
is one lazy plan that Catalyst can prune, push down and re-plan with AQE.
"""

__version__ = "0.1.0"
