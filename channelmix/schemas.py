"""Input tables, the columns each job needs from them, and output layouts."""

from pyspark.sql import DataFrame

# Raw exports and input tabs, by table name, with the columns the jobs use.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_lines": (
        "order_item_id",
        "source_file",
        "file_row",
        "order_date",
        "market_place",
        "asin",
        "price",
        "qty",
        "refunded",
        "sales_channel",
        "customer_pays",
    ),
    "ad_orders_daily": ("source_file", "date", "year", "month", "day", "market_place", "asin", "ppc_orders"),
    "stock_reports": ("source_file", "file_row", "market_place", "asin", "out_of_stock_days"),
    "asin_sku_map": ("asin", "sku"),
    "sku_products": ("sku", "brand", "product_group"),
    "price_rules": ("sku", "year", "month", "normal_price", "liquidation_limit"),
    "promotions": ("sku", "market_place", "year", "month", "day", "qty", "unit_price"),
    "shopify_orders": ("sku", "market_place", "year", "month", "day", "qty", "unit_price"),
    "wholesale_orders": ("sku", "market_place", "year", "month", "day", "qty", "unit_price"),
}

# The six tabs of the hand-kept input workbook, in report order.
INPUT_TABS = (
    "asin_sku_map",
    "sku_products",
    "price_rules",
    "promotions",
    "shopify_orders",
    "wholesale_orders",
)

# History tabs and the source tag each gets in the typed history table.
HISTORY_TABS = {"promotions": "promotions", "shopify_orders": "shopify", "wholesale_orders": "wholesale"}

# Output column orders.
DAILY_REPORT_COLUMNS = (
    "brand",
    "country",
    "sales_channel",
    "product_group",
    "sku",
    "sales_type",
    "date",
    "year",
    "month",
    "day",
    "qty",
    "out_of_stock_days",
    "unit_price",
    "revenue",
)
MONTHLY_REPORT_COLUMNS = (
    "brand",
    "country",
    "sales_channel",
    "product_group",
    "sku",
    "sales_type",
    "date",
    "year",
    "month",
    "qty",
    "out_of_stock_days",
    "avg_sale_price",
    "revenue",
)
SUMMARY_PART_COLUMNS = (
    "brand",
    "country",
    "sales_channel",
    "product_group",
    "sku",
    "sales_type",
    "date",
    "year",
    "month",
    "sales_qty",
    "avg_sale_price",
    "revenue",
)
SUMMARY_COLUMNS = (
    "brand",
    "country",
    "sales_channel",
    "product_group",
    "sku",
    "sales_type",
    "date",
    "year",
    "month",
    "sales_qty",
    "out_of_stock_days",
    "avg_sale_price",
    "revenue",
)
ORDER_COLUMNS = (
    "order_item_id",
    "sku",
    "marketplace",
    "sale_date",
    "year",
    "month",
    "day",
    "sales_channel",
    "qty",
    "price",
    "unit_price",
)
DAILY_COLUMNS = ("sku", "marketplace", "sale_date", "year", "month", "day", "qty", "unit_price")


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Required columns of ``table`` that ``df`` lacks, in declared order."""
    present = set(df.columns)
    return [c for c in REQUIRED_COLUMNS[table] if c not in present]


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` unchanged, or fail naming the missing columns."""
    missing = missing_columns(df, table)
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


SUMMARY_SCHEMA = (
    "brand string, country string, sales_channel string, product_group string, sku string, sales_type string, "
    "date string, year int, month string, sales_qty double, out_of_stock_days double, avg_sale_price double, "
    "revenue double"
)

# Schemas of the raw export files, for streaming reads (which need a schema).
ORDER_LINES_SCHEMA = (
    "order_item_id bigint, order_id string, source_file string, file_row bigint, exported_at timestamp, "
    "order_date string, market_place string, asin string, product_name string, price string, qty double, "
    "refunded string, sales_channel string, customer_pays string"
)
AD_ORDERS_SCHEMA = (
    "source_file string, unnamed_0 bigint, date string, year int, month string, day int, "
    "market_place string, asin string, ppc_orders double"
)
STOCK_REPORTS_SCHEMA = (
    "source_file string, file_row bigint, market_place string, asin string, out_of_stock_days double, "
    "fulfillable_qty bigint"
)

# Columns of the raw files, by the names their headers have after normalizing.
ORDER_EXPORT_COLUMNS = {
    "order_item_id": "bigint",
    "order_id": "string",
    "order_date": "string",
    "market_place": "string",
    "asin": "string",
    "product_name": "string",
    "price": "string",
    "qty": "double",
    "refunded": "string",
    "sales_channel": "string",
    "customer_pays": "string",
}
STOCK_REPORT_COLUMNS = {
    "market_place": "string",
    "asin": "string",
    "out_of_stock_days": "double",
    "fulfillable_qty": "bigint",
}

#: Columns that the jobs can't do without.
ORDER_REQUIRED = ("order_date", "market_place", "asin", "price", "qty", "refunded", "sales_channel", "customer_pays")
STOCK_REQUIRED = ("market_place", "asin", "out_of_stock_days")

_HISTORY_COLUMNS = {
    "sku": "string",
    "market_place": "string",
    "year": "int",
    "month": "string",
    "day": "int",
    "qty": "int",
    "unit_price": "double",
    "row_no": "bigint",
}
#: Columns of the input workbook's tabs.
TAB_COLUMNS: dict[str, dict[str, str]] = {
    "asin_sku_map": {"asin": "string", "sku": "string", "row_no": "bigint"},
    "sku_products": {"sku": "string", "brand": "string", "product_group": "string", "row_no": "bigint"},
    "price_rules": {
        "sku": "string",
        "year": "int",
        "month": "string",
        "normal_price": "double",
        "liquidation_limit": "double",
        "row_no": "bigint",
    },
    "promotions": _HISTORY_COLUMNS,
    "shopify_orders": _HISTORY_COLUMNS,
    "wholesale_orders": _HISTORY_COLUMNS,
}
