"""Order-line cleaning and channel split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.functions import money, month_name, order_date_to_date
from channelmix.schemas import ORDER_COLUMNS

NON_AMAZON = "Non-Amazon"


def clean_currency(order_lines: DataFrame) -> DataFrame:
    """Price and customer-pays of every order line as numbers."""
    return order_lines.select(
        "source_file",
        F.col("file_row").cast("bigint"),
        money("price").alias("price"),
        money("customer_pays").alias("customer_pays"),
    )


def _calendar(date: Column) -> list[Column]:
    return [
        date.alias("sale_date"),
        F.year(date).alias("year"),
        month_name(date).alias("month"),
        F.dayofmonth(date).alias("day"),
    ]


def with_calendar_parts(df: DataFrame, column: str) -> DataFrame:
    """Add ``year``, ``month`` (full name) and ``day`` of a date or timestamp
    column, e.g. the ``end`` column of a stock-out interval export."""
    day = F.to_date(F.col(column))
    return df.withColumns({"year": F.year(day), "month": month_name(day), "day": F.dayofmonth(day)})


def calendar_parts(order_lines: DataFrame) -> DataFrame:
    """Calendar date, year, month name and day of every order line."""
    return order_lines.select(
        "source_file", F.col("file_row").cast("bigint"), *_calendar(order_date_to_date("order_date"))
    )


def typed_order_lines(order_lines: DataFrame) -> DataFrame:
    """Every order line typed (money, calendar day); nothing is dropped."""
    typed = order_lines.select(
        "source_file",
        F.col("file_row").cast("bigint"),
        F.col("order_item_id").cast("bigint"),
        F.col("exported_at"),
        order_date_to_date("order_date").alias("sale_date"),
        F.col("market_place").alias("marketplace"),
        "asin",
        money("price").alias("price"),
        money("customer_pays").alias("customer_pays"),
        F.col("qty").cast("double"),
        "refunded",
        "sales_channel",
    )
    return typed.select(
        "source_file",
        "file_row",
        "order_item_id",
        "exported_at",
        *_calendar(F.col("sale_date")),
        "marketplace",
        "asin",
        "price",
        "customer_pays",
        "qty",
        "refunded",
        "sales_channel",
    )


def parse_orders(order_lines: DataFrame) -> DataFrame:
    """Clean order lines: readable price and customer-pays, a unit price.

    Lines whose price or customer-pays cannot be read are dropped, as are
    lines whose unit price is undefined (quantity zero or missing). Refunded
    and negative lines are kept like any other.

    Each parsed value is computed once in a single projection and the
    filters test the projected columns, which keeps the generated code small
    enough for whole-stage code generation."""
    typed = order_lines.select(
        F.col("order_item_id").cast("bigint"),
        order_date_to_date("order_date").alias("sale_date"),
        F.col("market_place").alias("marketplace"),
        "asin",
        money("price").alias("price"),
        money("customer_pays").alias("customer_pays"),
        F.col("qty").cast("double"),
        "refunded",
        "sales_channel",
    ).withColumn("unit_price", F.try_divide("price", "qty"))
    kept = typed.where(F.col("unit_price").isNotNull() & F.col("customer_pays").isNotNull())
    return kept.select(
        "order_item_id",
        *_calendar(F.col("sale_date")),
        "marketplace",
        "asin",
        "price",
        "customer_pays",
        "qty",
        "unit_price",
        "refunded",
        "sales_channel",
    )


def is_non_amazon(channel: str = "sales_channel") -> Column:
    """True only for the exact channel text ``Non-Amazon``; never null."""
    return F.col(channel).eqNullSafe(F.lit(NON_AMAZON))


def amazon_orders(mapped: DataFrame) -> DataFrame:
    """Mapped lines of every channel except exactly ``Non-Amazon`` (null included)."""
    return mapped.where(~is_non_amazon()).select(*ORDER_COLUMNS)


def non_amazon_orders(mapped: DataFrame) -> DataFrame:
    """Mapped lines whose channel is exactly ``Non-Amazon``."""
    return mapped.where(is_non_amazon()).select(*ORDER_COLUMNS)
