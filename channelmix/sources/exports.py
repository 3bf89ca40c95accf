"""Typed views of the raw marketplace exports.

The exports arrive as tables with one row per file row and the file name in
``source_file``. These functions select and type the columns the jobs use;
nothing is deduplicated here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.functions import month_name, period_month, period_year, workbook_date_to_date
from channelmix.schemas import require_columns


def read_orders(order_lines: DataFrame) -> DataFrame:
    """All order export lines with the used columns carried as stored text."""
    require_columns(order_lines, "order_lines")
    return order_lines.select(
        F.col("order_item_id").cast("bigint"),
        "source_file",
        F.col("file_row").cast("bigint"),
        F.col("order_date").cast("string"),
        F.col("market_place").alias("marketplace"),
        "asin",
        F.col("price").cast("string"),
        F.col("qty").cast("double"),
        "refunded",
        "sales_channel",
        F.col("customer_pays").cast("string"),
    )


def read_ppc_workbooks(ad_orders_daily: DataFrame) -> DataFrame:
    """Daily ad-order rows with a calendar day.

    A workbook writes the day either as a ``date`` cell or as separate
    ``year``/``month``/``day`` cells; the date wins when present. The leading
    index column of the workbook is dropped.
    """
    require_columns(ad_orders_daily, "ad_orders_daily")
    day = workbook_date_to_date("date")
    has_date = F.col("date").isNotNull()
    return ad_orders_daily.select(
        "source_file",
        F.when(has_date, F.year(day)).otherwise(F.col("year").cast("int")).alias("year"),
        F.when(has_date, month_name(day)).otherwise(F.col("month").cast("string")).alias("month"),
        F.when(has_date, F.dayofmonth(day)).otherwise(F.col("day").cast("int")).alias("day"),
        F.col("market_place").alias("marketplace"),
        "asin",
        F.col("ppc_orders").cast("double"),
    )


def period_from_filename(stock_reports: DataFrame) -> DataFrame:
    """Month and year of each distinct inventory report file name."""
    files = stock_reports.select("source_file").distinct()
    return files.select(
        "source_file",
        period_year("source_file").alias("year"),
        period_month("source_file").alias("month"),
    )


def read_stockouts(stock_reports: DataFrame) -> DataFrame:
    """Inventory report rows tagged with the month of their file.

    The period is parsed per row with JVM-side regular expressions rather
    than by joining a per-file table, so the scan stays a single stage.
    """
    require_columns(stock_reports, "stock_reports")
    return stock_reports.select(
        "source_file",
        F.col("file_row").cast("bigint"),
        F.col("market_place").alias("marketplace"),
        "asin",
        F.col("out_of_stock_days").cast("double"),
        period_year("source_file").alias("year"),
        period_month("source_file").alias("month"),
    )
