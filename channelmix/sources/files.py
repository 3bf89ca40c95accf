"""Raw export files in the layouts of the tables.

Order exports and inventory reports are CSV files, daily ad-order exports and the
hand-kept input tabs ``.xlsx`` workbooks. Columns bind by header name, normalized to
the table layout (``Market Place`` becomes ``market_place``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.schemas import ORDER_EXPORT_COLUMNS, ORDER_REQUIRED, STOCK_REPORT_COLUMNS, STOCK_REQUIRED
from channelmix.sources.csv_records import read_csv_exports
from channelmix.sources.file_tables import ad_orders_from_files, tab_from_workbooks

def read_order_exports(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Order export CSV files in the ``order_lines`` layout (without the
    export time, which the files do not carry)."""
    return read_csv_exports(spark, paths, ORDER_EXPORT_COLUMNS, ORDER_REQUIRED)


def read_inventory_reports(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Inventory report CSV files in the ``stock_reports`` layout."""
    return read_csv_exports(spark, paths, STOCK_REPORT_COLUMNS, STOCK_REQUIRED)


# -- workbooks ----------------------------------------------------------------
def workbook_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every file under ``paths``: ``source_file`` (its name) and ``content``."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("source_file"), "content")


def read_ad_workbooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` workbook under ``paths``
    in the ``ad_orders_daily`` layout.

    Each workbook is decoded by one task on an executor; the driver only
    lists the files."""
    return ad_orders_from_files(workbook_files(spark, paths))


def read_tab(spark: SparkSession, paths: str | list[str], tab: str) -> DataFrame:
    """The input tab ``tab`` from the sheets of that name in all workbooks under
    ``paths``, in its table's layout."""
    return tab_from_workbooks(workbook_files(spark, paths), tab)
