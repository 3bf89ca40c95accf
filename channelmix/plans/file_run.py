"""An attribution run from the files that are delivered: order and inventory CSV
exports, daily ad-order workbooks and the input workbooks with their named tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmix.plans.inputs import Inputs
from channelmix.schemas import INPUT_TABS, require_columns
from channelmix.sources.file_tables import (
    ad_orders_from_files,
    check_ad_workbooks,
    check_order_files,
    check_tabs,
    order_lines_from_files,
    tab_from_workbooks,
)
from channelmix.sources.files import read_inventory_reports, read_order_exports, workbook_files
from channelmix.storage import stored


def inputs_from_files(
    spark: SparkSession, orders: str | DataFrame, ads: str | DataFrame, reports: str, workbooks: str
) -> Inputs:
    """The nine inputs of a run, read from files.

    ``orders`` and ``ads`` are paths, or tables with one row per file (``source_file,
    content`` and, for orders, ``exported_at``). ``reports`` and ``workbooks`` are the paths of
    the inventory reports and the input workbooks. The used columns of every file
    are checked before anything else is read; a fault names the file and the columns."""
    ad_files = workbook_files(spark, ads) if isinstance(ads, str) else ads
    input_files = workbook_files(spark, workbooks)
    check_ad_workbooks(ad_files)
    check_tabs(input_files)
    if isinstance(orders, str):
        lines = read_order_exports(spark, orders)  # checks its headers first
    else:
        check_order_files(orders)
        lines = order_lines_from_files(orders)
    # Several steps read the tabs, so they are decoded once.
    tabs = {tab: stored(tab_from_workbooks(input_files, tab)) for tab in INPUT_TABS}
    inputs = Inputs(
        order_lines=lines, ad_orders_daily=ad_orders_from_files(ad_files), stock_reports=read_inventory_reports(spark, reports), **tabs
    )
    for name, df in inputs.as_dict().items():
        require_columns(df, name)
    return inputs
