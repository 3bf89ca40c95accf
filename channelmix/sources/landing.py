"""Tables written as the files that people deliver and read: CSV reports and
workbooks with named sheets.

Executors write the files through Spark, to any storage that it can write to. Each file
gets a folder of its own first, named after it; then the files are moved beside each
other under their names.
"""

from __future__ import annotations

from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.schemas import TAB_COLUMNS, require_columns
from channelmix.sources.xlsx import workbook_bytes
from channelmix.storage import new_run_id

#: Rows of a tab in one workbook. A sheet can hold about a million.
SHEET_ROWS = 50_000

#: Headers of inventory reports.
REPORT_HEADERS = {
    "market_place": "Market Place",
    "asin": "ASIN",
    "out_of_stock_days": "Out of stock days",
    "fulfillable_qty": "Fulfillable qty",
}


def _name_files(spark: SparkSession, written: str, folder: str) -> None:
    """Move the only file of each folder ``source_file=<name>`` under ``written``
    to ``<folder>/<name>``. Only names reach the driver."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    at = hadoop.Path(written)
    storage = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    storage.mkdirs(hadoop.Path(folder))
    for place in storage.listStatus(at):
        key, _, name = place.getPath().getName().partition("=")
        if key != "source_file":
            continue
        for part in storage.listStatus(place.getPath()):
            if not storage.rename(part.getPath(), hadoop.Path(hadoop.Path(folder), unquote(name))):
                raise OSError(f"could not name the file {unquote(name)} in {folder}")
    storage.delete(at, True)


def land_reports(reports: DataFrame, folder: str) -> str:
    """Write inventory reports (the ``stock_reports`` table) to ``folder``, a new
    one, as one CSV file per report under the report's own name. Returns ``folder``.

    A null is an empty field."""
    require_columns(reports, "stock_reports")
    written = f"{folder}/_written-{new_run_id()}"
    columns = [F.col(c).alias(h) for c, h in REPORT_HEADERS.items() if c in reports.columns]
    ordered = reports.repartition("source_file").sortWithinPartitions("source_file", "file_row")
    writer = ordered.select("source_file", *columns).write.partitionBy("source_file")
    writer.csv(written, header=True, escape='"', encoding="ISO-8859-1", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    _name_files(reports.sparkSession, written, folder)
    return folder


def land_tabs(tabs: dict[str, DataFrame], folder: str, sheet_rows: int = SHEET_ROWS) -> str:
    """Write the input tabs to ``folder``, a new one, as workbooks with a sheet per
    tab, named like it. Returns ``folder``.

    A sheet has a header row and no cell for a null. Large tabs are spread over
    several workbooks; an empty one is a sheet with a header only."""
    spark = next(iter(tabs.values())).sparkSession
    columns = {tab: {c: t for c, t in TAB_COLUMNS[tab].items() if c in df.columns} for tab, df in tabs.items()}
    # The first workbook has a sheet for every tab, even if the tab has no rows.
    rows = spark.createDataFrame([(t, 0, 0, -1, None) for t in tabs], "tab string, part long, book long, at long, cells array<string>")
    place = F.col("at").bitwiseAND(2**33 - 1)
    for tab, df in tabs.items():
        cells = F.array(*[F.col(c).cast("string") for c in columns[tab]])
        numbered = df.select(F.lit(tab).alias("tab"), F.monotonically_increasing_id().alias("at"), cells.alias("cells"))
        rows = rows.unionByName(
            numbered.select("tab", F.shiftright("at", 33).alias("part"), F.floor(place / sheet_rows).alias("book"), "at", "cells")
        )

    def build(key: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        sheets = {}
        for tab, part in group.sort_values("at").groupby("tab"):
            numeric = {c: t != "string" for c, t in columns[tab].items()}
            sheets[tab] = numeric, part.loc[part["at"] >= 0, "cells"]
        return pd.DataFrame({"source_file": [f"inputs {key[0]:05d}-{key[1]:05d}.xlsx"], "content": [workbook_bytes(sheets)]})

    books = rows.groupBy("part", "book").applyInPandas(build, "source_file string, content binary")
    written = f"{folder}/_written-{new_run_id()}"
    # The text writer ends each file with the line break that is the workbook's last byte.
    text = F.substring("content", F.lit(1), F.octet_length("content") - 1).cast("string")
    books.select("source_file", text.alias("value")).write.partitionBy("source_file").option("compression", "none").text(written)
    _name_files(spark, written, folder)
    return folder
