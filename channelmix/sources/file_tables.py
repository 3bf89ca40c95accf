"""Export files delivered as table rows: one row per file, with its name and
its whole content. Files are spread over the tasks and decoded there."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.schemas import (
    AD_ORDERS_SCHEMA,
    ORDER_EXPORT_COLUMNS,
    ORDER_LINES_SCHEMA,
    ORDER_REQUIRED,
    REQUIRED_COLUMNS,
    TAB_COLUMNS,
    MissingColumnsError,
)
from channelmix.sources.csv_records import MISSING, column_key, content_header, in_pieces, records_by_file
from channelmix.sources.xlsx import ad_order_columns, ad_order_frames, sheet_header, sheet_names, tab_frames

#: Records handed back to Spark at a time.
RECORDS = 20_000


def _records(name: str, found: Iterator[list[str]]) -> Iterator[pd.DataFrame]:
    header = [column_key(c) for c in next(found, [])]
    if missing := [c for c in ORDER_REQUIRED if c not in header]:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    places = [header.index(c) if c in header else len(header) for c in ORDER_EXPORT_COLUMNS]
    rows = []
    for number, record in enumerate(found, start=1):
        rows.append((name, number, *[None if i >= len(record) or record[i] in MISSING else record[i] for i in places]))
        if len(rows) == RECORDS:
            yield pd.DataFrame(rows, columns=["source_file", "file_row", *ORDER_EXPORT_COLUMNS], dtype=object)
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["source_file", "file_row", *ORDER_EXPORT_COLUMNS], dtype=object)


def order_lines_from_files(files: DataFrame) -> DataFrame:
    """Order export CSV files (``source_file, exported_at, content``) in the
    ``order_lines`` layout, every record once.

    Columns bind by header name. A file without a required column fails the
    run, naming the file and the columns; other missing columns are null."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, moment, found in records_by_file(batches):
            for rows in _records(name, found):
                yield rows.assign(exported=moment)

    texts = ", ".join(f"{c} string" for c in ORDER_EXPORT_COLUMNS)
    spread = files.select("source_file", F.col("exported_at").cast("string").alias("exported"), "content").repartition("source_file")
    rows = in_pieces(spread).mapInPandas(decode, f"source_file string, file_row bigint, {texts}, exported string")
    typed = {c: F.col(c) if t == "string" else F.col(c).try_cast(t) for c, t in ORDER_EXPORT_COLUMNS.items()}
    typed["exported_at"] = F.col("exported").cast(files.schema["exported_at"].dataType)
    names = [c.split(" ")[0] for c in ORDER_LINES_SCHEMA.split(", ")]
    return rows.select(*[typed.get(c, F.col(c)).alias(c) for c in names])


def ad_orders_from_files(files: DataFrame) -> DataFrame:
    """Daily ad-order workbooks (``source_file, content``) in the
    ``ad_orders_daily`` layout, every row of each first sheet once."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["source_file"], batch["content"]):
                yield from ad_order_frames(name, bytes(content))

    return files.select("source_file", "content").repartition("source_file").mapInPandas(decode, AD_ORDERS_SCHEMA)


def tab_from_workbooks(files: DataFrame, tab: str) -> DataFrame:
    """The input tab ``tab`` from workbooks (``source_file, content``): the rows
    of every sheet of that name, in the tab's table layout. Columns bind by name, and
    cells that don't fit a column's type are null."""
    columns = TAB_COLUMNS[tab]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from tab_frames(bytes(content), tab, columns)

    return files.select("content").mapInPandas(decode, ", ".join(f"{c} {t}" for c, t in columns.items()))


def _require(files: DataFrame, lacking: Callable[[str, bytes], list[str]]) -> None:
    """Fail with the first faulty files if any file lacks columns."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(name, lacking(name, bytes(content))) for name, content in zip(batch["source_file"], batch["content"])]
            yield pd.DataFrame([f for f in found if f[1]], columns=["source_file", "missing"])

    faulty = files.select("source_file", "content").mapInPandas(look, "source_file string, missing array<string>")
    named = [f"{r.source_file} lacks required columns: {', '.join(r.missing)}" for r in faulty.orderBy("source_file").limit(5).collect()]
    if named:
        raise MissingColumnsError("; ".join(named))


def check_order_files(files: DataFrame) -> None:
    """Fail if an order export lacks a required column, naming file and columns."""

    def lacking(name: str, content: bytes) -> list[str]:
        header = content_header(content)
        return [c for c in ORDER_REQUIRED if c not in header]

    _require(files, lacking)


def check_ad_workbooks(files: DataFrame) -> None:
    """Fail if an ad-order workbook lacks a needed column, naming file and columns."""
    _require(files, lambda name, content: ad_order_columns(sheet_header(content)))


def check_tabs(files: DataFrame) -> None:
    """Fail if a tab lacks a required column in some workbook, or no workbook holds it."""

    def lacking(name: str, content: bytes) -> list[str]:
        present = [t for t in TAB_COLUMNS if t in sheet_names(content)]
        headers = {t: sheet_header(content, t) for t in present}
        return [f"{t}.{c}" for t in present for c in REQUIRED_COLUMNS[t] if c not in headers[t]]

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {name for content in batch["content"] for name in sheet_names(bytes(content))}
            yield pd.DataFrame({"tab": [t for t in TAB_COLUMNS if t in found]}, dtype=object)

    _require(files, lacking)
    held = {r.tab for r in files.select("content").mapInPandas(names, "tab string").distinct().collect()}
    if absent := [t for t in TAB_COLUMNS if t not in held]:
        raise MissingColumnsError(f"no workbook has a sheet named {', '.join(absent)}")
