"""Taking in raw order exports as they arrive, whatever state they are in.

Each file is decoded by its own header. A file without a required column is set
aside whole, and so is a record that doesn't fit its file's header or holds an
unreadable number. Everything else joins the order-line table, so one bad file
never holds up the others and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.schemas import ORDER_EXPORT_COLUMNS, ORDER_LINES_SCHEMA, ORDER_REQUIRED
from channelmix.sources.csv_records import MISSING, column_key, in_pieces, records_by_file
from channelmix.storage import stored
from channelmix.streaming.changelog import read_log, run_to_end, write_batch

#: The required columns as an export's header names them.
REQUIRED_HEADERS = ("Order Date", "Market Place", "ASIN", "Price", "Qty", "Refunded", "Sales Channel", "Customer Pays")
#: A number as exports write it.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: Records handed back to Spark at a time.
RECORDS = 20_000

FILES_SCHEMA = "source_file string, missing_columns array<string>"
REJECTED_SCHEMA = "source_file string, file_row bigint, reason string, fields array<string>"
_DECODED = "source_file string, exported string, file_row bigint, header array<string>, fields array<string>"


def stored_files(spark: SparkSession, landing: str, files_per_trigger: int = 8) -> DataFrame:
    """A stream of export files that land as table rows (``source_file, exported_at, content``)."""
    reader = spark.readStream.schema("source_file string, exported_at timestamp, content binary")
    return reader.option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", "true").parquet(landing)


def csv_files(spark: SparkSession, landing: str, files_per_trigger: int = 200) -> DataFrame:
    """A stream of export files that land as CSV files, dated by their last change.
    Spark passes over files of no bytes."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
    files = reader.option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", "*.csv").load(landing)
    return files.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("source_file"), F.col("modificationTime").alias("exported_at"), "content")


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every record with its file's header; a file's first row has number 0 and no fields."""
    names = ["source_file", "exported", "file_row", "header", "fields"]
    for name, moment, found in records_by_file(batches):
        header = [column_key(c) for c in next(found, [])]
        rows = [(name, moment, 0, header, None)]
        for number, fields in enumerate(found, start=1):
            rows.append((name, moment, number, header, fields))
            if len(rows) == RECORDS:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)


def _missing() -> Column:
    """The required headers that a file lacks, in order."""
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(h).alias("name")) for k, h in zip(ORDER_REQUIRED, REQUIRED_HEADERS)])
    return F.transform(F.filter(pairs, lambda p: ~F.array_contains("header", p["key"])), lambda p: p["name"])


def _judged(files: DataFrame) -> DataFrame:
    """Decoded records with their texts by column and, if they are faulty, a reason."""
    taken = files.select("source_file", F.col("exported_at").cast("string").alias("exported"), "content")
    decoded = in_pieces(taken.repartition("source_file")).mapInPandas(_decode, _DECODED)

    def text(name: str) -> Column:
        value = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return F.when(~value.isin(*MISSING), value).alias(name)

    rows = decoded.select("*", _missing().alias("missing_columns"), *[text(c) for c in ORDER_EXPORT_COLUMNS])
    reason = (
        F.when(F.size("missing_columns") > 0, F.lit("missing columns"))
        .when(F.size("fields") != F.size("header"), F.lit("number of fields"))
        .when(~F.col("qty").rlike(NUMBER), F.lit("qty"))
        .when(F.col("order_item_id").isNotNull() & F.col("order_item_id").try_cast("bigint").isNull(), F.lit("order item id"))
    )
    return rows.withColumn("reason", reason)


def take_in_exports(files: DataFrame, table: str, checkpoint: str) -> None:
    """Take in the files of a stream (``source_file, exported_at, content``), each once.

    Good records go to ``<table>/lines`` in the ``order_lines`` layout, others to
    ``<table>/rejected`` with their file, record number, fields and a reason, and every
    file to ``<table>/files``. A batch that is repeated after a stop replaces what it wrote."""
    names = [c.split(" ")[0] for c in ORDER_LINES_SCHEMA.split(", ")]
    typed = {c: F.col(c) if t == "string" else F.col(c).try_cast(t) for c, t in ORDER_EXPORT_COLUMNS.items()}
    typed["exported_at"] = F.col("exported").cast("timestamp")

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = stored(_judged(batch))
        found = rows.where("file_row > 0")
        good = found.where("reason is null").select(*[typed.get(c, F.col(c)).alias(c) for c in names])
        write_batch(good, f"{table}/lines", batch_id)
        write_batch(found.where("reason is not null").select("source_file", "file_row", "reason", "fields"), f"{table}/rejected", batch_id)
        write_batch(rows.where("file_row = 0").select("source_file", "missing_columns"), f"{table}/files", batch_id)

    query = files.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)


def taken_in_lines(spark: SparkSession, table: str) -> DataFrame:
    """All good records so far, in the ``order_lines`` layout."""
    return read_log(spark, f"{table}/lines", ORDER_LINES_SCHEMA).drop("batch_id")


def intake_report(spark: SparkSession, table: str) -> DataFrame:
    """One row per file taken in: its ``status`` (loaded or rejected), the required headers
    it lacks, and how many of its records were loaded and set aside."""
    lines = read_log(spark, f"{table}/lines", ORDER_LINES_SCHEMA).select("source_file", F.lit(1).alias("loaded"), F.lit(0).alias("rejected"))
    faulty = read_log(spark, f"{table}/rejected", REJECTED_SCHEMA).select("source_file", F.lit(0).alias("loaded"), F.lit(1).alias("rejected"))
    counts = lines.unionByName(faulty).groupBy("source_file").agg(F.sum("loaded").alias("loaded_rows"), F.sum("rejected").alias("rejected_rows"))
    zero = F.lit(0).cast("bigint")
    return read_log(spark, f"{table}/files", FILES_SCHEMA).join(counts, "source_file", "left").select(
        "source_file",
        F.when(F.size("missing_columns") > 0, F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
        "missing_columns",
        F.coalesce("loaded_rows", zero).alias("loaded_rows"),
        F.coalesce("rejected_rows", zero).alias("rejected_rows"),
    )
