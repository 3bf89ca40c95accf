"""Order exports as a stream: typed ingest, latest copy per line, and
running daily Amazon sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.operators.daily import DAY_KEY
from channelmix.functions import month_name
from channelmix.operators.orders import is_non_amazon, parse_orders, typed_order_lines
from channelmix.operators.products import map_asin_to_sku
from channelmix.schemas import ORDER_LINES_SCHEMA
from channelmix.streaming.changelog import read_log, run_to_end, write_batch

TYPED_SCHEMA = (
    "source_file string, file_row bigint, order_item_id bigint, exported_at timestamp, sale_date date, "
    "year int, month string, day int, marketplace string, asin string, price double, customer_pays double, "
    "qty double, refunded string, sales_channel string"
)
STORED_SCHEMA = f"{TYPED_SCHEMA}, export_month string"
LATEST_COLUMNS = (
    "order_item_id",
    "source_file",
    "file_row",
    "exported_at",
    "sale_date",
    "marketplace",
    "asin",
    "price",
    "customer_pays",
    "qty",
    "refunded",
    "sales_channel",
)
DAILY_PARTIAL_SCHEMA = "sku string, marketplace string, sale_date date, qty double, price_sum double, lines bigint"


def export_stream(spark: SparkSession, landing: str, files_per_trigger: int = 8) -> DataFrame:
    """Order export files landing in ``landing``, oldest first."""
    return (
        spark.readStream.schema(ORDER_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _export_month() -> Column:
    """The month in an export's file name, as ``yyyy-MM``; ``undated`` without one."""
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})-\d{2}", 1)
    return F.when(month != "", month).otherwise(F.lit("undated"))


# -- typed ingest -----------------------------------------------------------
def ingest_order_exports(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int = 8):
    """Append newly landed export rows to the typed order-line table.

    Each (source_file, file_row) is stored once: repeats inside a batch are
    dropped, and rows already stored by an earlier batch are skipped by an
    anti-join. Batches are stored by the month in the export's file name, so
    that join reads only the months of the batch's own exports. File sizes
    follow the data (a rebalanced write), not the number of exports."""

    def store(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select(_export_month()).distinct().collect()]
        earlier = (
            read_log(spark, table, STORED_SCHEMA)
            .where((F.col("batch_id") != batch_id) & F.col("export_month").isin(months))
            .select("source_file", "file_row")
        )
        rows = typed_order_lines(batch).dropDuplicates(["source_file", "file_row"])
        fresh = rows.join(earlier, ["source_file", "file_row"], "left_anti").withColumn("export_month", _export_month())
        write_batch(fresh.hint("rebalance", "export_month"), table, batch_id, partition_by=("export_month",))

    query = (
        export_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def ingested_orders(spark: SparkSession, table: str) -> DataFrame:
    """The typed order-line table: one row per (source_file, file_row)."""
    columns = [c.split(" ")[0] for c in TYPED_SCHEMA.split(", ")]
    return read_log(spark, table, STORED_SCHEMA).select(*columns)


# -- latest copy per order line ---------------------------------------------
def _latest(rows: DataFrame) -> DataFrame:
    """One row per line id: the newest export; ties go to the smallest file
    name, then the smallest file row. Associative, commutative and
    idempotent, so exports can be merged in any order and more than once."""
    order = F.struct(-F.unix_micros("exported_at"), F.col("source_file"), F.col("file_row"))
    values = [c for c in LATEST_COLUMNS if c != "order_item_id"]
    picked = rows.groupBy("order_item_id").agg(F.min_by(F.struct(*values), order).alias("v"))
    return picked.select("order_item_id", *[F.col(f"v.{c}").alias(c) for c in values])


def merge_latest_order_lines(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int = 8):
    """Merge newly landed exports into the latest-copy-per-line table."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(_latest(typed_order_lines(batch).select(*LATEST_COLUMNS)), table, batch_id)

    query = (
        export_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def latest_order_lines(spark: SparkSession, table: str) -> DataFrame:
    """Each order line once, as last exported."""
    return _latest(read_log(spark, table, _latest_schema(spark)).drop("batch_id"))


def _latest_schema(spark: SparkSession) -> str:
    typed = spark.createDataFrame([], TYPED_SCHEMA).schema
    return ", ".join(f"{c} {typed[c].dataType.simpleString()}" for c in LATEST_COLUMNS)


# -- running daily Amazon sales -----------------------------------------------
def stream_daily_amazon_sales(
    spark: SparkSession, landing: str, asin_sku_map: DataFrame, table: str, checkpoint: str, files_per_trigger: int = 8
):
    """Keep daily Amazon units and unit-price sums per SKU, market and day.

    Sums add up, so each batch stores its own, reduced per listing before the
    map join, and readers add them. No state is kept: a line that arrives
    months late adds to its day like any other."""

    def store(batch: DataFrame, batch_id: int) -> None:
        lines = parse_orders(batch).where(~is_non_amazon())
        listings = lines.groupBy("asin", "marketplace", "sale_date").agg(
            F.sum("qty").alias("qty"), F.sum("unit_price").alias("price_sum"), F.count(F.lit(1)).alias("lines")
        )
        write_batch(_added(map_asin_to_sku(listings, asin_sku_map)), table, batch_id)

    query = (
        export_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*DAY_KEY).agg(*[F.sum(c).alias(c) for c in ("qty", "price_sum", "lines")])


def daily_amazon_sales_view(spark: SparkSession, table: str) -> DataFrame:
    """Current daily Amazon sales: the sums of all batches, added."""
    current = _added(read_log(spark, table, DAILY_PARTIAL_SCHEMA))
    return current.select(
        "sku",
        "marketplace",
        "sale_date",
        F.year("sale_date").alias("year"),
        month_name("sale_date").alias("month"),
        F.dayofmonth("sale_date").alias("day"),
        "qty",
        (F.col("price_sum") / F.col("lines")).alias("unit_price"),
    )
