"""Inventory reports and ad-order workbooks as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmix.operators.ads import PPC_KEY, ppc_by_product_group, ppc_by_sku
from channelmix.operators.products import enrich_product, product_lookup
from channelmix.operators.stock import dedupe_stockouts
from channelmix.schemas import AD_ORDERS_SCHEMA, STOCK_REPORTS_SCHEMA
from channelmix.sources.exports import read_ppc_workbooks, read_stockouts
from channelmix.streaming.changelog import read_log, run_to_end, write_batch

STOCK_SCHEMA = "marketplace string, asin string, year int, month string, out_of_stock_days double"
PPC_SCHEMA = "marketplace string, asin string, year int, month string, day int, ppc_orders double"


def _files(spark: SparkSession, landing: str, schema: str, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _run(stream: DataFrame, store, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def merge_stock_reports(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int = 8):
    """Merge newly landed inventory reports into the monthly stock-out
    table (smallest count per market, listing and month)."""
    stream = read_stockouts(_files(spark, landing, STOCK_REPORTS_SCHEMA, files_per_trigger))
    _run(stream, lambda batch, batch_id: write_batch(dedupe_stockouts(batch), table, batch_id), checkpoint)


def stockout_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged stock-out table; ``min`` makes merge order irrelevant."""
    return dedupe_stockouts(read_log(spark, table, STOCK_SCHEMA).drop("batch_id"))


def merge_ppc_workbooks(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int = 8):
    """Merge newly landed ad-order workbooks into the daily ad-order table."""
    stream = read_ppc_workbooks(_files(spark, landing, AD_ORDERS_SCHEMA, files_per_trigger))
    _run(stream, lambda batch, batch_id: write_batch(batch.select(*PPC_KEY).distinct(), table, batch_id), checkpoint)


def ppc_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged daily ad-order table; a restated day keeps both counts."""
    return read_log(spark, table, PPC_SCHEMA).select(*PPC_KEY).distinct()


def group_ppc_table(spark: SparkSession, table: str, asin_sku_map: DataFrame, sku_products: DataFrame) -> DataFrame:
    """Current ad-order totals per market, month, brand and product group, from the
    merged workbooks at ``table``.

    The daily rows are stored once each, so a total is an ordinary aggregate over
    them and no stream has to keep every row it has seen as state."""
    by_sku = ppc_by_sku(ppc_daily_table(spark, table), asin_sku_map)
    return ppc_by_product_group(enrich_product(by_sku, product_lookup(sku_products)))
