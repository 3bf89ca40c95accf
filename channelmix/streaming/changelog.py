"""A folder of micro-batch outputs, one sub-folder per batch id."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch; a retry of the same batch replaces it.

    ``partition_by`` adds sub-folders so later lookups by those columns read
    only the matching folders."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all batches, with ``batch_id``; empty before the first."""
    schema = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
