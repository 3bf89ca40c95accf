"""Loading named input tables.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files). A table may also have a fallback location, such as a CSV export of
the same tab, used when the primary location does not exist.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.schemas import INPUT_TABS, REQUIRED_COLUMNS, missing_columns


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv") or path.endswith(".csv/"):
        return spark.read.csv(path, header=True, inferSchema=False, encoding="ISO-8859-1", escape='"')
    return spark.read.parquet(path)


def load_table(spark: SparkSession, folder: str, name: str, fallback: str | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; use ``fallback`` if it is absent."""
    try:
        return _read(spark, table_path(folder, name))
    except AnalysisException as err:
        if fallback is None or "PATH_NOT_FOUND" not in str(err):
            raise
    return _read(spark, fallback)


def input_table_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per input tab: its row count and the required columns it lacks.

    Counting is a distributed aggregate per tab; only the six counts reach
    the result.
    """
    parts = []
    for name in INPUT_TABS:
        df = tables[name]
        missing = missing_columns(df, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count"),
                F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.col("table_name").cast("string"), F.col("row_count").cast("bigint"), F.col("missing_columns")
    )


__all__ = ["REQUIRED_COLUMNS", "input_table_report", "load_table", "table_path"]
