"""The nine inputs of an attribution run."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from channelmix.schemas import require_columns
from channelmix.sources.tables import load_table


@dataclass(frozen=True)
class Inputs:
    """Raw exports and input tabs, as read (nothing cleaned yet)."""

    order_lines: DataFrame
    ad_orders_daily: DataFrame
    stock_reports: DataFrame
    asin_sku_map: DataFrame
    sku_products: DataFrame
    price_rules: DataFrame
    promotions: DataFrame
    shopify_orders: DataFrame
    wholesale_orders: DataFrame

    @classmethod
    def names(cls) -> tuple[str, ...]:
        return tuple(f.name for f in fields(cls))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fallbacks: dict[str, str] | None = None) -> Inputs:
        """Read every input from ``folder`` (``<name>.parquet``) and check
        the required columns of all nine before any work is planned."""
        fallbacks = fallbacks or {}
        tables = {n: load_table(spark, folder, n, fallbacks.get(n)) for n in cls.names()}
        for name, df in tables.items():
            require_columns(df, name)
        return cls(**tables)

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in self.names()}
