"""Connected components of a link table, as repeated Spark joins.

The union-find is distributed: every pass first hooks each node's larger
neighbours to its smallest neighbour, then each node's smaller neighbours
likewise, until the links form stars. The number of passes grows with the
logarithm of the longest chain, and no pass creates more links than it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.llm.staging import discard, stage_measured

def _hook_larger(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    low = ends.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return (
        ends.where("other > node").join(low, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo"))
    )


def _hook_smaller(links: DataFrame) -> DataFrame:
    low = links.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = links.join(low, "hi").where("lo > low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return low.select("hi", F.col("low").alias("lo")).unionByName(moved).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (``node``, ``component``) for every node that is linked with a
    smaller one; ``component`` is the smallest node it can reach.

    ``links`` holds two columns of node ids (long) in any order; self-links
    and rows with a null end count as no link. Nodes without a row in the
    result are the smallest of their own component. No links: no rows."""
    a, b = F.col(left), F.col(right)
    shape = F.bit_xor(F.xxhash64("hi", "lo")).alias("shape")
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), (a != b).alias("differ"))
    current, seen = stage_measured(pairs.where("differ").select("hi", "lo").distinct(), shape)
    while seen.get("rows"):
        last, before = current, (seen["rows"], seen["shape"])
        current, seen = stage_measured(_hook_smaller(_hook_larger(last)), shape)
        discard(last)
        if (seen["rows"], seen["shape"]) == before:
            break
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
