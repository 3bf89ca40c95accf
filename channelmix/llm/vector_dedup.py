"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors that point almost the same way project to almost the same place on any
line. Every table sorts the vectors along one random direction, and a vector
collides with those inside a window centred on it. A window on one line alone
holds a fixed share of all vectors, so its collisions would grow with the square
of their number; each table therefore first parts the vectors by the signs of
a few more projections, more of them as the vectors get more.

Pairs that collide in enough tables are verified by their exact cosine. The
number of tables and the count needed follow from the collision probability at
the similarity asked for and the recall to reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.llm.components import connected_components
from channelmix.llm.staging import stage, stage_measured

#: Half of a window, in standard deviations of the distance that two vectors at
#: the least similarity have on a random line.
WINDOW = 1.5


@dataclass(frozen=True)
class Plan:
    """Sign projections per table, tables, collisions needed, half window."""

    signs: int
    tables: int
    needed: int
    reach: float


def plan_tables(vectors: int, cosine: float, recall: float = 0.999, needed: int = 2) -> Plan:
    """Enough tables that a pair at ``cosine`` reaches the count ``needed``
    with probability ``recall``."""
    signs = max(2, round(math.log2(max(vectors, 1) / 48)))
    distance = math.sqrt(2 - 2 * cosine)
    hit = (1 - math.acos(cosine) / math.pi) ** signs * math.erf(WINDOW / math.sqrt(2))
    tables = needed

    def missed(n: int) -> float:
        return sum(math.comb(n, k) * hit**k * (1 - hit) ** (n - k) for k in range(needed))

    while missed(tables) > 1 - recall:
        tables += 1
    return Plan(signs, tables, needed, WINDOW * distance)


def _valid(vector: Column) -> Column:
    """Non-null, finite throughout and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _placed(nodes: DataFrame, plan: Plan, seed: int) -> DataFrame:
    """One row per vector and table: the part and window cell, and the place
    on the table's line."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(rows["vector"].to_list()).astype(float)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                lines = np.random.default_rng([seed, size]).standard_normal((size, plan.tables, plan.signs + 1))
                places = np.einsum("nd,dtk->ntk", vectors, lines, optimize=True)
                part = ((places[:, :, 1:] > 0) * (1 << np.arange(plan.signs))).sum(axis=2)
                place = places[:, :, 0]
                yield pd.DataFrame(
                    {
                        "node": np.repeat(rows["node"].to_numpy(), plan.tables),
                        "table": np.tile(np.arange(plan.tables) + size * 100_000, len(rows)),
                        "part": part.reshape(-1),
                        "cell": np.floor(place / plan.reach).astype(np.int64).reshape(-1),
                        "place": place.reshape(-1),
                    }
                )

    return nodes.select("node", "vector").mapInPandas(project, "node long, table long, part long, cell long, place double")


def colliding_pairs(nodes: DataFrame, plan: Plan, seed: int = 11) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes with enough window collisions."""
    placed = stage(_placed(nodes, plan, seed))
    left = placed.select("table", "part", "cell", F.col("node").alias("x"), F.col("place").alias("px"))
    # A window reaches over its own cell and the next: the other side stands in both.
    right = placed.select(
        "table", "part", F.explode(F.array(F.col("cell"), F.col("cell") + 1)).alias("cell"),
        F.col("cell").alias("home"), F.col("node").alias("y"), F.col("place").alias("py"),
    )
    inside = (F.abs(F.col("px") - F.col("py")) <= plan.reach) & ((F.col("cell") != F.col("home")) | (F.col("x") < F.col("y")))
    return (
        left.join(right, ["table", "part", "cell"])
        .where(inside)
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .agg(F.count(F.lit(1)).alias("collisions"))
        .where(F.col("collisions") >= plan.needed)
        .select("a", "b")
    )


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def near_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links reach) and ``kept``
    (whether that is the row's own id). Vectors that are null, zero, or hold a
    null or non-finite number link with nothing, and neither do vectors of
    different length. Equal vectors are linked and handled as one. Other columns
    are not read."""
    vector = F.col(embedding).cast("array<double>")
    rows = stage(
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"), vector.alias("vector")).withColumn(
            "node", F.when(_valid(F.col("vector")), F.xxhash64("vector"))
        )
    )
    nodes, seen = stage_measured(
        rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    )
    pairs = colliding_pairs(nodes, plan_tables(seen.get("rows", 0), cosine))
    scaled = nodes.withColumn("norm", F.sqrt(_dot(F.col("vector"), F.col("vector"))))
    one, other = (
        scaled.select(
            F.col("node").alias(end), F.col("vector").alias(f"vector_{end}"), F.col("norm").alias(f"norm_{end}"),
            F.col("copies").alias(f"copies_{end}"),
        )
        for end in "ab"
    )
    similarity = _dot(F.col("vector_a"), F.col("vector_b")) / (F.col("norm_a") * F.col("norm_b"))
    links = stage(
        pairs.join(one, "a").join(other, "b").where(similarity >= cosine).select("a", "b", "copies_a", "copies_b")
    )
    linked = (
        links.select(F.col("a").alias("node"), F.col("copies_b").alias("n"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("copies_a").alias("n")))
        .groupBy("node")
        .agg(F.sum("n").alias("others"))
    )
    groups = stage(
        nodes.select("node", "copies")
        .join(linked, "node", "left")
        .join(connected_components(links, "a", "b"), "node", "left")
        .select(
            "node",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("label"),
        )
    )
    labelled = rows.select("vec_id", "node").join(groups, "node", "left")
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("vec_id").alias("smallest"))
    return labelled.join(smallest, "label", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("smallest", "vec_id")).alias("kept"),
    )
