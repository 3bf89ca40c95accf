"""Hard negatives for training embedding models, by integer inner products.

A hard negative of an anchor and one of its positives is a row of another label
that scores close to the positive, but not so close that it may be a positive
itself. Scores are inner products of vectors rounded down to integers, so they
are exact and equal on every machine.

Every row's angles to a few reference directions are stored. Two vectors can't
be closer in angle than their angles to a reference differ, nor further apart
than these add up to. That bounds their cosine, and with their norms their score.
Rows are handled in small groups that point alike: a group is scored for an
anchor only if its bounds meet the range of scores that the anchor still seeks.

Anchors are searched in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmix.llm.staging import discard, stage, stage_measured

#: Anchors searched in one pass over the rows, on average. They are sent to
#: every task with their vectors, a few MB at most.
ANCHORS = 2048
#: Reference directions.
REFERENCES = 16
#: Rows that share one pair of bounds.
GROUP = 256
#: Found rows a task holds before it drops those that can't be among the best.
HELD = 200_000
#: Share of a score's largest size by which bounds are widened against rounding.
MARGIN = 1e-6

_LEAST, _MOST = -(2**62), 2**62


@dataclass(frozen=True)
class Search:
    """What to find: for each seek ``i``, the ``keep`` best rows that score
    ``low[i]`` to ``high[i]`` with the anchor ``anchor[i]``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keep: int
    same_label: bool


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles between each row of both; a zero vector is at a right angle to all."""
    sizes = np.outer(np.linalg.norm(vectors, axis=1), np.linalg.norm(directions, axis=1))
    return np.arccos(np.clip(np.divide(vectors @ directions.T, sizes, out=np.zeros_like(sizes), where=sizes > 0), -1, 1))


def score_bounds(vectors: np.ndarray, angles: np.ndarray, anchors: np.ndarray, anchor_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest score any of ``vectors`` can have with each anchor."""
    nearest, furthest = angles.min(axis=0), angles.max(axis=0)
    apart = np.maximum(nearest - anchor_angles, anchor_angles - furthest).max(axis=1).clip(0)
    reach = np.minimum(anchor_angles + furthest, 2 * math.pi - anchor_angles - nearest).min(axis=1).clip(0, math.pi)
    norms, own = np.linalg.norm(vectors, axis=1), np.linalg.norm(anchors, axis=1)
    # A zero vector has no angle, but its score 0 lies between any bounds taken with norm 0.
    most, least = np.cos(apart), np.cos(reach)
    high = own * np.where(most > 0, norms.max(), norms.min()) * most
    low = own * np.where(least > 0, norms.min(), norms.max()) * least
    slack = MARGIN * own * norms.max() + MARGIN
    return low - slack, high + slack


class _Best:
    """The ``keep`` best rows of each seek so far: highest score, then smallest id."""

    def __init__(self, seeks: int, keep: int):
        self.keep = keep
        self.found = [np.zeros(0, np.int64)] * 3
        self.pending: list[tuple[np.ndarray, ...]] = []
        self.held = 0
        self.worst = np.full(seeks, _LEAST)
        self.worst_id = np.full(seeks, _MOST)

    def add(self, seek: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        self.pending.append((seek, score.astype(np.int64), row))
        self.held += len(seek)
        if self.held > HELD:
            self.settle()

    def settle(self) -> None:
        seek, score, row = (np.concatenate(part) for part in zip(self.found, *self.pending))
        order = np.lexsort((row, -score, seek))
        seek, score, row = seek[order], score[order], row[order]
        rank = np.arange(len(seek)) - np.searchsorted(seek, seek)
        last = rank == self.keep - 1
        self.worst[seek[last]], self.worst_id[seek[last]] = score[last], row[last]
        kept = rank < self.keep
        self.found, self.pending, self.held = [seek[kept], score[kept], row[kept]], [], 0


def _search_group(search: Search, best: _Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, angles: np.ndarray) -> None:
    least, most = score_bounds(vectors, angles, search.vectors, search.angles)
    sought = (most[search.anchor] >= np.maximum(search.low, best.worst)) & (least[search.anchor] <= search.high)
    seeks = np.flatnonzero(sought)
    if not len(seeks):
        return
    anchors, place = np.unique(search.anchor[seeks], return_inverse=True)
    wanted, rows = search.vectors[anchors], vectors
    if np.abs(wanted).max() * np.abs(rows).max() * rows.shape[1] >= 2**53:  # beyond exact doubles
        wanted, rows = wanted.astype(np.int64), rows.astype(np.int64)
    scores = wanted @ rows.T
    fits = search.labels[anchors][:, None] == labels if search.same_label else search.labels[anchors][:, None] != labels
    fits &= search.ids[anchors][:, None] != ids
    score = scores[place]
    worst = best.worst[seeks][:, None]
    better = (score > worst) | ((score == worst) & (ids < best.worst_id[seeks][:, None]))
    better &= fits[place] & (score >= search.low[seeks][:, None]) & (score <= search.high[seeks][:, None])
    seek, row = np.nonzero(better)
    best.add(seeks[seek], score[seek, row], ids[row])


def _find(rows: DataFrame, search: Search) -> DataFrame:
    """The best rows of every seek: ``seek``, ``score``, ``row_id``, ``rank``."""
    sent = rows.sparkSession.sparkContext.broadcast(search)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = sent.value
        best = _Best(len(wanted.anchor), wanted.keep)
        for batch in batches:
            batch = batch[batch["vector"].map(len) == wanted.vectors.shape[1]]
            if batch.empty:
                continue
            ids, labels = batch["row_id"].to_numpy(), batch["label"].to_numpy()
            vectors, angles = np.stack(batch["vector"].to_list()), np.stack(batch["angles"].to_list())
            order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
            for start in range(0, len(order), GROUP):
                group = order[start : start + GROUP]
                _search_group(wanted, best, ids[group], labels[group], vectors[group], angles[group])
        best.settle()
        yield pd.DataFrame(dict(zip(("seek", "score", "row_id"), best.found)))

    found = rows.mapInPandas(scan, "seek long, score long, row_id long")
    order = Window.partitionBy("seek").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.keep)


def _measured(rows: DataFrame) -> DataFrame:
    """Rows with their angles to reference directions: a few of the rows
    themselves, so that groups of like vectors have one close by."""
    sample = rows.orderBy(F.xxhash64("row_id"), "row_id").limit(REFERENCES).select("vector").collect()
    directions = [np.array(r.vector, float) for r in sample]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                # References of another length tell nothing: every angle is alike.
                lines = np.stack([d if len(d) == size else np.zeros(size) for d in directions])
                yield part.assign(angles=list(_angles(np.stack(part["vector"].to_list()), lines)))

    return rows.mapInPandas(measure, "row_id long, label long, vector array<double>, is_anchor boolean, angles array<double>")


def _mine(rows: DataFrame, anchors: list, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    """Search all rows for a block of anchors with vectors of one length."""
    ids = np.array([a.row_id for a in anchors])
    labels = np.array([a.label for a in anchors])
    vectors = np.array([a.vector for a in anchors], float).reshape(len(anchors), -1)
    angles = np.array([a.angles for a in anchors], float)
    seeks = np.arange(len(anchors))
    free = np.full(len(anchors), _MOST)
    nearest = Search(ids, labels, vectors, angles, seeks, -free, free, positives, True)
    found = sorted(_find(rows, nearest).collect(), key=lambda r: (r.seek, r.rank))
    owner = np.array([r.seek for r in found], np.int64)
    low = np.array([-(-percent[0] * r.score // 100) for r in found], np.int64)
    high = np.array([percent[1] * r.score // 100 for r in found], np.int64)
    pairs = [(i, int(ids[r.seek]), r.row_id, r.score) for i, r in enumerate(found)]
    named = rows.sparkSession.createDataFrame(pairs, "seek long, anchor_id long, positive_id long, positive_score long")
    hard = _find(rows, Search(ids, labels, vectors, angles, owner, low, high, negatives, False))
    return hard.join(F.broadcast(named), "seek").select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_negatives(
    vectors: DataFrame,
    anchors: Column,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same
    label, the best ``negatives`` rows of other labels that score ``percent``
    of the positive's score.

    ``anchors`` is a condition on the rows. Components are multiplied by
    ``scale`` and rounded down; scores must fit a long. Equal scores go by the
    smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label or vector is null or the vector holds
    a null or non-finite number. Vectors are compared with those of their own
    length. Rows that repeat an id are never partners of each other; of repeated
    anchors the smallest row counts. A positive of negative score has no
    negatives. Other columns are not read. No rows give no result."""
    x = F.col(embedding).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(x) > 0)
    used = vectors.where(valid).select(
        F.col(vec_id).cast("long").alias("row_id"),
        F.col(label).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )
    rows = stage(_measured(used))
    first = F.min(F.struct("label", "vector", "angles")).alias("row")
    seekers, seen = stage_measured(rows.where("is_anchor").groupBy("row_id").agg(first).select("row_id", "row.*"))
    blocks = math.ceil(seen.get("rows", 0) / ANCHORS)
    parts = []
    for block in range(blocks):
        chosen = seekers.where(F.pmod(F.xxhash64("row_id"), F.lit(blocks)) == block).collect()
        for size in sorted({len(a.vector) for a in chosen}):
            parts.append(stage(_mine(rows, [a for a in chosen if len(a.vector) == size], positives, negatives, percent)))
    discard(rows, seekers)
    if not parts:
        shape = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], shape)
    return reduce(DataFrame.unionByName, parts)
