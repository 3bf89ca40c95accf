"""Exact Jaccard self-join of documents on their word n-grams.

Two sets with Jaccard similarity of at least ``t`` differ in few shingles.
The shingle universe is hashed into slots, so many of them that a linked pair
must agree in at least one slot: the pigeonhole principle. Documents are
compared only if they share a slot's content.

* **Size bands.** The number of slots follows the set size. A document is
  indexed in its own band and, if a smaller partner may lie there, in the
  band below.
* **Units.** A unit is one slot that must match exactly (one key), or two
  slots of which one shingle may differ (the one-deletion neighbourhood: a
  key for the whole subset and one without each shingle). Both cover the
  same number of differences per slot. ``allocate`` takes the cheaper form for
  each band from the number of sets in it: subsets of several shingles are
  cheapest as they are, but small ones, which a low similarity leads to, match
  by chance in a large corpus, and then the wider units cost less.
* **Common shingles.** A few slots more than the pigeonhole needs let a
  document leave out slots that hold nothing but boilerplate. Which shingles
  are common comes from a small sample; it changes the work, not the result.
* **Candidate families.** Key rows are sorted by key over the cluster; rows
  with equal keys are linked to the first of them, and the connected
  components of those links are families. No pair outside a family can link.
* **Verification.** Each family's shingle sets are compared exactly. A large
  family is cut into tiles, so no task holds more than a bounded number of
  shingles, and a tile returns a spanning forest of its links, not its pairs.

Documents with equal sets are one node throughout: copies cost one row each.
Nodes and shingles are 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.llm.components import connected_components
from channelmix.llm.staging import scratch, small_side, stage, stage_measured
from channelmix.llm.words import mix, shingle_set

#: Ratio of the largest to the smallest set size of a band.
BAND_RATIO = 1.5
#: Assumed share of shingles that two unrelated documents of a band have in
#: common; it sets how fast chance matches fade with the subsets' size.
SHARED = 0.05
#: Documents looked at for common shingles, and how many of those are kept.
COMMON_SAMPLE, COMMON_MOST = 5000, 500_000
#: Shingles of one side of a verification tile.
TILE_SHINGLES = 400_000


@dataclass(frozen=True)
class Threshold:
    """Jaccard similarity of at least ``num / den``, in whole numbers."""

    num: int
    den: int

    def differences(self, smaller: int) -> int:
        """Most shingles in which a set of this size and a larger or equal
        one can differ while they are linked."""
        return smaller * (self.den - self.num) // self.num

    def least_partner(self, size: int) -> int:
        """Smallest set that can link with one of this size."""
        return -(-size * self.num // self.den)


def band_starts(largest: int) -> np.ndarray:
    """Smallest set size of each band, up to a band above ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_RATIO)))
    return np.array(starts)


def allocate(slots: int, size: int, sets: int) -> bool:
    """Whether pairs of slots with one-deletion neighbourhoods are cheaper
    than single exact slots for a band of ``sets`` sets of about ``size``.

    The cost is the rows of the index: the keys, and a link for each key that
    another set is expected to have by chance. A key has one link at most,
    however many sets share it."""
    held = size / slots
    exact = 2 * (1 + min(1, sets * SHARED**held))
    deletion = (2 * held + 1) * (1 + min(1, sets * SHARED ** (2 * held)))
    return deletion < exact


@dataclass(frozen=True)
class Division:
    """How a band's shingles are divided: slots, how many of them the
    pigeonhole doesn't need, and whether pairs of slots allow a deletion.

    With ``spare`` slots more than needed, a document may leave out as many
    weak ones: those that are empty or hold only shingles known to be common.
    Many unrelated documents would share their keys."""

    slots: int
    spare: int
    deletion: bool


def divide(smallest: int, errors: int, sets: int) -> Division:
    """The division for sets from ``smallest`` on that may differ in
    ``errors`` shingles, with spare slots for those that are likely to be weak."""
    if not errors:
        return Division(1, 0, False)
    empty = errors * math.exp(-smallest / (errors + 1))
    spare = 1 + math.ceil(empty + 4 * math.sqrt(empty) + errors / 25)
    slots = errors + 1 + spare
    return Division(slots, spare, allocate(slots, smallest, sets))


def set_keys(shingles: np.ndarray, band: int, division: Division, common: np.ndarray) -> np.ndarray:
    """Index keys of one shingle set under one band's division. ``common``
    holds sorted shingles that many documents share; it only saves work."""
    slots, deletion = division.slots, division.deletion
    salt = np.uint64(band * 1_000_003 + 17)
    mixed = mix(shingles ^ mix(np.array([salt]))[0])
    slot = (mixed >> np.uint64(33)).astype(np.int64) % slots
    paired = slots // 2 * 2 if deletion else 0
    unit = np.where(slot < paired, slot // 2, slot + slots)
    units = np.concatenate([np.arange(paired // 2), np.arange(paired, slots) + slots])
    order = np.argsort(unit, kind="stable")
    unit, mixed = unit[order], mixed[order]
    at = np.searchsorted(common, shingles)
    rare = (np.append(common, np.uint64(0))[at] != shingles)[order]
    starts = np.searchsorted(unit, units)
    counts = np.searchsorted(unit, units, side="right") - starts
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed, dtype=np.uint64)])
    sums = total[starts + counts] - total[starts]
    tags = mix(units.astype(np.uint64) + salt * np.uint64(1 << 32))
    held = np.concatenate([[0], np.cumsum(rare)])
    weak = (units >= slots) & (held[starts + counts] == held[starts])
    if weak.sum() > division.spare:
        weak &= counts == 0
    keep = ~weak if weak.sum() <= division.spare else np.ones(len(units), bool)
    keys = [mix(sums + tags)[keep]]
    if paired:
        of = np.searchsorted(units, unit)
        near = unit < slots
        keys.append(np.unique(mix(sums[of] - mixed + tags[of])[near]))
    return np.concatenate(keys)


def _node(shingles: np.ndarray) -> int:
    """The id of a shingle set: equal sets, and only those, share it."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).astype(np.int64)[0])


def shingle_counts(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """One row per document: ``doc``, ``n_shingles`` and ``node`` (null for
    a text without words)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc": batch["doc"],
                    "n_shingles": [len(s) for s in sets],
                    "node": pd.array([_node(s) if len(s) else None for s in sets], dtype="Int64"),
                }
            )

    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    return source.mapInPandas(count, "doc long, n_shingles long, node long")


def common_shingles(docs: DataFrame, text: str, size: int, rows: int) -> np.ndarray:
    """Shingles found in three or more of about ``COMMON_SAMPLE`` documents,
    the most frequent ``COMMON_MOST`` of them, sorted."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            yield pd.DataFrame({"shingle": np.concatenate([np.zeros(0, np.uint64), *sets]).astype(np.int64)})

    drawn = F.pmod(F.xxhash64(text), F.lit(max(1, rows // COMMON_SAMPLE))) == 0
    texts = docs.where(drawn).select(F.col(text).alias("text")).distinct()
    counts = texts.mapInPandas(spread, "shingle long").groupBy("shingle").count().where("count >= 3")
    found = counts.orderBy(F.desc("count"), "shingle").limit(COMMON_MOST).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().astype(np.uint64))


def _key_rows(docs: DataFrame, text: str, size: int, limit: Threshold, band_sets: dict[int, int], largest: int):
    common = common_shingles(docs, text, size, sum(band_sets.values()))
    shared = docs.sparkSession.sparkContext.broadcast(common)
    starts = band_starts(largest)
    plan = [
        divide(int(start), limit.differences(int(after) - 1), band_sets.get(band, 0))
        for band, (start, after) in enumerate(zip(starts, starts[1:]))
    ]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()  # copies in one task are indexed once
        for batch in batches:
            keys, nodes = [], []
            for text_ in batch["text"]:
                shingles = shingle_set(text_, size)
                if not len(shingles) or (node := _node(shingles)) in done:
                    continue
                done.add(node)
                band = int(np.searchsorted(starts, len(shingles), side="right")) - 1
                lowest = int(np.searchsorted(starts, limit.least_partner(len(shingles)), side="right")) - 1
                for b in range(lowest, band + 1):
                    keys.append(set_keys(shingles, b, plan[b], shared.value).astype(np.int64))
                    nodes.append(np.full(len(keys[-1]), node))
            if keys:
                yield pd.DataFrame({"key": np.concatenate(keys), "node": np.concatenate(nodes)})

    return docs.select(F.col(text).alias("text")).mapInPandas(index, "key long, node long")


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each row of a sorted partition to the first with its key. The
    first and last keys also go out as ends (``other`` null), since their
    rows may go on in the next partition."""
    key = first = None
    for batch in batches:
        keys, nodes = batch["key"].to_numpy(), batch["node"].to_numpy()
        if not len(keys):
            continue
        new = np.concatenate([[key is None or keys[0] != key], keys[1:] != keys[:-1]])
        at = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        heads = np.where(at < 0, first if first is not None else 0, nodes[at])
        linked = heads != nodes
        yield pd.DataFrame({"key": keys[linked], "node": nodes[linked], "other": pd.array(heads[linked], dtype="Int64")})
        if key is None:
            yield pd.DataFrame({"key": keys[:1], "node": nodes[:1], "other": pd.array([None], dtype="Int64")})
        key, first = keys[-1], heads[-1]
    if key is not None:
        yield pd.DataFrame({"key": [key], "node": [first], "other": pd.array([None], dtype="Int64")})


def _candidate_links(keys: DataFrame) -> DataFrame:
    """Links that join all nodes sharing a key. Sorting by key and node over
    the cluster also splits a key that most rows have. Spark reads the rows
    twice for that, which takes less room than storing them."""
    found = stage(
        keys.repartitionByRange("key", "node")
        .sortWithinPartitions("key", "node")
        .mapInPandas(_neighbours, "key long, node long, other long")
    )
    ends = found.where("other is null").select("key", "node")
    heads = ends.groupBy("key").agg(F.min("node").alias("other"))
    across = ends.join(heads, "key").where("node != other").select("node", "other")
    return found.where("other is not null").select("node", "other").unionByName(across).distinct()


def spanning_links(sets: list[np.ndarray], limit: Threshold) -> Iterator[tuple[int, int]]:
    """Pairs of positions that connect exactly those of ``sets`` which the
    links of similarity ``limit`` connect. Shared shingles are counted through
    an inverted index, so sets without a common shingle cost nothing."""
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, holders = tokens[order], owner[order]
    head = np.maximum.accumulate(np.where(np.concatenate([[True], tokens[1:] != tokens[:-1]]), np.arange(len(tokens)), 0))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    ends = np.cumsum(sizes)
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in range(1, len(sets)):
        at = place[ends[i] - sizes[i] : ends[i]]
        earlier = at - head[at]
        offsets = np.arange(earlier.sum()) - np.repeat(np.cumsum(earlier) - earlier, earlier)
        common = np.bincount(holders[np.repeat(head[at], earlier) + offsets], minlength=1)
        others = np.flatnonzero(common)
        common = common[others]
        near = others[limit.den * common >= limit.num * (sizes[i] + sizes[others] - common)]
        for j in near.tolist():
            if (a := root(j)) != (b := root(i)):
                parent[max(a, b)] = min(a, b)
                yield i, j


def _tiles(members: DataFrame, total: int) -> DataFrame:
    """Give each member of a family its tiles. Families below the tile size
    share tiles; larger ones get a tile for each pair of their blocks."""
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("blocks"))
    shared = max(1, -(-total // TILE_SHINGLES))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    spread = (
        members.join(sizes, "family")
        .withColumn("block", block)
        .withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    large = F.col("blocks") > 1
    return spread.select(
        "doc",
        "node",
        "family",
        F.when(large, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(shared))).alias("tile"),
        F.least("block", "against").alias("row"),
        F.greatest("block", "against").alias("column"),
    )


def similar_sets(
    docs: DataFrame, counts: DataFrame, doc_id: str, text: str, size: int, limit: Threshold
) -> DataFrame:
    """Links (``node``, ``other``) that connect all similar shingle sets.
    ``counts`` is the stored result of ``shingle_counts``."""
    nodes = counts.where("node is not null").groupBy("node").agg(
        F.min("n_shingles").alias("n_shingles"), F.min("doc").alias("doc")
    )
    largest = counts.agg(F.max("n_shingles")).first()[0] or 0
    starts = band_starts(largest)
    band = F.expr(f"size(filter(array({','.join(map(str, starts))}), s -> s <= n_shingles)) - 1")
    band_sets = {r["band"]: r["count"] for r in nodes.groupBy(band.alias("band")).count().collect()}
    candidates = _candidate_links(_key_rows(docs, text, size, limit, band_sets, largest))
    families = connected_components(candidates, "node", "other")
    heads = families.select(F.col("component").alias("node"), "component").distinct()
    members, seen = stage_measured(
        families.unionByName(heads).join(nodes, "node").withColumnRenamed("component", "family"),
        F.sum("n_shingles").alias("total"),
    )
    placed = _tiles(members, seen.get("total") or 0)

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            same = [len(s) > 0 and _node(s) == node for s, node in zip(sets, batch["node"])]
            yield pd.DataFrame({"node": batch["node"], "shingles": [s.tobytes() for s in sets]})[same]

    def verify(tile: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, family in tile.drop_duplicates(["family", "node"]).groupby("family"):
            ids = family["node"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in family["shingles"]]
            links += [(ids[i], ids[j]) for i, j in spanning_links(sets, limit)]
        return pd.DataFrame(links, columns=["node", "other"], dtype="int64")

    wanted = small_side(members.select("doc", "node"), seen.get("rows", 0))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).join(wanted, "doc")
    sets = stage(texts.mapInPandas(collect, "node long, shingles binary").dropDuplicates(["node"]))
    return (
        placed.join(sets, "node")
        .groupBy("tile", "row", "column")
        .applyInPandas(verify, "node long, other long")
    )


def ngram_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3, num: int = 9, den: int = 10
) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their
    ``size``-word shingles, at least ``num / den``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links can reach. Texts that are
    null or without words have no shingles and only reach themselves. Rows
    with equal texts, repeated ids included, are linked. Other columns of
    ``docs`` are not read."""
    limit = Threshold(num, den)
    with scratch() as keep:
        counts = stage(shingle_counts(docs, doc_id, text, size))
        links = similar_sets(docs, counts, doc_id, text, size, limit)
        roots = connected_components(links, "node", "other")
        labelled = keep(
            stage(counts.join(roots, "node", "left").select("doc", "n_shingles", F.coalesce("component", "node").alias("label")))
        )
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc").alias("smallest"))
    return labelled.join(smallest, "label", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("smallest", "doc").alias("component_id")
    )
