"""A trie of conversations that begin with the same turns.

Conversations become paths of turn digests, and equal paths one weighted path.
The paths are sorted across the cluster, longer ones before their own prefixes, and
cut into shards of neighbours. So a first turn that a third of all conversations
share is spread over many tasks like any other.

Each shard packs its turns into a double array: turns get dense ids, and a node's
child by the turn ``c`` stands at ``base[node] + c``, where ``check`` names the node.
Walking all paths through it gives the nodes and their sums. Only nodes on a
shard's first and last path can stand in other shards too. Their sums are merged
globally, after taking off what the shard before has counted already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.llm.staging import discard, stage

#: Turns in a shard. A longer conversation is a shard of its own.
SHARD_TURNS = 100_000
#: Bytes of a turn's digest.
DIGEST = 16
#: Free slots tried for a node's children before they go to the end.
TRIES = 32

_FREE = -1


class DoubleArray:
    """``base`` and ``check`` arrays over turn ids from 0. Slot 0 is the root."""

    def __init__(self, slots: int):
        self.base = np.zeros(slots, np.int64)
        self.check = np.full(slots, _FREE)
        self.check[0] = 0
        self.first_free = 1
        self.end = 1

    def _room(self, slots: int) -> None:
        if slots > len(self.base):
            more = max(slots, 2 * len(self.base)) - len(self.base)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, _FREE))

    def place(self, node: int, turns: np.ndarray) -> None:
        """Give ``node`` a child for each of the ascending ``turns``."""
        self._room(self.end + int(turns[-1] - turns[0]) + 1)
        while self.check[self.first_free] != _FREE:
            self.first_free += 1
        slot = self.first_free
        if len(turns) > 1:
            steps = turns - turns[0]
            for _ in range(TRIES):
                if slot >= self.end or (self.check[slot + steps] == _FREE).all():
                    break
                slot += 1
            else:
                slot = self.end
            self.check[slot + steps] = node
        else:
            self.check[slot] = node
        self.base[node] = slot - turns[0]
        self.end = max(self.end, slot + int(turns[-1] - turns[0]) + 1)

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by each turn, or -1."""
        slots = self.base[nodes] + turns
        inside = (slots > 0) & (slots < len(self.check))
        slots = np.where(inside, slots, 0)
        return np.where(inside & (self.check[slots] == nodes), slots, -1)


def _neighbours(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def pack(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """The double array of sorted paths, and the node that each turn leads to.

    ``turns`` holds the ids of all paths in a row. Equal beginnings must be neighbours."""
    trie = DoubleArray(len(turns) + 2)
    reached = np.zeros(len(turns), np.int64)
    nodes, active, depth = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(active := active[lengths[active] > depth]):
        at = starts[active] + depth
        heads = _neighbours(nodes[active], turns[at])
        parents, children = nodes[active][heads], turns[at][heads]
        runs = _neighbours(parents)
        for a, b in zip(runs, np.append(runs[1:], len(parents))):
            trie.place(parents[a], np.sort(children[a:b]))
        nodes[active] = reached[at] = trie.step(nodes[active], turns[at])
        depth += 1
    return trie, reached


def _dense(digests: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Ids from 0 by first appearance, level by level, so that siblings get neighbouring ids."""
    order = np.argsort(depth, kind="stable")
    _, first, ids = np.unique(digests[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(digests), np.int64)
    out[order] = rank[ids]
    return out


NODE = (
    "shard long, key binary, parent_key binary, on_first boolean, depth long, path binary, smallest long, parent long, "
    "n_convs long, n_children long, n_leaves long, said long, kept long, own long, upto long"
)


def _shard_nodes(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of a shard. Those on its first or last path have a ``key``.

    ``said`` counts the characters from a node on of all its conversations,
    ``kept`` those of its distinct nodes, ``own`` its own, and ``upto`` those from the
    root to it."""
    paths = rows["path"].to_list()
    lengths = np.array([len(p) // DIGEST for p in paths])
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(paths)), lengths)
    depth = np.arange(lengths.sum()) - starts[owner] + 1
    chars = np.concatenate([np.asarray(c, np.int64) for c in rows["chars"]])
    weights, smallest = rows["n"].to_numpy(), rows["smallest"].to_numpy()
    turns = _dense(np.frombuffer(b"".join(paths), f"S{DIGEST}"), depth)
    trie, reached = pack(turns, starts, lengths)

    slots = len(trie.check)
    level, size, upto = np.zeros(slots, np.int64), np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    so_far = np.cumsum(chars)
    before = np.append(0, so_far)[starts]
    level[reached], size[reached], upto[reached] = depth, chars, so_far - before[owner]
    convs, said = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    np.add.at(convs, reached, weights[owner])
    total = np.append(so_far, 0)[starts + lengths - 1] - before if len(chars) else np.zeros(len(paths), np.int64)
    total[lengths == 0] = 0
    np.add.at(said, reached, weights[owner] * (total[owner] - upto[reached] + chars))
    convs[0], said[0] = weights.sum(), (weights * total).sum()
    least = np.full(slots, np.iinfo(np.int64).max)
    np.minimum.at(least, reached, smallest[owner])
    least[0] = smallest.min()

    nodes = np.append(0, np.unique(reached)).astype(np.int64)
    children = np.bincount(trie.check[nodes[1:]], minlength=slots)
    leaves, kept = (children == 0).astype(np.int64), size.copy()
    for below in np.split(nodes[np.argsort(-level[nodes], kind="stable")], _neighbours(np.sort(-level[nodes]))[1:]):
        if level[below[0]]:
            np.add.at(leaves, trie.check[below], leaves[below])
            np.add.at(kept, trie.check[below], kept[below])

    ends = np.full(slots, -1)
    ends[np.where(lengths > 0, np.append(reached, 0)[starts + lengths - 1], 0)] = np.arange(len(paths))
    keys: dict[int, bytes] = {}
    for path in (0, len(paths) - 1):
        digest = hashlib.sha256()
        keys[0] = digest.digest()
        for i in range(lengths[path]):
            digest.update(paths[path][i * DIGEST : (i + 1) * DIGEST])
            keys[int(reached[starts[path] + i])] = digest.digest()
    first = {0, *reached[: lengths[0]].tolist()}
    parents = trie.check[nodes]
    return pd.DataFrame(
        {
            "shard": shard,
            "key": [keys.get(n) for n in nodes.tolist()],
            "parent_key": [keys.get(p) if n else None for n, p in zip(nodes.tolist(), parents.tolist())],
            "on_first": [n in first for n in nodes.tolist()],
            "depth": level[nodes],
            "path": [paths[e] if e >= 0 else None for e in ends[nodes].tolist()],
            "smallest": least[nodes],
            "parent": least[parents],
            "n_convs": convs[nodes],
            "n_children": children[nodes],
            "n_leaves": leaves[nodes],
            "said": said[nodes],
            "kept": kept[nodes],
            "own": size[nodes],
            "upto": upto[nodes],
        }
    )


def _sharded_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a sorted partition into shards, numbered in the order of the paths."""
    shard, held, turns = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        sizes = np.cumsum(batch["path"].map(len).to_numpy() // DIGEST + 1)
        while len(batch):
            fits = max(int(np.searchsorted(sizes, SHARD_TURNS - turns, "right")), 0 if held else 1)
            if fits:
                held.append(batch.iloc[:fits])
                turns += int(sizes[fits - 1])
                batch, sizes = batch.iloc[fits:], sizes[fits:] - sizes[fits - 1]
            if len(batch):
                yield _shard_nodes(shard, pd.concat(held))
                shard, held, turns = shard + 1, [], 0
    if held:
        yield _shard_nodes(shard, pd.concat(held))


def _merge_shared(shared: DataFrame) -> DataFrame:
    """One row per node of several shards' edges, without double counts.

    A shard's first path repeats nodes of the shard before down to some depth.
    Those, and a path that ends there, have been counted as new once too often."""
    earliest = shared.groupBy("key").agg(F.min("shard").alias("earliest"))
    firsts = shared.where("on_first")
    repeated = firsts.join(earliest, "key").where("shard > earliest").groupBy("shard").agg(F.max(F.struct("depth", "upto")).alias("last"))
    longest = firsts.groupBy("shard").agg(F.max("depth").alias("length"))
    again = repeated.join(longest, "shard").select(
        "shard", F.col("last.depth").alias("last_depth"), F.col("last.upto").alias("last_upto"), (F.col("last.depth") == F.col("length")).alias("whole")
    )
    twice = F.col("on_first") & F.coalesce(F.col("depth") <= F.col("last_depth"), F.lit(False))
    less = lambda name, amount: F.sum(F.col(name) - F.when(twice, amount).otherwise(0)).alias(name)
    return (
        shared.join(again, "shard", "left")
        .groupBy("key")
        .agg(
            F.first("parent_key", True).alias("parent_key"),
            F.first("depth").alias("depth"),
            F.first("path", True).alias("path"),
            F.min("smallest").alias("smallest"),
            F.sum("n_convs").alias("n_convs"),
            less("n_children", (F.col("depth") < F.col("last_depth")).cast("long")),
            less("n_leaves", F.col("whole").cast("long")),
            F.sum("said").alias("said"),
            less("kept", F.col("last_upto") - F.col("upto") + F.col("own")),
        )
    )


def conversation_paths(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each conversation's ``path`` (16 bytes per turn, from a strong digest of role
    and text) and ``chars`` (the length of each text).

    Turns are ordered by number, null first, and equal numbers by digest. A null role
    or text counts as empty. Rows with a null conversation id are left out."""
    said = F.coalesce(F.col(text), F.lit(""))
    who = F.coalesce(F.col(role), F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(who).cast("string"), F.lit(":"), who, said), 256), 1, 2 * DIGEST)
    one = F.struct(F.col(turn).alias("turn"), digest.alias("digest"), F.length(said).cast("long").alias("chars"))
    ordered = turns.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(one)).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.chars").alias("chars"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations' ``conv_id``, ``path`` and ``chars``.

    Returns for each distinct beginning, the empty one included: ``conv_id`` (the
    smallest conversation that begins so), ``depth`` (its turns), ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at
    or below it), ``saved_chars`` (characters that conversations at or below it needn't
    store again) and ``path`` if conversations end there, else null.

    A null path is empty: its conversation belongs to the root. No conversations
    give no nodes."""
    empty = F.lit(b"").cast("binary")
    distinct = stage(
        paths.groupBy(F.coalesce("path", empty).alias("path")).agg(
            F.first("chars", True).alias("chars"), F.min("conv_id").alias("smallest"), F.count(F.lit(1)).alias("n")
        ).withColumn("chars", F.coalesce("chars", F.array().cast("array<long>")))
    )
    ordered = distinct.repartitionByRange(F.desc("path")).sortWithinPartitions(F.desc("path"))
    nodes = stage(ordered.mapInPandas(_sharded_nodes, NODE))
    edges = nodes.where("key is not null")
    merged = stage(_merge_shared(edges))
    ids = merged.select(F.col("key").alias("parent_key"), F.col("smallest").alias("parent"))
    # Each shard gets its own copy of the merged parents, so no parent's children meet in one task.
    parents = edges.select("shard", F.col("key").alias("parent_key")).join(ids, "parent_key")
    inner = nodes.where("key is null")
    columns = [
        F.col("smallest").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", (F.col("said") - F.col("kept")).alias("saved_chars"), "path",
    ]
    found = stage(
        inner.where("parent_key is null").select(*columns)
        .unionByName(inner.where("parent_key is not null").drop("parent").join(parents, ["shard", "parent_key"]).select(*columns))
        .unionByName(merged.join(ids, "parent_key", "left").select(*columns))
    )
    discard(distinct, nodes, merged)
    return found


def joined_ids(paths: DataFrame, width: int = 12) -> DataFrame:
    """The SHA-256 of the comma-joined ids, in ascending order, of the conversations
    that share a ``path``, as ``ends_sha256``.

    Ids are first joined in blocks of ``2**width``, so a path that very many
    conversations share reaches its task as few rows, read one after the other."""
    block = F.shiftright("conv_id", width)
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = paths.groupBy(F.coalesce("path", F.lit(b"").cast("binary")).alias("path"), block.alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, digest = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch["path"], batch["ids"]):
                if at == path:
                    digest.update(f",{ids}".encode())
                    continue
                if digest:
                    done.append((path, digest.hexdigest()))
                path, digest = at, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["path", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(path, digest.hexdigest())], columns=["path", "ends_sha256"])

    ordered = blocks.repartition("path").sortWithinPartitions("path", "block")
    return ordered.mapInPandas(digests, "path binary, ends_sha256 string")
