"""The prefix trie, benchmark passages and hard negatives against plain versions.

All turns, texts and vectors here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelmix.llm import benchmark_passages, hard_negatives, prefix_trie
from channelmix.llm.benchmark_passages import Searcher, find_passages
from channelmix.llm.hard_negatives import mine_negatives, score_bounds
from channelmix.llm.prefix_trie import DoubleArray, conversation_paths, joined_ids

TURNS = "conv_id long, turn long, role string, text string, path string, shard int"


def test_double_array_holds_exactly_the_placed_children():
    rng = np.random.default_rng(3)
    trie, nodes, children = DoubleArray(2), [0], {}
    for _ in range(300):
        node = nodes.pop(0)
        turns = np.unique(rng.integers(0, 500, rng.integers(1, 9)))
        trie.place(node, turns)
        slots = trie.step(np.full(len(turns), node), turns)
        assert (slots > 0).all()
        nodes += slots.tolist()
        children[node] = dict(zip(turns.tolist(), slots.tolist()))
    slots = [s for c in children.values() for s in c.values()]
    assert len(set(slots)) == len(slots)
    for node, held in children.items():
        found = trie.step(np.full(500, node), np.arange(500))
        assert [i for i in range(500) if found[i] >= 0] == sorted(held)


def plain_trie(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    out = set()
    for p, ids in members.items():
        children = [q for q in below[p] if len(q) == len(p) + 1]
        leaves = [q for q in below[p] if len(below[q]) == 1]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q)
        ends = sorted(i for i in ids if len(said[i]) == len(p))
        out.add((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children), len(leaves), saved, tuple(ends)))
    return out


@pytest.mark.parametrize("shard_turns", [7, 100_000])
def test_trie_equals_plain_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(5)
    openings = [[("system", "s" * 40), ("user", "hello")], [("user", "hi"), ("", ""), ("user", "häßlich 漢字")]]
    said = {}
    for conv in range(90):
        turns = [("user", rng.choice("abc")) for _ in range(rng.randrange(6))]
        said[conv * 5003 - 1000] = (rng.choice(openings)[: rng.randrange(4)] if conv % 3 else []) + turns
    said |= {i: list(openings[0]) for i in range(100_000, 100_060)}  # one conversation, many times
    rows = [(c, i if i else None, r or None, t or None, "x", 1) for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x", 1))
    paths = conversation_paths(spark.createDataFrame(rows, TURNS).repartition(4))
    silent = spark.createDataFrame([(c,) for c, turns in said.items() if not turns], "conv_id long")
    paths = paths.unionByName(silent, allowMissingColumns=True)
    digests = {r.path: r.ends_sha256 for r in joined_ids(paths, width=3).collect()}
    expected = plain_trie(said)
    named = {hashlib.sha256(",".join(map(str, e[-1])).encode()).hexdigest(): e[-1] for e in expected}
    got = [
        (n.conv_id, n.depth, n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_chars, named[digests[n.path]] if n.path is not None else ())
        for n in prefix_trie.prefix_trie(paths).collect()
    ]
    assert len(got) == len(expected) and set(got) == expected


def test_trie_of_an_empty_table(spark):
    paths = conversation_paths(spark.createDataFrame([], TURNS))
    assert prefix_trie.prefix_trie(paths).count() == 0
    assert joined_ids(paths).count() == 0


def plain_passages(text: str | None, items: list[tuple]) -> tuple:
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for item_id, item in items:
        tests = cut(item)
        size = min(10, len(tests))
        for i in range(len(tests) - size + 1 if tests else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == tests[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def passages_and_items() -> tuple[list, list]:
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)] + ["Über", "漢字"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, line(rng.choice([3, 9, 10, 11, 30]))) for i in range(12)]
    items += [(50, "one"), (51, "a a " * 20), (52, items[4][1]), (None, items[5][1]), (53, ""), (54, None), (55, "?!"), (50, "two, three")]
    texts = [None, "", "!!", "ONE", "a " * 45, line(400)]
    texts += [f"{line(20)}. {items[i][1].upper()}-{line(rng.randrange(12))} {items[i + 1][1]}" for i in range(10)] + [items[3][1]] * 3
    return items, texts


@pytest.mark.parametrize("options", [{}, {"item_bytes": 300}])
def test_passages_equal_plain_search(spark, options):
    items, texts = passages_and_items()
    # A column named like the result, and names used inside, must not matter.
    docs = spark.createDataFrame([(i % 4, t, i, "x") for i, t in enumerate(texts)], "id long, text string, number long, passages string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = find_passages(docs, tests, **options).collect()
    assert sorted(r.number for r in rows) == list(range(len(texts)))
    for r in rows:
        spans = [(s.start, s.stop) for s in r.passages.spans]
        assert spans == sorted(spans) and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
        assert (r.passages.n_words, sum(b - a for a, b in spans), r.passages.items) == plain_passages(texts[r.number], items)


def test_passages_across_the_cuts_of_long_texts(monkeypatch):
    items, texts = passages_and_items()
    searcher = Searcher([(None if i is None else str(i), t) for i, t in items])
    whole = [searcher.search(t) for t in texts]
    monkeypatch.setattr(benchmark_passages, "PIECE", 17)
    assert [searcher.search(t) for t in texts] == whole


def test_passages_of_empty_tables(spark):
    docs, tests = spark.createDataFrame([("a b",)], "text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert find_passages(docs.limit(0), tests).count() == 0
    assert find_passages(docs, tests.limit(0)).first().passages.asDict() == {"n_words": 2, "spans": [], "items": []}


def plain_negatives(rows: list[tuple], anchors: set[int], scale: int = 256) -> set[tuple]:
    used = [(i, lab, np.floor(np.array(v, float) * scale).astype(int)) for i, v, lab in rows
            if i is not None and lab is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, lab, v in (u for u in used if u[0] in anchors):
        scored = sorted((-int(v @ w), j, other) for j, other, w in used if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == lab][:5]:
            fits = [s for s in scored if s[2] != lab and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out |= {(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits)}
    return out


def test_negatives_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((5, 6))
    rows = [(i, (centres[rng.integers(5)] + 0.4 * rng.standard_normal(6)).tolist(), int(rng.integers(3))) for i in range(900)]
    rows += [(1000 + i, rows[20][1], i % 2) for i in range(400)]  # ties: one vector many times
    rows += [(2000, None, 1), (2010, [1.0, None, 2.0], 1), (2020, [float("nan")] * 6, 1), (2030, [0.0] * 6, 1), (None, rows[0][1], 1)]
    rows += [(2040 + i, [1.0 + i, 2.0], i % 2) for i in range(8)] + [(2060, rows[1][1], None), (2070, [-1.0] * 6, 2), (2080, [], 1)]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<double>, label int, seek string, rank int")
    got = [tuple(r) for r in mine_negatives(vectors.repartition(5), F.col("vec_id") % 10 == 0).collect()]
    expected = plain_negatives(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    assert len(got) == len(expected) and set(got) == expected
    assert mine_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_negatives_in_several_blocks_of_anchors(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(i, rng.standard_normal(4).tolist(), i % 3) for i in range(120)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    assert {tuple(r) for r in mine_negatives(vectors, F.col("vec_id") % 4 == 0).collect()} == plain_negatives(rows, set(range(0, 120, 4)))


def test_scores_lie_between_their_bounds():
    rng = np.random.default_rng(7)
    lines = rng.standard_normal((4, 5))
    angle = lambda v: np.arccos(np.clip(v @ lines.T / np.linalg.norm(v, axis=1)[:, None] / np.linalg.norm(lines, axis=1), -1, 1))
    for _ in range(50):
        near = np.floor(100 * (rng.standard_normal(5) + rng.uniform(0, 0.5) * rng.standard_normal((20, 5))))
        anchors = np.floor(100 * rng.standard_normal((30, 5)))
        low, high = score_bounds(near, angle(near), anchors, angle(anchors))
        scores = anchors @ near.T
        assert (scores.min(axis=1) >= low).all() and (scores.max(axis=1) <= high).all()
