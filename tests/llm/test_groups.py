"""Components, near copies, lines and vectors against all-pairs versions."""

import random
import re

import numpy as np
import pytest

from channelmix.llm import line_dedup
from channelmix.llm.components import connected_components
from channelmix.llm.line_dedup import dedup_lines
from channelmix.llm.ngram_join import Threshold, divide, ngram_components, set_keys, spanning_links
from channelmix.llm.vector_dedup import near_vectors
from tests.llm.brute import Groups, jaccard


def edited(rng: random.Random, words: list[str], share: float) -> list[str]:
    return [f"x{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def copies(rng: random.Random, families: int, length: int) -> list[str]:
    out = []
    for _ in range(families):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(1, length))]
        out += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.01, 0.02, 0.04, 0.1)]
    return out


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 200 + i) for i in range(30)] + [(5, 5), (None, 3)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    groups = Groups(400)
    for a, b in links:
        if a is not None:
            groups.link(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert all(got.get(i, i) == groups.root(i) for i in range(400))
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("num,den,size", [(9, 10, 3), (8, 10, 5)])
def test_near_copies_equal_all_pairs(spark, num, den, size):
    texts = copies(random.Random(size), 40, 150) + [None, "", " \t\n", "one", "ONE", "one two", "One  Two"]
    ids = [i * 3 % 1009 for i in range(len(texts))]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset())
    groups = Groups(len(texts))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and den * len(sets[i] & sets[j]) >= num * len(sets[i] | sets[j]):
                groups.link(i, j)
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, node int").repartition(5)
    got = sorted(map(tuple, ngram_components(docs, size=size, num=num, den=den).collect()))
    assert got == sorted(zip(ids, map(len, sets), groups.smallest(ids)))


def test_near_copies_of_an_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("num,crowd", [(9, 10), (9, 10**12), (7, 100)])
def test_linked_sets_share_a_key_under_either_allocation(num, crowd):
    rng, limit = np.random.default_rng(3), Threshold(num, 10)
    for smallest in (9, 40, 700):
        division = divide(smallest, limit.differences(smallest * 3 // 2), crowd)
        for _ in range(60):
            one = np.unique(rng.integers(0, 2**63, smallest, dtype=np.uint64))
            extra = rng.integers(0, 2**63, limit.differences(smallest), dtype=np.uint64)
            other = np.unique(np.concatenate([one, extra]))
            for common in (one[:0], one[: smallest // 3], one):
                assert np.intersect1d(*(set_keys(s, 4, division, common) for s in (one, other))).size
    assert division.deletion == (num == 7)


def test_spanning_links_connect_what_links_connect():
    rng = np.random.default_rng(5)
    base = np.arange(60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 57, replace=False), rng.integers(100, 10**6, 2).astype(np.uint64)])) for _ in range(50)]
    true, got = Groups(50), Groups(50)
    for i in range(50):
        for j in range(i):
            if jaccard(frozenset(sets[i].tolist()), frozenset(sets[j].tolist())) >= 0.9:
                true.link(i, j)
    for i, j in spanning_links(sets, Threshold(9, 10)):
        got.link(i, j)
    assert [true.root(i) for i in range(50)] == [got.root(i) for i in range(50)]


def test_line_dedup_finds_nearly_all_similar_lines(spark):
    rng = random.Random(9)
    pool = [t for t in copies(rng, 60, 40)]
    docs = [(i, "\n".join(rng.sample(pool, 6)), "kept") for i in range(60)]
    docs += [(60, None, "null"), (61, "", "empty"), (62, "short\nshort", "short"), (3, docs[3][1], "again")]
    shingles = lambda line: frozenset(re.findall(r"(?=(\S.{0,11}))\S{1,8}\s*", line.lower()))
    lines = [(i, p, x) for i, t, _ in docs[:60] for p, x in enumerate(t.split("\n")) if len(x) >= 40]
    sets = [shingles(x) for _, _, x in lines]
    groups = Groups(len(lines))
    for i in range(len(lines)):
        for j in range(i):
            if jaccard(sets[i], sets[j]) >= 0.8:
                groups.link(i, j)
    extra = {lines[i][:2] for i in range(len(lines)) if groups.root(i) != i}
    table = spark.createDataFrame(docs, "doc_id long, text string, pos string")
    got = dedup_lines(table).collect()
    assert len(got) == len(docs) and table.columns + ["removed_lines"] == dedup_lines(table).columns
    by_note = {r.pos: r for r in got if r.pos != "kept"}
    assert (by_note["null"].text, by_note["empty"].text, by_note["short"].text) == (None, "", "short\nshort")
    assert by_note["again"].text == next(r.text for r in got if r.doc_id == 3 and r.pos == "kept")
    removed = sum(r.removed_lines for r in got if r.pos == "kept")
    assert 0.97 * len(extra) <= removed <= len(extra)


def test_line_dedup_of_text_without_spaces(spark):
    rng = random.Random(12)
    line = lambda n: "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(n))
    long, short = [line(200) for _ in range(20)], line(20)
    docs = [(i, x) for i, x in enumerate(long)] + [(100 + i, "又" + x) for i, x in enumerate(long)] + [(200, short), (201, short), (202, "a short line"), (203, "a short line")]
    got = {r.doc_id: r.removed_lines for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {i for i, n in got.items() if n} == {*range(100, 120), 201}


def test_line_dedup_finds_copies_among_lines_of_one_template(spark):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(10**5, 10**6)}"
    template = [word() for _ in range(34)]
    lines = []
    for _ in range(400):
        line = template + [word() for _ in range(6)]
        copy = list(line)
        copy[rng.randrange(30)] = word()
        lines += [" ".join(line), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    removed = {r.doc_id for r in dedup_lines(docs).where("removed_lines > 0").collect()}
    assert removed <= set(range(1, 800, 2)) and len(removed) >= 396


def test_lines_compared_within_their_bucket_are_not_searched_again(spark, monkeypatch):
    rng = random.Random(12)
    lines = []
    for _ in range(20):  # pairs that share about two thirds of their shingles
        words = [f"w{rng.randrange(10**5)}" for _ in range(40)]
        lines += [" ".join(words), " ".join(w if i % 13 != 5 else f"x{rng.randrange(10**5)}" for i, w in enumerate(words))]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    searched = []
    monkeypatch.setattr(line_dedup, "_rarest_shingles", lambda sets, percent: searched.append(sets.count()))
    assert dedup_lines(docs).where("removed_lines > 0").count() == 0
    assert not searched


def test_line_dedup_of_an_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = []
    for _ in range(60):
        base = rng.standard_normal(16)
        vectors += [(base + rng.standard_normal(16) * s).tolist() for s in (0, 0, 0.05, 0.1, 0.3)]
    odd = [None, [0.0] * 16, [None, 1.0], [float("nan")] * 16, [float("inf"), 1.0], [1.0, 2.0], [2.0, 4.0], []]
    rows = [(i * 7 % 1009, v) for i, v in enumerate(vectors + odd)]
    unit = [np.array(v) / np.linalg.norm(v) for v in vectors] + [None] * 5 + [np.array([1, 2]) / 5**0.5] * 2 + [None]
    groups, links = Groups(len(rows)), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.95:
                groups.link(i, j)
                links[i] += 1
                links[j] += 1
    ids = [r[0] for r in rows]
    want = {i: (n, c, i == c) for i, n, c in zip(ids, links, groups.smallest(ids))}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[i] == want[i] for i in ids) >= 0.98 * len(ids)
    assert all(got[i] == want[i] for i in ids[-8:])
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
