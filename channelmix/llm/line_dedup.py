"""Fuzzy deduplication of lines over a whole corpus, in SQL functions only.

A line is a set of character shingles: twelve characters from every word's
start, and from every character after the eighth of a longer run. Text without
spaces so keeps its shingles when characters before them come or go. MinHash signatures
are grouped into bands, and lines that agree in a band share a bucket. Each
bucket's lines are first compared with two of them, the smallest and largest id.
That connects most buckets whole, with work that grows with the lines and not
with the pairs. What is apart then is compared pair by pair in small buckets. Lines
of large ones, such as those filled from one template, are joined by their rarest
shingles, which misses no similar pair.
Candidates are verified by exact Jaccard similarity, and connected components of
the verified links keep one line each.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.llm.components import connected_components
from channelmix.llm.staging import discard, free_name, scratch, small_side, stage, stage_measured

#: Eight bands of three hashes: lines of similarity 0.8 meet with 99.7 %.
BANDS, ROWS = 8, 3
#: Lines of a bucket, besides its hubs, that are compared pair by pair.
FEW = 8
#: Lines that all others with the same shingle are compared with first.
CENTRES = 8


#: A letter of a script written without spaces between words.
UNSPACED = "[" + "".join(f"\\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")) + "]"


def shingles(line: Column) -> Column:
    """The character shingles of a line, in order and with repeats."""
    return F.regexp_extract_all(line, F.lit(r"(?=(\S.{0,11}))(?:(?<=\S)\S|\S{1,8})\s*"), 1)


def _lines(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """Every line of at least ``min_chars`` characters in lower case, with its
    document's id and row key, its position and the id of its content. Letters
    of scripts without spaces say more and count as three characters."""
    source = docs.select(
        F.col(doc_id).alias("doc"), _row(doc_id, text).alias("row"), F.posexplode(F.split(F.lower(text), "\n")).alias("pos", "line")
    )
    size = F.length("line")
    full = (3 * size >= min_chars) & (size + 2 * F.regexp_count("line", F.lit(UNSPACED)) >= min_chars)
    return source.where((size >= min_chars) | full).withColumn("content", F.xxhash64("line"))


def _row(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def _buckets(lines: DataFrame) -> DataFrame:
    """Each band's buckets of two or more line contents, as a stored table with
    the bucket's ``key`` and its smallest and largest content.

    The MinHash functions are one hash seen from fixed random points: each takes
    the shingle whose hash is nearest to its point by exclusive or."""
    points = Random(5).sample(range(-(2**31), 2**31), BANDS * ROWS)
    texts = lines.select("content", "line").distinct()
    piece = texts.select("content", F.explode(shingles(F.col("line"))).alias("shingle"))
    piece = piece.select("content", F.hash("shingle").alias("s"))
    smallest = [F.min(F.col("s").bitwiseXOR(F.lit(p))).alias(f"m{i}") for i, p in enumerate(points)]
    keys = [F.xxhash64(F.lit(b), *[f"m{b * ROWS + i}" for i in range(ROWS)]) for b in range(BANDS)]
    banded = stage(piece.groupBy("content").agg(*smallest).select("content", F.array(*keys).alias("keys")))
    rows = banded.select("content", F.explode("keys").alias("key"))
    hubs = rows.groupBy("key").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    hubs, seen = stage_measured(hubs)
    met = stage(rows.join(small_side(hubs, seen.get("rows", 0)), "key"))
    discard(banded, hubs)
    return met


def _shingle_sets(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The hashed shingle ``set`` of each content in ``wanted``, stored with
    the other columns of ``wanted``."""
    return stage(
        lines.select("content", "line")
        .join(wanted, "content")
        .dropDuplicates(["content"])
        .select(*wanted.columns, F.array_distinct(F.transform(shingles(F.col("line")), lambda s: F.xxhash64(s))).alias("set"))
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one = sets.select(F.col("content").alias("a"), F.col("set").alias("set_a"))
    other = sets.select(F.col("content").alias("b"), F.col("set").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .where((100 + percent) * both >= percent * (F.size("set_a") + F.size("set_b")))
        .select(*pairs.columns)
    )


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The first few shingles of each set, as a stored table with each one's
    ``place`` in the set, from 0, and the set's size ``n``.

    With shingles in one common order, two similar sets share one among the
    first few of each: the larger set may lack ``100 - percent`` percent of its
    shingles in the smaller one. Rare shingles come first, so what many lines have
    in common brings few of them together."""
    each = sets.select("content", "component", F.size("set").alias("n"), F.explode("set").alias("s"))
    often = each.groupBy("s").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    shared = F.sort_array(F.collect_list(F.struct("often", "s"))).alias("shared")
    ranked = each.join(often, "s").groupBy("content", "component", "n").agg(shared)
    first = ranked.select("*", F.posexplode("shared").alias("at", "shingle")).select(
        "content", "component", "n", F.col("shingle.s").alias("s"), (F.col("at") + F.col("n") - F.size("shared")).alias("place")
    )
    return stage(first.where(100 * F.col("place") <= (100 - percent) * F.col("n")))


def _fitting(pairs: DataFrame, percent: int) -> DataFrame:
    """Of joined rows ``x`` and ``y`` with a common shingle, the distinct pairs
    (``a``, ``b``) of lines in different components, also ``x`` and ``y``, that
    can be similar by their sizes and the places of that shingle."""
    fits = F.expr(f"x.component != y.component and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)")
    # Before the first shingle that two sets share, neither has any of the other's.
    enough = F.expr(f"{100 + percent} * least(x.n - x.place, y.n - y.place) >= {percent} * (x.n + y.n)")
    return (
        pairs.where(fits & enough)
        .select(F.col("x.content").alias("a"), F.col("y.content").alias("b"), F.col("x.component").alias("x"), F.col("y.component").alias("y"))
        .distinct()
    )


def _pairs_by_rarest(first: DataFrame, percent: int) -> DataFrame:
    """All pairs of lines that can be similar by their rarest shingles."""
    larger, smaller = first.alias("x"), first.where((100 + percent) * F.col("place") <= (100 - percent) * F.col("n")).alias("y")
    ordered = F.expr("x.s = y.s and x.component != y.component and (y.n < x.n or y.n = x.n and y.content < x.content)")
    return _fitting(larger.join(smaller, ordered), percent)


def _pairs_with_centres(first: DataFrame, percent: int) -> DataFrame:
    """Pairs of each line with ``CENTRES`` lines of every shingle it has: the one
    with the fewest rarer shingles, which is the most like all others, and some
    in hashed orders that hold for all shingles, so that the same lines recur."""
    orders = [F.struct("place", "content"), *[F.xxhash64(F.lit(i), "content") for i in range(1, CENTRES)]]
    chosen = F.array_distinct(F.array(*[F.min_by(F.struct("content", "component", "n", "place"), o) for o in orders]))
    centres = first.groupBy("s").agg(chosen.alias("all")).select("s", F.explode("all").alias("one")).select("s", "one.*")
    return _fitting(first.alias("x").join(centres.alias("y"), F.expr("x.s = y.s")), percent)


def _links_across(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``x``, ``y``) that connect all components holding similar lines.

    Most lines of a large group of near copies are similar to one of a few
    others. So all are compared with those first, which takes pairs in proportion to
    the lines; all pairs are compared only between components that are apart then."""
    first = _rarest_shingles(sets, percent)
    found = stage(_verified(stage(_pairs_with_centres(first, percent)), sets, percent).select("x", "y").distinct())
    merged = connected_components(found, "x", "y").select(F.col("node").alias("component"), F.col("component").alias("whole"))
    left = first.join(merged, "component", "left").withColumn("component", F.coalesce("whole", "component")).drop("whole")
    return found.unionByName(_verified(stage(_pairs_by_rarest(stage(left), percent)), sets, percent).select("x", "y"))


def similar_lines(lines: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of line contents, as ``connected_components`` gives them, linked by
    a Jaccard similarity of their shingle sets of at least ``percent`` / 100.
    All such lines that share a band are in one group."""
    met = _buckets(lines)
    pairs, seen = stage_measured(
        met.select("content", F.explode(F.array("low", "high")).alias("hub"))
        .where("content != hub")
        .select(F.least("content", "hub").alias("a"), F.greatest("content", "hub").alias("b"))
        .distinct()
    )
    ends = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    sets = _shingle_sets(lines, small_side(ends, 2 * seen.get("rows", 0)))
    groups = connected_components(_verified(pairs, sets, percent), "a", "b")
    # The two that all others were compared with have no pair left in their bucket.
    others = met.where("content != low and content != high").select("key", "content")
    placed = stage(
        others.join(groups, others["content"] == groups["node"], "left").select(
            "key", "content", F.coalesce("component", "content").alias("component")
        )
    )
    spread = placed.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count(F.lit(1)).alias("size"))
    mixed = stage(placed.join(spread.where("one < other").select("key", "size"), "key"))
    small, large = mixed.where(F.col("size") <= FEW), mixed.where(F.col("size") > FEW)
    met_twice = small.alias("p").join(small.alias("q"), F.expr("p.key = q.key and p.content < q.content and p.component != q.component"))
    near = met_twice.selectExpr("p.content a", "q.content b", "p.component x", "q.component y").distinct()
    across = _verified(near, sets, percent).select("x", "y")
    apart, seen = stage_measured(large.select("content", "component").distinct())
    if seen.get("rows"):
        across = across.unionByName(_links_across(stage(sets.join(small_side(apart, seen["rows"]), "content")), percent))
    merged = connected_components(across, "x", "y")
    discard(met, pairs, placed, mixed)
    whole = merged.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return groups.join(whole, "component", "left").select("node", F.coalesce("whole", "component").alias("component")).unionByName(merged)


def dedup_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, removed: str = "removed_lines"
) -> DataFrame:
    """``docs`` with all but the first of each group of similar lines removed
    from ``text``, and the number of lines removed in ``removed``.

    The first line is the one with the smallest document id (null first), then
    position. Lines below ``min_chars`` characters (a third of it in scripts without
    spaces) stay: they repeat for good reasons. Rows with equal id and text count as one document and come out
    alike. A null text stays null. Every row stays, even if no line is left;
    a column named ``removed`` is replaced and other columns stay as they are."""
    key, gone = free_name(docs, "_row", removed), free_name(docs, "_dropped", removed)
    with scratch() as keep:
        lines = stage(_lines(docs, doc_id, text, min_chars), "zstd")
        with scratch() as keep_roots:
            roots = keep_roots(similar_lines(lines))
        placed = lines.join(roots, lines["content"] == roots["node"], "left").select(
            F.struct("doc", "row", "pos").alias("at"), F.coalesce("component", "content").alias("line_group")
        )
        first = placed.groupBy("line_group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        extra = placed.join(first, "line_group").where(~F.col("at").eqNullSafe(F.col("first")))
        dropped, seen = stage_measured(
            extra.groupBy(F.col("at.row").alias(key)).agg(F.collect_set("at.pos").alias(gone)),
            F.sum(F.size(gone)).alias("lines"),
        )
        keep(dropped)
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(gone, i))
    return (
        docs.withColumn(key, _row(doc_id, text))
        .join(small_side(dropped, seen.get("lines") or 0), key, "left")
        .withColumn(text, F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .withColumn(removed, F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).cast("long"))
        .drop(key, gone)
    )
