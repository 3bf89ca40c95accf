"""Passages of benchmark items inside documents, by Wu-Manber multi-pattern search.

Texts are read as words of letters and digits, A-Z counting as a-z. Every ten
neighbouring words of an item are a test string; an item of fewer words is one
test string as a whole. A document word is hit if any occurrence of a test string
covers it.

The search slides a window over the document. A shift table tells for the last
block of words in the window how far the window may move without passing an
occurrence: mostly over nearly its whole length. Where a block ends a test string,
the strings with that ending are compared with the window word by word. Strings
of each length have tables of their own.

The items are sent to every task in parts of bounded size, and the documents are
searched once for each part.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.llm.staging import discard, stage

#: Words of a test string.
WINDOW = 10
#: Words of the block that decides a shift.
BLOCK = 3
#: Bytes of item text searched for at once. Its tables take less than 100 times
#: that in every task.
ITEM_BYTES = 1_000_000
#: Bytes of a document cut into words at once.
PIECE = 4_000_000

FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<string>>"

#: Bytes that separate words: ASCII other than letters and digits.
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes.maketrans(_BETWEEN + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_BETWEEN) + b"abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split() if text else []


class Patterns:
    """Shift table and ending buckets for test strings of one length."""

    def __init__(self, size: int, items: list[list[bytes]], numbers: list[int]):
        self.size = size
        self.block = min(BLOCK, size)
        self.furthest = size - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        self.holders: dict[tuple[bytes, ...], list[int]] = {}
        for number in numbers:
            words = items[number]
            for stop in range(self.block, len(words) + 1):
                tail = tuple(words[stop - self.block : stop])
                left = max(0, size - stop)
                self.shift[tail] = min(left, self.shift.get(tail, self.furthest))
                if not left:
                    self._hold(tail, tuple(words[stop - size : stop]), number)

    def _hold(self, tail: tuple[bytes, ...], string: tuple[bytes, ...], number: int) -> None:
        holders = self.holders.get(string)
        if holders is None:
            self.endings[tail].append(string)
            self.holders[string] = [number]
        elif holders[-1] != number:
            holders.append(number)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[list[int], int]]:
        """Each test string found: the numbers of the items that hold it, and its end in ``words``."""
        size, block, furthest, shift = self.size, self.block, self.furthest, self.shift
        stop, end = size, len(words)
        while stop <= end:
            tail = tuple(words[stop - block : stop])
            step = shift.get(tail, furthest)
            if step:
                stop += step
                continue
            window = tuple(words[stop - size : stop])
            for string in self.endings[tail]:
                if string == window:
                    yield self.holders[string], stop
                    break
            stop += 1


class Searcher:
    """Finds all test strings of some items (id and text) in a document."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        ids = defaultdict(set)
        for item_id, text in items:
            if words := words_of(text):
                ids[tuple(words)].add(item_id)
        texts = [list(words) for words in ids]
        self.ids = list(ids.values())
        by_size = defaultdict(list)
        for number, words in enumerate(texts):
            by_size[min(len(words), WINDOW)].append(number)
        self.patterns = [Patterns(size, texts, numbers) for size, numbers in by_size.items()]

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """The number of words, the ranges of words hit, and the items found."""
        data = text.encode("utf-8", "replace").translate(_TO_WORDS) if text else b""
        spans: list[list[int]] = []
        found: set[int] = set()
        before, words, at = 0, [], 0
        while at < len(data):
            cut = data.find(b" ", at + PIECE)
            cut = len(data) if cut < 0 else cut
            # The last words of a piece go before the next, for strings that lie across the cut.
            kept = words[-(WINDOW - 1) :]
            before += len(words) - len(kept)
            words = kept + data[at:cut].split()
            at = cut
            for patterns in self.patterns:
                for holders, stop in patterns.occurrences(words):
                    found.update(holders)
                    start = before + stop - patterns.size
                    if spans and spans[-1][0] <= start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], before + stop)
                    else:
                        spans.append([start, before + stop])
        items = sorted(set().union(*(self.ids[n] for n in found)) - {None})
        return before + len(words), _merged(spans), items


def _merged(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that meet or overlap joined."""
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return [tuple(s) for s in out]


def _search(documents: DataFrame, text: Column, items: list[tuple[str, str]]) -> Column:
    sent = documents.sparkSession.sparkContext.broadcast(items)
    made: list[Searcher] = []

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not made:
            made.append(Searcher(sent.value))
        for texts in batches:
            yield pd.DataFrame([made[0].search(t) for t in texts], columns=["n_words", "spans", "items"])

    return search(text)


def _joined(results: Column) -> Column:
    """One result from those of all parts of the items."""
    spans = F.array_sort(F.flatten(F.transform(results, lambda r: r["spans"])))
    start = F.array().cast("array<struct<start: bigint, stop: bigint>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        meets = F.coalesce(span["start"] <= last["stop"], F.lit(False))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.struct(
        F.element_at(results, 1)["n_words"].alias("n_words"),
        F.aggregate(spans, start, add).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(results, lambda r: r["items"])))).alias("items"),
    )


def find_passages(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "passages",
    item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """Add the column ``into`` to the documents: ``n_words``, ``spans`` (ranges
    of words hit, from ``start`` to before ``stop``, in order) and ``items`` (ids
    of the items found, as strings in order).

    Null and empty texts have no words and hold nothing; items without a word
    are never found. An item with a null id hits words but isn't listed, and items
    with one text or one id are found together. Texts of any length are searched
    whole. A column named ``into`` is replaced; all others are kept. More
    than ``item_bytes`` of item text is searched for in several parts."""
    tests = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    total = tests.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, math.ceil(total / item_bytes))
    if parts == 1:
        return documents.withColumn(into, _search(documents, F.col(text), [tuple(r) for r in tests.collect()]))
    # A number stored with each document joins its results, whatever its other columns.
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != into]).alias("document")
    numbered = stage(documents.select(F.monotonically_increasing_id().alias("number"), F.col(f"`{text}`").alias("searched"), whole))
    results = []
    for part in range(parts):
        chosen = tests.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        found = _search(numbered, F.col("searched"), [tuple(r) for r in chosen])
        results.append(stage(numbered.select("number", found.alias("found"))))
    merged = reduce(DataFrame.unionByName, results).groupBy("number").agg(F.collect_list("found").alias("found"))
    joined = stage(numbered.join(merged, "number").select("document.*", _joined(F.col("found")).alias(into)))
    discard(numbered, *results)
    return joined
