"""Language identification by cross-parsing.

A text is read as a sequence of phrases, each the longest match with some
place in a language's sample text. The closer the language, the longer the
matches and the fewer phrases it takes. A suffix automaton of the sample finds
each longest match in one pass. Phrase counts are normalised by the sample's
length and the text's, which estimates the cross entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.llm.staging import stage_measured

#: Characters of sample text over all languages, and for one language at most
#: and, however many there are, at least.
SAMPLE_CHARS, LANGUAGE_CHARS, LEAST_CHARS = 400_000, 32_000, 1000
#: Excerpts a language's sample is put together from.
EXCERPTS = 64
#: Texts are parsed in spans of so many letters and spaces, side by side.
SPAN = 512
#: Unicode's code points.
POINTS = 0x110000
#: Characters of text parsed at once, but for a single longer text.
PARSED_CHARS = 2_000_000
#: Evidence counts up to this many characters when scores are formed.
SCORE_CHARS = 60
#: Codes: 0 is a letter of no sample, 1 a gap between words, then the samples'
#: letters by frequency. Moves on codes below this lie in a dense table.
DENSE = 64
#: Cells of all dense tables; with more states, they cover fewer codes.
DENSE_CELLS = 60_000_000


def sample_texts(docs: DataFrame, text: str, lang: str) -> dict[str, str]:
    """Bounded sample text per non-null language, from all labelled rows.

    Rows are dealt by hash into ``EXCERPTS`` places per language; the row with
    the smallest hash in each gives an excerpt from a hashed position. Excerpts
    stand in the order of their hashes, so a shorter sample is as mixed as a long one."""
    length = LANGUAGE_CHARS // EXCERPTS
    dice = F.xxhash64(F.col(text))
    start = F.pmod(F.xxhash64(dice), F.greatest(F.length(text) - length, F.lit(0)) + 1).cast("int") + 1
    excerpts = (
        docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
        .select(
            F.col(lang).alias("lang"),
            F.pmod(dice, F.lit(EXCERPTS)).alias("place"),
            F.struct(dice.alias("dice"), F.col(text).substr(start, F.lit(length)).alias("excerpt")).alias("drawn"),
        )
        .groupBy("lang", "place")
        .agg(F.min("drawn").alias("drawn"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("drawn")).alias("drawn"))
        .select("lang", F.array_join("drawn.excerpt", " ").alias("sample"))
    )
    excerpts, seen = stage_measured(excerpts)
    share = max(LEAST_CHARS, min(LANGUAGE_CHARS, SAMPLE_CHARS // max(1, seen.get("rows", 0))))
    return {r["lang"]: r["sample"] for r in excerpts.select("lang", F.substring("sample", 1, share).alias("sample")).collect()}


def letters_only(text: str) -> np.ndarray:
    """Code points in lower case, with one 0 for every run of non-letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(_is_letter()[points], points, 0)
    return points[(points != 0) | np.concatenate([[True], points[:-1] != 0])] if len(points) else points


_letter_table: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letter_table:
        _letter_table.append(np.array([chr(c).isalpha() for c in range(POINTS)]))
    return _letter_table[0]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Each state's moves (code to state) in the automaton that accepts every
    substring of ``codes``; state 0 is the start."""
    step, link, longest = [{}], [-1], [0]
    last = 0
    for code in codes:
        new = len(step)
        step.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and code not in step[at]:
            step[at][code] = new
            at = link[at]
        if at >= 0:
            to = step[at][code]
            if longest[to] == longest[at] + 1:
                link[new] = to
            else:
                copy = len(step)
                step.append(dict(step[to]))
                link.append(link[to])
                longest.append(longest[at] + 1)
                while at >= 0 and step[at].get(code) == to:
                    step[at][code] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return step


class Moves:
    """An automaton's moves: a dense table for codes below ``dense``, and a
    sorted list for the others, which may be thousands."""

    def __init__(self, step: list[dict[int, int]], dense: int):
        sizes = np.fromiter(map(len, step), np.int64, len(step))
        state = np.repeat(np.arange(len(step)), sizes)
        code = np.fromiter((c for moves in step for c in moves), np.int64, len(state))
        to = np.fromiter((t for moves in step for t in moves.values()), np.int32, len(state))
        self.dense, common = dense, code < dense
        self.table = np.full((len(step), dense + 1), -1, np.int32)
        self.table[state[common], code[common]] = to[common]
        self.table = self.table.reshape(-1)
        keys = state[~common] * POINTS + code[~common]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.targets = np.append(to[~common][order], np.int32(-1))

    def follow(self, state: np.ndarray, code: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """The states reached, -1 for none; ``rare`` holds the places of codes
        from ``dense`` on."""
        to = self.table[state * (self.dense + 1) + np.minimum(code, self.dense)]
        if len(rare):
            keys = state[rare] * POINTS + code[rare]
            at = np.searchsorted(self.keys, keys)
            to[rare] = np.where(self.keys[at] == keys, self.targets[at], -1)
        return to


class CrossParser:
    """One automaton per language, and phrase counts of texts under each."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        points = [letters_only(samples[k]) for k in self.languages]
        seen, counts = np.unique(np.concatenate([p[p > 0] for p in points] or [np.zeros(0, np.uint32)]), return_counts=True)
        self.codes = np.zeros(POINTS, np.int32)
        self.codes[seen[np.argsort(-counts, kind="stable")]] = np.arange(2, 2 + len(seen))
        self.codes[0] = 1
        self.dense = min(DENSE, DENSE_CELLS // (2 * sum(map(len, points)) + 1))
        self.moves = [Moves(suffix_automaton(self.codes[p].tolist()), self.dense) for p in points]
        self.scale = np.array([np.log2(max(len(p), 2)) for p in points])

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text (rows) under each language (columns)."""
        spans = [-(-len(t) // SPAN) for t in texts]
        grid = np.zeros((sum(spans), SPAN), np.int32)
        width = np.full(len(grid), SPAN)
        at = 0
        for text, n in zip(texts, spans):
            grid[at : at + n].reshape(-1)[: len(text)] = self.codes[text]
            at += n
            width[at - 1] = len(text) - (n - 1) * SPAN
        order = np.argsort(-width, kind="stable")
        alive = np.searchsorted(-width[order], -np.arange(SPAN), side="left")
        columns = [column[:n] for column, n in zip(np.ascontiguousarray(grid[order].T), alive)]
        rare = [np.flatnonzero(column >= self.dense) for column in columns]
        owner = np.repeat(np.arange(len(texts)), spans)[order]
        found = np.zeros((len(texts), len(self.moves)))
        for k, moves in enumerate(self.moves):
            state, count = np.zeros(len(grid), np.int64), np.ones(len(grid), np.int64)
            for code, places in zip(columns, rare):
                to = moves.follow(state[: len(code)], code, places)
                ended = np.flatnonzero(to < 0)
                lost = code[ended]
                again = moves.follow(np.zeros(len(ended), np.int64), lost, np.flatnonzero(lost >= self.dense))
                count[ended] += 1 + (again < 0)
                to[ended] = np.maximum(again, 0)
                state[: len(code)] = to
            found[:, k] = np.bincount(owner, count, minlength=len(texts))
        return found

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang`` and ``score`` (0 to 1) of each text; ``und`` and 0 for a
        text without a letter, or if there is no sample."""
        lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
        ends = np.cumsum([len(t) if t else 0 for t in texts])
        cuts = np.flatnonzero(np.diff(ends // PARSED_CHARS)) + 1
        for part in np.split(np.arange(len(texts)), cuts) if self.moves else []:
            points = {i: letters_only(texts.iloc[i]) for i in part if texts.iloc[i]}
            points = {i: p for i, p in points.items() if p.any()}
            if points:
                sizes = np.array([len(p) for p in points.values()])
                bits = self.phrases(list(points.values())) * self.scale / sizes[:, None]
                gap = (bits - bits.min(axis=1, keepdims=True)) * np.minimum(sizes, SCORE_CHARS)[:, None]
                rows = list(points)
                lang[rows] = np.array(self.languages, object)[bits.argmin(axis=1)]
                score[rows] = 1 / np.exp2(-np.minimum(gap, 500)).sum(axis=1)
        return pd.DataFrame({"lang": lang, "score": score})


def language_column(spark: SparkSession, samples: dict[str, str], text: Column) -> Column:
    """A struct column (``lang``, ``score``) with the language of ``text``."""
    shared = spark.sparkContext.broadcast(CrossParser(samples))

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = shared.value
        for batch in batches:
            yield parser.predict(batch)

    return identify.asNondeterministic()(text)


def identify_languages(
    docs: DataFrame, training: DataFrame, text: str = "text", lang: str = "lang", into: str = "identified"
) -> DataFrame:
    """``docs`` with a struct column ``into``: the ``lang`` learned from
    ``training`` whose sample explains the text in fewest phrases, and a
    ``score`` from 0 to 1.

    A null text and one without a letter are ``und`` with score 0, and so is every
    text if no row of ``training`` names a language. Letters of no sample count as
    phrases of their own under every language, so such texts get a low score. Equal
    counts go to the first language in alphabetical order. All columns of ``docs``
    stay, but one named ``into`` is replaced."""
    samples = sample_texts(training, text, lang)
    return docs.withColumn(into, language_column(docs.sparkSession, samples, F.col(text)))
