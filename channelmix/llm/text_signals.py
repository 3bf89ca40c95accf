"""Statistics of whole texts, computed in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmix.llm.words import hash_words, windows, words_of

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"

SIGNAL_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_chars long, "
    "n_lines long, n_distinct_words long, n_upper long, n_digits long, n_marks long, n_bars long, n_wide long"
)
_NAMES = [f.split()[0] for f in SIGNAL_FIELDS.split(", ")]


def repeated_words(hashes: np.ndarray, size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    runs = windows(hashes, size)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def _signals(text: str | None) -> tuple:
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    bytes_seen = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    of = lambda chars: int(bytes_seen[list(chars.encode())].sum())
    return (
        len(words),
        len(text) - of(_SPACES),
        of(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(hash_words(words)),
        len(text),
        len(lines),
        len(set(words)),
        int(bytes_seen[65:91].sum()),
        int(bytes_seen[48:58].sum()),
        of("!?.,;:"),
        of("|"),
        int(bytes_seen[192:].sum()),
    )


def signals(text: Column | str) -> Column:
    """A struct of whole-text statistics, all zero for a null text.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier one,
    ``n_repeat_words`` words in five-word windows found more than once,
    ``n_wide`` characters outside ASCII."""

    @F.pandas_udf(SIGNAL_FIELDS)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_signals(t) for t in batch], columns=_NAMES, dtype="int64")

    return measure.asNondeterministic()(text)
