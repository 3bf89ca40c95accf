"""Words, word hashes and shingle sets of whole texts.

A word is a run of characters other than space and the controls tab to
carriage return, which is how ``bytes.split`` cuts a UTF-8 text. Hashes are
64 bits wide and the same in every process.
"""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that equal sums of results mean equal
    groups of inputs but for a chance of about 2**-64."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words."""
    n = len(hashes) - size + 1
    out = np.full(max(n, 0), size, np.uint64)
    for i in range(size if n > 0 else 0):
        out = mix(out * _ODD + hashes[i : i + n])
    return out


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted, distinct ``size``-word shingles of a text in which A-Z
    count as a-z. A shorter text is one shingle; no word gives none."""
    hashes = hash_words(text.encode("utf-8", "replace").lower().split() if text else [])
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes
