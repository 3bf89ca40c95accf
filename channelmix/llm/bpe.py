"""Byte-level BPE encoding and decoding of texts of any length.

Most texts are encoded whole. A long text is cut into pieces that are encoded in
parallel and put together again as a tree of joins. Most cuts lie where the
tokenizer splits anyway, so ids are simply appended. Where a long stretch has
no such place (one enormous word, or a run of digits or blanks), the cut goes
through it, and the join re-encodes a window around the seam, wider each time,
until its outer tokens agree with those of both sides. Neighbouring tokens that
stand next to each other in some encoding never merge, so the ids then equal
those of the whole text.

Ids travel as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.llm.staging import free_name

#: Where byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of one piece of a long text.
PIECE_CHARS = 32_768
#: Values that a task holds results of before it hands them back.
VALUES = 500
#: Tokens at each end of a window that must agree with the sides of a seam.
AGREE = 4


def _byte_characters() -> dict[str, int]:
    """The printable stand-in of every byte in a vocabulary file: itself if
    printable, else the next free character from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _kind(char: str) -> str:
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f":
        return "S"
    kind = unicodedata.category(char)[0]
    return kind if kind in "LN" else "O"


class Codec:
    """A tokenizer read from the JSON of a byte-level BPE vocabulary."""

    def __init__(self, description: str):
        spec = json.loads(description)
        before, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
            raise ValueError("only byte-level vocabularies without a normalizer or prefix space are supported")
        stands_for = _byte_characters()
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(stands_for[c] for c in token): rank
            for token, rank in model["vocab"].items()
            if token not in self.specials
        }
        merged = [("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if ids != sorted(ids):
            raise ValueError("token ids don't follow the order of the merges")
        self._encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.specials
        )

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        return self._bytes(ids).decode("utf-8", "replace")

    def _bytes(self, ids: np.ndarray) -> bytes:
        return self._encoding.decode_bytes(ids.tolist())

    def _splits(self, text: str, at: int) -> bool:
        """Whether the tokenizer always splits ``text`` before position ``at``."""
        before, after = _kind(text[at - 1]), _kind(text[at])
        return before not in ("S", after) and not (text[at - 1] == "'" and after == "L")

    def pieces(self, text: str, size: int) -> list[tuple[str, bool]]:
        """Cut a text into pieces of about ``size`` characters, each with
        whether the cut after it goes through an unsplit stretch."""
        out, start = [], 0
        while len(text) - start > size + size // 2:
            aim = start + size
            cut = next((i for i in range(aim, aim - size // 2, -1) if self._splits(text, i)), None)
            through = cut is None
            cut = aim - size // 4 if through else cut
            for special in self.specials:
                if (found := text.find(special, cut - len(special) + 1, cut + len(special) - 1)) >= 0:
                    cut, through = found, False
            out.append((text[start:cut], through))
            start = cut
        return [*out, (text[start:], False)]

    def join(self, left: np.ndarray, right: np.ndarray, room: int) -> np.ndarray:
        """The ids of two pieces cut apart inside an unsplit stretch that goes
        on for ``room`` characters at least on either side."""
        width = 2 * AGREE
        while width < min(len(left), len(right)):
            a, b = left[-width:], right[:width]
            sides = self._bytes(a), self._bytes(b)
            try:
                window = b"".join(sides).decode("utf-8")
            except UnicodeDecodeError:  # an end lies inside a character
                width += 1
                continue
            if max(map(len, sides)) > room:
                break
            again = self.encode(window)
            if len(again) >= 2 * AGREE and (again[:AGREE] == a[:AGREE]).all() and (again[-AGREE:] == b[-AGREE:]).all():
                return np.concatenate([left[:-width], again, right[width:]])
            width *= 2
        return self.encode((self._bytes(left) + self._bytes(right)).decode("utf-8"))

    def join_all(self, parts: list[tuple[np.ndarray, bool]], room: int) -> np.ndarray:
        """Join neighbours pairwise until one piece is left."""
        while len(parts) > 1:
            pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
            parts = [
                p[0]
                if len(p) == 1
                else (self.join(p[0][0], p[1][0], room) if p[0][1] else np.concatenate([p[0][0], p[1][0]]), p[1][1])
                for p in pairs
            ]
        return parts[0][0]


class Tokenizer:
    """Encoding and decoding as Spark columns, from one vocabulary file. The
    file is read once, here, and sent to the tasks."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            description = file.read()
        Codec(description)
        self._shared = spark.sparkContext.broadcast(description)

    def _per_text(self, kind: str, work) -> Column:
        """A UDF that applies ``work(codec, value)`` to every value. Results go
        back a few at a time, since a batch of texts and its ids take much memory."""
        shared = self._shared

        @F.arrow_udf(kind)
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(shared.value)
            for batch in batches:
                for start in range(0, len(batch), VALUES):
                    yield pa.array([work(codec, value.as_py()) for value in batch[start : start + VALUES]])

        return apply.asNondeterministic()

    def encode_short(self, text: Column) -> Column:
        """The ids of texts that one task can encode at once."""
        return self._per_text("binary", lambda codec, t: codec.encode(t or "").astype("<u4").tobytes())(text)

    def decode(self, ids: Column) -> Column:
        """The text of binary ids; bytes that are no UTF-8 become U+FFFD."""
        return self._per_text("string", lambda codec, ids_: codec.decode(np.frombuffer(ids_ or b"", "<u4")))(ids)

    def encode(self, docs: DataFrame, text: str = "text", into: str = "ids", piece_chars: int = PIECE_CHARS) -> DataFrame:
        """``docs`` with the binary ids of the whole ``text`` in ``into``.

        A null text counts as empty and has no ids. Every row and column
        stays; a column named ``into`` is replaced. Long texts that occur
        several times are encoded once."""
        long = F.coalesce(F.length(text), F.lit(0)) > 2 * piece_chars
        short = docs.where(~long).withColumn(into, self.encode_short(F.col(text)))
        key, name, found = F.sha2(F.col(text), 256), free_name(docs, "_key", into), free_name(docs, "_ids", into)
        cut = self._per_text(
            "array<struct<piece string, through boolean>>",
            lambda codec, t: [{"piece": p, "through": x} for p, x in codec.pieces(t, piece_chars)],
        )
        join = self._per_text(
            "binary",
            lambda codec, parts: codec.join_all(
                [(np.frombuffer(p["ids"], "<u4"), p["through"]) for p in parts], piece_chars // 4
            )
            .astype("<u4")
            .tobytes(),
        )
        pieces = (
            docs.where(long)
            .select(key.alias(name), F.col(text).alias("text"))
            .dropDuplicates([name])
            .select(name, F.posexplode(cut(F.col("text"))).alias("place", "cut"))
            .repartition(name, "place")
        )
        joined = (
            pieces.select(name, "place", "cut.through", self.encode_short(F.col("cut.piece")).alias("ids"))
            .groupBy(name)
            .agg(F.sort_array(F.collect_list(F.struct("place", "through", "ids"))).alias("parts"))
            .select(name, join(F.col("parts")).alias(found))
        )
        whole = docs.where(long).withColumn(name, key).join(joined, name).withColumn(into, F.col(found))
        return short.unionByName(whole.drop(name, found))


def token_count(ids: Column | str) -> Column:
    """Number of ids in a binary column."""
    return (F.octet_length(ids) / 4).cast("long")
