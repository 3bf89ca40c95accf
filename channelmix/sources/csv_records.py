"""CSV exports read by many tasks, one file of any size included.

Exports are Latin-1 text. A record ends at a line break outside quotes, so whether
a line begins a record depends on all quotes before it. A first pass counts quotes
and possible records in each split of a file, once as if the split began outside
quotes and once as if inside. Adding these up along a file tells which was right and
which number each split's first record has. The second pass cuts the records. Those
that lie across splits leave it in pieces, which are joined by their number.

Fields that hold commas, quotes or line breaks are quoted, and quotes in them doubled.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmix.schemas import MissingColumnsError
from channelmix.storage import stored

#: Field texts that stand for a missing value.
MISSING = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")
#: The longest field accepted.
LONGEST_FIELD = 2**31 - 1
#: Splits, or files, up to which their numbers are sent to every task (some tens of MB).
SENT_ROWS = 500_000
#: Bytes of a file's content that reach Python in one row.
PIECE_BYTES = 1 << 20

# Stands for a carriage return inside a line while records are cut; not in Latin-1.
_RETURN = "\ue000"


def column_key(header: str) -> str:
    """Table column name for an export header: ``Market Place`` -> ``market_place``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def records(text: str) -> Iterator[list[str]]:
    """The fields of each record that isn't an empty line. Lines end in LF or CRLF only."""
    return _line_records(io.StringIO(text, newline="\n"))


def _line_records(lines: Iterable[str]) -> Iterator[list[str]]:
    csv.field_size_limit(LONGEST_FIELD)
    alone = False

    def marked() -> Iterator[str]:
        nonlocal alone
        for line in lines:
            if line.count("\r") > line.endswith("\r\n"):
                alone = True
                line = re.sub(r"\r(?!\n)", _RETURN, line)
            yield line

    for fields in csv.reader(marked()):
        if fields:
            yield [f.replace(_RETURN, "\r") for f in fields] if alone else fields


def content_header(content: bytes) -> list[str]:
    """The column names of a file's header; the rest of the file isn't decoded."""
    lines = (line.decode("iso-8859-1") for line in io.BytesIO(content))
    return [column_key(c) for c in next(_line_records(lines), [])]


def in_pieces(files: DataFrame) -> DataFrame:
    """``files`` with ``content`` cut into rows of bounded size, in order: ``at``
    from 0 and ``piece``. A task then never holds a whole file in Python."""
    last = F.greatest(F.lit(0), F.floor((F.octet_length("content") - 1) / PIECE_BYTES))
    cut = files.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("at"))
    piece = F.substring("content", (F.col("at") * PIECE_BYTES + 1).cast("int"), F.lit(PIECE_BYTES))
    return cut.withColumn("piece", piece).drop("content")


def _lines(pieces: Iterable[bytes]) -> Iterator[str]:
    rest = ""
    for piece in pieces:
        *whole, rest = (rest + piece.decode("iso-8859-1")).split("\n")
        for line in whole:
            yield line + "\n"
    if rest:
        yield rest


def records_by_file(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str, Iterator[list[str]]]]:
    """``source_file``, ``exported`` and the records of each file that comes as
    the rows of ``in_pieces``."""

    def numbered() -> Iterator[tuple[int, str, str, bytes]]:
        number = 0
        for batch in batches:
            for at, name, moment, piece in zip(batch["at"], batch["source_file"], batch["exported"], batch["piece"]):
                number += at == 0
                yield number, name, moment, bytes(piece)

    for _, file in groupby(numbered(), itemgetter(0)):
        _, name, moment, first = next(file)
        yield name, moment, _line_records(_lines(chain([first], map(itemgetter(3), file))))


def _file_path() -> Column:
    # File paths from the scan are URL-encoded; a literal '+' must survive.
    return F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _runs(batch: pd.DataFrame) -> Iterator[tuple[tuple[int, int], pd.DataFrame]]:
    """The parts of a batch that come from one split each."""
    file, start = batch["file"].to_numpy(), batch["start"].to_numpy()
    cuts = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
    for a, b in zip([0, *cuts], [*cuts, len(batch)]):
        if b > a:
            yield (int(file[a]), int(start[a])), batch.iloc[a:b]


def _quoted_after(lines: pd.Series, quoted: bool) -> np.ndarray:
    """Whether each line ends inside quotes, if the first begins so."""
    return (np.cumsum(lines.str.count('"').to_numpy()) + quoted) % 2 == 1


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each split: whether its quotes are odd, how many records begin in it if
    it begins outside or inside quotes, and the header if it begins a file."""
    columns = ["file", "start", "odd", "if_plain", "if_quoted", "header"]
    split: list | None = None
    for batch in batches:
        done = []
        for key, run in _runs(batch):
            after = _quoted_after(run["line"], False)
            if split is None or (split[0], split[1]) != key:
                done += [split] if split else []
                split = [*key, False, 0, 0, None]
                if key[1] == 0:
                    closed = np.flatnonzero(~after)
                    first = run["line"].iloc[: closed[0] + 1 if len(closed) else None]
                    split[5] = [column_key(c) for c in next(records("\n".join(first)), [])]
            begins = ~run["line"].isin(["", "\r"]).to_numpy()
            before = np.append(False, after[:-1])
            plain, quoted = int((begins & ~before).sum()), int((begins & before).sum())
            if split[2]:
                plain, quoted = quoted, plain
            split[2] ^= bool(after[-1])
            split[3] += plain
            split[4] += quoted
        yield pd.DataFrame(done, columns=columns)
    if split:
        yield pd.DataFrame([split], columns=columns)


class _Cutter:
    """Cuts the lines of one split after another into numbered records."""

    def __init__(self) -> None:
        self.key: tuple[int, int] | None = None
        self.out: list[tuple] = []
        self.open: list[str] = []

    def begin(self, key: tuple[int, int], quoted: bool, number: int) -> None:
        self.end()
        self.key, self.quoted, self.earlier, self.number = key, quoted, quoted, number

    def end(self) -> None:
        """What is open continues in the next split, under the same number."""
        if self.open:
            self._piece()

    def _piece(self) -> None:
        number = self.number - 1 if self.earlier else self.number
        self.out.append((*self.key, number, None, "\n".join(self.open)))
        self.open = []

    def add(self, run: pd.DataFrame) -> None:
        lines, after = run["line"].to_list(), _quoted_after(run["line"], self.quoted)
        ends, done = np.flatnonzero(~after) + 1, 0
        self.quoted = bool(after[-1])
        if len(ends) and self.earlier:  # the rest of a record that began in an earlier split
            done = int(ends[0])
            self.open += lines[:done]
            self._piece()
            self.earlier = False
        if len(ends) and ends[-1] > done:
            for fields in records("\n".join(self.open + lines[done : ends[-1]])):
                self.out.append((*self.key, self.number, fields, None))
                self.number += 1
            self.open, done = [], int(ends[-1])
        self.open += lines[done:]

    def taken(self) -> pd.DataFrame:
        out, self.out = self.out, []
        return pd.DataFrame(out, columns=["file", "start", "number", "fields", "piece"])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cutter = _Cutter()
    for batch in batches:
        for key, run in _runs(batch):
            if key != cutter.key:
                cutter.begin(key, bool(run["quoted"].iloc[0]), int(run["before"].iloc[0]))
            cutter.add(run)
        yield cutter.taken()
    cutter.end()
    yield cutter.taken()


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(fields=[next(records(t), []) for t in batch["text"]]).drop(columns="text")


def read_csv_exports(
    spark: SparkSession, paths: str | list[str], columns: dict[str, str], required: tuple[str, ...]
) -> DataFrame:
    """Rows of every CSV file under ``paths`` with ``columns`` (name to
    type), aligned by header name, plus ``source_file`` and ``file_row`` (from 1).

    A file without one of the ``required`` columns fails by name before any row is
    read; other missing columns are null, and so are the texts in ``MISSING``. All
    other text stays as written. Empty lines hold no record. Repeats are kept."""
    files = spark.read.format("binaryFile").load(paths).select(_file_path().alias("path")).select(
        F.xxhash64("path").alias("file"), F.regexp_extract("path", r"([^/]*)$", 1).alias("source_file")
    )
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.xxhash64(_file_path()).alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"),
    )
    measured = "file long, start long, odd boolean, if_plain long, if_quoted long, header array<string>"
    splits = stored(lines.select("file", "start", "line").mapInPandas(_measure, measured))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    quoted = F.coalesce(F.sum(F.col("odd").cast("int")).over(earlier) % 2 == 1, F.lit(False))
    begun = splits.withColumn("quoted", quoted).withColumn("n", F.when(F.col("quoted"), F.col("if_quoted")).otherwise(F.col("if_plain")))
    begun = stored(
        begun.select("file", "start", "quoted", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), (F.col("quoted") != F.col("odd")).alias("cut"))
    )
    headers = stored(files.join(splits.where("start = 0").select("file", "header"), "file", "left"))
    absent = F.array_except(F.array(*[F.lit(c) for c in required]), F.coalesce("header", F.array().cast("array<string>")))
    if faulty := headers.select("source_file", absent.alias("missing")).where(F.size("missing") > 0).orderBy("source_file").first():
        raise MissingColumnsError(f"{faulty.source_file} lacks required columns: {', '.join(faulty.missing)}")

    sent = begun.count() <= SENT_ROWS and headers.count() <= SENT_ROWS
    side = F.broadcast if sent else (lambda df: df)
    placed = lines.join(side(begun), ["file", "start"])
    if not sent:  # a shuffle loses the order of lines
        placed = placed.sortWithinPartitions("file", "start", "at")
    shape = "file long, start long, number long, fields array<string>, piece string"
    cut = lambda rows: rows.select("file", "start", "line", "quoted", "before").mapInPandas(_cut, shape)
    found = cut(placed).where("piece is null").select("file", "number", "fields")
    if begun.where("cut").limit(1).count():
        pieces = F.transform(F.array_sort(F.collect_list(F.struct("start", "piece"))), lambda p: p["piece"])
        across = cut(placed.where("quoted or cut")).where("piece is not null").groupBy("file", "number")
        texts = across.agg(F.array_join(pieces, "\n").alias("text"))
        found = found.unionByName(texts.mapInPandas(_joined, "file long, number long, fields array<string>"))

    def value(name: str, kind: str) -> Column:
        text = F.get("fields", F.array_position("header", name).cast("int") - 1)
        known = F.when(~text.isin(*MISSING), text)
        return (known if kind == "string" else known.try_cast(kind)).alias(name)

    return found.where("number > 0").join(side(headers), "file").select(
        "source_file", F.col("number").alias("file_row"), *[value(*c) for c in columns.items()]
    )
