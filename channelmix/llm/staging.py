"""Intermediate tables in the cluster's shared folder.

``stage`` writes a DataFrame as Parquet under ``spark.checkpoint.dir`` and
reads it back. That cuts the lineage, survives the loss of any executor and
gives Spark the table's real size for its join choices.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from channelmix.storage import shared_folder

#: A side of a join is broadcast by hand only up to this many narrow rows
#: (a few longs each, so some tens of MB at most). Above it, Spark shuffles.
BROADCAST_ROWS = 1_000_000


#: Spark's switch for deleting a query's shuffle files as soon as it has ended.
#: Otherwise they stay until the driver happens to collect its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folder names of the tables this process has written and not yet discarded.
_made: set[str] = set()
#: Tables written in the current ``scratch`` block, by folder name.
_scratch: ContextVar[dict[str, DataFrame] | None] = ContextVar("scratch", default=None)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def _folders(table: DataFrame) -> set[str]:
    return {file.rpartition("/")[0] for file in table.inputFiles()}


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A block whose stored tables are deleted at its end, but for those read by
    a DataFrame that was handed to the function it gives. A block around it takes
    over what is kept."""
    made: dict[str, DataFrame] = {}
    kept: set[str] = set()

    def keep(table: DataFrame) -> DataFrame:
        kept.update(folder.rpartition("/")[2] for folder in _folders(table))
        return table

    outer = _scratch.get()
    token = _scratch.set(made)
    try:
        yield keep
    finally:
        _scratch.reset(token)
        discard(*[table for name, table in made.items() if name not in kept and name in _made])
        if outer is not None:
            outer.update({name: table for name, table in made.items() if name in kept})


def _write(df: DataFrame, compression: str | None = None) -> DataFrame:
    spark = df.sparkSession
    name = uuid.uuid4().hex
    path = f"{shared_folder(spark)}/channelmix/staged/{name}"
    _made.add(name)
    schema = df.schema
    with _shuffles_freed(spark):
        df.write.parquet(path, compression=compression)
    stored = spark.read.schema(schema).parquet(path)
    if (made := _scratch.get()) is not None:
        made[name] = stored
    return stored


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` as a stored table. For texts, ``zstd`` takes a third less space."""
    return _write(df, compression)


def stage_measured(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """``df`` as a stored table, with its row count (``rows``) and the given
    aggregates measured by the job that writes it."""
    seen = Observation()
    stored = _write(df.observe(seen, F.count(F.lit(1)).alias("rows"), *metrics))
    return stored, seen.get


def discard(*tables: DataFrame) -> None:
    """Delete stored tables that nothing will read again. Only tables that
    this process wrote with ``stage`` or ``stage_measured`` are touched."""
    for table in tables:
        for folder in _folders(table):
            name = folder.rpartition("/")[2]
            if name in _made:
                context = table.sparkSession.sparkContext
                path = context._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
                _made.remove(name)


def free_name(df: DataFrame, name: str, *others: str) -> str:
    """``name``, or the first name with more underscores before it that no
    column of ``df`` and none of ``others`` has."""
    taken = {c.lower() for c in (*df.columns, *others)}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if its measured row count allows it."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
