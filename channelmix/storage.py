"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (a distributed file system path on a cluster), so
written tables and streaming progress survive the loss of any executor.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or else the
    checkpoint folder set on the SparkContext."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, inputs_folder: str) -> str:
    """A folder for one job over one input folder, under the shared folder.

    Its name ends in a digest of the whole input path, so inputs whose last
    folders share a name don't share outputs."""
    path = inputs_folder.rstrip("/")
    tag = f"{os.path.basename(path) or 'inputs'}-{hashlib.sha1(path.encode()).hexdigest()[:12]}"
    return f"{shared_folder(spark)}/channelmix/{job}/{tag}"


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, or as it
    is if no such folder is set."""
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df
