"""Session-level settings shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

K = 15
W = 10
MAX_OCC = 100
N_CHUNKS = 4


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs write their outputs and lineage cuts below it. In local mode with no
    folder configured, a fresh temporary folder is used and registered as the
    checkpoint folder; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="kmerflow-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one run of a job."""
    return os.path.join(shared_dir(spark), "kmerflow", name, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder, so a
    result that is written and also returned is computed once."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it again: a
    lineage cut like ``materialize``, but compressed and read by column."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
