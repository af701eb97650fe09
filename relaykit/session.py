"""Session settings and the shared output folder.

Jobs that write tables, checkpoints or changelogs put them below the
session's ``spark.checkpoint.dir``: on a cluster that is a shared folder
every executor can reach. Only a local session without that setting gets a
fresh private folder, made here once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC: dates, windows and text forms of
    instants in this library are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Returns the session's checkpoint folder, creating a private one only
    for a local session that has none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="relaykit-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job below the checkpoint root. A given
    ``run_id`` names a stable folder, so a restarted run finds its
    checkpoint again; without one, every call gets a new folder."""
    run = run_id or uuid.uuid4().hex
    return os.path.join(checkpoint_root(spark), "relaykit", job, run)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Tells Spark to delete the shuffle files of every query inside as soon as it ends."""
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a table below the session's checkpoint folder and reads
    it back. That cuts the lineage, so a lost executor costs one read of a
    shared file, and gives the planner the table's true size. The shuffle files
    that made it are of no more use, and Spark is told to delete them at once."""
    spark = df.sparkSession
    path = f"{job_folder(spark, name)}/table"
    with dropping_shuffles(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
