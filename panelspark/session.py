"""Session settings the jobs rely on: where durable intermediate data goes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs write durable tables, streaming checkpoints and lineage cuts under
    it, so every executor and a restarted driver see the same files.  When the
    setting is absent on a local master (tests, a laptop) a fresh folder is
    made and set; on a cluster the setting must be given.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not sc.getCheckpointDir():
        sc.setCheckpointDir(named)  # named as a session setting only: checkpoint() needs it here
    root = named or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="panelspark-")
    sc.setCheckpointDir(root)  # later calls find it through getCheckpointDir()
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the checkpoint folder.

    Jobs write their default outputs here, so a run never replaces files it
    did not make; pass an explicit output path to keep a table in one place.
    """
    return f"{checkpoint_root(spark)}/panelspark/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Let each task of the writes within keep `count` files open.

    A table divided into so few parts is then written as its rows come.  Otherwise
    every task first sorts its rows by part, which takes memory for all of them.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, count)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df):
    """Cut a result's lineage: write it under the checkpoint folder and read it back.

    Use it where a small result feeds several branches of one job, so its
    inputs are read once, and where a retry after a lost executor should not
    recompute a long plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
