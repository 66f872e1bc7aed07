"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "hopwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting guards the hot-key joins.  The session time
    zone is UTC because every timestamp in the data is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other settings for a while.  A query keeps those that it was started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a private folder of its own; a cluster session must name a
    shared folder, because executors may be lost and must find the data again.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local context (Spark Connect) rely on the setting alone.
        context = None
    if not root:
        master = (context.master if context is not None else "") or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (for example on HDFS or an object store)")
        root = tempfile.mkdtemp(prefix="hopwatch-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, leaf: str) -> str:
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return _join(data_dir, f"{name}.parquet")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For a frame that several branches of a plan consume: each branch then
    scans the written rows instead of recomputing their whole lineage, and a
    lost executor recovers them from storage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    Cuts the lineage: later steps read the written rows, also after an
    executor is lost, and only the columns they need.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
