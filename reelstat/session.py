"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC timestamps, and adaptive execution with
# runtime broadcast of small lookup tables and splitting of skewed join
# partitions (one item may carry a large share of all ratings).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "reelstat",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended(spark)
    return spark


def apply_recommended(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


@contextmanager
def small_reads(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Jobs that run meanwhile read files in pieces of ``size``, so that a task's memory has a bound however large they are."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


ROWS_PER_TASK = 1_000_000


@contextmanager
def small_tasks(spark: SparkSession, rows: int, size: str = "16m") -> Iterator[None]:
    """Jobs that run meanwhile over ``rows`` ratings read, sort and group them in pieces of ``size`` or less.

    A task's memory then has a bound however many ratings there are, and
    however few partitions the session shuffles to: there is at least one for
    every million ratings.
    """
    parts = "spark.sql.shuffle.partitions"
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
                parts: str(max(int(spark.conf.get(parts)), math.ceil(rows / ROWS_PER_TASK)))}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        with small_reads(spark, size):
            yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder for written tables and streaming progress.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="reelstat-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """(size, modification time) of a file or folder, to notice changed inputs."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return (path, -1, -1)
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (path, int(summary.getLength()), int(status.getModificationTime()))


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where it was imported here."""
    environment = spark.sparkContext.environment
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])
