"""Written tables in the shared folder, and reuse of them within a session.

Jobs cut lineage by writing intermediate tables (facts, split labels,
features, effect tables) as Parquet in the cluster's shared folder and
reading them back. A written table survives the loss of executors and keeps
later plans short. Each run gets a folder of its own; nothing outside it is
ever removed.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstat.session import shared_dir


class Workspace:
    """A fresh folder for one run's tables, below the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "run"):
        self.spark = spark
        base = (root or shared_dir(spark)).rstrip("/")
        self.path = f"{base}/reelstat-{label}-{uuid.uuid4().hex[:12]}"
        self._count = 0
        self._lock = threading.Lock()

    def table_path(self, name: str) -> str:
        with self._lock:
            self._count += 1
            return f"{self.path}/{self._count:03d}-{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back."""
        path = self.table_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)


_MEMO: dict = {}
_MEMO_LOCK = threading.Lock()


def session_memo(spark: SparkSession, key: tuple, build):
    """Return ``build()`` once per session and key, reusing written results.

    Keys must include a fingerprint of every input path, so a changed input
    is recomputed.
    """
    full_key = (spark.sparkContext.applicationId,) + tuple(key)
    with _MEMO_LOCK:
        if full_key in _MEMO:
            return _MEMO[full_key]
    value = build()
    with _MEMO_LOCK:
        _MEMO.setdefault(full_key, value)
        return _MEMO[full_key]


def forget(spark: SparkSession | None = None) -> None:
    """Drop remembered results (of one session, or all)."""
    with _MEMO_LOCK:
        if spark is None:
            _MEMO.clear()
            return
        app = spark.sparkContext.applicationId
        for key in [k for k in _MEMO if k[0] == app]:
            del _MEMO[key]
