"""Removing lines that many documents share, with a reversible index of lines.

The index holds, for every distinct line, in how many documents it is, and a
sharded set of cuckoo filters over the common ones. Adding documents raises
the counts and puts lines that become common into the filters; deleting
documents lowers them and takes lines out again, so a line that is no longer
common is kept again. When documents are cleaned, the filters rule out nearly
all lines, and only the few that pass are looked up in the exact counts.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.text import text_slices
from reelstat.workspace import Workspace

# Fewest filters and fewest tasks for the lines of each; both grow with the lines that the index has counted.
SHARDS, SALTS = 64, 16
LINES_PER_SHARD, LINES_PER_TASK = 1 << 20, 1 << 20
# Lines with at least one in so many of all counted ones are dealt over PARTS tasks where tables are joined by line.
FREQUENT, PARTS = 2000, 32
_BUCKETS, _SLOTS, _KICKS = 1 << 12, 4, 200


def line_digest(line: bytes) -> bytes:
    """Digest of a line's key: stripped of white space at both ends, A-Z lower-cased."""
    return hashlib.blake2b(line.strip().lower(), digest_size=16).digest()


class CuckooFilter:
    """A chain of cuckoo filters with 16-bit fingerprints, for pairs of 64-bit hashes.

    A full filter is followed by another one, so insertion always succeeds.
    """

    def __init__(self, data: bytes = b""):
        tables = np.frombuffer(data, np.uint16).reshape(-1, _BUCKETS, _SLOTS)
        self.tables = [t.copy() for t in tables]

    def to_bytes(self) -> bytes:
        return b"".join(t.tobytes() for t in self.tables)

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints (never 0) and the two buckets of each line."""
        mark = (b.view(np.uint64) % np.uint64(65535)).astype(np.int64) + 1
        first = (a.view(np.uint64) >> np.uint64(40)).astype(np.int64) % _BUCKETS
        return mark, first, first ^ CuckooFilter._shift(mark)

    @staticmethod
    def _shift(mark):
        return (mark * 0x5BD1) % _BUCKETS

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each line may be in the filter; always true for those that are."""
        mark, first, second = self._places(a, b)
        found = np.zeros(len(a), bool)
        for table in self.tables:
            found |= ((table[first] == mark[:, None]) | (table[second] == mark[:, None])).any(axis=1)
        return found

    def insert(self, a: np.ndarray, b: np.ndarray) -> None:
        for mark, first, second in zip(*(x.tolist() for x in self._places(a, b)), strict=True):
            if not self.tables or not self._put(self.tables[-1], mark, first, second):
                self.tables.append(np.zeros((_BUCKETS, _SLOTS), np.uint16))
                self._put(self.tables[-1], mark, first, second)

    def _put(self, table: np.ndarray, mark: int, first: int, second: int) -> bool:
        """Insert, moving other fingerprints to their second bucket; undone if there is no room."""
        for bucket in (first, second):
            free = np.flatnonzero(table[bucket] == 0)
            if free.size:
                table[bucket, free[0]] = mark
                return True
        moved, bucket = [], first
        for kick in range(_KICKS):
            slot = kick % _SLOTS
            moved.append((bucket, slot, table[bucket, slot]))
            mark, table[bucket, slot] = int(table[bucket, slot]), mark
            bucket ^= self._shift(mark)
            free = np.flatnonzero(table[bucket] == 0)
            if free.size:
                table[bucket, free[0]] = mark
                return True
        for bucket, slot, before in reversed(moved):
            table[bucket, slot] = before
        return False

    def delete(self, a: np.ndarray, b: np.ndarray) -> None:
        """Take out lines that were inserted before."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(a, b)), strict=True):
            for table in reversed(self.tables):
                at = [(bucket, slot) for bucket in (first, second) for slot in np.flatnonzero(table[bucket] == mark)]
                if at:
                    table[at[0]] = 0
                    break


def _power_of_two(at_least: float) -> int:
    return 1 << max(0, math.ceil(math.log2(max(at_least, 1))))


def _distinct_lines(min_chars: int):
    """Arrow function: (id, text) to one row per document and distinct line."""

    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                rows, digests = [], []
                for i, text in enumerate(texts, first):
                    keys = {line.strip().lower() for line in (text or b"").split(b"\n")}
                    own = [hashlib.blake2b(k, digest_size=16).digest() for k in keys
                           if len(k) >= min_chars and (min_chars <= 1 or len(k.decode()) >= min_chars)]
                    rows += [i] * len(own)
                    digests += own
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                    ["id", "a", "b"])

    return run


def _by_shard(batches, columns: list[str]):
    """Cut batches sorted by (shard, salt) into runs: (first row, whether a filter, columns)."""
    for batch in batches:
        table = {c: batch.column(c) for c in columns}
        if not batch.num_rows:
            continue
        place = np.stack([table[c].to_numpy(zero_copy_only=False) for c in ("shard", "salt", "kind")])
        cuts = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield tuple(place[:, start]), batch.slice(start, end - start)


class LineIndex:
    """Counts of documents per line, and which lines ``min_docs`` or more have.

    Tables are written to the session's shared folder. Every row added counts
    as a document; null and empty texts hold one empty line, and lines whose
    key is shorter than ``min_chars`` code points are never common.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 10, min_chars: int = 1):
        self.space = Workspace(spark, label="lines")
        self.min_docs, self.min_chars = min_docs, max(min_chars, 1)
        self.counts = spark.createDataFrame([], "a long, b long, n long")
        self.filters = spark.createDataFrame([], "shard int, filter binary")
        self.frequent = spark.createDataFrame([], "a long, b long, often boolean")
        self.shards, self.salts = SHARDS, SALTS

    def _lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _distinct_lines(self.min_chars), "id long, a long, b long")

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Count the lines of new documents."""
        self._change(docs, id_col, text_col, 1)

    def delete(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take back documents that were inserted, with the texts they had."""
        self._change(docs, id_col, text_col, -1)

    def _change(self, docs: DataFrame, id_col: str, text_col: str, sign: int) -> None:
        new = self._lines(docs, id_col, text_col).groupBy("a", "b").agg(F.count("*").alias("change"))
        merged = (self.counts.select("a", "b", "n", F.lit(0).cast("long").alias("change"))
                  .union(new.select("a", "b", F.lit(0).cast("long"), F.col("change") * sign))
                  .groupBy("a", "b").agg(F.sum("n").alias("before"), F.sum("change").alias("change"))
                  .select("a", "b", "before", (F.col("before") + F.col("change")).alias("n")))
        merged = self.space.write(merged, "counts")
        self.counts = merged.where("n > 0").select("a", "b", "n")

        def common(count: str):
            return F.col(count) >= self.min_docs

        n_common, total, most = merged.agg(F.count_if(common("n")), F.coalesce(F.sum("n"), F.lit(0)),
                                           F.coalesce(F.max("n"), F.lit(0))).first()
        self.frequent = self.space.write(
            self.counts.where(common("n") & (F.col("n") * FREQUENT >= total)).select("a", "b", F.lit(True).alias("often")),
            "frequent")
        # A shard's tasks have its share of all lines, and a line that most documents have.
        shards = max(self.shards, _power_of_two(n_common / LINES_PER_SHARD))
        self.salts = max(SALTS, _power_of_two((total / shards + most) / LINES_PER_TASK))
        before = common("before")
        if shards != self.shards:
            # Filters are made anew, from all lines that are common now.
            self.shards, self.filters, before = shards, self.filters.limit(0), F.lit(False)
        crossed = merged.where(before != common("n")).select(
            F.pmod("a", F.lit(self.shards)).cast("int").alias("shard"), F.lit(0).alias("salt"),
            F.when(common("n"), 1).otherwise(2).alias("kind"), F.lit(None).cast("binary").alias("filter"), "a", "b")
        held = self.filters.select("shard", F.lit(0).alias("salt"), F.lit(0).alias("kind"), "filter",
                                   F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))

        columns = crossed.columns

        def update(batches):
            shard, held = None, CuckooFilter()

            def done():
                return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([held.to_bytes()])],
                                                  ["shard", "filter"])

            for (now, _, kind), rows in _by_shard(batches, columns):
                if now != shard:
                    if shard is not None:
                        yield done()
                    shard, held = int(now), CuckooFilter()
                if kind == 0:
                    held = CuckooFilter(rows.column("filter")[0].as_py())
                else:
                    pair = [rows.column(c).to_numpy() for c in ("a", "b")]
                    held.insert(*pair) if kind == 1 else held.delete(*pair)
            if shard is not None:
                yield done()

        self.filters = self.space.write(
            held.union(crossed).repartition("shard").sortWithinPartitions("shard", "salt", "kind")
            .mapInArrow(update, "shard int, filter binary"), "filters")

    def common_lines(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The common lines of each document: (id, a, b), where a and b are a digest's halves."""
        salt = F.pmod(F.xxhash64("id"), F.lit(self.salts)).cast("int")
        lines = self._lines(docs, id_col, text_col).select(
            F.pmod("a", F.lit(self.shards)).cast("int").alias("shard"), salt.alias("salt"), F.lit(1).alias("kind"),
            F.lit(None).cast("binary").alias("filter"), "id", "a", "b")
        filters = self.filters.select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1))).alias("salt"), F.lit(0).alias("kind"),
            "filter", *[F.lit(None).cast("long").alias(c) for c in ("id", "a", "b")])

        columns = lines.columns

        def probe(batches):
            place, held = None, CuckooFilter()
            for (shard, part, kind), rows in _by_shard(batches, columns):
                if (shard, part) != place:
                    place, held = (shard, part), CuckooFilter()
                if kind == 0:
                    held = CuckooFilter(rows.column("filter")[0].as_py())
                else:
                    found = held.contains(*(rows.column(c).to_numpy() for c in ("a", "b")))
                    yield rows.select(["id", "a", "b"]).filter(pa.array(found))

        # Each filter goes ahead of the lines of its shard; salts spread a line that many documents have.
        maybe = (filters.union(lines).repartition("shard", "salt").sortWithinPartitions("shard", "salt", "kind")
                 .mapInArrow(probe, "id long, a long, b long"))
        return self._meet(maybe, self.counts.where(F.col("n") >= self.min_docs).select("a", "b")).select("id", "a", "b")

    def _meet(self, lines: DataFrame, table: DataFrame) -> DataFrame:
        """Join documents' lines (id, a, b) with a table that has each line once; no frequent line lands in one task.

        At most ``FREQUENT`` lines are frequent, so these are few enough to be broadcast.
        """
        frequent = F.broadcast(self.frequent)
        part = F.when(F.col("often"), F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")).otherwise(0)
        parts = F.when(F.col("often"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
        lines = lines.join(frequent, ["a", "b"], "left").withColumn("part", part).drop("often")
        table = table.join(frequent, ["a", "b"], "left").withColumn("part", F.explode(parts)).drop("often")
        return lines.join(table, ["a", "b", "part"]).drop("part")

    def remove_common(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep_first: bool = False) -> DataFrame:
        """Documents without their common lines, and ``n_lines`` and ``n_dropped``.

        All columns are returned, with the text's other lines joined by newlines;
        ``n_lines`` counts lines before. A null text stays null and counts as one
        line. With ``keep_first`` each common line stays in the document with the
        smallest id. Rows without an id keep all lines; input columns named
        ``n_lines`` or ``n_dropped`` are replaced.
        """
        found = self.common_lines(docs, id_col, text_col)
        if keep_first:
            found = self.space.write(found, "common")
            firsts = found.groupBy("a", "b").agg(F.min("id").alias("first"))
            found = self._meet(found, firsts).where("id <> first")
        found = found.groupBy("id").agg(F.collect_set(F.struct("a", "b")).alias("_common")).withColumnRenamed("id", "_id")
        docs = docs.drop("n_lines", "n_dropped")
        joined = docs.join(found, F.col(id_col).cast("long") == F.col("_id"), "left").drop("_id")
        at, names = docs.columns.index(text_col), [*docs.columns, "n_lines", "n_dropped"]

        def clean(batches):
            for batch in batches:
                for first, texts in text_slices(batch.column(at)):
                    rows = batch.slice(first, len(texts))
                    kept, n_lines, n_dropped = [], [], []
                    for text, common in zip(texts, rows.column("_common"), strict=True):
                        lines = (text or b"").split(b"\n")
                        n_lines.append(len(lines))
                        if common.is_valid:
                            drop = {np.array([x["a"], x["b"]], np.int64).tobytes() for x in common.as_py()}
                            lines = [x for x in lines if line_digest(x) not in drop]
                            text = b"\n".join(lines)
                        n_dropped.append(n_lines[-1] - len(lines))
                        kept.append(text)
                    columns = [pa.array(kept, pa.binary()).cast(pa.string()) if i == at else rows.column(i)
                               for i in range(len(names) - 2)]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names)

        counts = [T.StructField(c, T.LongType()) for c in ("n_lines", "n_dropped")]
        return joined.mapInArrow(clean, T.StructType([*docs.schema, *counts]))
