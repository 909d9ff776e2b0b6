"""Token sequences written in training order, in files of fixed-size records.

A keyed Feistel permutation gives every sequence its place in a random order
of all of them: no shuffled index is stored, and any place can be computed
alone. The sequences of a range of places make one shard, a file of records of
equal length, so a reader goes on from any place by its offset.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.running import batch_rows
from reelstat.llm.text import mix, text_slices
from reelstat.llm.tokens import word_tokenizer
from reelstat.workspace import Workspace

# Records are unpacked this many at a time, so a task holds about a megabyte of them.
UNPACKED_ROWS = 256
TEXTS_PER_BATCH = 1000


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where each index below ``size`` goes in the permutation of this key.

    The Feistel network permutes a power of four that holds ``size``; an index
    sent beyond ``size`` is sent on until it comes back below it.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, rounds, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        return (left << half) | right

    out = once(index.astype(np.uint64))
    while (beyond := out >= size).any():
        out[beyond] = once(out[beyond])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents one after another, each followed by ``end_id``, cut every ``length`` ids.

    Returns ``task`` and ``n`` (which sequence of which task), ``doc_ids`` (the
    documents with ids in it), ``n_tokens`` and ``ids`` (compressed). A task's
    last sequence is filled up with ``end_id``; ``n_tokens`` leaves that out.
    """

    def run(batches):
        tokenizer = word_tokenizer(vocabulary)
        end = np.array([end_id], tokenizer.dtype)
        task, n = TaskContext.get().partitionId(), 0
        names = ["task", "n", "doc_ids", "n_tokens", "ids"]

        def cut(documents, sizes, ids, count):
            ends = np.cumsum(sizes)
            rows = []
            for i in range(count):
                a, b = np.searchsorted(ends, [i * length, min((i + 1) * length, len(ids)) - 1], "right")
                part = ids[i * length:(i + 1) * length]
                whole = np.concatenate([part, np.repeat(end, length - len(part))])
                rows.append((task, n + i, documents[a:b + 1], len(part), pa.compress(whole.tobytes(), "zstd", asbytes=True)))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        documents, sizes, held = [], [], np.zeros(0, tokenizer.dtype)
        for batch in batches:
            found = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1)):
                each = [np.frombuffer(x + end.tobytes(), tokenizer.dtype) for x in tokenizer.encode(texts)]
                documents += found[first:first + len(texts)]
                sizes += map(len, each)
                held = np.concatenate([held, *each])
                count = len(held) // length
                yield cut(documents, sizes, held, count)
                n += count
                # Keep what the next sequence begins with.
                held = held[count * length:]
                left, keep = len(held), len(sizes)
                while left > 0:
                    keep -= 1
                    left -= sizes[keep]
                documents, sizes = documents[keep:], sizes[keep:]
                if sizes:
                    sizes[0] += left
            # Arrow keeps the memory of batches it has freed, over 100 MB a process here.
            pa.default_memory_pool().release_unused()
        if len(held):
            yield cut(documents, sizes, held, 1)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "task long, n long, doc_ids array<long>, n_tokens long, ids binary")


def write_in_training_order(docs: DataFrame, vocabulary: str, path: str, length: int = 2048, end_id: int = 2,
                            per_shard: int = 4096, key: int = 1, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Write all sequences in a keyed random order below ``path``; return their index.

    ``path/shard=k`` holds one file with the records of places ``k * per_shard``
    on, each the little-endian ids and a newline. The index has one row per
    sequence: ``slot`` (its place), ``shard``, ``n_tokens`` and ``doc_ids``.
    Null and empty texts give only their ``end_id``. Nothing is written for an
    empty table.
    """
    space = Workspace(docs.sparkSession, label="training-order")
    with batch_rows(docs.sparkSession, TEXTS_PER_BATCH):
        made = space.write(token_sequences(docs, vocabulary, length, end_id, id_col, text_col), "sequences")
    size = made.count()

    @F.arrow_udf("long")
    def place(index: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(zero_copy_only=False), size, key))

    # One row per task that wrote sequences.
    tasks = made.groupBy("task").agg(F.count("*").alias("held"))
    ahead = F.sum("held").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("task", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    placed = made.join(F.broadcast(tasks), "task").withColumn("slot", place(F.col("ahead") + F.col("n"))).withColumn(
        "shard", F.floor(F.col("slot") / per_shard))

    def unpacked(batches):
        tokenizer = word_tokenizer(vocabulary)
        # This process may have encoded texts before; it needs that memory for records now.
        tokenizer.known.clear()
        pa.default_memory_pool().release_unused()
        width = length * tokenizer.dtype.itemsize
        for batch in batches:
            for start in range(0, batch.num_rows, UNPACKED_ROWS):
                part = batch.slice(start, UNPACKED_ROWS)
                ids = [pa.decompress(x.as_buffer(), width, "zstd", asbytes=True) for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("shard"), part.column("slot"), pa.array(ids, pa.binary())],
                                                 ["shard", "slot", "ids"])

    if size:
        shards = -(-size // per_shard)
        (placed.select("shard", "slot", "ids").repartitionByRange(shards, "shard")
         .mapInArrow(unpacked, "shard long, slot long, ids binary").sortWithinPartitions("shard", "slot")
         .select("shard", F.col("ids").cast("string").alias("value"))
         .write.partitionBy("shard").option("lineSep", "\n").text(path))
    return placed.select("slot", "shard", "n_tokens", "doc_ids")


def read_records(spark: SparkSession, path: str, stride: int, per_shard: int, from_slot: int = 0) -> DataFrame:
    """Records from ``from_slot`` on: ``slot``, ``record_offset`` in its file and ``ids``.

    ``stride`` is the length of a record with its newline. Earlier shards are
    not opened.
    """
    files = spark.read.format("binaryFile").load(path).where(
        (F.col("shard") >= from_slot // per_shard) & (F.col("length") >= stride))

    def records(content):
        """All records of one file; as an argument its content is read once, not for every record."""
        def record(i):
            at = i * stride
            return F.struct((F.col("shard").cast("long") * per_shard + i).alias("slot"), at.cast("long").alias("record_offset"),
                            F.substring(content, at + 1, F.lit(stride - 1)).alias("ids"))

        return F.transform(F.sequence(F.lit(0), (F.floor(F.col("length") / stride) - 1).cast("int")), record)

    return files.select(F.inline(F.flatten(F.transform(F.array("content"), records)))).where(F.col("slot") >= from_slot)
