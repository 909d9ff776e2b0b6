"""Interleaving sources at target weights, with less than one block of deviation.

Every source is cut into blocks of equal size. In an ideal mix all sources flow
at once, each at its exact weight, until it is used up; the others then share
its part. A block is released in the slot where the ideal mix starts it and must
have been sent when the ideal mix ends it. Taking the released block with the
earliest deadline in every slot meets all deadlines, so after any number of
slots each source is within one block of the ideal mix.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.running import random_order, running_total
from reelstat.workspace import Workspace

RANGE_BYTES = 4 << 20


def source_weights(sizes: dict[str, int], weights: dict[str, float] | None = None) -> dict[str, float]:
    """The weight of every source that has data: as given, or the square root of its size."""
    used = {s: n**0.5 if weights is None else weights[s] for s, n in sizes.items()}
    if not all(0 < w < math.inf for w in used.values()):
        raise ValueError("every source needs a positive, finite weight")
    return used


def schedule(available: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int, int, int, int]]:
    """Send every block of every source: (source, block, release, deadline, slot), in order of slots.

    Holds one block or a few of each source at a time, however many there are.
    """
    # The ideal mix has sent weight * v of each source at level v, until the source ends.
    ending = sorted(available, key=lambda s: (available[s] / weights[s], s))
    ends = [available[s] / weights[s] for s in ending]
    ended = [0, *accumulate(available[s] for s in ending)]
    flowing = [*accumulate((weights[s] for s in reversed(ending)), initial=0.0)][::-1]

    def time(source: str, block: int) -> float:
        """When the ideal mix has sent this many blocks of a source."""
        level = block / weights[source]
        i = bisect_left(ends, level)
        return ended[i] + level * flowing[i]

    rounding = 1e-6  # of a slot: more than the error of the floating-point times
    coming = [(0, s, 0) for s in sorted(available) if available[s] > 0]
    ready = []
    for slot in range(ended[-1]):
        while coming and (coming[0][0] <= slot or not ready):
            release, source, block = coming[0]
            end = time(source, block + 1)
            heapq.heappush(ready, (math.ceil(end - rounding), source, block, release))
            if block + 1 < available[source]:
                heapq.heapreplace(coming, (math.floor(end + rounding), source, block + 1))
            else:
                heapq.heappop(coming)
        deadline, source, block, release = heapq.heappop(ready)
        yield source, block, release, deadline, slot


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = 64 << 10,
                id_col: str = "doc_id", source_col: str = "source", size_col: str = "n_bytes",
                seed: int = 1) -> DataFrame:
    """Give every document its place in a mix of sources at target weights.

    Adds ``source_block`` (the number of its block in its source), ``release``,
    ``deadline`` and ``slot`` (when the block is sent) and ``block_offset`` (bytes
    of the block before the document). Reading by ``slot, block_offset`` gives
    the mix, measured by ``size_col``: every document once, in random order
    inside its source, and each source within a block of its share until one
    runs out. A document longer than a block is in the one where it starts.

    ``weights`` names every source; without it, sources weigh the square root
    of their bytes, which evens out large and small ones. A null source counts
    as the source ''. Every document takes one byte more than its size, so null
    and zero sizes have a place too. Rows that repeat an
    id are documents of their own.
    """
    space = Workspace(docs.sparkSession, label="mixing")
    made = ["source_block", "release", "deadline", "slot", "block_offset"]
    rows = docs.drop(*made).withColumns({
        "_source": F.coalesce(F.col(source_col), F.lit("")), "_bytes": F.coalesce(F.col(size_col), F.lit(0)) + 1,
        "_order": random_order(seed, id_col)})
    sizes = {r["_source"]: r["bytes"] for r in rows.groupBy("_source").agg(F.sum("_bytes").alias("bytes")).collect()}
    if not sizes:
        return rows.drop("_source", "_bytes", "_order").withColumns({c: F.lit(None).cast("long") for c in made})
    weights = source_weights(sizes, weights)
    available = {s: -(-n // block_bytes) for s, n in sizes.items()}

    def send(batches):
        for _ in batches:
            for part in batched(schedule(available, weights), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part, strict=True)], columns)

    # One row per block. Each slot depends on the one before, so one task writes them all, a batch at a time.
    columns = ["_of", "_block", "release", "deadline", "slot"]
    blocks = space.write(docs.sparkSession.range(0, 1, 1, 1).mapInArrow(
        send, "_of string, _block long, release long, deadline long, slot long"), "schedule")
    bits = (max(sizes.values()) // RANGE_BYTES).bit_length()
    placed = running_total(rows, ["_source"], "_order", "_bytes", bits).withColumn(
        "source_block", F.floor(F.col("before") / block_bytes)).withColumn(
        "block_offset", F.col("before") % block_bytes)
    return (placed.join(blocks, (F.col("_source") == F.col("_of")) & (F.col("source_block") == F.col("_block")))
            .drop("_source", "_bytes", "_order", "_of", "_block", "before"))
