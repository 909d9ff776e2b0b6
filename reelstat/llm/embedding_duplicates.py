"""Near-duplicate vectors through a pivot-permutation index.

A bounded sample of vectors serves as pivots. Every vector is described by its
nearest pivots in order and posted in the list of each; two vectors are
compared when they share enough of them, and linked when their cosine is high
enough. The number of pivots grows with the table, so that lists stay short,
and with it the number of pivots that describe a vector, so that as few links
are missed. A list that is long all the same is cut into blocks that are
compared two at a time, so no task holds a whole list, and only counts and
links to the smallest neighbour leave a task, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import connected_components
from reelstat.llm.vectors import matrix, usable
from reelstat.workspace import Workspace

SHARED, BLOCK_ROWS, TILE_ROWS = 2, 2048, 512
# Pivots are sent to all workers: at most this many, and at most 64 MB of them.
MOST_PIVOTS, PIVOT_VALUES = 1 << 17, 1 << 24
# Similarities to pivots that are held at a time.
HELD_VALUES = 1 << 22


def pivot_count(vectors: int, width: int) -> int:
    """Pivots for a table of this size, a power of two.

    Small tables get four times the square root of their size, large ones a
    hundredth of it, which holds lists at about a thousand vectors until the
    number of pivots is at its limit.
    """
    wanted = max(32, 4 * math.sqrt(vectors), vectors / 100)
    most = min(MOST_PIVOTS, PIVOT_VALUES // width)
    return min(1 << math.ceil(math.log2(wanted)), 1 << int(math.log2(max(most, 32))))


def nearest_count(pivots: int) -> int:
    """How many pivots describe a vector, so that two vectors at a cosine of 0.9 share two of them.

    Of such pairs in random directions of 64 dimensions, 1 to 2 % share fewer,
    at 1,024 pivots as at 131,072.
    """
    return min(pivots, max(8, math.ceil(math.log2(pivots)) - 2))


def _describe(pivots: np.ndarray, nearest: int):
    """Arrow function: add the nearest pivots, nearest first, to (node, weight, v)."""
    step = min(2048, max(1, HELD_VALUES // len(pivots)))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                far = -(_unit(matrix(part.column("v"), pivots.shape[1])).astype(np.float32) @ pivots.T)
                first = np.argpartition(far, nearest - 1, axis=1)[:, :nearest]
                order = np.argsort(np.take_along_axis(far, first, 1), axis=1, kind="stable")
                near = np.take_along_axis(first, order, 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(
                        np.arange(len(near) + 1, dtype=np.int32) * nearest, near.ravel())],
                    [*part.schema.names, "pivots"])

    return run


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _shared(a: np.ndarray, b: np.ndarray, here: int) -> np.ndarray:
    """How many pivots each pair shares; 0 if one of them is before ``here``, whose list has the pair too."""
    known = np.intersect1d(a, b)

    def marks(pivots):
        at = np.minimum(np.searchsorted(known, pivots), len(known) - 1)
        row, column = np.nonzero(known[at] == pivots)
        out = np.zeros((len(pivots), len(known)), np.float32)
        out[row, at[row, column]] = 1
        return out

    # Pivots before ``here`` count more than all others together.
    other = a.shape[1] + 1
    count = (marks(a) * np.where(known < here, other, 1).astype(np.float32)) @ marks(b).T
    return np.where(count < other, count, 0)


def _compare(width: int, shared: int, cosine: float):
    """Arrow function over rows sorted by (pivot, low, high): links within and between two blocks.

    Yields per vector the neighbours found (counted by weight), and the
    smallest node of those it is connected with here.
    """

    def one(rows: pa.Table):
        pivot, low, high = (rows.column(c)[0].as_py() for c in ("pivot", "low", "high"))
        block = rows.column("block").to_numpy()
        v = _unit(matrix(rows.column("v").combine_chunks(), width))
        near = matrix(rows.column("pivots").combine_chunks()).astype(np.int32)
        node, weight = rows.column("node").to_numpy(), rows.column("weight").to_numpy()
        left, right = ([x[i:i + TILE_ROWS] for i in range(0, len(x), TILE_ROWS)]
                       for x in (np.flatnonzero(block == low), np.flatnonzero(block == high)))
        for i, some in enumerate(left):
            for others in right[i:] if low == high else right:
                yield tile(v, near, node, weight, some, others, pivot)

    def tile(v, near, node, weight, left, right, pivot):
        # Only pairs that share enough pivots are candidates; the product spares most of them the exact check.
        a, b = np.nonzero((_shared(near[left], near[right], pivot) >= shared) & (v[left] @ v[right].T >= cosine - 1e-9))
        a, b = left[a], right[b]
        if left[0] == right[0]:
            a, b = a[a < b], b[a < b]
        linked = np.concatenate([np.einsum("ij,ij->i", v[a[i:i + 65536]], v[b[i:i + 65536]]) >= cosine
                                 for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
        a, b = a[linked], b[linked]
        found = np.bincount(a, weight[b], len(node)) + np.bincount(b, weight[a], len(node))
        label, before = node.copy(), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
        some = found > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(node[some]), pa.array(found[some].astype(np.int64)), pa.array(label[some])],
            ["node", "links", "label"])

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            if not table.num_rows:
                continue
            key = np.stack([table.column(c).to_numpy() for c in ("pivot", "low", "high")])
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist()]
            for start, end in zip(cuts, cuts[1:], strict=False):
                yield from one(table.slice(start, end - start))
            held = table.slice(cuts[-1])
        if held is not None and held.num_rows:
            yield from one(held)

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding", nearest: int | None = None, shared: int = SHARED,
                           seed: int = 1) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, in double precision.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (true for that smallest one). Every link returned
    is real; pairs that share fewer than ``shared`` of their ``nearest``
    pivots (by default as many as ``nearest_count`` says) are missed. Equal vectors are compared once and counted as often as
    they occur. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do rows without an id (kept, with a null
    component); shorter vectors are filled up with zeros. Rows that repeat an
    id count as vectors of their own but share a component.
    """
    space = Workspace(vectors.sparkSession, label="near-vectors")
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    real = usable(F.col("v")) & F.exists("v", lambda x: x != 0) & F.col("id").isNotNull()
    keyed = rows.select("id", F.when(real, F.xxhash64("v")).alias("a"), F.when(real, F.xxhash64(F.lit(1), "v")).alias("b"), "v")
    nodes = space.write(keyed.where("a is not null").groupBy("a", "b").agg(
        F.min("id").alias("node"), F.count("*").alias("weight"), F.first("v").alias("v")), "vectors")
    size = nodes.count()
    alone = keyed.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                         F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not size:
        return alone
    width = nodes.agg(F.max(F.size("v"))).first()[0]

    # Pivots: the vectors first in a random order, taken from a share of the table that holds enough of them.
    wanted = pivot_count(size, width)
    place = F.xxhash64(F.lit(seed), "a")
    share = min(1.0, 2 * wanted / size)
    sample = (nodes.where(place <= F.lit(int(2**64 * share) - 2**63 - 1)).orderBy(place).limit(wanted)
              .select("v").toArrow())
    pivots = spark.sparkContext.broadcast(_unit(matrix(sample.column("v").combine_chunks(), width)).astype(np.float32))
    nearest = min(nearest or nearest_count(len(pivots.value)), len(pivots.value))
    shared = min(shared, nearest)

    def describe(batches):
        yield from _describe(pivots.value, nearest)(batches)

    described = space.write(nodes.select("node", "weight", "v").mapInArrow(
        describe, "node long, weight long, v array<double>, pivots array<int>"), "described")
    posted = described.select("*", F.explode("pivots").alias("pivot"))
    # At most one row per pivot, so as bounded as the pivots are.
    blocks = posted.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = posted.join(F.broadcast(blocks), "pivot").withColumn("block", block).withColumn("other", other).select(
        "node", "weight", "v", "pivots", "pivot", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    found = space.write(units.repartition("pivot", "low", "high").sortWithinPartitions("pivot", "low", "high").mapInArrow(
        _compare(width, shared, cosine), "node long, links long, label long"), "links")
    joined = connected_components(found.select("node", "label").distinct(), space)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = nodes.select("a", "b", "node", "weight").join(links, "node", "left").join(joined, "node", "left").select(
        "a", "b", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return (keyed.select("id", "a", "b").join(result, ["a", "b"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
