"""Exact top-k search by inner product, pruning whole blocks of documents.

Documents are cut into blocks, each with the largest and smallest value of
every component. A query's highest possible score in a block is the sum of its
components times those extremes. A query takes the blocks in the order of these
bounds and stops when the next one is below its k-th best score so far.

Blocks and queries meet in tiles: some megabytes of vectors and as many of
queries, handled by one task. Each side is stored once and sent to as many
tiles as the other side fills, so a tile's arithmetic outweighs what is sent to
it by far, also where vectors are too spread out for any block to be ruled out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.vectors import matrix, usable
from reelstat.workspace import Workspace

BLOCK_ROWS = 256
# Values of vectors, and of queries, that one tile holds; small tables are cut into LEAST_RANGES all the same.
TILE_VALUES, LEAST_RANGES = 1 << 22, 64


def _blocks(rows: DataFrame, width: int, kind: np.dtype) -> DataFrame:
    """Cut (id, v) into blocks of ``BLOCK_ROWS``: ``ids`` and the values as bytes."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()]), pa.array([matrix(part.column(1), width).astype(kind).tobytes()])],
                    ["ids", "values"])

    return rows.mapInArrow(run, "ids array<long>, values binary")


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer product; doubles are exact, and faster, while sums stay below 2**53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


class _Tile:
    """The blocks of one range of vectors, searched by groups of queries."""

    def __init__(self, width: int, kind: np.dtype, k: int):
        self.width, self.kind, self.k = width, kind, k
        self.ids, self.values, self.extremes = [], [], None

    def read(self, values) -> np.ndarray:
        return np.frombuffer(values.as_buffer(), self.kind).reshape(-1, self.width)

    def add(self, ids, values) -> None:
        self.ids.append(ids.values.to_numpy())
        self.values.append(self.read(values))

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        """The k best answers here of each query: (query_id, vec_id, score)."""
        if self.extremes is None:
            self.extremes = [np.array([f(v, axis=0) for v in self.values], np.int64) for f in (np.max, np.min)]
        queries = queries.astype(np.int64)
        high, low = self.extremes
        bound = _product(np.maximum(queries, 0), high.T) + _product(np.minimum(queries, 0), low.T)
        order = np.argsort(-bound, axis=1, kind="stable")
        least = np.full(len(queries), np.iinfo(np.int64).min)
        best = [np.zeros(0, np.int64)] * 3
        # Blocks are taken by rounds, each twice as long as the one before, so that many queries share a block's product.
        start, end = 0, 1
        while start < len(self.ids):
            need = np.zeros(bound.shape, bool)
            np.put_along_axis(need, order[:, start:end], True, axis=1)
            need &= bound >= least[:, None]
            if not need.any():
                break
            found = [best]
            for block in np.flatnonzero(need.any(axis=0)):
                rows, ids = np.flatnonzero(need[:, block]), self.ids[block]
                score = _product(queries[rows], self.values[block].astype(np.int64).T)
                row, column = np.nonzero(score >= least[rows, None])
                other = query_ids[rows[row]] != ids[column]
                row, column = row[other], column[other]
                found.append([rows[row], ids[column], score[row, column]])
            best, least = self._best(found, least)
            start, end = end, 2 * end + 1
        row, ids, score = best
        return pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids), pa.array(score)],
                                          ["query_id", "vec_id", "score"])

    def _best(self, found: list, least: np.ndarray) -> tuple[list, np.ndarray]:
        """The first k answers of each query, ties to the smaller id, and the k-th scores."""
        row, ids, score = (np.concatenate(x) for x in zip(*found, strict=True))
        # By inverted bits, not by the negative, which the smallest integer lacks.
        order = np.lexsort((ids, ~score, row))
        row, ids, score = row[order], ids[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == self.k - 1
        least = least.copy()
        least[row[last]] = score[last]
        keep = rank < self.k
        return [row[keep], ids[keep], score[keep]], least


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have an id and a vector of whole numbers (any numeric type;
    products must fit 64 bits). A row is no answer to a query with its own id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller id, and fewer than ``k`` rows if there are fewer. Vectors that are
    null, empty or hold null or non-finite values take no part, nor do rows
    without an id; shorter vectors are filled up with zeros. Rows of ``vectors``
    that repeat an id are answers of their own; of queries with the same id the
    one with the smallest vector is asked.
    """
    space = Workspace(vectors.sparkSession, label="search")

    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
            usable(F.col("v")) & F.col(id_col).isNotNull())

    vectors, queries = clean(vectors), clean(queries).groupBy("id").agg(F.min("v").alias("v"))

    def extent(rows: DataFrame) -> DataFrame:
        return rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"),
                        F.max(F.greatest(F.array_max("v"), -F.array_min("v"))).alias("largest"))

    (n, width, largest), (asked, query_width, query_largest) = extent(vectors).first(), extent(queries).first()
    if not n or not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, largest = max(width, query_width), max(largest, query_largest)
    kind = next(np.dtype(t) for t in (np.int16, np.int32, np.int64) if largest <= np.iinfo(t).max or t is np.int64)

    side = max(1, TILE_VALUES // (BLOCK_ROWS * width)) * BLOCK_ROWS
    ranges = max(-(-n // side), min(LEAST_RANGES, -(-n // BLOCK_ROWS)))
    shares = -(-asked // side)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int, is_query: bool) -> DataFrame:
        """Blocks with the tiles they go to: a part of their own side, and all parts of the other."""
        part = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(parts)).cast("int")
        return rows.select(F.lit(is_query).alias("is_query"), "ids", "values", part.alias(own)).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).select("range", "share", "is_query", "ids", "values")

    # Vectors that point the same way share blocks, which makes the extremes tighter.
    near = F.array_position("v", F.array_max("v"))
    blocks = space.write(_blocks(vectors.withColumn("near", near).repartitionByRange("near", "id")
                                 .sortWithinPartitions("near", "id").select("id", "v"), width, kind), "blocks")
    groups = space.write(_blocks(queries, width, kind), "queries")
    tiles = dealt(blocks, "range", ranges, "share", shares, False).union(dealt(groups, "share", shares, "range", ranges, True))

    def run(batches):
        place, tile = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                here = batch.column("range")[i].as_py(), batch.column("share")[i].as_py()
                if here != place:
                    place, tile = here, _Tile(width, kind, k)
                ids, values = batch.column("ids")[i], batch.column("values")[i]
                if not batch.column("is_query")[i].as_py():
                    tile.add(ids, values)
                elif tile.ids:
                    yield tile.search(ids.values.to_numpy(), tile.read(values))

    # A tile's blocks come ahead of its queries. The count is stated because tiles are small in bytes and long in work.
    hits = (tiles.repartition(ranges * shares, "range", "share").sortWithinPartitions("range", "share", "is_query")
            .mapInArrow(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
