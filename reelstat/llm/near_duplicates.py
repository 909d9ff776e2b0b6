"""Near-duplicate documents by colliding MinHash signature coordinates.

Each distinct shingle set gets a signature of ``coordinates`` minimum hashes.
A set is posted under its (coordinate, value) pairs, and two sets are compared
when they collide in at least a threshold of ``matches`` coordinates. Two things keep the
postings short:

* prefix: sets with ``matches`` collisions share one of any
  ``coordinates - matches + 1`` of their pairs, so each set is posted only
  under that many of its rarest pairs, and pairs nobody else has are left out;
* skip: every posting is first linked to its smallest member alone. What that
  joins needs no further comparison, so only members still apart are paired.

Pairs must also pass a test that no similar pair fails: sets differ in at
least as many shingles as in bucket parities. Every link is then confirmed on
the full shingle sets. The match threshold is set so that a pair at exactly
the wanted similarity is missed once in 100,000 times, and more similar ones
more rarely still.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import connected_components
from reelstat.llm.text import shingle_sets, text_slices
from reelstat.workspace import Workspace

PARITY_WORDS = 16


def _signatures(words: int, coordinates: int):
    """Arrow function: (id, text) to (id, set size, set digest, signature)."""
    random = np.random.default_rng(coordinates)
    flips = random.integers(0, 2**63, coordinates, dtype=np.uint64)
    factors = random.integers(0, 2**62, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, texts in text_slices(batch.column(1)):
                sets = shingle_sets(texts, words)
                sizes = np.array([len(s) for s in sets])
                digests = np.frombuffer(b"".join(
                    hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets), np.int64).reshape(-1, 2)
                low = np.zeros((len(sets), coordinates), np.int32)
                if sizes.any():
                    everything = np.concatenate(sets)
                    filled = sizes > 0
                    starts = (np.cumsum(sizes) - sizes)[filled]
                    for i in range(coordinates):
                        hashed = (everything ^ flips[i]) * factors[i]
                        low[filled, i] = (np.minimum.reduceat(hashed, starts) >> np.uint64(16)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.array(sizes, pa.int64()), pa.array(digests[:, 0]),
                     pa.array(digests[:, 1]), _lists(low), _lists(_parities(sets, sizes))],
                    ["id", "n_shingles", "set_a", "set_b", "signature", "parities"])

    return run


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _parities(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Per set, whether each of 1,024 hash buckets holds an odd number of its
    shingles. Two sets differ in at least as many shingles as in parities."""
    bits = 64 * PARITY_WORDS
    if not sizes.any():
        return np.zeros((len(sets), PARITY_WORDS), np.int64)
    bucket = (np.concatenate(sets) % np.uint64(bits)).astype(np.int64) + np.repeat(np.arange(len(sets)) * bits, sizes)
    odd = np.bincount(bucket, minlength=len(sets) * bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(len(sets), PARITY_WORDS)


def fewest_matches(percent: int, coordinates: int, missed: float = 1e-5) -> int:
    """The highest match count that a pair of this similarity falls short of
    with a probability of at most ``missed`` (each coordinate collides with a
    probability equal to the similarity)."""
    p, below, matches = percent / 100, 0.0, 0
    while matches < coordinates:
        below += math.comb(coordinates, matches) * p**matches * (1 - p)**(coordinates - matches)
        if below > missed:
            break
        matches += 1
    return max(matches, 1)


def _full_sets(words: int):
    """Arrow function: (id, text) to (id, the shingle set as bytes)."""

    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                sets = [s.tobytes() for s in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _similar(percent: int):
    """Arrow function: keep the pairs whose full sets are similar enough."""

    def run(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                shared = np.count_nonzero(np.diff(np.sort(np.concatenate([a, b]), kind="stable")) == 0)
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          percent: int = 80, coordinates: int = 32) -> DataFrame:
    """Group documents linked by similar shingle sets.

    Two documents are linked when the intersection of their sets of distinct
    ``words``-word shingles is at least ``percent`` % of the union. Returns one
    row per input row: the id, ``n_shingles`` (set size), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (true for
    that smallest document).

    Null and empty texts have no shingles and are linked with nothing. Rows
    that repeat an id count as one document. A row without an id is returned
    with a null ``component_id`` and ``kept`` true, and links nothing. Columns
    other than the two named are ignored.
    """
    space = Workspace(docs.sparkSession, label="near-duplicates")
    matches = fewest_matches(percent, coordinates)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = space.write(texts.mapInArrow(
        _signatures(words, coordinates),
        "id long, n_shingles long, set_a long, set_b long, signature array<int>, "
        "parities array<long>"), "signatures")

    # Equal sets become one node, named by the smallest id. A set below this
    # size cannot be similar enough to a different one.
    least = math.ceil(percent / (100 - percent)) if percent < 100 else 2**62
    sets = space.write(signed.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature"),
        F.first("parities").alias("parities")), "sets")
    nodes = sets.where(F.col("size") >= least)

    posted = nodes.select("node", F.posexplode("signature").alias("i", "value")).select(
        "node", F.shiftleft(F.col("i").cast("long"), 32).bitwiseOR(
            F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("pair"))
    common = posted.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    rare_first = posted.join(common, "pair").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
    prefix = F.size("pairs") + F.lit(1 - matches)
    postings = space.write(rare_first.where(prefix > 0).select(
        "node", F.explode(F.slice("pairs", F.lit(1), prefix)).alias("p")).select("node", "p.pair"), "postings")

    signature = nodes.select("node", "size", "signature", "parities")

    def close(left: str, right: str):
        """Enough collisions, and no more differing parities than similar sets of these sizes can have."""
        def over(column: str, n: int, value):
            return reduce(add, [value(F.get(f"{left}.{column}", F.lit(i)), F.get(f"{right}.{column}", F.lit(i)))
                                for i in range(n)])
        sizes = [F.col(f"{side}.size") for side in (left, right)]
        differing = over("parities", PARITY_WORDS, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        colliding = over("signature", coordinates, lambda x, y: (x == y).cast("int"))
        return ((F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
                & (differing * (100 + percent) <= reduce(add, sizes) * (100 - percent)) & (colliding >= matches))

    def confirmed(pairs: DataFrame) -> DataFrame:
        ends = space.write(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
        full = space.write(texts.join(ends, "id", "left_semi").mapInArrow(
            _full_sets(words), "id long, shingles binary"), "full-sets")
        left = full.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
        right = full.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
            _similar(percent), "a long, b long")

    smallest = postings.groupBy("pair").agg(F.min("node").alias("first"))
    stars = postings.join(smallest, "pair").where("node <> first").select("node", "first").distinct()
    stars = (stars.join(signature.alias("x"), "node")
             .join(signature.withColumnRenamed("node", "first").alias("y"), "first")
             .where(close("x", "y")).select(F.col("first").alias("a"), F.col("node").alias("b")))
    stars = space.write(stars, "first-pairs")
    links = space.write(confirmed(stars), "first-links")
    joined = connected_components(links, space)

    placed = postings.join(joined, "node", "left").select(
        "pair", "node", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("pair").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = space.write(placed.join(apart.where("low < high").select("pair"), "pair")
                         .join(signature, "node"), "still-apart")
    x, y = placed.alias("x"), placed.alias("y")
    pairs = x.join(y, (F.col("x.pair") == F.col("y.pair")) & (F.col("x.node") < F.col("y.node"))
                   & (F.col("x.component") != F.col("y.component")) & close("x", "y"))
    pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    pairs = space.write(pairs.join(stars, ["a", "b"], "left_anti"), "later-pairs")
    more = space.write(confirmed(pairs), "later-links")
    joined = connected_components(joined.union(more), space)

    labels = (sets.join(joined, "node", "left")
              .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")))
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return (signed.select("id", "n_shingles", "set_a", "set_b").join(labels, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
