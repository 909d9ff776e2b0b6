"""A Merkle tree over a dataset's rows, and proofs for many rows at a time.

Rows form one tree per group (such as a language), and the groups' roots form
the tree on top. To prove its rows, a partition first works out which nodes it
can neither hold nor derive: the smallest set that completes all its proofs
together. It fetches these once, derives the nodes its rows share, and only
then writes out a proof for each row.

A node's digest is the SHA-256 of its children's digests, written as lowercase
hexadecimal text; the last node of a level may have a single child.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.workspace import Workspace

LEVELS_PER_PASS = 12             # a task's group holds 2 ** LEVELS_PER_PASS nodes at most
LEAVES_PER_PART_BITS = 15
TOP = -1                         # number of the tree over all groups' roots

NODE = "tree long, level int, place long, width long, digest string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: each as its UTF-8 length, a colon and itself, or "-" if null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]).cast("binary"), 256)


def combine(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def missing_nodes(places: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the nodes that the proofs of these leaves need and the leaves cannot give.

    ``places`` are distinct and ascending, in a tree of ``width`` leaves.
    """
    level = 0
    while width > 1:
        beside = places ^ 1
        yield level, beside[(beside < width) & ~np.isin(beside, places)]
        places = np.unique(places >> 1)
        width = (width + 1) >> 1
        level += 1


def _parents(nodes: list[str]) -> list[str]:
    return [combine(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]


def _grow(nodes: pa.Table, levels: int) -> pa.Table:
    """All nodes above one run of neighbours, up to ``levels`` levels or the root."""
    rows = sorted(nodes.to_pylist(), key=lambda r: r["place"])
    level, place, width = rows[0]["level"], rows[0]["place"], rows[0]["width"]
    digests, out = [r["digest"] for r in rows], []
    for _ in range(levels):
        if width == 1:
            break
        digests, level, place, width = _parents(digests), level + 1, place >> 1, (width + 1) >> 1
        out += [(rows[0]["tree"], level, place + i, width, d) for i, d in enumerate(digests)]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*out, strict=True) if out else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], nodes.column_names)


def grow_trees(leaves: DataFrame, space: Workspace, levels: int = LEVELS_PER_PASS) -> DataFrame:
    """All nodes of all trees; ``leaves`` are those of level 0, with their tree's number of leaves as ``width``."""
    nodes = lowest = leaves
    most = leaves.agg(F.max("width")).first()[0] or 1
    for level in range(0, (most - 1).bit_length(), levels):
        above = lowest.groupBy("tree", F.shiftright("place", levels)).applyInArrow(lambda run: _grow(run, levels), NODE)
        above = space.write(above, "nodes")
        nodes = nodes.union(above)
        lowest = above.where(F.col("level") == level + levels)
    return nodes


@dataclass
class Manifest:
    """``leaves``: the rows with their digest and place; ``nodes``: every node; ``root``: None without rows."""
    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, group: str, order: str, digest: str,
                   levels_per_pass: int = LEVELS_PER_PASS, part_bits: int = LEAVES_PER_PART_BITS) -> Manifest:
    """Number the rows of each group by ``order`` and build the trees.

    All columns of ``rows`` stay in ``leaves``. Null groups and orders come
    first; rows that agree in both are ordered by their digest. There is one
    tree per value of ``group``, and the list of these values is ordered in one
    task, so it should be a column with few of them. A partition proves up to
    2 ** ``part_bits`` rows together.
    """
    space = Workspace(rows.sparkSession, label="manifest")
    keys = [group, order, digest]
    named = rows.select(F.struct(*rows.columns).alias("row"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)])
    ranged = named.repartitionByRange("k0", "k1", "k2").sortWithinPartitions("k0", "k1", "k2")
    ranged = space.write(ranged.withColumn("at", F.monotonically_increasing_id()), "leaves")

    # A group's rows lie in neighbouring partitions: number them from where each partition begins.
    runs = ranged.groupBy(F.col("k0").alias("of"), F.shiftright("at", 33).alias("part")).agg(
        F.min("at").alias("first"), F.count("*").alias("n"))
    within = Window.partitionBy("of")
    runs = runs.withColumns({
        "ahead": F.coalesce(F.sum("n").over(within.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "width": F.sum("n").over(within)})
    groups = runs.groupBy("of").agg(F.lit(1)).select(
        F.col("of").alias("group"), (F.row_number().over(Window.orderBy("of")) - 1).cast("long").alias("tree"))
    runs = space.write(runs.join(groups, F.col("of").eqNullSafe(F.col("group"))).drop("group"), "runs")
    trees = runs.select("tree").distinct().count()
    leaves = ranged.join(runs, F.col("k0").eqNullSafe(F.col("of")) & (F.shiftright("at", 33) == F.col("part"))).select(
        "row", "tree", (F.col("at") - F.col("first") + F.col("ahead")).alias("place"), "width",
        F.col("k2").alias("digest"), F.shiftright("at", part_bits).alias("part"), F.lit(trees).alias("trees"))

    def level0(df: DataFrame) -> DataFrame:
        return df.select("tree", F.lit(0).alias("level"), "place", "width", "digest")

    nodes = grow_trees(level0(leaves), space, levels_per_pass)
    roots = nodes.where("width = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                            F.lit(trees).cast("long").alias("width"), "digest")
    top = grow_trees(level0(space.write(roots, "roots")), space, levels_per_pass)
    root = top.where("width = 1").first()
    return Manifest(leaves, nodes.union(top), root and root["digest"])


def _needed(leaves: pa.Table) -> pa.Table:
    """What a partition has to fetch: its group's tree first, then the path of that tree's root."""
    part, tree, trees, width = (leaves.column(c)[0].as_py() for c in ("part", "tree", "trees", "width"))
    own = [(tree, *x) for x in missing_nodes(np.unique(leaves.column("place").to_numpy()), width)]
    own += [(TOP, *x) for x in missing_nodes(np.array([tree]), trees)]
    rows = [(part, tree, of, level, place) for of, level, places in own for place in places.tolist()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "for", "tree", "level", "place"])


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proof and recomputed root of each of a partition's rows."""
    tree, trees, width = (leaves.column(c)[0].as_py() for c in ("tree", "trees", "width"))
    places, claimed = leaves.column("place").to_pylist(), leaves.column("claimed").to_pylist()
    given: dict[tuple[int, int], dict[int, str]] = {}
    for r in fetched.to_pylist():
        given.setdefault((r["tree"], r["level"]), {})[r["place"]] = r["digest"]

    levels = []                  # (nodes known at this level, how many the level has), from leaves to root

    def climb(known: dict[int, str], of: int, width: int) -> str:
        level = 0
        while width > 1:
            known = known | given.get((of, level), {})
            levels.append((known, width))
            known = {p >> 1: combine(*(known[c] for c in (p & ~1, p | 1) if c < width)) for p in known
                     if all(c in known for c in (p & ~1, p | 1) if c < width)}
            width, level = (width + 1) >> 1, level + 1
        return known[0]

    subroot = climb(dict(zip(places, leaves.column("digest").to_pylist(), strict=True)), tree, width)
    lower = len(levels)
    climb({tree: subroot}, TOP, trees)

    proofs, folded = [], []
    for place, digest in zip(places, claimed, strict=True):
        proof = []
        for i, (known, width) in enumerate(levels):
            place = tree if i == lower else place
            if place ^ 1 < width:
                proof.append(known[place ^ 1])
                digest = combine(proof[-1], digest) if place & 1 else combine(digest, proof[-1])
            else:
                digest = combine(digest)
            place >>= 1
        proofs.append(combine(*proof))
        folded.append(digest)
    return pa.table({"row": leaves.column("row"), "leaf": leaves.column("digest"),
                     "subroot": pa.array([subroot] * len(places), pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def check_rows(manifest: Manifest, claimed: Column) -> DataFrame:
    """Prove rows against the manifest's root from the digests they are claimed to have.

    ``claimed`` is an expression over the manifest's rows (their columns are
    fields of ``row``). Returns ``row``, its ``leaf`` digest and ``subroot`` in
    the manifest, ``root``, ``proof_sha256`` (digest of the proof's nodes from
    leaf to root), ``folded_root`` (what claimed digest and proof amount to) and
    ``verified``: whether that is the root.
    """
    leaves = manifest.leaves.withColumn("claimed", claimed)
    needed = leaves.select("part", "tree", "trees", "width", "place").groupBy("part", "tree").applyInArrow(
        _needed, "part long, for long, tree long, level int, place long")
    fetched = needed.join(manifest.nodes.drop("width"), ["tree", "level", "place"])
    row = leaves.schema["row"].dataType.simpleString()
    proven = leaves.groupBy("part", "tree").cogroup(fetched.groupBy("part", "for")).applyInArrow(
        _expand, f"row {row}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(manifest.root).cast("string")
    return proven.withColumns({"root": root, "verified": F.col("folded_root") == root})
