"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.workspace import Workspace


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two long columns (any names, any direction). Returns
    (node, component) for every node with a link to another; the component's
    own smallest node is not listed. Each round points neighbours at the
    smallest node near them and is written to the shared folder, so the number
    of rounds grows with the logarithm of the longest chain, no node's
    neighbours are gathered in one place, and a lost executor costs one round.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    links = space.write(links.where("node <> low").distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select("low", "node"))
        nearest = both.groupBy("node").agg(F.min("low").alias("least"))
        large = (both.join(nearest, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct())
        nearest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(nearest, "node")
                 .select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"),
                         F.col("least").alias("low")))
        moved = large.join(nearest, "node").select("node", F.col("least").alias("low"))
        links = space.write(small.union(moved).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("low").alias("component"))
