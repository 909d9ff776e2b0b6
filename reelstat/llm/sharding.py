"""A uniform random shuffle of documents into shards of exact size.

Documents are dealt from partitions to shards by a communication matrix: how
many rows of each partition go to each shard is drawn from the multivariate
hypergeometric distribution, which is what a uniform shuffle of all rows
would give. Rows are permuted inside their partition, sent, and permuted
again inside their shard. Partitions are ranges of a hash of the row, not
files or tasks, so a recomputed task deals the same rows again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.running import ROWS_PER_BUCKET, random_order, running_total
from reelstat.workspace import Workspace


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows sent from each partition to each shard; shard sizes differ by at most one."""
    random = np.random.default_rng(seed)
    total = sum(rows)
    room = np.full(shards, total // shards)
    room[random.permutation(shards)[:total % shards]] += 1
    sent = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        sent[i] = random.multivariate_hypergeometric(room, n, method="marginals")
        room -= sent[i]
    return sent


def shuffle_into_shards(docs: DataFrame, key_cols: list[str], shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``key_cols`` should tell rows apart; rows equal in all of them are
    interchangeable and take places in any order. Nulls are values like any
    other. Input columns named ``shard`` or ``slot`` are replaced. An empty
    table gives an empty result.
    """
    space = Workspace(docs.sparkSession, label="sharding")
    docs = docs.drop("shard", "slot")
    size = docs.count()
    partitions = 1 << max(0, (size // ROWS_PER_BUCKET).bit_length())
    keyed = docs.withColumn("_rank", random_order(seed, *key_cols)).withColumn(
        "_partition", F.pmod(F.xxhash64(F.lit(seed + 1), "_rank"), F.lit(partitions)))
    held = {r["_partition"]: r["count"] for r in keyed.groupBy("_partition").count().collect()}
    sent = communication_matrix([held.get(i, 0) for i in range(partitions)], shards, seed)

    # Rows up to a running total of the matrix's row go to each shard in turn.
    ends = docs.sparkSession.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(np.cumsum(sent, axis=1))], "_of int, _ends array<long>")
    first = Window.partitionBy("_partition").orderBy("_rank")
    dealt = (keyed.withColumn("_row", F.row_number().over(first))
             .join(ends, F.col("_partition") == F.col("_of"))
             .withColumn("shard", F.size(F.filter("_ends", lambda e: e < F.col("_row"))))
             .drop("_partition", "_of", "_ends", "_row"))
    dealt = space.write(dealt, "dealt")
    again = dealt.withColumn("_again", random_order(seed + 2, "_rank")).withColumn("_one", F.lit(1))
    return (running_total(again, ["shard"], "_again", "_one", (partitions // shards).bit_length())
            .withColumnRenamed("before", "slot").drop("_rank", "_again", "_one"))
