"""Running sums and dense row numbers without ordering all rows in one task, and batch sizes for Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


@contextmanager
def batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python workers in the actions run inside.

    Both sides hold a whole batch, so texts need far less memory in small ones.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def random_order(seed: int, *columns: str) -> Column:
    """A seeded random 64-bit rank, equal only for rows equal in ``columns``."""
    return F.xxhash64(F.lit(seed), *(F.col(c) for c in columns))


def running_total(rows: DataFrame, within: list[str], order: str, amount: str, bits: int) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over earlier rows of the same group.

    ``order`` is a column of evenly spread 64-bit hashes. Its first ``bits`` bits
    cut every group into ranges, each summed in a task of its own and
    then offset by the total of the ranges before it. Rows of equal order are
    taken in any order.
    """
    rows = rows.withColumn("_range", F.shiftright(order, 64 - bits) if bits else F.lit(0).cast("long"))
    keys = [F.col(c) for c in within]
    sums = rows.groupBy(*within, "_range").agg(F.sum(amount).alias("_sum"))
    ahead = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(c).alias(f"_{c}") for c in within], F.col("_range").alias("_of"),
                       F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"))
    here = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    match = F.col("_range") == F.col("_of")
    for c in within:
        match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (rows.withColumn("_here", F.sum(amount).over(here) - F.col(amount)).join(sums, match)
            .withColumn("before", (F.col("_here") + F.col("_ahead")).cast("long"))
            .drop("_range", "_here", "_of", "_ahead", *[f"_{c}" for c in within]))
