"""What was known before each rating: running counts and means per user or item.

A running sum over a popular item would put all its ratings in one task. Time
is therefore cut into spans: a task sums within one key and span, and each
span starts from the total of the earlier ones, of which a key has only as
many as there are spans.

A user has at most one rating per item, so a user's ratings do fit one task and
need neither spans nor a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_SPANS, ROWS_PER_SPAN = 64, 1_000_000


def add_history(rows: DataFrame, key: str, prefix: str, start: int, width: int) -> DataFrame:
    """Add ``<prefix>_n`` and ``<prefix>_mean``: the ratings of the same ``key`` with a smaller ``ts``.

    Rows of equal ``ts`` do not count for each other; the mean of none is null.
    Spans begin at ``start`` and are ``width`` seconds long.
    """
    rows = rows.withColumn("_span", F.floor((F.col("ts") - start) / width))
    totals = rows.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "_span", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_earlier{c}") for c in ("_n", "_sum")])
    within = Window.partitionBy(key, "_span").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"_n": F.count(F.lit(1)).over(within), "_sum": F.coalesce(F.sum("rating").over(within), F.lit(0.0))})
    n, total = F.col("_n") + F.col("_earlier_n"), F.col("_sum") + F.col("_earlier_sum")
    return (rows.join(totals, [key, "_span"])
            .withColumns({f"{prefix}_n": n.cast("long"), f"{prefix}_mean": F.when(n > 0, total / n)})
            .drop("_span", "_n", "_sum", "_earlier_n", "_earlier_sum"))


def rating_history(ratings: DataFrame, least_spans: int = LEAST_SPANS) -> DataFrame:
    """(user_id, item_id, rating, ts) with the earlier ratings' number and mean of the user and of the item.

    The more ratings there are, the shorter the spans: a key with a third of
    all rows has about a third of ROWS_PER_SPAN in each.
    """
    seen = ratings.agg(F.min("ts"), F.max("ts"), F.count(F.lit(1))).first()
    spans = max(least_spans, seen[2] // ROWS_PER_SPAN)
    start, width = seen[0] or 0, max(1, -(-((seen[1] or 0) - (seen[0] or 0) + 1) // spans))
    earlier = Window.partitionBy("user_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    rows = ratings.select("user_id", "item_id", "rating", "ts").withColumns(
        {"user_n": F.count(F.lit(1)).over(earlier), "user_mean": F.avg("rating").over(earlier)})
    return add_history(rows, "item_id", "item", start, width).select(
        "user_id", "item_id", "rating", "ts", "user_n", "user_mean", "item_n", "item_mean")
