"""Upserts: catalogue updates and delivered ratings, latest wins.

Both merges are a union followed by one aggregate per key that keeps the
winning row (``max_by``), so they need no join, no ordering of the inputs and
no global sort. Because the winner is a maximum, applying the same input
twice, or in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_catalogue(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert parsed catalogue lines into a catalogue.

    For an item with update rows, title and genres come from the row with
    the greatest (file_name, line_no); other items keep their entry. Items
    are never deleted.
    """
    base = catalogue.select("item_id", "title", "genres",
                            F.struct(F.lit(0).alias("u"), F.lit(None).cast("string").alias("f"),
                                     F.lit(None).cast("long").alias("l")).alias("_prio"))
    upd = updates.select("item_id", "title", "genres",
                         F.struct(F.lit(1).alias("u"), F.col("file_name").alias("f"),
                                  F.col("line_no").alias("l")).alias("_prio"))
    return (base.unionByName(upd)
            .groupBy("item_id")
            .agg(F.max_by(F.struct("title", "genres"), "_prio").alias("_v"))
            .select("item_id", "_v.title", "_v.genres"))


def merge_ratings(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered ratings into a rating history: one row per user and item, the latest wins.

    At equal ts a delivered row beats history; among delivered rows the
    greatest file_name, then line_no, wins. Null ratings never count. Rows may
    come in any order and repeatedly.

    Deliveries are reduced to one row per pair first. With them the history
    then needs a single aggregate over numbers, which sorts nothing.
    """
    latest = delivered.groupBy("user_id", "item_id").agg(
        F.max_by("rating", F.struct("ts", "file_name", "line_no")).alias("rating"), F.max("ts").alias("ts"))
    both = (history.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating", "ts", F.lit(0).alias("_new"))
            .unionByName(latest.withColumn("_new", F.lit(1))))
    # Wider than a long, so that any ts has room for the tie-breaker.
    order = (F.col("ts").cast("decimal(20,0)") * 2 + F.col("_new")).cast("decimal(21,0)")
    return both.groupBy("user_id", "item_id").agg(F.max_by("rating", order).alias("rating"), F.max("ts").alias("ts"))


def catalogue_versions(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state that each item's title and genres were in, with the days it held.

    ``updates`` has item_id, title, genres, file_name, line_no and ``day``. Of
    an item's updates on one day the greatest (file_name, line_no) counts, and
    only if it changes title or genres: case and spaces matter, and null
    differs from an empty text. Returns (item_id, version, title, genres,
    valid_from, valid_to); the state in ``catalogue`` has no first day, the
    latest one no last day. An item has as many rows as days with updates.
    """
    values = F.struct("title", "genres")
    base = catalogue.select("item_id", values.alias("v"), F.lit(None).cast("date").alias("day"), F.lit(0).alias("source"))
    latest = updates.groupBy("item_id", "day").agg(F.max_by(values, F.struct("file_name", "line_no")).alias("v"))
    own = Window.partitionBy("item_id").orderBy("source", "day")
    states = (base.unionByName(latest.withColumn("source", F.lit(1)))
              .withColumns({"_first": F.row_number().over(own) == 1, "_before": F.lag("v").over(own)})
              .where(F.col("_first") | ~F.col("v").eqNullSafe(F.col("_before"))))
    return states.select("item_id", F.row_number().over(own).cast("int").alias("version"), "v.title", "v.genres",
                         F.col("day").alias("valid_from"), F.lead("day").over(own).alias("valid_to"))
