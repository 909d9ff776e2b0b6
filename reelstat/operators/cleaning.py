"""Cleaning the rating history and attaching catalogue attributes.

All steps are aggregates on fine-grained keys (user and item pairs) or joins
to the catalogue, which is sent to all tasks up to some million rows; when it
is larger, the skew-join rule splits the partition of a popular item instead
of sending all its ratings to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import half_star_scale
from reelstat.operators.joins import send_small

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
FACT_COLUMNS = RATING_COLUMNS + ["title", "genres"]


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Non-null ratings, one per (user, item): the one with the greatest ts.

    Rows equal in user, item and time are copies of one rating, so the value
    picked at the greatest time is well defined.
    """
    return (ratings
            .where(F.col("rating").isNotNull())
            .groupBy("user_id", "item_id")
            .agg(F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts")))


def enrich(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Attach title and genres; ratings of unknown items keep null attributes."""
    catalogue = items.select("item_id", "title", "genres")
    return clean.join(send_small(catalogue), "item_id", "left").select(*FACT_COLUMNS)


def facts(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """The analysis facts: cleaned ratings with item title and genres."""
    return enrich(clean_ratings(ratings), items)


def quality_report(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Counts of dirt in a rating history, one row per check.

    Checks: ``rows``, ``null_rating``, ``exact_repeat`` (rows minus distinct
    rows), ``rerated_pairs`` (pairs with more than one distinct time),
    ``unknown_item`` (item absent from the catalogue) and ``off_scale``
    (non-null ratings off the half-star scale).
    """
    known = items.select("item_id").distinct().withColumn("_known", F.lit(True))
    flagged = ratings.join(known, "item_id", "left")
    per_row = (flagged
               .groupBy("user_id", "item_id", "ts", "rating")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.count_if(F.col("_known").isNull()).alias("unknown"),
                    F.count_if(F.col("rating").isNotNull()
                               & ~half_star_scale(F.col("rating"))).alias("off")))
    per_pair = (per_row
                .groupBy("user_id", "item_id")
                .agg(F.sum("copies").alias("rows"),
                     F.sum(F.col("copies") - 1).alias("repeats"),
                     F.count_distinct("ts").alias("versions"),
                     F.sum(F.when(F.col("rating").isNull(), F.col("copies"))
                           .otherwise(0)).alias("nulls"),
                     F.sum("unknown").alias("unknown"),
                     F.sum("off").alias("off")))
    totals = per_pair.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("null_rating"),
        F.coalesce(F.sum("repeats"), F.lit(0)).cast("long").alias("exact_repeat"),
        F.count_if(F.col("versions") > 1).cast("long").alias("rerated_pairs"),
        F.coalesce(F.sum("unknown"), F.lit(0)).cast("long").alias("unknown_item"),
        F.coalesce(F.sum("off"), F.lit(0)).cast("long").alias("off_scale"),
    )
    checks = ["rows", "null_rating", "exact_repeat", "rerated_pairs", "unknown_item", "off_scale"]
    return totals.unpivot([], checks, "check", "n")


def rating_revisions(ratings: DataFrame) -> DataFrame:
    """Pairs rated at more than one time, with first and last time and score.

    Copies of one rating (same user, item and time, hence same score) are
    collapsed by a partial aggregate before the first shuffle; the second
    aggregate sees one row per time, so counting times counts versions. Two
    shuffles, each keyed on fine-grained keys, and no group of copies is
    ever sent whole to one task.
    """
    per_time = (ratings
                .groupBy("user_id", "item_id", "ts")
                .agg(F.max("rating").alias("rating")))
    return (per_time
            .groupBy("user_id", "item_id")
            .agg(F.count("ts").alias("n_versions"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.min_by("rating", "ts").alias("first_rating"),
                 F.max_by("rating", "ts").alias("last_rating"))
            .where(F.col("n_versions") > 1))


def orphan_ratings(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Items with clean ratings but no catalogue entry, with their activity.

    Clean ratings hold one row per (user, item), so an item's distinct users
    are its rows with a user: a plain count, with no distinct aggregate.
    """
    clean = clean_ratings(ratings)
    orphans = clean.join(items.select("item_id"), "item_id", "left_anti")
    return (orphans
            .groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("user_id").alias("n_users"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))
