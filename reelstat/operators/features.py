"""Row and item features for the rating table.

What depends on the rating's time is a projection. What depends on the item
(release year, age, popularity) is worked out in a table with one row per
item and joined back at the end, which Spark does by broadcast when that table
is small, and never sends a popular item's ratings to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import AGE_REFERENCE_YEAR, nearest_week, release_year

FEATURE_COLUMNS = [
    "user_id", "item_id", "rating", "ts", "title", "genres", "release_year",
    "rated_at", "rating_week", "item_age", "item_ratings", "ratings_per_year",
]


def rating_times(df: DataFrame) -> DataFrame:
    """Add rated_at and rating_week."""
    return df.withColumns({"rated_at": F.timestamp_seconds(F.col("ts")), "rating_week": nearest_week("ts")})


def item_features(catalogue: DataFrame, dev: DataFrame, as_of_year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    """One row per item that ``catalogue`` or ``dev`` knows, with all that depends on the item alone.

    Titles are parsed here, once per item. ``item_ratings`` counts the item's
    rows of ``dev``; ratings per year divide it by the item's age, and are null
    where that is null or zero.
    """
    known = catalogue.select("item_id", "title", "genres", release_year("title").alias("release_year"))
    counts = dev.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_ratings"))
    age = F.lit(as_of_year) - F.col("release_year")
    return known.join(counts, "item_id", "full").withColumns({
        "item_age": age, "ratings_per_year": F.try_divide(F.col("item_ratings").cast("double"), F.nullif(age, F.lit(0)).cast("double"))})


def item_popularity(dev: DataFrame, as_of_year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    """Per item of ``dev``: item_ratings, release_year, item_age, ratings_per_year.

    ``dev`` must carry ``release_year``. Ratings per year divide the count by
    ``as_of_year`` minus the mean release year of the item's rows; it is
    null when that divisor is null or zero.
    """
    per_item = dev.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("item_ratings"),
        F.avg("release_year").alias("_mean_year"),
        F.max("release_year").alias("release_year"))
    divisor = F.lit(float(as_of_year)) - F.col("_mean_year")
    return per_item.select(
        "item_id", "item_ratings", "release_year",
        (F.lit(as_of_year) - F.col("release_year")).alias("item_age"),
        F.try_divide(F.col("item_ratings").cast("double"), F.nullif(divisor, F.lit(0.0)))
        .alias("ratings_per_year"))
