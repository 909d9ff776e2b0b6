"""Headerless ``::``-delimited text files of ratings and catalogue entries.

``ratings.dat`` lines are ``user::item::rating::ts``; ``movies.dat`` lines are
``item::title::genres`` where a title may itself hold ``::``, so catalogue
lines are split into exactly three fields and the last keeps the remainder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import split_fixed
from reelstat.sources.tables import RATINGS_SCHEMA


def read_rating_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed ratings from ``::``-delimited text (parallel CSV scan)."""
    return (spark.read
            .option("sep", "::")
            .option("quote", "")
            .option("mode", "PERMISSIVE")
            .schema(RATINGS_SCHEMA)
            .csv(path))


def read_item_file(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue entries (item_id, title, genres) from ``::``-delimited text."""
    raw = spark.read.text(path)
    item, title, genres = split_fixed(F.col("value"), "::", 3)
    return raw.select(item.try_cast("long").alias("item_id"),
                      title.alias("title"), genres.alias("genres"))
