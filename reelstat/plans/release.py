"""Publishing ratings and catalogue as ``::``-delimited text, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import split_fixed
from reelstat.plans.deliveries import merge_catalogue_updates, merge_rating_deliveries
from reelstat.sources.delimited import read_item_file, read_rating_file
from reelstat.workspace import Workspace


def write_release(ratings: DataFrame, catalogue: DataFrame, folder: str) -> None:
    """Write ``ratings`` and ``movies`` as text files below ``folder``, and ``quarantine`` as a table.

    Null genres become empty text. A movie whose line would not give back its
    title and genres is quarantined with the reason: it holds a line break, or
    a ``::`` where the line is cut.
    """
    ratings.select(F.concat_ws("::", "user_id", "item_id", "rating", "ts")).write.text(f"{folder}/ratings")
    movies = catalogue.select("item_id", F.coalesce("title", F.lit("")).alias("title"), F.coalesce("genres", F.lit("")).alias("genres"))
    line = F.concat_ws("::", "item_id", "title", "genres")
    _, title, genres = split_fixed(line, "::", 3)
    reason = (F.when(F.concat("title", "genres").rlike(r"[\r\n]"), "line_break")
              .when((title != F.col("title")) | (genres != F.col("genres")), "separator"))
    movies = movies.withColumns({"line": line, "reason": reason})
    movies.where("reason is null").select("line").write.text(f"{folder}/movies")
    movies.where("reason is not null").select("item_id", "title", "genres", "reason").write.parquet(f"{folder}/quarantine")


def read_release(spark: SparkSession, folder: str) -> DataFrame:
    """All ratings of a release with their movie's title and genres, null for a movie that has no line."""
    return read_rating_file(spark, f"{folder}/ratings").join(read_item_file(spark, f"{folder}/movies"), "item_id", "left").select(
        "user_id", "item_id", "rating", "ts", "title", "genres")


def text_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged ratings and catalogue as text, and return what the files hold."""
    folder = Workspace(spark, label="release").path
    write_release(merge_rating_deliveries(spark, data_dir), merge_catalogue_updates(spark, data_dir), folder)
    return read_release(spark, folder)
