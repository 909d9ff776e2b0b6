"""Exploratory jobs over the development rows (train and test).

Every job is a function of (spark, data_dir) returning a DataFrame; the
facts, split and features are written once per session by ``prepare``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import AGE_REFERENCE_YEAR, release_year as release_year_of
from reelstat.operators import cleaning, stats
from reelstat.operators.features import item_popularity as popularity_of
from reelstat.operators.history import rating_history
from reelstat.operators.ranking import top_per_group, top_with_ties
from reelstat.plans.prepare import load_facts, prepare
from reelstat.sources.tables import read_table
from reelstat.workspace import session_memo

GENRE_MIN_RATINGS = 10_000
RELEASE_YEAR_FROM = 1992


def _dev(spark, data_dir) -> DataFrame:
    return prepare(spark, data_dir).dev


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis facts: one cleaned rating per user and item, with title and genres."""
    return load_facts(spark, data_dir)


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts labelled train, test or validation by two seeded stratified holdouts."""
    return prepare(spark, data_dir).labelled


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development rows with release year, times, week, age and item popularity."""
    return prepare(spark, data_dir).dev_features


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating, the number and mean of the user's and of the item's earlier ratings."""
    return rating_history(load_facts(spark, data_dir))


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holdout level: rows split, held out before repair, moved back, held after."""
    f = prepare(spark, data_dir).features
    outer = f.agg(F.lit("outer").alias("level"), F.count(F.lit(1)).alias("n_rows"),
                  F.count_if("outer_held").alias("held_before"),
                  F.count_if(F.col("outer_reason").isNotNull()).alias("moved"))
    inner = f.where(F.col("split") != "validation").agg(
        F.lit("inner").alias("level"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if("inner_held").alias("held_before"),
        F.count_if(F.col("inner_reason").isNotNull()).alias("moved"))
    both = outer.unionByName(inner)
    return both.withColumn("held_after", F.col("held_before") - F.col("moved"))


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows moved back to training, with the unknown key that moved them."""
    f = prepare(spark, data_dir).features
    outer = f.where(F.col("outer_reason").isNotNull()).select(
        F.lit("outer").alias("level"), "user_id", "item_id", F.col("outer_reason").alias("reason"))
    inner = f.where(F.col("inner_reason").isNotNull()).select(
        F.lit("inner").alias("level"), "user_id", "item_id", F.col("inner_reason").alias("reason"))
    return outer.unionByName(inner)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count, nulls, minimum and maximum of each feature column."""
    return stats.profile(prepare(spark, data_dir).dev_features)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of distinct users and items among development rows."""
    return _dev(spark, data_dir).agg(F.count_distinct("user_id").alias("n_users"),
                                     F.count_distinct("item_id").alias("n_items"))


def approx_distinct_entities(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and items (bounded memory)."""
    return _dev(spark, data_dir).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users"),
        F.approx_count_distinct("item_id", rsd).cast("long").alias("n_items"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, rating count, mean rating and release year of each item; titles join one row per item, not every rating."""
    titles = prepare(spark, data_dir).items.select("item_id", "title", F.col("release_year").cast("double").alias("mean_year"))
    return _once(spark, data_dir, "items-summed", lambda dev: dev.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")).join(titles, "item_id", "left").select(
        "item_id", "title", "n", "mean_rating", "mean_year"))


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean rating per item (title null for unknown items)."""
    return _items(spark, data_dir).drop("mean_year")


def most_rated_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Items with at least the n-th largest rating count (ties kept)."""
    return top_with_ties(item_summary(spark, data_dir), "n", n, largest=True) \
        .select("item_id", "title", "n", "mean_rating", "position")


def least_rated_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Items with at most the n-th smallest rating count (ties kept)."""
    return top_with_ties(item_summary(spark, data_dir), "n", n, largest=False) \
        .select("item_id", "title", "n", "mean_rating", "position")


def _once(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """``build`` applied to the development rows, written once per session for all jobs that need it."""
    prep = prepare(spark, data_dir)
    return session_memo(spark, (name, id(prep)), lambda: prep.workspace.write(build(prep.dev), name))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean rating per user."""
    return _once(spark, data_dir, "users-summed", lambda dev: dev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")))


def most_active_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Users with at least the n-th largest rating count, with mean rating."""
    return top_with_ties(_users(spark, data_dir), "n", n, largest=True) \
        .select("user_id", "n", "mean_rating", "position")


def least_active_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Users with at most the n-th smallest rating count, with mean rating."""
    return top_with_ties(_users(spark, data_dir), "n", n, largest=False) \
        .select("user_id", "n", "mean_rating", "position")


def item_count_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of ratings per item."""
    return stats.histogram(item_summary(spark, data_dir), "n", bins)


def user_count_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of ratings per user."""
    return stats.histogram(_users(spark, data_dir), "n", bins)


def user_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of ratings per user."""
    return stats.quantiles(_users(spark, data_dir), "n")


def approx_user_activity_quartiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Quartiles of ratings per user from a bounded-memory sketch."""
    return stats.quantiles(_users(spark, data_dir), "n", approx=True, accuracy=accuracy)


def user_cohort_histograms(spark: SparkSession, data_dir: str, low: float | None = None,
                           high: float | None = None, bins: int = 30) -> DataFrame:
    """Histograms of user mean rating for light, middle, heavy and all users.

    Cut-offs default to the first and third quartile of ratings per user.
    """
    users = _users(spark, data_dir)
    if low is None or high is None:
        q = stats.quantiles(users, "n").first()
        low = q["q1"] if low is None else low
        high = q["q3"] if high is None else high
    cohort = (F.when(F.col("n") <= F.lit(low), "light")
              .when(F.col("n") <= F.lit(high), "middle")
              .otherwise("heavy"))
    tagged = users.select(cohort.alias("cohort"), "mean_rating") \
        .unionByName(users.select(F.lit("all").alias("cohort"), "mean_rating"))
    return stats.histogram(tagged, "mean_rating", bins, by=["cohort"], few_groups=True)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of development rows at each rating value."""
    return _dev(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def top_rating_values(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most frequent rating values, ties kept."""
    return top_with_ties(rating_distribution(spark, data_dir), "n", n, largest=True) \
        .select("rating", "n", "position")


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year parsed from every catalogue title."""
    return read_table(spark, data_dir, "movies").select(
        "item_id", "title", release_year_of("title").alias("release_year"))


def release_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest release year among rated items."""
    return prepare(spark, data_dir).dev_features.agg(F.min("release_year").alias("min_year"),
                                     F.max("release_year").alias("max_year"))


def _items_with_year(dev: DataFrame) -> DataFrame:
    return (dev.where(F.col("release_year").isNotNull())
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("x"),
                                    F.max("release_year").alias("release_year")))


def release_year_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of per-item rating counts for each release year."""
    return stats.box_stats(_items_with_year(prepare(spark, data_dir).dev_features), "x", "release_year")


def peak_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year(s) whose items have the highest median rating count."""
    per_year = (_items_with_year(prepare(spark, data_dir).dev_features)
                .groupBy("release_year").agg(F.median("x").cast("double").alias("median_n")))
    return top_with_ties(per_year, "median_n", 1, largest=True).select("release_year", "median_n")


def rate_table(spark: SparkSession, data_dir: str, since: int) -> DataFrame:
    """Ratings per year, with count and mean rating, of each item released from ``since`` on."""
    items = _items(spark, data_dir).where(F.col("mean_year") >= F.lit(since))
    per_item = items.select(
        "item_id", "n", (F.lit(float(AGE_REFERENCE_YEAR)) - F.col("mean_year")).alias("years"),
        "title", "mean_rating")
    return per_item.withColumn(
        "ratings_per_year",
        F.try_divide(F.col("n").cast("double"), F.nullif(F.col("years"), F.lit(0.0))))


def top_items_by_rate(spark: SparkSession, data_dir: str, n: int = 25,
                      since: int = RELEASE_YEAR_FROM) -> DataFrame:
    """Items released from ``since`` on with the most ratings per year, ties kept."""
    table = rate_table(spark, data_dir, since)
    return top_with_ties(table, "ratings_per_year", n, largest=True).select(
        "item_id", "n", "years", "title", "mean_rating", "ratings_per_year", "position")


def weekly_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean rating per rating week."""
    return _dev(spark, data_dir).groupBy("rating_week").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def genre_intervals(spark: SparkSession, data_dir: str,
                    min_n: int = GENRE_MIN_RATINGS) -> DataFrame:
    """Mean rating +/- two standard errors per genre combination with enough ratings."""
    return stats.mean_intervals(_dev(spark, data_dir), "rating", "genres", min_n=min_n)


def top_n_per_group(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Within each genre combination, the n most rated items, ties kept."""
    counts = _dev(spark, data_dir).groupBy("genres", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(counts, "genres", "n", n).select("genres", "item_id", "n", "rank")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """First rows of the feature table in (user, item) order."""
    return prepare(spark, data_dir).dev_features.orderBy("user_id", "item_id").limit(n)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, release year, age and ratings per year of each rated item."""
    return popularity_of(prepare(spark, data_dir).dev_features)


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of null, repeated, re-rated, unknown-item and off-scale ratings."""
    return cleaning.quality_report(read_table(spark, data_dir, "ratings"),
                                   read_table(spark, data_dir, "movies"))


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once, with first and last time and score."""
    return cleaning.rating_revisions(read_table(spark, data_dir, "ratings"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with ratings but no catalogue entry."""
    return cleaning.orphan_ratings(read_table(spark, data_dir, "ratings"),
                                   read_table(spark, data_dir, "movies"))
