"""Trend jobs: smoothed curves over per-item and per-week aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.smoothing import exact_loess, loess_trend, spline_trend
from reelstat.plans import explore
from reelstat.workspace import Workspace

SECONDS_PER_DAY = 86400.0


def popularity_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spline trend of item rating count (y) against item mean rating (x)."""
    items = explore.item_summary(spark, data_dir)
    return spline_trend(items, "mean_rating", "n")


def rate_rating_trend(spark: SparkSession, data_dir: str,
                      since: int = explore.RELEASE_YEAR_FROM) -> DataFrame:
    """Spline trend of item mean rating (y) against ratings per year (x),
    items released from ``since`` on."""
    table = explore.rate_table(spark, data_dir, since)
    return spline_trend(table, "ratings_per_year", "mean_rating")


def weekly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic trend of weekly mean rating, each week weighted equally."""
    weeks = explore.weekly_mean_rating(spark, data_dir).select(
        (F.unix_timestamp("rating_week") / F.lit(SECONDS_PER_DAY)).alias("day"), "mean_rating")
    weeks = Workspace(spark, label="weekly-trend").write(weeks, "weeks")
    trend = loess_trend(weeks, "day", "mean_rating")
    return trend.select(
        F.timestamp_seconds((F.col("x") * F.lit(SECONDS_PER_DAY)).cast("long")).alias("rating_week"),
        "fit", "se", "lo", "hi")


def weekly_rating_trend_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly trend computed without any shortcut: 80 grid points with fit, standard error and band.

    Only the weekly means, some 50 rows a year, leave Spark.
    """
    weeks = explore.weekly_mean_rating(spark, data_dir).select(F.unix_seconds("rating_week").alias("x"), "mean_rating")
    points = np.array(sorted(map(tuple, weeks.collect())), float).reshape(-1, 2)
    rows = exact_loess(points[:, 0], points[:, 1]) if len(points) else []
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 1)],
                                 "position int, x double, fit double, se double, lo double, hi double")
