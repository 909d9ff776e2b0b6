"""Scoring delivered ratings: with a saved model, and with models refitted before each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import nearest_week
from reelstat.operators.backtest import backtest, rating_versions
from reelstat.operators.effects import EffectsModel, load_model
from reelstat.plans.deliveries import delivery_day, ingest_ratings, merge_catalogue_updates
from reelstat.plans.models import final_stages, fitted
from reelstat.plans.prepare import load_facts
from reelstat.sources.tables import read_table
from reelstat.workspace import Workspace

BACKTEST_SCHEMA = "delivery_day date, n_train long, n_rows long, n_cold long, rmse double, baseline_rmse double"


def with_model_keys(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ratings with what the model looks up: the item's genres (null for an unknown item) and the rating week."""
    return ratings.join(catalogue.select("item_id", "genres"), "item_id", "left").withColumn("rating_week", nearest_week("ts"))


def score_deliveries(model: EffectsModel, accepted: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Predict accepted delivery rows, and tell whose user or item the model does not know."""
    scored = model.transform(with_model_keys(accepted, catalogue), flag_keys=("user_id", "item_id"))
    return scored.select("file_name", "line_no", "user_id", "item_id", "rating", "prediction",
                         F.col("new_user_id").alias("new_user"), F.col("new_item_id").alias("new_item"))


def score_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score all accepted delivery rows with the model saved in ``model_dir``; nothing is fitted."""
    return score_deliveries(load_model(spark, model_dir), ingest_ratings(spark, data_dir),
                            merge_catalogue_updates(spark, data_dir))


def score_delivered_ratings(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the final model on the train rows, save it, and score the deliveries with what was saved.

    ``model_dir`` is a folder without a model yet; any later session can go on
    from there with ``score_with_saved_model``.
    """
    model_dir = model_dir or f"{Workspace(spark, label='saved-model').path}/model"
    fitted(spark, data_dir, final_stages()).save(model_dir)
    return score_with_saved_model(spark, data_dir, model_dir)


def delivery_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day, the error of the model fitted on everything known before that day.

    Lines of files that name no day are left out.
    """
    workspace = Workspace(spark, label="backtest")
    movies = read_table(spark, data_dir, "movies")
    accepted = ingest_ratings(spark, data_dir).withColumn("delivery_day", delivery_day(F.col("file_name")))
    days = sorted(r[0] for r in accepted.select("delivery_day").distinct().collect() if r[0])
    if not days:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    calendar = spark.createDataFrame(list(enumerate(days)), "period int, delivery_day date")
    accepted = workspace.write(accepted.join(F.broadcast(calendar), "delivery_day"), "delivered")
    history = load_facts(spark, data_dir).select("user_id", "item_id", "rating", "ts")
    rows = workspace.write(with_model_keys(rating_versions(history, accepted, len(days)), movies), "versions")
    tested = with_model_keys(accepted, movies)
    return backtest(rows, tested, final_stages(), len(days), workspace).join(F.broadcast(calendar), "period").select(
        "delivery_day", "n_train", "n_rows", "n_cold", "rmse", "baseline_rmse")
