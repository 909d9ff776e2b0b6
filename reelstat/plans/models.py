"""Model jobs: baselines, single and stacked effects, tuning and final score.

Models are fitted on the train rows and scored on the test rows of the
written split; the final model is also scored on the untouched validation
rows. Effect tables are written in the run's folder and reused within the
session.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import rmse
from reelstat.operators import stats
from reelstat.operators.effects import (MOMENTS, AdditiveEffects, EffectsModel, Stage, lookup, moments, score_grid,
                                       score_single_effects, score_stacked_effects)
from reelstat.operators.tastes import add_taste, learn_tastes
from reelstat.plans.prepare import ROW_COLUMNS, prepare
from reelstat.session import small_tasks
from reelstat.workspace import Workspace, session_memo

ERROR_SCHEMA = "method string, rmse double, n_rows bigint, n_unseen bigint"
CURVE_SCHEMA = "penalty double, rmse double"

ITEM, USER, GENRES, WEEK = "item_id", "user_id", "genres", "rating_week"
FOUR_KEYS = [ITEM, USER, GENRES, WEEK]
FINAL_ITEM_PENALTY = 4.0
FINAL_USER_PENALTY = 5.25
ITEM_GRID = ("3.5", "5", "0.25")
USER_GRID = ("4.75", "5.5", "0.25")

# Report names of the models, as the analysis labels them.
SINGLE_EFFECT_METHODS = {
    None: "Just the average",
    "item_id": "Just Movie Model",
    "user_id": "Just User Model",
    "release_year": "Just Release Year Model",
    "rating_week": "Just Timestamp Model",
    "item_age": "Just Between Time Model",
    "ratings_per_year": "Just Rate per Year Model",
    "genres": "Just Genre Model",
}
STACKED_METHODS = {
    ("item_id", "ratings_per_year"): "Movie + Rate Model",
    ("item_id", "user_id"): "Movie + User Model",
    ("item_id", "user_id", "genres"): "Movie + User + Genres Model",
    ("item_id", "user_id", "genres", "rating_week"): "Movie + User + Genres + Rate_date Model",
}
REGULARISED_METHOD = "Regularised Movie + User + Genres + Rate_date Model"
STAGE_NAMES = {"item_id": "item", "user_id": "user", "genres": "genres", "rating_week": "week"}


def decimal_grid(start: str, stop: str, step: str) -> list[float]:
    """Inclusive grid from ``start`` to ``stop`` in exact decimal steps."""
    a, b, s = Decimal(start), Decimal(stop), Decimal(step)
    out = []
    while a <= b:
        out.append(float(a))
        a += s
    return out


def fitted(spark: SparkSession, data_dir: str, stages: list[Stage]) -> EffectsModel:
    """Model with ``stages`` fitted on train, written once per session."""
    prep = prepare(spark, data_dir)
    key = ("model", id(prep)) + tuple((s.key, s.penalty) for s in stages)
    joint = 2 if [s.key for s in stages] == FOUR_KEYS else 0    # combinations of genres and weeks are few
    train = prep.train if {s.key for s in stages} <= set(ROW_COLUMNS) else prep.with_items(prep.train)
    return session_memo(spark, key, lambda: AdditiveEffects(stages, joint=joint).fit(train, prep.workspace))


def _errors(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, ERROR_SCHEMA)


def _method_row(spark: SparkSession, method: str, score: dict) -> DataFrame:
    return _errors(spark, [(method, score["rmse"], int(score["n_rows"]), int(score["n_unseen"]))])


ITEM_KEYS = ["item_id", "genres", "release_year", "item_age", "ratings_per_year"]


def item_moments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float]:
    """Moments of the train and test ratings per item, with what depends on the item; and the mean train rating."""
    prep = prepare(spark, data_dir)

    def build():
        table = moments(prep.split_rows("train", "test"), "item_id").join(prep.items.select(*ITEM_KEYS), "item_id", "left")
        table = prep.workspace.write(table, "item-moments")
        return table, table.agg(F.sum("_s") / F.sum("_n")).first()[0] or 0.0
    return session_memo(spark, ("item-moments", id(prep)), build)


def single_effect_scores(spark: SparkSession, data_dir: str) -> dict:
    """Test scores of the mean and the seven single effects, by method name.

    Everything but users and weeks depends on the item, so one table of sums
    per item serves all those effects; users and weeks have a table each. No
    rating row is joined with anything.
    """
    prep = prepare(spark, data_dir)

    def build():
        items, mu = item_moments(spark, data_dir)
        keys = F.array(F.struct(F.lit("").alias("model"), F.lit(None).cast("string").alias("value")),
                       *[F.struct(F.lit(k).alias("model"), F.col(k).cast("string").alias("value")) for k in ITEM_KEYS])
        values = items.select(F.inline(keys), *MOMENTS)
        for key in (USER, WEEK):
            own = moments(prep.split_rows("train", "test"), key)
            values = values.unionByName(own.select(F.lit(key).alias("model"), F.col(key).cast("string").alias("value"), *MOMENTS))
        return {SINGLE_EFFECT_METHODS[r["model"] or None]: r.asDict() for r in score_single_effects(values, mu).collect()}
    return session_memo(spark, ("single-effects", id(prep)), build)


def _single(spark: SparkSession, data_dir: str, key: str | None) -> DataFrame:
    method = SINGLE_EFFECT_METHODS[key]
    return _method_row(spark, method, single_effect_scores(spark, data_dir)[method])


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting every test rating by the mean train rating."""
    return _single(spark, data_dir, None)


def effect_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus item effect, scored on test."""
    return _single(spark, data_dir, "item_id")


def effect_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus user effect, scored on test."""
    return _single(spark, data_dir, "user_id")


def effect_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus release-year effect, scored on test."""
    return _single(spark, data_dir, "release_year")


def effect_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus rating-week effect, scored on test."""
    return _single(spark, data_dir, "rating_week")


def effect_item_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus item-age effect, scored on test."""
    return _single(spark, data_dir, "item_age")


def effect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus an effect per exact ratings-per-year value, scored on test."""
    return _single(spark, data_dir, "ratings_per_year")


def effect_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus genre-combination effect, scored on test."""
    return _single(spark, data_dir, "genres")


def grid_scores(spark: SparkSession, data_dir: str, keys: list[str], penalties: list[tuple[float, ...]], lengths: list[int]) -> dict[int, list[dict]]:
    """``score_grid`` over the train and test ratings of ``data_dir``."""
    prep = prepare(spark, data_dir)
    # Few sums are left of a task's ratings, so larger tasks than those of the split send less.
    with small_tasks(spark, prep.features.count(), "64m"):
        return score_grid(prep.split_rows("train", "test"), *item_moments(spark, data_dir), keys, penalties, lengths, prep.workspace)


def item_rate_score(spark: SparkSession, data_dir: str) -> dict:
    """Test score of the item and rate effects: an item's rate depends on the item, so the sums per item are enough."""
    return score_stacked_effects(*item_moments(spark, data_dir), ["item_id", "ratings_per_year"]).first().asDict()


def chain_scores(spark: SparkSession, data_dir: str, n_keys: int) -> dict:
    """Test scores of the models of the first two to ``n_keys`` of the four keys, by method name.

    The forward fit never revisits a stage, so these models are the first
    stages of one fit, and are scored in one pass. Keys after ``n_keys`` are
    not sent with the ratings.
    """
    def build():
        found = grid_scores(spark, data_dir, FOUR_KEYS[:n_keys], [(0.0,) * n_keys], [*range(2, n_keys + 1)])
        return {STACKED_METHODS[tuple(FOUR_KEYS[:n])]: scores[0] for n, scores in found.items()}
    return session_memo(spark, ("chain", id(prepare(spark, data_dir)), n_keys), build)


def stacked_scores(spark: SparkSession, data_dir: str) -> dict:
    """Test scores of the four stacked models, by method name."""
    rate = {STACKED_METHODS["item_id", "ratings_per_year"]: item_rate_score(spark, data_dir)}
    return chain_scores(spark, data_dir, len(FOUR_KEYS)) | rate


def _chain(spark: SparkSession, data_dir: str, n_keys: int) -> DataFrame:
    method = STACKED_METHODS[tuple(FOUR_KEYS[:n_keys])]
    return _method_row(spark, method, chain_scores(spark, data_dir, n_keys)[method])


def model_item_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item effect, then ratings-per-year effect, scored on test."""
    return _method_row(spark, STACKED_METHODS["item_id", "ratings_per_year"], item_rate_score(spark, data_dir))


def model_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item effect, then user effect, scored on test."""
    return _chain(spark, data_dir, 2)


def model_item_user_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item, user and genre-combination effects, scored on test."""
    return _chain(spark, data_dir, 3)


def model_item_user_genres_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item, user, genre-combination and week effects, scored on test."""
    return _chain(spark, data_dir, 4)


def _ranked(spark: SparkSession, scores: dict, methods) -> DataFrame:
    """Methods in order of their error: a handful of rows, already in the driver."""
    rows = sorted(((m, scores[m]["rmse"]) for m in methods), key=lambda r: (r[1] is not None, round(r[1] or 0.0, 6), r[0]))
    return spark.createDataFrame([(m, e, i) for i, (m, e) in enumerate(rows, 1)], "method string, rmse double, position int")


def single_effect_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean baseline and the seven single-effect models ranked by test RMSE."""
    return _ranked(spark, single_effect_scores(spark, data_dir), SINGLE_EFFECT_METHODS.values())


def stacked_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stacked unregularised models ranked by test RMSE."""
    return _ranked(spark, stacked_scores(spark, data_dir), STACKED_METHODS.values())


def final_stages(item_penalty: float = FINAL_ITEM_PENALTY,
                 user_penalty: float = FINAL_USER_PENALTY) -> list[Stage]:
    return [Stage(ITEM, item_penalty, "item"), Stage(USER, user_penalty, "user"),
            Stage(GENRES, 0.0, "genres"), Stage(WEEK, 0.0, "week")]


def regularised_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and effect tables of the regularised four-effect model."""
    return fitted(spark, data_dir, final_stages()).effect_rows()


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row scored by the regularised four-effect model."""
    model = fitted(spark, data_dir, final_stages())
    return model.transform(prepare(spark, data_dir).test).select(
        "user_id", "item_id", "rating", "prediction", "unseen")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the regularised four-effect model."""
    scored = predict_ratings(spark, data_dir)
    return scored.agg(F.lit(REGULARISED_METHOD).alias("method"),
                      F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
                      F.count(F.lit(1)).alias("n_rows"),
                      F.count_if("unseen").alias("n_unseen"))


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final score: the regularised model fitted on train, scored on validation."""
    model = fitted(spark, data_dir, final_stages())
    result = model.evaluate(prepare(spark, data_dir).validation)
    return spark.createDataFrame([(result["rmse"], int(result["n_rows"]), int(result["n_unseen"]))],
                                 "rmse double, n_rows bigint, n_unseen bigint")


def penalty_curve(spark: SparkSession, data_dir: str, penalties: list[tuple[float, ...]],
                  varying: int) -> list[tuple[float, float]]:
    """(penalty of stage ``varying``, test RMSE) for each four-stage penalty vector.

    The whole grid is scored in one pass over the train and test ratings,
    which are sent once, however many grid points there are.
    """
    key = ("curve", id(prepare(spark, data_dir)), tuple(penalties))

    def build():
        scores = grid_scores(spark, data_dir, FOUR_KEYS, penalties, [4])
        return [(p[varying], r["rmse"]) for p, r in zip(penalties, scores[4])]
    return session_memo(spark, key, build)


def _argmin(curve: list[tuple[float, float]]) -> tuple[float, float]:
    best = None
    for penalty, err in curve:
        if err is not None and (best is None or err < best[1]):
            best = (penalty, err)
    return best


def item_curve(spark, data_dir):
    grid = decimal_grid(*ITEM_GRID)
    return penalty_curve(spark, data_dir, [(g, 0.0, 0.0, 0.0) for g in grid], 0)


def user_curve(spark, data_dir):
    item_penalty = _argmin(item_curve(spark, data_dir))[0]
    grid = decimal_grid(*USER_GRID)
    return penalty_curve(spark, data_dir, [(item_penalty, g, 0.0, 0.0) for g in grid], 1)


def item_lambda_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the four-effect model over the item-penalty grid."""
    return spark.createDataFrame(item_curve(spark, data_dir), CURVE_SCHEMA)


def user_lambda_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE over the user-penalty grid at the chosen item penalty."""
    return spark.createDataFrame(user_curve(spark, data_dir), CURVE_SCHEMA)


def tune_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item penalty, then user penalty, each the first grid value of least test RMSE."""
    item = _argmin(item_curve(spark, data_dir))
    user = _argmin(user_curve(spark, data_dir))
    return spark.createDataFrame([("item", item[0], item[1]), ("user", user[0], user[1])],
                                 "effect string, penalty double, rmse double")


def effect_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Histogram of the fitted item-age effects."""
    model = fitted(spark, data_dir, [Stage("item_age")])
    return stats.histogram(model.effects(0), "effect", bins)


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre combination: mean train residual after item and user effects.

    Residuals come from the regularised model's item and user stages. A
    pair with ``n`` rows and mean residual ``r`` would cut the train squared
    error by ``n * r * r`` if it got an effect of its own (``gain``), which
    shows where a per-user genre stage could help. Every pair is returned;
    those with a small ``n`` say little. One aggregate on the fine-grained
    (user, genres) key, partial before the shuffle.
    """
    model = fitted(spark, data_dir, final_stages())
    prep = prepare(spark, data_dir)
    rows = prep.train.select("user_id", "item_id", "genres", "rating")
    residual = F.col("rating") - F.lit(model.mu)
    for j in (0, 1):
        key = model.stages[j].key
        effect = f"_effect{j}"
        table = model.effects(j).select(key, F.col("effect").alias(effect))
        rows = lookup(rows, table, key, [effect])
        residual = residual - F.coalesce(F.col(effect), F.lit(0.0))
    per_pair = (rows.withColumn("_res", residual)
                .groupBy("user_id", "genres")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("_res").alias("mean_residual")))
    return per_pair.select("user_id", "genres", "n", "mean_residual",
                           (F.col("n") * F.col("mean_residual") * F.col("mean_residual")).alias("gain"))


def taste_factors(spark: SparkSession, data_dir: str, rank: int = 10, penalty: float = 0.1) -> DataFrame:
    """A taste vector for every user and item of the train rows, for what the final model's effects miss.

    The vectors are written as a table for later scoring, and beside them the
    test error of the effects alone and with tastes added.
    """
    prep, workspace = prepare(spark, data_dir), Workspace(spark, label="tastes")
    model = fitted(spark, data_dir, final_stages())
    residuals = model.transform(prep.train).select("user_id", "item_id", (F.col("rating") - F.col("prediction")).alias("residual"))
    tastes = learn_tastes(residuals, workspace, rank, penalty)
    tested = add_taste(model.transform(prep.test), tastes)
    workspace.write(tested.agg(rmse("rating", F.col("prediction")).alias("effects_rmse"),
                               rmse("rating", F.col("prediction") + F.col("taste")).alias("tastes_rmse")), "test-errors")
    return tastes
