import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelstat.operators.effects import (MOMENTS, AdditiveEffects, Stage, fit_grid, load_model, moments, score_grid,
                                       score_single_effects, score_stacked_effects)
from reelstat.plans import models
from reelstat.plans.models import SINGLE_EFFECT_METHODS, STACKED_METHODS, single_effect_scores, stacked_scores
from reelstat.workspace import Workspace, session_memo

ROWS = [("train", 1, 10, "A", "w0", 5.0), ("train", 1, 20, "B", "w0", 3.0), ("train", 2, 10, "A", "w1", 4.0),
        ("train", 2, 30, "B", "w1", 2.0), ("train", 3, 20, "B", "w1", 4.0), ("train", 3, 10, "A", "w0", 3.0),
        ("test", 1, 30, "B", "w1", 2.5), ("test", 2, 20, "B", "w0", 3.0)]
KEYS = ["item_id", "user_id", "genres", "week"]


def _sets(spark):
    df = spark.createDataFrame(ROWS, "split string, user_id bigint, item_id bigint, genres string, week string, rating double")
    return df.where("split = 'train'"), df.where("split = 'test'")


def _effects(model, j):
    return {r[0]: round(r["effect"], 6) for r in model.effects(j).collect()}


def test_unregularised_four_effects(spark):
    train, test = _sets(spark)
    model = AdditiveEffects([Stage(k) for k in KEYS]).fit(train, Workspace(spark))
    assert model.mu == 3.5
    assert _effects(model, 0) == {10: 0.5, 20: 0.0, 30: -1.5}
    assert _effects(model, 1) == {1: 0.25, 2: 0.0, 3: -0.25}
    assert _effects(model, 2) == {"A": 0.0, "B": 0.0}
    assert _effects(model, 3) == {"w0": -0.25, "w1": 0.25}
    preds = {(r.user_id, r.item_id): round(r.prediction, 6) for r in model.transform(test).collect()}
    assert preds == {(1, 30): 2.5, (2, 20): 3.25}
    assert round(model.evaluate(test)["rmse"], 6) == 0.176777


def test_regularised_four_effects(spark):
    train, test = _sets(spark)
    model = AdditiveEffects([Stage("item_id", 4), Stage("user_id", 5.25), Stage("genres"), Stage("week")]).fit(train)
    assert _effects(model, 0) == {10: 0.214286, 20: 0.0, 30: -0.3}
    assert _effects(model, 1) == {1: 0.108374, 2: -0.126108, 3: -0.029557}
    assert _effects(model, 2) == {"A": 0.301478, "B": -0.384236}
    assert _effects(model, 3) == {"w0": -0.111494, "w1": 0.111494}
    preds = {(r.user_id, r.item_id): round(r.prediction, 6) for r in model.transform(test).collect()}
    assert preds == {(1, 30): 3.035632, (2, 20): 2.878161}
    assert round(model.evaluate(test)["rmse"], 6) == 0.388424


def test_saved_model_scores_the_same(spark, tmp_path):
    train, test = _sets(spark)
    model = AdditiveEffects([Stage("item_id", 4, "item"), Stage("genres")]).fit(train)
    model.save(f"{tmp_path}/model")
    loaded = load_model(spark, f"{tmp_path}/model")
    assert loaded.stages == model.stages and loaded.mu == model.mu and loaded.n_train == 6
    assert loaded.evaluate(test) == model.evaluate(test)
    assert sorted(map(tuple, loaded.transform(test).collect())) == sorted(map(tuple, model.transform(test).collect()))
    with pytest.raises(AnalysisException):
        model.save(f"{tmp_path}/model")


def test_grid_equals_separate_fits(spark):
    train, test = _sets(spark)
    grid = [(lam, 1.0, 0.0, 0.0) for lam in (0.0, 0.5, 4.0)]
    batched = fit_grid(train, KEYS, grid).errors(test)
    for penalties, result in zip(grid, batched):
        single = AdditiveEffects([Stage(k, p) for k, p in zip(KEYS, penalties)]).fit(train).evaluate(test)
        assert single["rmse"] == pytest.approx(result["rmse"], abs=1e-12)


def test_grid_with_shared_prefixes_equals_separate_fits(spark):
    train, test = _sets(spark)
    # Points that agree on early penalties share those stages' sums.
    grid = [(4.0, 0.0, 0.0, 0.0), (4.0, 5.25, 0.0, 0.0), (3.0, 5.25, 0.0, 0.0),
            (4.0, 5.25, 1.0, 0.0), (4.0, 0.0, 0.0, 0.0)]
    fit = fit_grid(train, KEYS, grid)
    batched = fit.errors(test)
    for g, (penalties, result) in enumerate(zip(grid, batched)):
        model = AdditiveEffects([Stage(k, p) for k, p in zip(KEYS, penalties)]).fit(train)
        assert model.evaluate(test)["rmse"] == pytest.approx(result["rmse"], abs=1e-12)
        for j, key in enumerate(KEYS):
            want = {r[0]: r[1] for r in model.effects(j).select(key, "effect").collect()}
            got = {r[0]: r[1] for r in fit.tables[j].select(key, f"_b{j}_{g}").collect()}
            assert got.keys() == want.keys()
            assert all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)


def test_null_key_and_unseen(spark):
    rows = [(1, None, 4.0), (2, None, 2.0), (3, "A", 5.0)]
    train = spark.createDataFrame(rows, "user_id bigint, genres string, rating double")
    test = spark.createDataFrame([(9, None, 3.0), (9, "Z", 3.0)], "user_id bigint, genres string, rating double")
    model = AdditiveEffects([Stage("genres")]).fit(train)
    got = {r.genres: (round(r.prediction, 6), r.unseen) for r in model.transform(test).collect()}
    assert got == {None: (round(11 / 3 - 2 / 3, 6), False), "Z": (round(11 / 3, 6), True)}
    nulls = model.transform(test, on_unseen="null").where(F.col("genres") == "Z").first()
    assert nulls.prediction is None
    assert model.evaluate(test)["n_unseen"] == 1


def test_penalty_shrinks_first_stage(spark):
    train, _ = _sets(spark)
    sizes = []
    for lam in (0.0, 1.0, 10.0):
        m = AdditiveEffects([Stage("item_id", lam)]).fit(train)
        sizes.append(max(abs(v) for v in _effects(m, 0).values()))
    assert sizes[0] > sizes[1] > sizes[2]


def test_effect_rows_render_keys(spark):
    rows = [(1, datetime.datetime(2024, 1, 7), 4.0), (2, datetime.datetime(2024, 1, 14), 3.0)]
    train = spark.createDataFrame(rows, "user_id bigint, rating_week timestamp, rating double")
    model = AdditiveEffects([Stage("user_id", 0, "user"), Stage("rating_week", 0, "week")]).fit(train)
    got = {(r.stage, r.key): r.n for r in model.effect_rows().collect()}
    assert got == {("mean", None): 2, ("user", "1"): 1, ("user", "2"): 1,
                   ("week", "2024-01-07"): 1, ("week", "2024-01-14"): 1}


def test_joint_stages_equal_row_by_row_ones(spark):
    train, test = _sets(spark)
    test = test.unionByName(spark.createDataFrame([("test", 9, 10, "new", "w0", 1.0), ("test", 1, 10, "A", None, 5.0)], test.schema))
    grid = [(4.0, 5.25, 0.0, 0.0), (0.0, 1.0, 2.0, 0.5)]
    rows, joint = fit_grid(train, KEYS, grid), fit_grid(train, KEYS, grid, workspace=Workspace(spark), joint=2)
    for j, key in enumerate(KEYS):
        effects = [{r[0]: r for r in fit.tables[j].collect()} for fit in (rows, joint)]
        assert effects[0].keys() == effects[1].keys()
        assert all(list(effects[0][k])[1:] == pytest.approx(list(effects[1][k])[1:]) for k in effects[0])
    for length in (2, 3, 4):
        found = joint.errors_after(test, [2, 3, 4])[length]
        for penalties, got in zip(grid, found):
            want = AdditiveEffects([Stage(k, p) for k, p in zip(KEYS[:length], penalties)]).fit(train).evaluate(test)
            assert (got["n_rows"], got["n_unseen"]) == (want["n_rows"], want["n_unseen"])
            assert got["rmse"] == pytest.approx(want["rmse"], abs=1e-9)
    assert joint.errors(test.limit(0))[0]["rmse"] is None


def test_scores_from_moments_equal_fitted_models(spark):
    train, test = _sets(spark)
    test = test.unionByName(spark.createDataFrame([("test", 1, 77, None, "w0", 1.0)], test.schema))
    mu = train.agg(F.avg("rating")).first()[0]
    table = moments(train.unionByName(test), "item_id", "genres")

    def same(got, keys):
        want = AdditiveEffects([Stage(k) for k in keys]).fit(train).evaluate(test)
        assert got["rmse"] == pytest.approx(want["rmse"], abs=1e-9)
        assert (got["n_rows"], got["n_unseen"]) == (want["n_rows"], want["n_unseen"])

    for keys in (["item_id"], ["genres"], ["item_id", "genres"]):
        same(score_stacked_effects(table, mu, keys).first(), keys)
    values = table.select(F.lit("genres").alias("model"), F.col("genres").alias("value"), *MOMENTS).union(
        table.select(F.lit("item_id"), F.col("item_id").cast("string"), *MOMENTS))
    got = {r["model"]: r for r in score_single_effects(values, mu).collect()}
    assert len(got) == 2
    for key, row in got.items():
        same(row, [key])


def test_release_year_and_item_age_give_the_same_model(spark, sf0001):
    scores = single_effect_scores(spark, sf0001)
    year, age = (scores[SINGLE_EFFECT_METHODS[k]] for k in ("release_year", "item_age"))
    assert year["rmse"] == pytest.approx(age["rmse"], abs=1e-9)
    # An item has one rate, so a rate effect after the item's own finds nothing left.
    both = stacked_scores(spark, sf0001)[STACKED_METHODS["item_id", "ratings_per_year"]]
    assert scores[SINGLE_EFFECT_METHODS["item_id"]]["rmse"] == pytest.approx(both["rmse"], abs=1e-9)


def test_rows_are_sent_to_users_without_a_column_per_penalty(spark):
    plans = {}

    class Watched(Workspace):
        def write(self, df, name, **options):
            plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
            return super().write(df, name, **options)

    fit_grid(_sets(spark)[0], KEYS, [(x, 0.0, 0.0, 0.0) for x in (0.0, 1.0, 2.0)], workspace=Watched(spark), joint=2)
    _, sent = plans["effect-1-user_id"].split("RepartitionByExpression [user_id")
    assert "_r0" not in sent


def test_scores_of_a_grid_equal_those_of_its_fits(spark):
    more = [("test", 9, 10, "A", "w1", 1.0), ("test", 1, 99, None, "w0", 4.5), ("test", 2, 10, "A", "w9", 4.0), ("train", 4, 40, None, None, 1.0)]
    rows = spark.createDataFrame(ROWS + more, "split string, user_id bigint, item_id bigint, genres string, week string, rating double")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    table = moments(rows, "item_id").join(rows.select("item_id", "genres").distinct(), "item_id")
    grid, mu = [(0.0, 0.0, 0.0, 0.0), (3.5, 0.0, 0.0, 0.0), (3.5, 2.0, 1.0, 0.5)], train.agg(F.avg("rating")).first()[0]
    found = score_grid(rows, table, mu, KEYS, grid, [2, 3, 4], Workspace(spark))
    expected = fit_grid(train, KEYS, grid, workspace=Workspace(spark), joint=2).errors_after(test, [2, 3, 4])
    for n, scores in expected.items():
        for got, want in zip(found[n], scores, strict=True):
            assert got == {"rmse": pytest.approx(want["rmse"], abs=1e-9), "n_rows": 5, "n_unseen": want["n_unseen"]}


def test_ratings_are_sent_once_to_score_a_grid(spark, monkeypatch):
    plans, write = [], Workspace.write
    monkeypatch.setattr(Workspace, "write", lambda self, df, *a: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(self, df, *a))
    rows = spark.createDataFrame(ROWS, "split string, user_id bigint, item_id bigint, genres string, week string, rating double")
    score_grid(rows, moments(rows, "item_id"), 3.5, KEYS, [(0.0,) * 4, (1.0,) * 4], [4], Workspace(spark))
    assert len(plans) == 1 and plans[0].count("hashpartitioning(user_id") == 1


def test_ratings_are_sorted_by_user_before_they_get_a_column_per_penalty(spark, monkeypatch):
    plans, write = [], Workspace.write
    monkeypatch.setattr(Workspace, "write", lambda self, df, *a: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(self, df, *a))
    rows = spark.createDataFrame(ROWS, "split string, user_id bigint, item_id bigint, genres string, week string, rating double")
    score_grid(rows, moments(rows, "item_id"), 3.5, KEYS, [(0.0,) * 4, (1.0,) * 4], [4], Workspace(spark))
    above, below = plans[0].split("BroadcastHashJoin", 1)
    assert "Sort [user_id" not in above and below.count("Sort [user_id") == 1


def test_a_model_sends_only_the_keys_it_has(spark, sf0001, monkeypatch):
    sent = []
    monkeypatch.setattr(models, "score_grid", lambda rows, table, mu, keys, *a: sent.append(keys) or score_grid(rows, table, mu, keys, *a))
    monkeypatch.setattr(models, "session_memo", lambda spark, key, build: build() if key[0] == "chain" else session_memo(spark, key, build))
    rate = models.model_item_rate(spark, sf0001).first()
    assert not sent
    user = models.model_item_user(spark, sf0001).first()
    assert sent == [["item_id", "user_id"]]
    for row in (rate, user):
        assert row["rmse"] == pytest.approx(stacked_scores(spark, sf0001)[row["method"]]["rmse"], abs=1e-9)
