"""Backtests equal fitting a model on each day's own table, and saved models score as before."""

import ast
import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from reelstat.operators import backtest as module
from reelstat.operators.backtest import backtest, rating_versions
from reelstat.operators.effects import AdditiveEffects, Stage
from reelstat.operators.merge import merge_ratings
from reelstat.plans import scoring
from reelstat.workspace import Workspace

STAGES = [Stage("item_id", 4), Stage("user_id", 5.25), Stage("genres")]


def _tables(spark):
    rng = random.Random(5)
    history = [(u, i, rng.choice([1.0, 3.0, 4.5]), rng.randrange(100, 200)) for u in range(12) for i in range(6) if rng.random() < 0.7]
    lines = [(f"f{p}", n, rng.randrange(15), rng.randrange(8), rng.choice([0.5, 2.0, 5.0]), rng.randrange(90, 260), p)
             for p in (0, 1, 2, 3, 4) for n in range(25)]
    return (spark.createDataFrame(history, "user_id long, item_id long, rating double, ts long"),
            spark.createDataFrame(lines, "file_name string, line_no long, user_id long, item_id long, rating double, ts long, period int"))


def _with_genres(df):
    return df.withColumn("genres", F.when(F.col("item_id") % 3 == 0, "A").when(F.col("item_id") % 3 == 1, "B"))


def test_versions_are_the_merged_tables_of_each_period(spark):
    history, lines = _tables(spark)
    rows = rating_versions(history, lines, 5).collect()
    for p in range(5):
        merged = merge_ratings(history, lines.where(F.col("period") < p))
        want = sorted((r.user_id, r.item_id, r.rating, r.ts) for r in merged.collect())
        assert sorted((r.user_id, r.item_id, r.rating, r.ts) for r in rows if r.since <= p < r.until) == want


def test_errors_equal_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(module, "PERIODS_PER_PASS", 2)
    history, lines = _tables(spark)
    versions = _with_genres(rating_versions(history, lines, 5)).cache()
    got = {r.period: r for r in backtest(versions, _with_genres(lines), STAGES, 5, Workspace(spark)).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    for p in (0, 3):
        train = versions.where((F.col("since") <= p) & (F.col("until") > p))
        model = AdditiveEffects(STAGES).fit(train)
        tested = model.transform(_with_genres(lines.where(F.col("period") == p)), flag_keys=("user_id", "item_id"))
        want = tested.agg(F.count("*").alias("n"), F.count_if(F.col("new_user_id") | F.col("new_item_id")).alias("cold"),
                          F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
                          F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(model.mu), 2))).alias("base")).first()
        assert (got[p].n_train, got[p].n_rows, got[p].n_cold) == (train.count(), want.n, want.cold)
        assert got[p].rmse == pytest.approx(want.rmse) and got[p].baseline_rmse == pytest.approx(want.base)
    # Without the later deliveries the earlier rows are the same.
    fewer = lines.where("period < 3")
    again = backtest(_with_genres(rating_versions(history, fewer, 3)), _with_genres(fewer), STAGES, 3, Workspace(spark))
    for r in again.collect():
        assert [pytest.approx(x) for x in r] == list(got[r.period])


def test_a_new_process_scores_with_the_saved_model(spark, sf0001, tmp_path):
    here = scoring.score_delivered_ratings(spark, sf0001, f"{tmp_path}/model")
    want = sorted((r.file_name, r.line_no, round(r.prediction, 9), r.new_user, r.new_item) for r in here.collect())
    code = f"""
from reelstat.operators import effects
from reelstat.plans import models, scoring
from reelstat.session import build_session
def refuse(*a, **b):
    raise AssertionError("fitted again")
effects.fit_grid = models.fitted = scoring.fitted = refuse
spark = build_session("local[2]", shuffle_partitions=4)
for r in scoring.score_with_saved_model(spark, {sf0001!r}, {f"{tmp_path}/model"!r}).collect():
    print("ROW", repr((r.file_name, r.line_no, round(r.prediction, 9), r.new_user, r.new_item)))
"""
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.pathsep.join([home, os.environ.get("PYTHONPATH", "")])
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": path})
    got = sorted(ast.literal_eval(line[4:]) for line in out.stdout.splitlines() if line.startswith("ROW "))
    assert got == want and got, out.stderr[-2000:]
    assert any(r[3] for r in got) and not all(r[3] for r in got)


def test_rows_are_sent_to_users_without_a_column_per_period(spark):
    plans = {}

    class Watched(Workspace):
        def write(self, df, name, **options):
            plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
            return super().write(df, name, **options)

    history, lines = _tables(spark)
    versions = _with_genres(rating_versions(history, lines, 5))
    module.fit_periods(versions, STAGES, 0, 4, Watched(spark))
    _, sent = plans["effects-user_id"].split("RepartitionByExpression [user_id")
    assert "_r0" not in sent
