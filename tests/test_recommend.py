"""Recommendation lists equal those of scoring every user with every item."""

import math
import random

import pytest
from pyspark.sql import functions as F

from reelstat.operators.effects import AdditiveEffects, Stage
from reelstat.operators.recommend import first_unrated, list_quality, rank_items, recommend
from reelstat.workspace import Workspace


def test_lists_equal_brute_force_with_ties(spark):
    rng = random.Random(3)
    genres = {i: rng.choice(["A", "B", None]) for i in range(1, 41)}
    pairs = {(u, i) for u in range(30) for i in rng.sample(range(1, 46), rng.choice([1, 2, 8, 38]))}
    rows = [(u, i, genres.get(i), rng.choice([1.0, 3.0, 5.0])) for u, i in sorted(pairs) if not 30 < i <= 40]
    pairs = {(u, i) for u, i, _, _ in rows}
    train = spark.createDataFrame(rows, "user_id long, item_id long, genres string, rating double")
    # Items 31 to 40 are unrated and tie within their genres; 41 to 45 are rated and not in the catalogue.
    catalogue = spark.createDataFrame([(i, f"title {i}", g) for i, g in genres.items()], "item_id long, title string, genres string")
    model = AdditiveEffects([Stage("item_id", 4), Stage("user_id", 5.25), Stage("genres")]).fit(train)
    item, user, genre = ({r[0]: r["effect"] for r in model.effects(j).collect()} for j in range(3))
    want = {}
    for u in user:
        free = [(round(-(item.get(i, 0.0) + genre.get(g, 0.0)), 9), i) for i, g in genres.items() if (u, i) not in pairs]
        for position, (score, i) in enumerate(sorted(free)[:15], 1):
            want[u, position] = (i, f"title {i}", pytest.approx(model.mu + user[u] - score, abs=1e-8))
    got = {(r.user_id, r.position): (r.item_id, r.title, r.prediction)
           for r in recommend(model, train, catalogue, 15, Workspace(spark)).collect()}
    assert got == want
    assert any(sum(1 for x, _ in want if x == u) < 15 for u in user)


def test_user_who_rated_everything_gets_nothing(spark):
    items = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 1.0)], "item_id long, value double")
    ranked = rank_items(items, F.col("value"), Workspace(spark))
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    rated = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 2), (2, 99)], "user_id long, item_id long")
    got = sorted((r.user_id, r.position, r.item_id) for r in first_unrated(users, rated, ranked, 2).collect())
    assert got == [(2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]


def test_list_quality_by_hand(spark):
    lists = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, 10, 1), (2, 12, 2)], "user_id long, item_id long, position int")
    liked = spark.createDataFrame([(1, 11), (1, 30), (1, 31), (2, 40), (3, 10)], "user_id long, item_id long")
    row = list_quality(lists, liked, 2).first()
    # Only user 1 has a hit, one of two places and one of three liked items; user 3 has no list.
    assert row["n_users"] == 3 and row["precision"] == pytest.approx(0.5 / 3) and row["recall"] == pytest.approx(1 / 9)
    assert row["ndcg"] == pytest.approx((1 / math.log2(3)) / (1 + 1 / math.log2(3)) / 3)


def test_tables_of_users_are_not_sent_to_every_task(spark):
    lists = spark.createDataFrame([(1, 10, 1)], "user_id long, item_id long, position int")
    liked = spark.createDataFrame([(1, 10)], "user_id long, item_id long")
    plan = list_quality(lists, liked, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_lists_are_not_sorted_by_place(spark, large_tables):
    ranked = rank_items(spark.createDataFrame([(i, float(i)) for i in range(9)], "item_id long, value double"), F.col("value"), Workspace(spark))
    users = spark.createDataFrame([(u,) for u in range(5)], "user_id long")
    lists = first_unrated(users, spark.createDataFrame([(1, 8)], "user_id long, item_id long"), ranked, 1)
    assert "SortMergeJoin" not in lists._jdf.queryExecution().executedPlan().toString()
    assert {r.user_id: r.item_id for r in lists.collect()} == {u: 7 if u == 1 else 8 for u in range(5)}
