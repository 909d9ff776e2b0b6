"""Running history features equal those of looking back from every row."""

import random

import pytest

from reelstat.operators.history import rating_history

SCHEMA = "user_id long, item_id long, rating double, ts long"


def brute_force(rows):
    out = {}
    for u, i, _, t in rows:
        found = []
        for key, value in ((0, u), (1, i)):
            before = [r[2] for r in rows if r[key] == value and r[3] < t]
            found += [len(before), pytest.approx(sum(before) / len(before)) if before else None]
        out[u, i] = tuple(found)
    return out


def _features(df):
    return {(r.user_id, r.item_id): (r.user_n, r.user_mean, r.item_n, r.item_mean) for r in df.collect()}


@pytest.mark.parametrize("spans", [1, 5, 64])
def test_equals_brute_force(spark, spans):
    rng = random.Random(1)
    # Item 1 has a third of the rows, and times repeat.
    pairs = {(u, 1) for u in range(60)} | {(rng.randrange(60), rng.randrange(2, 12)) for _ in range(150)}
    rows = [(u, i, rng.choice([0.5, 3.0, 4.5]), rng.randrange(100, 160)) for u, i in sorted(pairs)]
    assert _features(rating_history(spark.createDataFrame(rows, SCHEMA), spans)) == brute_force(rows)


def test_later_ratings_change_no_earlier_row(spark):
    rows = [(1, 1, 4.0, 10), (1, 2, 2.0, 10), (2, 1, 3.0, 11), (1, 3, 5.0, 12)]
    before = _features(rating_history(spark.createDataFrame(rows, SCHEMA)))
    after = _features(rating_history(spark.createDataFrame(rows + [(2, 3, 1.0, 99), (3, 1, 1.0, 500)], SCHEMA)))
    assert before == {k: after[k] for k in before}
    assert before[1, 1] == (0, None, 0, None) and before[1, 3] == (2, 3.0, 0, None)


def test_empty_table(spark):
    assert rating_history(spark.createDataFrame([], SCHEMA)).count() == 0


def test_users_need_one_shuffle(spark):
    rows = spark.createDataFrame([(1, 2, 3.0, 4)], "user_id long, item_id long, rating double, ts long")
    plan = rating_history(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1
