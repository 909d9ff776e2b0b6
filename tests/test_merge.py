import datetime

from reelstat.operators.merge import catalogue_versions, merge_catalogue, merge_ratings

DELIVERY = "file_name string, line_no bigint, user_id bigint, item_id bigint, rating double, ts bigint"


def test_catalogue_latest_line_wins(spark):
    movies = spark.createDataFrame([(1, "One (1990)", "Drama"), (2, "Two (1991)", "Comedy")],
                                   "item_id bigint, title string, genres string")
    updates = spark.createDataFrame(
        [("movies_2009-01-07.dat", 1, 1, "ONE (1990)  ", "Drama"), ("movies_2009-01-14.dat", 2, 1, "One (1992)", "Drama|War"),
         ("movies_2009-01-14.dat", 1, 1, "older line", "x"), ("movies_2009-01-07.dat", 3, 3, "Three (2008)", "")],
        "file_name string, line_no bigint, item_id bigint, title string, genres string")
    merged = {r.item_id: (r.title, r.genres) for r in merge_catalogue(movies, updates).collect()}
    assert merged == {1: ("One (1992)", "Drama|War"), 2: ("Two (1991)", "Comedy"), 3: ("Three (2008)", "")}
    again = {r.item_id: (r.title, r.genres) for r in
             merge_catalogue(merge_catalogue(movies, updates), updates).collect()}
    assert again == merged


def _history(spark):
    return spark.createDataFrame([(1, 10, 3.0, 100), (1, 10, 3.0, 100), (1, 20, None, 500), (2, 10, 4.0, 300)],
                                 "user_id bigint, item_id bigint, rating double, ts bigint")


def _deliveries(spark):
    return spark.createDataFrame(
        [("r_2009-01-06_000.dat", 1, 1, 10, 5.0, 200), ("r_2009-01-06_000.dat", 2, 2, 10, 1.0, 250),
         ("r_2009-01-13_000.dat", 1, 2, 10, 2.0, 300), ("r_2009-01-13_000.dat", 2, 3, 30, 4.5, 50),
         ("r_2009-01-20_000.dat", 1, 3, 30, 1.5, 50)], DELIVERY)


EXPECTED = {(1, 10): (5.0, 200), (1, 20): None, (2, 10): (2.0, 300), (3, 30): (1.5, 50)}


def _as_dict(df):
    return {(r.user_id, r.item_id): (r.rating, r.ts) for r in df.collect()}


def test_upsert_rules(spark):
    want = {k: v for k, v in EXPECTED.items() if v is not None}
    history, lines = _history(spark), _deliveries(spark)
    assert _as_dict(merge_ratings(history, lines)) == want
    # In any order, in several runs, and with lines sent again.
    first = merge_ratings(history, lines.where("file_name = 'r_2009-01-20_000.dat'"))
    assert _as_dict(merge_ratings(history, lines.orderBy("rating").union(lines))) == want
    assert _as_dict(merge_ratings(first, lines)) == want
    assert _as_dict(merge_ratings(history, lines.limit(0))) == {(1, 10): (3.0, 100), (2, 10): (4.0, 300)}


def test_upsert_with_the_greatest_time_there_is(spark):
    last = 2**63 - 1
    history = spark.createDataFrame([(1, 1, 2.0, last)], "user_id bigint, item_id bigint, rating double, ts bigint")
    line = spark.createDataFrame([("r_2009-01-06_000.dat", 1, 1, 1, 5.0, last)], DELIVERY)
    assert _as_dict(merge_ratings(history, line)) == {(1, 1): (5.0, last)}


def test_catalogue_versions(spark):
    movies = spark.createDataFrame([(1, "One", None), (2, "Two", "A")], "item_id long, title string, genres string")
    days = [datetime.date(2009, 1, d) for d in (7, 14, 21)]
    updates = spark.createDataFrame(
        [(1, "One", "", "f1", 1, days[0]), (1, "One", "x", "f1", 2, days[0]), (1, "One", "x", "f2", 1, days[1]),
         (1, "ONE", "x", "f3", 1, days[2]), (2, "Two", "A", "f1", 3, days[0]), (3, "New", "", "f2", 2, days[1])],
        "item_id long, title string, genres string, file_name string, line_no long, day date")
    got = sorted(map(tuple, catalogue_versions(movies, updates).collect()), key=lambda r: r[:2])
    assert got == [(1, 1, "One", None, None, days[0]), (1, 2, "One", "x", days[0], days[2]), (1, 3, "ONE", "x", days[2], None),
                   (2, 1, "Two", "A", None, None), (3, 1, "New", "", days[1], None)]


def test_rating_drift_pairs_delivered_rows_with_item_history(spark):
    from reelstat.plans.deliveries import rating_drift
    history = spark.createDataFrame([(1, 10, 4.0), (2, 10, 2.0), (3, 20, 5.0)],
                                    "user_id bigint, item_id bigint, rating double")
    accepted = spark.createDataFrame(
        [("r_2009-01-06_000.dat", 1, 4, 10, 4.0, 100), ("r_2009-01-06_001.dat", 1, 5, 20, 4.0, 100),
         ("r_2009-01-06_001.dat", 2, 5, 99, 1.0, 100), ("r_2009-01-13_000.dat", 1, 6, 10, 1.0, 100)],
        DELIVERY)
    out = {str(r.delivery_day): (r.n, r.n_new_items, r.mean_rating, r.expected_rating, r.drift)
           for r in rating_drift(accepted, history).collect()}
    # Item 10 averages 3.0 and item 20 averages 5.0 in the history; item 99 is new.
    assert out == {"2009-01-06": (2, 1, 4.0, 4.0, 0.0), "2009-01-13": (1, 0, 1.0, 3.0, -2.0)}
