from reelstat.operators.stats import box_stats, histogram, mean_intervals, profile, quantiles


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(x,) for x in [1, 2, 3, 10]], "n bigint")
    r = quantiles(df, "n").first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)


def test_approx_quartiles_return_values(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "n")
    r = quantiles(df, "n", approx=True).first()
    for value, p in zip((r.q1, r.median, r.q3), (0.25, 0.5, 0.75)):
        assert float(value).is_integer() and abs(value - p * 1000) <= 0.01 * 1000


def test_box_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("a", x) for x in [1, 2, 3, 10]], "g string, x bigint")
    r = box_stats(df, "x", "g").first()
    assert (r.low, r.high, r.n_outliers, r.n) == (1.0, 3.0, 1, 4)


def test_histogram_six_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 10]], "x double")
    rows = histogram(df, "x", bins=6).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 2, 0, 0, 0, 1]
    assert [r.lo for r in rows] == [-1.0, 1.0, 3.0, 5.0, 7.0, 9.0]
    assert rows[-1].hi == 11.0


def test_histogram_constant_and_groups(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 1.0), ("b", 3.0), (None, 2.0)],
                               "g string, x double")
    rows = {(r.g, r.bin): r for r in histogram(df, "x", bins=3, by=["g"]).collect()}
    assert rows[("a", 0)].lo == rows[("a", 0)].hi == 5.0 and rows[("a", 0)].n == 2
    assert sum(r.n for k, r in rows.items() if k[0] == "b") == 2
    assert rows[(None, 0)].n == 1


def test_histogram_brute_force(spark):
    import math
    values = [3.0, 7.5, 7.5, 12.25, 0.5, 100.0, 42.0, 42.0, 41.9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = {r.bin: r.n for r in histogram(df, "x", bins=30).collect()}
    w = (max(values) - min(values)) / 29
    origin = w / 2 + math.floor((min(values) - w / 2) / w) * w
    expected = {}
    for v in values:
        b = max(0, math.ceil((v - origin) / w - 1e-8) - 1)
        expected[b] = expected.get(b, 0) + 1
    assert {k: v for k, v in out.items() if v} == expected
    assert sorted(out) == list(range(max(expected) + 1))


def test_mean_intervals(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("y", 5.0), (None, 2.0), (None, 2.0)],
                               "g string, v double")
    rows = {r.g: r for r in mean_intervals(df, "v", "g").collect()}
    assert rows["x"].se == 1.0 and rows["x"].lo == 0.0 and rows["x"].hi == 4.0
    assert rows["y"].se is None
    assert [rows[None].position, rows["x"].position, rows["y"].position] == [2, 1, 3]


def test_profile(spark):
    df = spark.createDataFrame([(1, "b", None), (3, "a", 2.5)], "i bigint, s string, d double")
    rows = profile(df).collect()
    assert [r.column_name for r in rows] == ["i", "s", "d"]
    assert [r.data_type for r in rows] == ["bigint", "string", "double"]
    assert (rows[1].min_value, rows[1].max_value, rows[2].n_null) == ("a", "b", 1)


def test_kth_smallest_matches_sorting(spark):
    import random
    from reelstat.operators.stats import kth_smallest
    rnd = random.Random(7)
    rows = [(g, float(rnd.choice([rnd.random(), 0.5, 0.25]))) for g in range(4) for _ in range(300)]
    rows += [(4, 2.0)] * 50 + [(5, None), (5, 1.0)]          # one repeated value; a null value
    df = spark.createDataFrame(rows, "g int, v double")
    ranks = {0: 1, 1: 150, 2: 300, 3: 77, 4: 20, 5: 1, 6: 3}
    expect = {}
    for g, r in ranks.items():
        vals = sorted(v for k, v in rows if k == g and v is not None)
        expect[g] = vals[r - 1] if r <= len(vals) else None
    # A small row limit forces several histogram refinements before ranking.
    assert kth_smallest(df, "g", "v", ranks, buckets=4, max_rows=10) == expect
    assert kth_smallest(df, "g", "v", ranks) == expect
    assert kth_smallest(df, "g", "v", {0: 301}) == {0: None}


def test_approx_jobs_against_exact_answers(spark, sf001):
    from reelstat.plans import explore
    exact = explore.distinct_entities(spark, sf001).first()
    approx = explore.approx_distinct_entities(spark, sf001).first()
    assert abs(approx.n_users - exact.n_users) <= 0.05 * exact.n_users
    assert abs(approx.n_items - exact.n_items) <= 0.05 * exact.n_items

    counts = sorted(r[0] for r in explore.rating_features(spark, sf001)
                    .groupBy("user_id").count().select("count").collect())
    n = len(counts)
    q = explore.approx_user_activity_quartiles(spark, sf001).first()
    for value, p in zip((q.q1, q.median, q.q3), (0.25, 0.5, 0.75)):
        positions = [i + 1 for i, c in enumerate(counts) if c == value]
        assert positions, "each quartile is one of the values"
        assert min(abs(i - p * n) for i in positions) <= 0.01 * n
