import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstat.operators.split import exact_quota, holdout_flag, quantile_breaks, repair_coverage, \
    hash_column, stratum_column
from reelstat.plans.prepare import load_ratings, prepare


def _ratings(spark, n=3000, seed=7):
    import random
    rnd = random.Random(seed)
    rows = [(u, i, float(rnd.choice([1, 2, 3, 3.5, 4, 4, 4.5, 5])))
            for u in range(60) for i in range(n // 60) if rnd.random() < 0.9]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


def _brute_force(df, salt, p):
    breaks = quantile_breaks(df, "rating")
    h = df.withColumn("_s", stratum_column("rating", breaks)).withColumn("_h", hash_column(salt, ["user_id", "item_id"]))
    w = Window.partitionBy("_s").orderBy("_h", "user_id", "item_id")
    counts = {r["_s"]: r["count"] for r in h.groupBy("_s").count().collect()}
    quota = F.create_map(*[x for s, c in counts.items() for x in (F.lit(s), F.lit(exact_quota(p, c)))])
    return {(r.user_id, r.item_id) for r in
            h.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.element_at(quota, F.col("_s"))).collect()}


def test_exact_quota_uses_decimals():
    assert exact_quota("0.07", 100) == 7
    assert exact_quota("0.1", 6002) == 601
    assert exact_quota("0.5", 0) == 0


def test_holdout_matches_row_number_definition(spark):
    df = _ratings(spark)
    got = {(r.user_id, r.item_id) for r in holdout_flag(df, "rating", ["user_id", "item_id"], "1:outer", "0.1", "h")
           .where("h").collect()}
    assert got == _brute_force(df, "1:outer", "0.1")


def test_holdout_refinement_path_and_partitioning(spark):
    df = _ratings(spark)
    base = {(r.user_id, r.item_id) for r in holdout_flag(df, "rating", ["user_id", "item_id"], "s", "0.5", "h")
            .where("h").collect()}
    tiny = {(r.user_id, r.item_id) for r in holdout_flag(df.repartition(13), "rating", ["user_id", "item_id"],
                                                         "s", "0.5", "h", max_boundary_rows=3)
            .where("h").collect()}
    assert base == tiny == _brute_force(df, "s", "0.5")


def test_strata_sizes(spark):
    df = _ratings(spark)
    flagged = holdout_flag(df, "rating", ["user_id", "item_id"], "x", "0.25", "h")
    breaks = quantile_breaks(df, "rating")
    per = flagged.withColumn("_s", stratum_column("rating", breaks)).groupBy("_s").agg(
        F.count("*").alias("n"), F.count_if("h").alias("held")).collect()
    for r in per:
        assert r.held == math.ceil(0.25 * r.n)


def test_coverage_repair_cases(spark):
    rows = [(1, 10, "A", False), (2, 20, "B", False),
            (1, 20, "C", True), (2, 10, None, True), (3, 10, "D", True), (3, 20, "E", True),
            (1, 30, "F", True), (1, 30, "F", True)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, title string, held boolean")
    out = repair_coverage(df, "held", "reason").collect()
    assert len(out) == len(rows)
    moved = sorted((r.user_id, r.item_id, r.reason) for r in out if r.reason)
    assert moved == [(1, 30, "item"), (1, 30, "item"), (3, 10, "user"), (3, 20, "user")]
    stays = sorted((r.user_id, r.item_id) for r in out if r.held and r.reason is None)
    assert stays == [(1, 20), (2, 10)]


def test_little_is_stored_per_rating(spark, sf0001):
    prep = prepare(spark, sf0001)
    stored = load_ratings(spark, sf0001)
    texts = {name for df in (stored, prep.features) for name, kind in df.dtypes if kind == "string"}
    # No hashes and no titles; the others are short texts of few values.
    assert texts == {"genres", "outer_reason", "inner_reason", "split"}
    assert {"title", "release_year", "ratings_per_year"} <= set(prep.dev_features.columns)


def test_held_rows_are_not_sorted_by_item(spark, large_tables):
    df = spark.createDataFrame([(1, 10, False), (1, 20, True), (2, 10, True), (3, 30, True), (1, None, True)], "user_id long, item_id long, held boolean")
    out = repair_coverage(df, "held", "reason")
    assert out._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1
    assert {(r.user_id, r.item_id): r.reason for r in out.collect()} == {
        (1, 10): None, (1, 20): "item", (2, 10): "user", (3, 30): "both", (1, None): "item"}
