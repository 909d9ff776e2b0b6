from reelstat.operators.cleaning import rating_revisions
from reelstat.session import small_reads, small_tasks


def test_rating_revisions_collapse_copies(spark):
    rows = [(1, 10, 3.0, 100), (1, 10, 3.0, 100), (1, 10, 3.0, 100), (1, 10, 4.5, 200),
            (2, 10, None, 50), (2, 10, 2.0, 60), (3, 10, 1.0, 70), (3, 10, 1.0, 70),
            (4, 10, 5.0, None), (4, 10, 4.0, 80)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint")
    out = {(r.user_id, r.item_id): tuple(r)[2:] for r in rating_revisions(ratings).collect()}
    assert out == {(1, 10): (2, 100, 200, 3.0, 4.5), (2, 10): (2, 50, 60, None, 2.0)}


def test_a_task_reads_a_bounded_piece_of_the_ratings(spark, tmp_path):
    spark.range(300_000).repartition(3).write.parquet(f"{tmp_path}/rows")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with small_reads(spark, "100k"):
        assert spark.read.parquet(f"{tmp_path}/rows").rdd.getNumPartitions() > 8
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_tasks_get_no_larger_as_ratings_grow(spark):
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"]
    before = [spark.conf.get(n) for n in names]
    with small_tasks(spark, 600_000_000):
        assert [spark.conf.get(n) for n in names] == ["600", "16m", "16m"]
        assert ", 600)" in spark.range(10).selectExpr("id % 3 k").groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    with small_tasks(spark, 10):
        assert spark.conf.get(names[0]) == before[0]
    assert [spark.conf.get(n) for n in names] == before
