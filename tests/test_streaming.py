from reelstat.plans import deliveries
from reelstat.session import list_dir
from reelstat.sources.tables import read_table
from reelstat.streaming.jobs import (item_counts_stream, land_by_day, read_delivery_stream, read_line_stream, upsert_stream,
                                     weekly_mean_stream)
from reelstat.workspace import Workspace


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def test_weekly_stream_equals_batch_and_restarts(spark, sf001):
    folder = Workspace(spark, label="stream-test").path
    first = _rows(weekly_mean_stream(spark, read_line_stream(spark, sf001, "rating_lines.parquet"), folder),
                  ["rating_week"])
    again = _rows(weekly_mean_stream(spark, read_line_stream(spark, sf001, "rating_lines.parquet"), folder),
                  ["rating_week"])
    assert first == again
    accepted = deliveries.ingest_ratings(spark, sf001)
    from pyspark.sql import functions as F
    from reelstat.functions.columns import nearest_week
    batch = (accepted.groupBy(nearest_week("ts").alias("rating_week"))
             .agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating")))
    expect = _rows(batch, ["rating_week"])
    assert [(a[0], a[1]) for a in first] == [(b[0], b[1]) for b in expect]
    assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(first, expect))


def test_item_stream_counts_each_line_once(spark, sf001):
    folder = Workspace(spark, label="stream-test").path
    out = item_counts_stream(spark, read_line_stream(spark, sf001, "rating_lines.parquet"), folder)
    accepted = deliveries.ingest_ratings(spark, sf001)
    assert out.agg({"n": "sum"}).first()[0] == accepted.count()


def test_upsert_stream_equals_batch_merge(spark, sf001):
    folder = Workspace(spark, label="stream-test").path
    lines = read_line_stream(spark, sf001, "rating_lines.parquet")
    streamed = upsert_stream(spark, lines, read_table(spark, sf001, "ratings"), folder)
    again = upsert_stream(spark, read_line_stream(spark, sf001, "rating_lines.parquet"),
                          read_table(spark, sf001, "ratings"), folder)
    batch = deliveries.merge_rating_deliveries(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert again.exceptAll(batch).count() == 0


def _part_files(spark, data_dir, parts=4):
    """A copy of the rating lines as a folder of part files; its delivery files span several parts."""
    folder = Workspace(spark, label="parts-test").path
    read_table(spark, data_dir, "rating_lines").repartition(parts).write.parquet(f"{folder}/rating_lines.parquet")
    return folder


def test_upsert_stream_over_part_files_loses_no_line(spark, sf0001):
    parts = _part_files(spark, sf0001)
    folder = Workspace(spark, label="stream-test").path
    history = read_table(spark, sf0001, "ratings")
    batch = deliveries.merge_rating_deliveries(spark, sf0001)
    streamed = upsert_stream(spark, read_delivery_stream(spark, parts), history, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_item_stream_reads_part_files(spark, sf0001):
    folder = Workspace(spark, label="stream-test").path
    out = item_counts_stream(spark, read_delivery_stream(spark, _part_files(spark, sf0001)), folder)
    assert out.agg({"n": "sum"}).first()[0] == deliveries.ingest_ratings(spark, sf0001).count() > 0


def test_a_stopped_stream_goes_on_after_its_last_day(spark, sf0001):
    lines = read_table(spark, sf0001, "rating_lines")
    history = read_table(spark, sf0001, "ratings")
    landing, folder, sums = (Workspace(spark, label="stream-test").path for _ in range(3))
    early = lines.where("file_name < 'ratings_2009-02'")
    land_by_day(early, landing)
    upsert_stream(spark, read_line_stream(spark, f"{landing}/*"), history, folder)
    item_counts_stream(spark, read_line_stream(spark, f"{landing}/*"), sums)
    batches = len(list_dir(spark, f"{folder}/checkpoints/commits"))
    assert early.select("file_name").distinct().count() > 1 and batches > 3
    # Lines of an early day that are sent again, and all later days.
    early.limit(50).write.parquet(f"{landing}/again")
    land_by_day(lines, landing)
    merged = upsert_stream(spark, read_line_stream(spark, f"{landing}/*"), history, folder)
    batch = deliveries.merge_rating_deliveries(spark, sf0001)
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0
    counted = item_counts_stream(spark, read_line_stream(spark, f"{landing}/*"), sums)
    assert counted.agg({"n": "sum"}).first()[0] == deliveries.ingest_ratings(spark, sf0001).count()
    rejected = deliveries.quarantined_lines(spark, f"{sums}/lines")
    assert rejected.count() == rejected.select("file_name", "line_no").distinct().count() > 0


def test_a_stream_without_files_gives_no_rows(spark):
    folder, empty = (Workspace(spark, label="stream-test").path for _ in range(2))
    spark.createDataFrame([], "file_name string, line_no long, line string").write.parquet(f"{empty}/day")
    assert weekly_mean_stream(spark, read_line_stream(spark, f"{empty}/*"), folder).count() == 0
    history = spark.createDataFrame([(1, 2, 3.0, 4)], "user_id long, item_id long, rating double, ts long")
    assert upsert_stream(spark, read_line_stream(spark, f"{empty}/*"), history, f"{folder}/upsert").collect() == history.collect()


def test_a_day_has_one_file_however_many_parts_the_table_has(spark):
    landing = Workspace(spark, label="stream-test").path
    rows = [(f"ratings_2009-01-{d}_000.dat", n, "1::2::3::4") for d in ("06", "13") for n in range(40)]     # made up for the test
    land_by_day(spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(16), landing)
    for day in ("2009-01-06", "2009-01-13"):
        assert sum(name.endswith(".parquet") for name in list_dir(spark, f"{landing}/{day}")) == 1
