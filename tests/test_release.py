"""What is published as text comes back unchanged, or is quarantined."""

from reelstat.plans.release import read_release, write_release
from reelstat.workspace import Workspace


def test_release_round_trip(spark):
    folder = Workspace(spark, label="release-test").path
    titles = {1: ' "Quoted", The (1999) ', 2: "Ciudad perdida, La (2001)\t", 3: "失われた街 (2002)", 4: "A::B (2003)", 5: "Ends with a colon:",
              6: "Two\nlines (2004)", 7: "# not a comment", 8: "back\\slash (2005)"}
    genres = {1: None, 2: "", 3: "Drama|War", 4: "x", 5: "x", 6: "x", 7: "a::b", 8: " x "}
    movies = spark.createDataFrame([(i, t, genres[i]) for i, t in titles.items()], "item_id long, title string, genres string")
    ratings = [(9_000_000_000 + i, i, i / 2 + 0.5, 1_200_000_000 + i) for i in range(10)]
    write_release(spark.createDataFrame(ratings, "user_id long, item_id long, rating double, ts long").repartition(3), movies, folder)
    lost = {r.item_id: r.reason for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert lost == {4: "separator", 5: "separator", 6: "line_break"}
    got = sorted(map(tuple, read_release(spark, folder).collect()))
    assert got == [(*r, *((titles[r[1]], genres[r[1]] or "") if r[1] in titles and r[1] not in lost else (None, None))) for r in ratings]
