from reelstat.sources.deliveries import parse_catalogue_lines, parse_rating_lines
from reelstat.sources.delimited import read_item_file, read_rating_file


def _lines(spark, lines):
    return spark.createDataFrame([("d_2009-01-13.dat", i + 1, x) for i, x in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_rating_line_rules(spark):
    # Made-up delivery lines covering each kind of dirt.
    lines = ["7::42::3.5::946684800", " 7 :: 43 :: 4 :: 946684801 \r", "7::44::4.0::946684802",
             "", "userId::movieId::rating::timestamp", "7::45::3.5", "7::46::3.5::1::2",
             "7::abc::3::946684800", "7::47::6::946684800", "7::48::0::946684800", "7::49::-1::946684800",
             "7::50::NaN::946684800", "7::51::4.25::946684800", "7::52::3,5::946684800",
             "7\t::53::3::946684800", "7::54::3::", "7::55::3::-5"]
    rows = {r.line_no: r for r in parse_rating_lines(_lines(spark, lines)).collect()}
    accepted = sorted(n for n, r in rows.items() if r.accepted)
    assert accepted == [1, 2, 3, 15]
    assert (rows[2].user_id, rows[2].item_id, rows[2].rating, rows[2].ts) == (7, 43, 4.0, 946684801)
    assert rows[3].rating == 4.0
    assert rows[4].reason == "blank"
    assert rows[6].reason == "field_count" and rows[7].reason == "field_count"
    assert rows[9].reason == "rating_off_scale"
    assert all(not rows[n].accepted for n in range(4, 15) if n != 15 and n > 3)


def test_catalogue_line_rules(spark):
    # Made-up catalogue update lines.
    lines = ["1::Alpha: Two, The (1995)::A|B", '2::"Quoted" Tale (2001)::C', "3::X::Y (1999)::D",
             "4::Short", "", "# comment", "movieId::title::genres", "x1::Bad::Drama",
             "5::  Spaced Title (2000)::Comedy  ", " 6 ::Six (2001)::Drama", "7::::Drama", "8 no separator"]
    rows = {r.line_no: r for r in parse_catalogue_lines(_lines(spark, lines)).collect()}
    ok = {n: (r.item_id, r.title, r.genres) for n, r in rows.items() if r.accepted}
    assert ok == {1: (1, "Alpha: Two, The (1995)", "A|B"), 2: (2, '"Quoted" Tale (2001)', "C"),
                  3: (3, "X", "Y (1999)::D"), 4: (4, "Short", ""),
                  9: (5, "  Spaced Title (2000)", "Comedy"), 10: (6, "Six (2001)", "Drama")}
    assert rows[5].reason == "blank" and rows[6].reason == "comment"
    assert rows[11].reason == "empty_title" and rows[12].reason == "field_count"


def test_text_file_readers(spark, tmp_path):
    ratings = tmp_path / "ratings.dat"
    ratings.write_text("7::42::3.5::946684800\n8::43::4::946684900\n")
    movies = tmp_path / "movies.dat"
    movies.write_text("42::Alpha (1995)::Comedy|Drama\n43::X::Y (1999)::D\n44::Short\n")
    r = read_rating_file(spark, str(ratings)).orderBy("user_id").collect()
    assert [tuple(x) for x in r] == [(7, 42, 3.5, 946684800), (8, 43, 4.0, 946684900)]
    m = read_item_file(spark, str(movies)).orderBy("item_id").collect()
    assert [tuple(x) for x in m] == [(42, "Alpha (1995)", "Comedy|Drama"), (43, "X", "Y (1999)::D"),
                                     (44, "Short", "")]


def test_ingest_rerun_adds_nothing(spark):
    from reelstat.plans.deliveries import ACCEPTED_RATING_COLUMNS, ingest_lines, quarantined_lines
    from reelstat.workspace import Workspace
    # Made-up delivery lines, one resent after an interrupted transfer.
    lines = _lines(spark, ["7::42::3.5::946684800", "bad line", "8::42::4::946684900"])
    lines = lines.unionByName(lines.limit(1))
    target = f"{Workspace(spark).path}/lines"
    first = ingest_lines(spark, lines, target, parse_rating_lines, ACCEPTED_RATING_COLUMNS).count()
    again = ingest_lines(spark, lines, target, parse_rating_lines, ACCEPTED_RATING_COLUMNS).count()
    assert first == again == 2
    assert [r.reason for r in quarantined_lines(spark, target).collect()] == ["field_count"]


def test_ingest_after_a_run_stopped_in_its_commit(spark):
    from pathlib import Path

    from reelstat.plans.deliveries import ACCEPTED_RATING_COLUMNS, ingest_lines
    from reelstat.workspace import Workspace
    # Made-up delivery lines; without the marker the first run looks stopped.
    lines = _lines(spark, ["7::42::3.5::946684800", "8::42::4::946684900"])
    target = f"{Workspace(spark).path}/lines"
    ingest_lines(spark, lines.where("line_no = 1"), target, parse_rating_lines, ACCEPTED_RATING_COLUMNS)
    Path(target.removeprefix("file:"), "_SUCCESS").unlink()
    assert ingest_lines(spark, lines, target, parse_rating_lines, ACCEPTED_RATING_COLUMNS).count() == 2


def test_ingest_rerun_checks_only_the_days_it_names(spark):
    from reelstat.plans.deliveries import ACCEPTED_RATING_COLUMNS, ingest_lines
    from reelstat.workspace import Workspace
    # Made-up delivery lines: two delivery days and a file name without a date.
    rows = [("d_2009-01-13.dat", 1, "7::42::3.5::946684800"), ("d_2009-01-20.dat", 1, "8::42::4::946684900"),
            ("undated.dat", 1, "9::43::2::946685000"), ("undated.dat", 2, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    target = f"{Workspace(spark).path}/lines"
    first = ingest_lines(spark, lines.where("file_name <> 'd_2009-01-20.dat'"), target,
                         parse_rating_lines, ACCEPTED_RATING_COLUMNS)
    assert first.count() == 2
    both = ingest_lines(spark, lines, target, parse_rating_lines, ACCEPTED_RATING_COLUMNS)
    assert sorted((r.file_name, r.line_no) for r in both.collect()) == [
        ("d_2009-01-13.dat", 1), ("d_2009-01-20.dat", 1), ("undated.dat", 1)]
    again = ingest_lines(spark, lines, target, parse_rating_lines, ACCEPTED_RATING_COLUMNS)
    assert again.count() == 3
    stored = spark.read.parquet(target)
    assert stored.count() == 4
