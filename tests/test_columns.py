from pyspark.sql import functions as F

from reelstat.functions.columns import half_star_scale, nearest_week, release_year, split_fixed


def test_release_year_cases(spark):
    titles = [("Alpha (1995)", 1995), ("1984 (1956)", 1956), ("Beta (Le Beta) (2001)", 2001),
              ("Gamma ((1999))", 1999), ("Delta (1995) ", None), ("No year", None),
              ("X (1995) (re-release)", None), ("Five (12345)", None), (None, None)]
    df = spark.createDataFrame(titles, "title string, expected int")
    rows = df.select(release_year("title").alias("y"), "expected").collect()
    assert [r["y"] for r in rows] == [r["expected"] for r in rows]


def test_nearest_week_edges(spark):
    cases = [(1704283199, "2023-12-31"), (1704283200, "2024-01-07"), (1704585600, "2024-01-07"),
             (0, "1970-01-04"), (-43201, "1969-12-28")]
    df = spark.createDataFrame(cases, "ts bigint, expected string")
    out = df.select(F.date_format(nearest_week("ts"), "yyyy-MM-dd HH:mm:ss").alias("w"), "expected")
    for r in out.collect():
        assert r["w"] == r["expected"] + " 00:00:00"


def test_nearest_week_independent_of_session_zone(spark):
    df = spark.createDataFrame([(1704283200,)], "ts bigint")
    before = df.select(F.unix_timestamp(nearest_week("ts")).alias("s")).first()["s"]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(F.unix_timestamp(nearest_week("ts")).alias("s")).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == 1704585600


def test_split_fixed_keeps_remainder(spark):
    lines = ["1::Alpha: Two, The (1995)::A|B", '2::"Quoted" Tale (2001)::C', "3::X::Y (1999)::D", "4::Short"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(*[c.alias(f"f{i}") for i, c in enumerate(split_fixed(F.col("line"), "::", 3))]).collect()
    assert [(r.f1, r.f2) for r in rows] == [("Alpha: Two, The (1995)", "A|B"), ('"Quoted" Tale (2001)', "C"),
                                            ("X", "Y (1999)::D"), ("Short", "")]


def test_half_star_scale(spark):
    values = [(0.5, True), (5.0, True), (3.5, True), (0.0, False), (5.5, False), (4.25, False), (-1.0, False)]
    df = spark.createDataFrame(values, "r double, ok boolean")
    assert all(r["a"] == r["ok"] for r in df.select(half_star_scale("r").alias("a"), "ok").collect())
