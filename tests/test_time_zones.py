import datetime

import pytest
from pyspark.sql import functions as F

from reelstat.functions.columns import nearest_week, utc_date
from reelstat.operators.stats import profile
from reelstat.plans.deliveries import delivery_day
from reelstat.sources.deliveries import delivery_instant


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_days_and_times_are_utc_in_every_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("r_2009-01-06_000.dat", 1231200000), ("r_none.dat", None)], "f string, ts long")
        row = df.select(delivery_instant("f").alias("s"), delivery_day(F.col("f")).alias("d"),
                        utc_date(F.unix_seconds(nearest_week("ts"))).alias("w")).orderBy(F.desc("s")).collect()
        assert tuple(row[0]) == (1231200000, datetime.date(2009, 1, 6), datetime.date(2009, 1, 4))
        assert tuple(row[1]) == (None, None, None)
        seen = profile(df.select(F.timestamp_seconds("ts").alias("t"))).first()
        assert seen.min_value == seen.max_value == "2009-01-06 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
