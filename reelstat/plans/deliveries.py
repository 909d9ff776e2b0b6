"""Jobs over the raw weekly deliveries: ingest, lateness, summaries, merges.

Ingest writes accepted rows and quarantined lines (with a reason) as tables;
a rerun over files already ingested adds nothing, because new rows are
anti-joined against the keys already written. Merges are one aggregate over
the history and all ingested rows, so a stopped run resumes without loss or
double counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.functions.columns import utc_date
from reelstat.operators.merge import catalogue_versions, merge_catalogue, merge_ratings
from reelstat.plans.prepare import load_facts
from reelstat.session import fingerprint, list_dir
from reelstat.sources.deliveries import delivery_instant, parse_catalogue_lines, parse_rating_lines
from reelstat.sources.tables import read_table, table_path
from reelstat.workspace import Workspace, session_memo

LINE_KEY = ["file_name", "line_no"]
ACCEPTED_RATING_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating", "ts"]
ACCEPTED_ITEM_COLUMNS = ["file_name", "line_no", "item_id", "title", "genres"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]
SECONDS_PER_DAY = 86400
MAX_LAG_DAYS = 7


def ingest_lines(spark: SparkSession, lines: DataFrame, target: str, parser,
                 accepted_columns: list[str]) -> DataFrame:
    """Parse raw lines into one table at ``target``, partitioned by status and day.

    ``status=accepted`` holds the parsed rows, ``status=quarantine`` the
    rejected lines with their reason; both keep file_name, line_no and the
    raw line, and are partitioned by the delivery day named in the file
    name. Rows repeated in the input appear once, and lines already stored
    are skipped, so a rerun over the same files adds nothing. The check
    reads only the stored days that the input names (a list bounded by the
    calendar), so a run costs what its input costs, not what the whole
    ingested history costs. Returns the accepted rows.
    """
    parsed = with_status(parser(lines.select("file_name", "line_no", "line"))).dropDuplicates(LINE_KEY)
    # A run stopped during its commit can leave rows without a success marker.
    if any(name.startswith("status=") for name in list_dir(spark, target)):
        days = [r[0] for r in parsed.select("delivery_day").distinct().collect()]
        stored = spark.read.parquet(target).where(day_in(days)).select(*LINE_KEY)
        parsed = parsed.join(stored, LINE_KEY, "left_anti")
    # Bring each day's rows together, or every task writes a small file for every day.
    grouped = parsed.hint("rebalance", F.col("status"), F.col("delivery_day"))
    grouped.write.mode("append").partitionBy("status", "delivery_day").parquet(target)
    return accepted_rows(spark, target, accepted_columns, grouped.schema)


def with_status(parsed: DataFrame) -> DataFrame:
    """Parsed lines with the two columns that ingest tables are partitioned by."""
    return (parsed.withColumn("status", F.when(F.col("accepted"), "accepted").otherwise("quarantine"))
            .withColumn("delivery_day", delivery_day(F.col("file_name"))).drop("accepted"))


def delivery_day(file_name):
    """Delivery day named in a file name (null when it names none)."""
    return utc_date(delivery_instant(file_name))


def day_in(days: list):
    """Whether a row's ``delivery_day`` is one of ``days``, of which one may be null."""
    known = [d for d in days if d is not None]
    cond = F.col("delivery_day").isin(known) if known else F.lit(False)
    if len(known) < len(days):
        cond = cond | F.col("delivery_day").isNull()
    return cond


def accepted_rows(spark: SparkSession, target: str, columns: list[str], schema: StructType) -> DataFrame:
    """Accepted rows of an ingest table, whose schema a table without rows does not tell."""
    return spark.read.schema(schema).parquet(target).where(F.col("status") == "accepted").select(*columns)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """Rejected lines of an ingest table, each once: file_name, line_no, line, reason."""
    return spark.read.parquet(target).where(F.col("status") == "quarantine") \
        .select(*QUARANTINE_COLUMNS).dropDuplicates(LINE_KEY)


def _ingested(spark: SparkSession, data_dir: str, table: str, parser, columns) -> DataFrame:
    def build():
        ws = Workspace(spark, label=f"ingest-{table}")
        lines = read_table(spark, data_dir, table)
        return ingest_lines(spark, lines, f"{ws.path}/lines", parser, columns)
    key = ("ingest", table, os.path.abspath(data_dir), fingerprint(spark, table_path(data_dir, table)))
    return session_memo(spark, key, build)


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from raw delivery lines; malformed lines are quarantined."""
    return _ingested(spark, data_dir, "rating_lines", parse_rating_lines, ACCEPTED_RATING_COLUMNS)


def ingest_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item id, title and genres from raw catalogue lines; bad lines quarantined."""
    return _ingested(spark, data_dir, "movie_lines", parse_catalogue_lines, ACCEPTED_ITEM_COLUMNS)


def late_lines(accepted: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Accepted rows rated more than ``max_lag_days`` before their delivery day."""
    instant = delivery_instant(F.col("file_name"))
    lag = instant - F.col("ts")
    return (accepted
            .where(lag > F.lit(max_lag_days * SECONDS_PER_DAY))
            .select("file_name", "line_no", "user_id", "item_id", "ts",
                    F.floor(lag / F.lit(SECONDS_PER_DAY)).cast("long").alias("lag_days")))


def late_delivery_lines(spark: SparkSession, data_dir: str,
                        max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Delivered ratings made more than a week before their delivery day."""
    return late_lines(ingest_ratings(spark, data_dir), max_lag_days)


def summarise_deliveries(lines: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Per file: rows, distinct lines, accepted, quarantined, repeated and late lines."""
    parsed = parse_rating_lines(lines)
    lag = delivery_instant(F.col("file_name")) - F.col("ts")
    late = F.col("accepted") & (lag > F.lit(max_lag_days * SECONDS_PER_DAY))
    per_line = parsed.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("accepted").cast("int")).alias("ok"),
        F.max(late.cast("int")).alias("late"))
    return per_line.groupBy("file_name").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("ok").cast("long").alias("accepted"),
        F.sum(1 - F.col("ok")).cast("long").alias("quarantined"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late"))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: lines, accepted, quarantined, repeated and late lines."""
    return summarise_deliveries(read_table(spark, data_dir, "rating_lines"))


def merge_catalogue_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies catalogue with parsed updates applied, the latest line winning."""
    def build():
        ws = Workspace(spark, label="catalogue")
        merged = merge_catalogue(read_table(spark, data_dir, "movies"),
                                 ingest_catalogue(spark, data_dir))
        return ws.write(merged, "catalogue")
    key = ("catalogue", os.path.abspath(data_dir),
           fingerprint(spark, table_path(data_dir, "movies")),
           fingerprint(spark, table_path(data_dir, "movie_lines")))
    return session_memo(spark, key, build)


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each movie's title and genres, with the days it was valid; written as a table."""
    updates = ingest_catalogue(spark, data_dir).withColumn("day", delivery_day(F.col("file_name")))
    versions = catalogue_versions(read_table(spark, data_dir, "movies"), updates)
    return Workspace(spark, label="catalogue-history").write(versions, "versions")


def merge_rating_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history with accepted deliveries upserted, latest rating per pair.

    The table is written first and the list of merged delivery files after it,
    so a run that stopped has merged none of them; ingested lines stay, and
    the next run merges history and lines as if there had been no stop.
    """
    def build():
        ws = Workspace(spark, label="ratings-merge")
        accepted = ingest_ratings(spark, data_dir)
        merged = ws.write(merge_ratings(read_table(spark, data_dir, "ratings"), accepted), "ratings")
        ws.write(accepted.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines")), "merged-files")
        return merged
    key = ("ratings-merge", os.path.abspath(data_dir),
           fingerprint(spark, table_path(data_dir, "ratings")),
           fingerprint(spark, table_path(data_dir, "rating_lines")))
    return session_memo(spark, key, build)


def rating_drift(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Per delivery day: delivered ratings against the history's means of the same items.

    ``history`` holds cleaned ratings (item_id, rating). Each delivered row
    whose item has history is paired with that item's history mean, so
    ``expected_rating`` is what the delivery would average if its raters
    agreed with the history; ``drift`` is the difference. Rows of items
    without history are counted in ``n_new_items`` only. The per-item means
    have one row per item; adaptive execution broadcasts them when small.
    """
    item_means = history.groupBy("item_id").agg(F.avg("rating").alias("_item_mean"))
    paired = accepted.join(item_means, "item_id", "left") \
        .withColumn("delivery_day", delivery_day(F.col("file_name")))
    matched = F.col("_item_mean").isNotNull()
    return (paired.groupBy("delivery_day")
            .agg(F.count_if(matched).alias("n"),
                 F.count_if(~matched).alias("n_new_items"),
                 F.avg(F.when(matched, F.col("rating"))).alias("mean_rating"),
                 F.avg("_item_mean").alias("expected_rating"))
            .withColumn("drift", F.col("mean_rating") - F.col("expected_rating")))


def delivery_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: mean delivered rating against the history's means of the same items."""
    return rating_drift(ingest_ratings(spark, data_dir), load_facts(spark, data_dir))
