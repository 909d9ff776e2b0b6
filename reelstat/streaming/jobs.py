"""Structured Streaming jobs over delivery lines.

Delivery lines (file_name, line_no, line) are read as a stream of Parquet
files. Every job keeps its progress in a checkpoint folder, so a restart goes
on after the last committed file, and stores parsed lines as a plain Parquet
table, rejected ones with a reason.

* rating upsert: storing the lines is all the stream does. The current ratings
  are one aggregate over history and stored lines, which repeated lines do not
  change.
* weekly and per-item aggregates: each micro-batch sums anew the delivery days
  that it brought lines of. Repeated lines are found among their own day's
  lines, so the cost follows the new days and nothing is remembered for ever;
  and a late rating, even months old, still counts in its own week.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import nearest_week
from reelstat.operators.merge import merge_ratings
from reelstat.plans.deliveries import ACCEPTED_RATING_COLUMNS, LINE_KEY, accepted_rows, day_in, delivery_day, with_status
from reelstat.session import fingerprint, path_exists
from reelstat.sources.deliveries import parse_rating_lines
from reelstat.sources.tables import LINES_SCHEMA, read_table, table_path
from reelstat.workspace import Workspace, session_memo

# Name of a partial sum, how to sum a day's lines, and how to merge the days.
Sum = tuple[str, Column, Callable[[str], Column]]
DAYS_PER_BATCH = 4
FILE_LINES = 1_000_000


def read_line_stream(spark: SparkSession, folder: str, pattern: str = "*",
                     files_per_batch: int = 1) -> DataFrame:
    """Stream of delivery lines from the Parquet files in ``folder`` matching ``pattern``, oldest file first."""
    return (spark.readStream.schema(LINES_SCHEMA)
            .option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def land_by_day(lines: DataFrame, folder: str) -> None:
    """Write a table of lines as the files that a stream takes one after another: one delivery day at a time.

    A day has one file for every million lines, however many parts the table
    has, since each file costs the stream a micro-batch. Within a file lines are
    in order of file_name and line_no. Days that are there already are left
    alone, so a landing that stopped can be repeated.
    """
    spark, day = lines.sparkSession, delivery_day(F.col("file_name"))
    days = lines.groupBy(day.alias("day")).count().collect()
    for value, n in sorted(days, key=lambda d: (d[0] is not None, d[0])):
        path = f"{folder}/{value or 'no-day'}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            own = lines.where(day.eqNullSafe(F.lit(value))).repartition(-(-n // FILE_LINES))
            own.sortWithinPartitions(*LINE_KEY).write.mode("append").parquet(path)


def read_delivery_stream(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of the rating lines table in order of delivery, however the table is stored."""
    def build():
        folder = Workspace(spark, label="landing").path
        land_by_day(read_table(spark, data_dir, "rating_lines"), folder)
        return folder
    folder = session_memo(spark, _memo_key(spark, "landing", data_dir, ["rating_lines"]), build)
    return read_line_stream(spark, f"{folder}/*", files_per_batch=files_per_batch)


def _parsed(lines: DataFrame) -> DataFrame:
    return with_status(parse_rating_lines(lines))


def streaming_aggregate(spark: SparkSession, lines: DataFrame, folder: str, key: str, key_expr: Column,
                        sums: list[Sum]) -> DataFrame:
    """Sum accepted lines by ``key`` until the stream has no more; each line counts once.

    ``folder`` gets the parsed ``lines``, the ``sums`` per delivery day and the
    ``checkpoints``. A day's sums are never changed: the latest ones hold, also
    when a restart repeats a micro-batch.
    """
    schema = _parsed(lines).schema

    def take(batch: DataFrame, _: int) -> None:
        _parsed(batch).write.mode("append").partitionBy("status", "delivery_day").parquet(f"{folder}/lines")
        days = [r[0] for r in batch.select(delivery_day(F.col("file_name"))).distinct().collect()]
        if not days:
            return
        stored = accepted_rows(spark, f"{folder}/lines", [*ACCEPTED_RATING_COLUMNS, "delivery_day"], schema)
        by_day = stored.where(day_in(days)).dropDuplicates(LINE_KEY).withColumn(key, key_expr).groupBy("delivery_day", key).agg(
            *[how.alias(name) for name, how, _ in sums])
        by_day.withColumn("_made", F.lit(time.time_ns())).write.mode("append").parquet(f"{folder}/sums")

    lines.writeStream.foreachBatch(take).option("checkpointLocation", f"{folder}/checkpoints").trigger(
        availableNow=True).start().awaitTermination()
    if not path_exists(spark, f"{folder}/sums"):
        empty = spark.createDataFrame([], LINES_SCHEMA)
        return parse_rating_lines(empty).withColumn(key, key_expr).groupBy(key).agg(*[how.alias(name) for name, how, _ in sums])
    made = spark.read.parquet(f"{folder}/sums")
    latest = made.groupBy(F.col("delivery_day").alias("_day")).agg(F.max("_made").alias("_latest"))
    held = made.join(latest, F.col("delivery_day").eqNullSafe(F.col("_day")) & (F.col("_made") == F.col("_latest")))
    return held.groupBy(key).agg(*[merge(name).alias(name) for name, _, merge in sums])


def _count_and_total() -> list[Sum]:
    return [("n", F.count(F.lit(1)), F.sum), ("_sum", F.sum("rating"), F.sum)]


def weekly_mean_stream(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Rating count and mean per nearest-Sunday week of streamed accepted lines."""
    return streaming_aggregate(spark, lines, folder, "rating_week", nearest_week("ts"), _count_and_total()).select(
        "rating_week", F.col("n").cast("long").alias("n"), (F.col("_sum") / F.col("n")).alias("mean_rating"))


def item_counts_stream(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Per-item count, mean rating and latest time of streamed accepted lines."""
    return streaming_aggregate(spark, lines, folder, "item_id", F.col("item_id"),
                               [*_count_and_total(), ("last_ts", F.max("ts"), F.max)]).select(
        "item_id", F.col("n").cast("long").alias("n"), (F.col("_sum") / F.col("n")).alias("mean_rating"), "last_ts")


def upsert_stream(spark: SparkSession, lines: DataFrame, history: DataFrame, folder: str) -> DataFrame:
    """Merge streamed delivery lines into the rating history; return the current ratings.

    Spark's file sink adds every micro-batch's parsed lines to ``folder/lines``
    exactly once, whatever stops and restarts there are.
    """
    parsed = _parsed(lines)
    (parsed.writeStream.format("parquet").partitionBy("status", "delivery_day")
     .option("path", f"{folder}/lines").option("checkpointLocation", f"{folder}/checkpoints")
     .trigger(availableNow=True).start().awaitTermination())
    return merge_ratings(history, accepted_rows(spark, f"{folder}/lines", ACCEPTED_RATING_COLUMNS, parsed.schema))


def _stream_folder(spark: SparkSession, label: str) -> str:
    return Workspace(spark, label=label).path


def _memo_key(spark, name, data_dir, tables):
    return (name, os.path.abspath(data_dir)) + tuple(
        fingerprint(spark, table_path(data_dir, t)) for t in tables)


def stream_weekly_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rating counts and means kept current as delivery lines stream in."""
    def build():
        lines = read_delivery_stream(spark, data_dir, DAYS_PER_BATCH)
        return weekly_mean_stream(spark, lines, _stream_folder(spark, "stream-weekly"))
    return session_memo(spark, _memo_key(spark, "stream-weekly", data_dir, ["rating_lines"]), build)


def stream_item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item delivered rating counts and means kept current as lines stream in."""
    def build():
        lines = read_delivery_stream(spark, data_dir, DAYS_PER_BATCH)
        return item_counts_stream(spark, lines, _stream_folder(spark, "stream-items"))
    return session_memo(spark, _memo_key(spark, "stream-items", data_dir, ["rating_lines"]), build)


def stream_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating history with streamed delivery lines upserted, latest per pair."""
    def build():
        lines = read_delivery_stream(spark, data_dir)
        return upsert_stream(spark, lines, read_table(spark, data_dir, "ratings"),
                             _stream_folder(spark, "stream-upsert"))
    return session_memo(spark, _memo_key(spark, "stream-upsert", data_dir,
                                         ["ratings", "rating_lines"]), build)
