"""From raw tables to the written facts, split labels and feature table.

``prepare(spark, data_dir)`` runs, once per session and input:

1. cleaned ratings (one per user and item, latest time) - written;
2. the outer holdout (salt ``1:outer``, p = 0.1) with coverage repair, which
   labels validation rows - only the held-out rows are written, the others are
   the ratings beyond the cut;
3. a table of everything that depends on the item alone: title, genres,
   release year, and popularity counted on the development (train and test)
   rows - written;
4. the inner holdout of the rest (salt ``1:inner``, p = 0.5), which labels
   test rows - written once, partitioned by split so readers of one split
   prune the others.

Stored per rating are ids, rating, time, labels and the genres that models
group by. Times of other kinds are worked out when read, and the item's other
features are joined for the jobs that need them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.cleaning import FACT_COLUMNS, RATING_COLUMNS, clean_ratings, enrich
from reelstat.operators.features import FEATURE_COLUMNS, item_features, rating_times
from reelstat.operators.joins import send_small
from reelstat.operators.split import check_coverage, hash_column, hash_head, holdout_flag, repair_coverage
from reelstat.session import fingerprint, small_tasks
from reelstat.sources.tables import read_table, table_path
from reelstat.workspace import Workspace, session_memo

KEYS = ["user_id", "item_id"]
OUTER_SALT, OUTER_P = "1:outer", "0.1"
INNER_SALT, INNER_P = "1:inner", "0.5"
DEV_SPLITS = ("train", "test")
OUTER_HEAD, INNER_HEAD = "_outer_head", "_inner_head"
ROW_COLUMNS = ["user_id", "item_id", "rating", "ts", "genres", "rated_at", "rating_week"]


def split_levels(ratings: DataFrame, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """(labelled ratings, development rows) of the two holdout levels.

    ``ratings`` come from ``load_ratings``, with the heads of both hashes. The
    development rows (train and test together) are known after the outer
    level: work that needs only them need not run the inner holdout.

    Diagnostics: ``outer_held`` / ``inner_held`` (held out before repair) and
    ``outer_reason`` / ``inner_reason`` ('user', 'item', 'both' when moved
    back, else null). Validation rows have null inner columns.
    """
    level1 = holdout_flag(ratings, "rating", KEYS, OUTER_SALT, OUTER_P, "outer_held", head_col=OUTER_HEAD)
    remainder, held = check_coverage(level1, "outer_held", "outer_reason")
    held = workspace.write(held, "outer-held")
    validation = (held.where(F.col("outer_reason").isNull()).drop(INNER_HEAD)
                  .withColumn("inner_held", F.lit(None).cast("boolean"))
                  .withColumn("inner_reason", F.lit(None).cast("string"))
                  .withColumn("split", F.lit("validation")))
    rest = remainder.unionByName(held.where(F.col("outer_reason").isNotNull()))
    level2 = holdout_flag(rest, "rating", KEYS, INNER_SALT, INNER_P, "inner_held", head_col=INNER_HEAD)
    level2 = repair_coverage(level2, "inner_held", "inner_reason")
    level2 = level2.withColumn(
        "split", F.when(F.col("inner_held") & F.col("inner_reason").isNull(), "test")
        .otherwise("train"))
    return level2.unionByName(validation), rest.select(*RATING_COLUMNS)


@dataclass
class Prepared:
    """Written tables of one input folder."""
    features: DataFrame          # every row: ids, rating, times, genres, diagnostics, split
    items: DataFrame             # one row per item, with its features
    workspace: Workspace

    def split_rows(self, *splits: str) -> DataFrame:
        return self.features.where(F.col("split").isin(*splits))

    def with_items(self, rows: DataFrame) -> DataFrame:
        """``rows`` with all that depends on their item."""
        return rows.join(send_small(self.items.drop("genres")), "item_id", "left")

    @property
    def dev(self) -> DataFrame:
        return self.split_rows(*DEV_SPLITS).select(*ROW_COLUMNS)

    @property
    def dev_features(self) -> DataFrame:
        return self.with_items(self.dev).select(*FEATURE_COLUMNS)

    @property
    def train(self) -> DataFrame:
        return self.split_rows("train").select(*ROW_COLUMNS)

    @property
    def test(self) -> DataFrame:
        return self.split_rows("test").select(*ROW_COLUMNS)

    @property
    def validation(self) -> DataFrame:
        return self.split_rows("validation").select(*ROW_COLUMNS)

    @property
    def labelled(self) -> DataFrame:
        return self.with_items(self.features).select(*FACT_COLUMNS, "split")


def _inputs_key(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> tuple:
    return tuple(fingerprint(spark, table_path(data_dir, n)) for n in names)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings of ``data_dir``, written once per session.

    The written table also stores the heads of each row's holdout hashes, which
    the split reads instead of recomputing.
    """
    def build():
        ratings = read_table(spark, data_dir, "ratings")
        heads = {name: hash_head(hash_column(salt, KEYS)) for name, salt in ((OUTER_HEAD, OUTER_SALT), (INNER_HEAD, INNER_SALT))}
        # Nearly every pair is rated once, so a task holds all that it is given while it looks for repeats.
        with small_tasks(spark, ratings.count()):
            return Workspace(spark, label="ratings").write(clean_ratings(ratings).withColumns(heads), "ratings")
    return session_memo(spark, ("ratings", os.path.abspath(data_dir)) + _inputs_key(spark, data_dir, ("ratings",)), build)


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings with their item's title and genres."""
    return enrich(load_ratings(spark, data_dir).select(*RATING_COLUMNS), read_table(spark, data_dir, "movies"))


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """Split and features of ``data_dir``, written once per session."""
    def build():
        ws, ratings = Workspace(spark, label="prepare"), load_ratings(spark, data_dir)
        # Tasks sort their ratings, by user to check the coverage and by split to write them.
        with small_tasks(spark, ratings.count()):
            labelled, dev_rows = split_levels(ratings, ws)
            items = ws.write(item_features(read_table(spark, data_dir, "movies"), dev_rows), "items")
            features = labelled.join(send_small(items.select("item_id", "genres")), "item_id", "left")
            return Prepared(rating_times(ws.write(features, "features", partition_by=["split"])), items, ws)
    key = ("prepare", os.path.abspath(data_dir)) + _inputs_key(spark, data_dir, ("ratings", "movies"))
    return session_memo(spark, key, build)
