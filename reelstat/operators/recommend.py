"""Recommendations: for every user, the best items that they have not rated.

In an additive model the user's own effect moves all items alike, so one
ranking of the catalogue serves everybody. What is left per user is to find
the first free places in that ranking, which takes one look at the places of
the items they rated and never pairs users with the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.effects import EffectsModel, lookup
from reelstat.operators.joins import send_small
from reelstat.operators.ranking import number_rows
from reelstat.workspace import Workspace

TIE_DIGITS = 9                   # scores that agree to so many decimals are ties


def score_items(model: EffectsModel, items: DataFrame) -> DataFrame:
    """``items`` with ``score``: the sum of their item and genres effects, 0 for one the model lacks."""
    out, score = items, F.lit(0.0)
    for j, stage in enumerate(model.stages):
        if stage.key in ("item_id", "genres"):
            name = f"_{stage.key}_effect"
            out = lookup(out, model.effects(j).select(stage.key, F.col("effect").alias(name)), stage.key, [name])
            score = score + F.coalesce(F.col(name), F.lit(0.0))
    return out.select(*items.columns, score.alias("score"))


def rank_items(items: DataFrame, value: Column, workspace: Workspace) -> DataFrame:
    """``items`` with their ``place`` from 1 by ``value``, largest first; the smaller item_id wins ties."""
    order = F.round(value.cast("double"), TIE_DIGITS)
    ranked = number_rows(items.withColumn("_order", -order), ["_order", "item_id"], workspace, "place")
    return workspace.write(ranked.drop("_order"), "ranked-items")


def first_unrated(users: DataFrame, rated: DataFrame, ranked: DataFrame, n: int) -> DataFrame:
    """Each user's first ``n`` ranked items that they have not rated, fewer where fewer are left.

    ``users`` has one row per user_id, ``rated`` distinct pairs (user_id,
    item_id), and ``ranked`` comes from ``rank_items``. Returns the columns of
    ``users``, ``position`` from 1 and the columns of ``ranked``.

    After the j-th best of a user's rated items, the free places up to j + n are
    among the first n. So each rated item gives the free places between itself
    and the next one, and a user costs as many rows as they rated.
    """
    items = ranked.count()
    # Most lists hold the same few places, whose rows one task would get if lists were sorted by place.
    taken = rated.join(send_small(ranked.select("item_id", "place")), "item_id").select("user_id", "place")
    own = Window.partitionBy("user_id").orderBy("place")
    gaps = (taken.unionByName(users.select("user_id", F.lit(0).cast("long").alias("place")))
            .withColumns({"_before": F.row_number().over(own) - 1, "_next": F.lead("place").over(own)}))
    last = F.least(F.coalesce(F.col("_next") - 1, F.lit(items)), F.col("_before") + n)
    free = (gaps.withColumn("_last", last).where(F.col("place") < F.col("_last"))
            .select("user_id", "_before", F.explode(F.sequence(F.col("place") + 1, F.col("_last"))).alias("place")))
    listed = free.select("user_id", "place", (F.col("place") - F.col("_before")).cast("int").alias("position"))
    listed = listed.join(users.hint("merge"), "user_id") if len(users.columns) > 1 else listed
    return listed.join(send_small(ranked), "place")


def recommend(model: EffectsModel, rated: DataFrame, catalogue: DataFrame, n: int, workspace: Workspace) -> DataFrame:
    """The ``n`` unrated items of ``catalogue`` with the highest predictions, for every user of the model.

    The model has a ``user_id`` stage. A prediction is the mean plus the user,
    item and genres effects; the time of a future rating is unknown, so a
    week effect plays no part. Returns (user_id, position, item_id, title,
    prediction).
    """
    user_stage = [s.key for s in model.stages].index("user_id")
    users = model.effects(user_stage).select("user_id", "effect")
    scored = score_items(model, catalogue.select("item_id", "title", "genres"))
    ranked = rank_items(scored.select("item_id", "title", "score"), F.col("score"), workspace)
    return first_unrated(users, rated.select("user_id", "item_id"), ranked, n).select(
        "user_id", "position", "item_id", "title", (F.lit(model.mu) + F.col("effect") + F.col("score")).alias("prediction"))


def list_quality(lists: DataFrame, relevant: DataFrame, n: int) -> DataFrame:
    """How well lists of ``n`` items meet what users liked: one row of means over users.

    ``lists`` has (user_id, item_id, position), ``relevant`` distinct pairs
    (user_id, item_id). Users are those of ``relevant``; one without a list
    counts with zeros. Returns n_users, precision, recall and ndcg.
    """
    gain = 1 / F.log2(F.col("position") + 1)
    liked = relevant.select("user_id", "item_id").join(lists.select("user_id", "item_id", "position").hint("merge"),
                                                       ["user_id", "item_id"], "left")
    users = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("_relevant"), F.count("position").alias("_hits"),
                                         F.coalesce(F.sum(gain), F.lit(0.0)).alias("_gain"))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.col("_relevant").cast("int"), F.lit(n))), F.lit(0.0),
                       lambda total, i: total + 1 / F.log2(i + 1))
    return users.agg(F.count(F.lit(1)).alias("n_users"), F.avg(F.col("_hits") / n).alias("precision"),
                     F.avg(F.col("_hits") / F.col("_relevant")).alias("recall"), F.avg(F.col("_gain") / best).alias("ndcg"))
