"""Backtests: a model refitted for each of many periods, all of them in one go.

Between two periods most training rows stay the same. Each row therefore says
from which period until which it holds, and every stage of the model sums the
residuals of all periods in one pass, one column for each. Rows are sent to
their user before they get these columns, so what is shuffled does not grow
with the number of periods.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.effects import MANY, Stage, lookup
from reelstat.workspace import Workspace

PERIODS_PER_PASS = 16
BROADCAST_ROWS = 1_000_000
PAIR = ["user_id", "item_id"]


def rating_versions(history: DataFrame, delivered: DataFrame, periods: int) -> DataFrame:
    """The rating table as it stood before each period, as rows with a time of validity.

    ``history`` has one row per user and item; ``delivered`` rows came in
    period ``period`` (from 0), named by file_name and line_no. Returns
    (user_id, item_id, rating, ts, since, until): the row belongs to the
    table of period p if since <= p < until. A pair holds the row with the
    greatest ts; at equal ts a delivered row wins over history, and the
    greater file_name, then line_no, wins among delivered ones.
    """
    best = delivered.groupBy(*PAIR, "period").agg(F.max(F.struct("ts", "file_name", "line_no", "rating")).alias("_row"))
    own = Window.partitionBy(*PAIR).orderBy("period")
    best = best.withColumn("_best", F.max("_row").over(own)).withColumn("_last", F.lag("_best").over(own))
    best = best.where(~F.col("_best").eqNullSafe(F.col("_last"))).select(
        *PAIR, "_best.rating", "_best.ts", (F.col("period") + 1).alias("since"),
        F.coalesce(F.lead("period").over(own) + 1, F.lit(periods)).alias("until"))
    old = history.join(best.select(*PAIR).distinct(), PAIR).select(*PAIR, F.col("ts").alias("_old"))
    newer = best.join(old, PAIR, "left").where(F.col("_old").isNull() | (F.col("ts") >= F.col("_old"))).drop("_old")
    replaced = newer.groupBy(*PAIR).agg(F.min("since").alias("_replaced"))
    kept = history.join(replaced, PAIR, "left").select(
        *PAIR, "rating", "ts", F.lit(0).alias("since"), F.coalesce("_replaced", F.lit(periods)).alias("until"))
    return kept.unionByName(newer)


@dataclass
class PeriodFits:
    """Fits of the periods from ``first`` on: means, numbers of training rows, and effects as arrays over periods."""
    first: int
    means: list[float]
    sizes: list[int]
    stages: list[Stage]
    tables: list[DataFrame]

    def of_period(self, values: Column) -> Column:
        return F.get(values, F.col("period") - self.first)

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` of these periods with ``prediction``, ``mean`` and, per stage, ``new_<key>``."""
        mean = self.of_period(F.array(*map(F.lit, self.means)))
        out, prediction = rows.where(F.col("period").between(self.first, self.first + len(self.means) - 1)), mean
        for stage, table in zip(self.stages, self.tables, strict=True):
            out = lookup(out, table, stage.key, ["_effects"])
            out = out.withColumn(f"_effect_{stage.key}", self.of_period(F.col("_effects"))).drop("_effects")
            prediction = prediction + F.coalesce(F.col(f"_effect_{stage.key}"), F.lit(0.0))
        flags = {f"new_{s.key}": F.col(f"_effect_{s.key}").isNull() for s in self.stages}
        return out.withColumns({"prediction": prediction, "mean": mean, **flags}).drop(*[f"_effect_{s.key}" for s in self.stages])


def _less_effects(stage: Stage, table: DataFrame, periods: range) -> Callable[[DataFrame], DataFrame]:
    """Takes a stage's effects from the residuals ``_r{p}`` of each period."""
    own = Window.partitionBy(stage.key)
    small = stage.key != MANY and table.count() <= BROADCAST_ROWS

    def step(left: DataFrame) -> DataFrame:
        if stage.key == MANY:
            return left.withColumns({f"_r{p}": F.col(f"_r{p}") - F.sum(f"_r{p}").over(own) / (F.count(f"_r{p}").over(own) + stage.penalty)
                                     for p in periods})
        left = lookup(left, table, stage.key, ["_effects"], small)
        return left.withColumns({f"_r{p}": F.col(f"_r{p}") - F.get("_effects", F.lit(i)) for i, p in enumerate(periods)}).drop("_effects")
    return step


def fit_periods(rows: DataFrame, stages: list[Stage], first: int, last: int, workspace: Workspace) -> PeriodFits:
    """Fit the additive effects of each period from ``first`` to ``last`` on the rows valid then.

    ``rows`` has the stages' keys, ``rating``, ``since`` and ``until``. The
    result equals that of fitting each period's rows on their own.
    """
    periods = range(first, last + 1)
    valid = {p: (F.col("since") <= p) & (F.col("until") > p) for p in periods}
    seen = rows.agg(*[F.avg(F.when(v, F.col("rating"))).alias(f"m{p}") for p, v in valid.items()],
                    *[F.count_if(v).alias(f"n{p}") for p, v in valid.items()]).first()
    means = [seen[f"m{p}"] or 0.0 for p in periods]
    keys = sorted({s.key for s in stages})
    short = rows.select(*keys, "rating", "since", "until")
    steps = [lambda df: df.select(*keys, *[
        F.when(v, F.col("rating") - mean).alias(f"_r{p}") for (p, v), mean in zip(valid.items(), means, strict=True)])]
    left, tables = steps[0](short), []
    for stage in stages:
        if stage.key == MANY:
            left = reduce(lambda df, step: step(df), steps, short.repartition(MANY))
        # A key without rows in a period has a null sum, and so no effect there.
        effects = F.array(*[F.sum(f"_r{p}") / (F.count(f"_r{p}") + stage.penalty) for p in periods])
        tables.append(workspace.write(left.groupBy(stage.key).agg(effects.alias("_effects")), f"effects-{stage.label}"))
        if stage is not stages[-1]:
            steps.append(_less_effects(stage, tables[-1], periods))
            left = steps[-1](left)
    return PeriodFits(first, means, [seen[f"n{p}"] for p in periods], stages, tables)


def backtest(rows: DataFrame, tested: DataFrame, stages: list[Stage], periods: int, workspace: Workspace) -> DataFrame:
    """Predict each period's ``tested`` rows with the model of the rows valid then.

    Per ``period`` with tested rows: ``n_train``, ``n_rows``, ``n_cold`` (user
    or item not in training), ``rmse`` and ``baseline_rmse`` (of the mean
    training rating).
    """
    def error(prediction: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("rating") - F.col(prediction), 2)))

    out = None
    for first in range(0, periods, PERIODS_PER_PASS):
        fits = fit_periods(rows, stages, first, min(first + PERIODS_PER_PASS, periods) - 1, workspace)
        found = fits.predict(tested).groupBy("period").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("new_user_id") | F.col("new_item_id")).alias("n_cold"),
            error("prediction").alias("rmse"), error("mean").alias("baseline_rmse"))
        n_train = fits.of_period(F.array(*map(F.lit, fits.sizes))).cast("long")
        found = found.select("period", n_train.alias("n_train"), "n_rows", "n_cold", "rmse", "baseline_rmse")
        out = found if out is None else out.unionByName(found)
    return out
