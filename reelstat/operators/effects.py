"""Regularised additive-effects rating models.

A model is an ordered list of stages (key, penalty). Fitting is one forward
pass over the training rows::

    mu       = mean rating
    b_j(v)   = sum(rating - mu - b_1 - ... - b_(j-1)) / (count + penalty_j)
               over training rows whose key_j is v (a null key is a value)
    predict  = mu + b_1 + ... + b_m   (a key unseen in training adds 0)

This is not joint least squares: earlier effects are never revisited.

Each stage is one partial aggregate on its key, materialised as a small
table, and one left join back onto the running residual. A *grid* of penalty
vectors is fitted in the same pass: every grid point gets its own residual
and effect column, so a whole tuning curve costs one fit.

Users are about as many as ratings, so their stage joins nothing: plain rating
rows are brought together by user, and only there get their residuals, which
a window sums. So no column per grid point is ever sent with a rating.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import utc_date
from reelstat.operators.joins import BROADCAST_ROWS
from reelstat.workspace import Workspace


@dataclass(frozen=True)
class Stage:
    """One effect: its key column, its penalty and the name it is reported under."""
    key: str
    penalty: float = 0.0
    name: str | None = None

    @property
    def label(self) -> str:
        return self.name or self.key


MANY = "user_id"                 # the key with about as many values as there are rows


def lookup(df: DataFrame, table: DataFrame, key: str, columns: list[str], small: bool = False) -> DataFrame:
    """Left join ``table``'s ``columns`` onto ``df`` by null-safe equality on ``key``.

    A ``small`` table is sent to all tasks; one of users never is, as each copy passes the driver's memory.
    """
    right = table.select(F.col(key).alias("_lookup_key"), *columns)
    right = F.broadcast(right) if small else right.hint("merge") if key == MANY else right
    return df.join(right, df[key].eqNullSafe(right["_lookup_key"]), "left").drop("_lookup_key")


def _b(j: int, g: int) -> str:
    return f"_b{j}_{g}"


@dataclass
class GridFit:
    """Result of fitting every penalty vector of a grid in one pass."""
    keys: list[str]
    penalties: list[tuple[float, ...]]
    mu: float
    n_train: int
    tables: list[DataFrame] = field(default_factory=list)   # key, n, _b{j}_{g}...
    joint: int = 0                                          # last stages that need no row of their own

    def is_small(self, j: int) -> bool:
        return self.keys[j] != MANY and self.tables[j].count() <= BROADCAST_ROWS

    def score(self, df: DataFrame, flag_keys: tuple[str, ...] = ()) -> DataFrame:
        """``df`` plus ``_pred_{g}`` per grid point and ``unseen``.

        Each of ``flag_keys`` also gets a column ``new_<key>``: whether its
        stage has no effect for the row.
        """
        out = df
        seen = []
        for j, (key, table) in enumerate(zip(self.keys, self.tables)):
            cols = [_b(j, g) for g in range(len(self.penalties))]
            marker = f"_seen{j}"
            out = lookup(out, table.withColumn(marker, F.lit(True)), key, cols + [marker], self.is_small(j))
            seen.append(F.col(marker).isNull())
        for g in range(len(self.penalties)):
            pred = F.lit(self.mu)
            for j in range(len(self.keys)):
                pred = pred + F.coalesce(F.col(_b(j, g)), F.lit(0.0))
            out = out.withColumn(f"_pred_{g}", pred)
        unseen = F.lit(False)
        for flag in seen:
            unseen = unseen | flag
        drop = [_b(j, g) for j in range(len(self.keys)) for g in range(len(self.penalties))]
        drop += [f"_seen{j}" for j in range(len(self.keys))]
        flags = {f"new_{key}": seen[self.keys.index(key)] for key in flag_keys}
        return out.withColumns({"unseen": unseen, **flags}).drop(*drop)

    def errors(self, df: DataFrame, label: str = "rating") -> list[dict]:
        """RMSE, row count and unseen count on ``df`` for every grid point."""
        return self.errors_after(df, [len(self.keys)], label)[len(self.keys)]

    def errors_after(self, df: DataFrame, lengths: list[int], label: str = "rating") -> dict[int, list[dict]]:
        """The same for the models made of the first stages only, for each number of stages in ``lengths``.

        Rows are joined with the stages that are fitted row by row, and then
        summed by the keys of the joint ones: number, sum and sum of squares of
        the residuals tell the error whatever effects are still to come.
        """
        whole, grid = len(self.keys) - self.joint, range(len(self.penalties))
        if min(lengths) < whole:
            raise ValueError("only joint stages can be left out")
        out, unseen = df.select(*set(self.keys), label), F.lit(False)
        left = [F.col(label) - F.lit(self.mu) for _ in grid]
        # Users first, while the rows that are sent to them are short.
        for j in sorted(range(whole), key=lambda j: self.keys[j] != MANY):
            out = lookup(out, self.tables[j], self.keys[j], [_b(j, g) for g in grid], self.is_small(j))
        for j in range(whole):
            unseen = unseen | F.col(_b(j, 0)).isNull()
            left = [x - F.coalesce(F.col(_b(j, g)), F.lit(0.0)) for g, x in enumerate(left)]
        out = out.select(*self.keys[whole:], unseen.cast("long").alias("_u"), *[x.alias(f"_e{g}") for g, x in enumerate(left)])
        out = out.groupBy(*self.keys[whole:]).agg(
            F.count(F.lit(1)).alias("_n"), F.sum("_u").alias("_u"), *[F.sum(f"_e{g}").alias(f"_s{g}") for g in grid],
            *[F.sum(F.col(f"_e{g}") * F.col(f"_e{g}")).alias(f"_q{g}") for g in grid])
        sums = [F.sum("_n").alias("n")]
        for j in range(whole, len(self.keys) + 1):
            if j in lengths:
                out = out.withColumns({f"_u_{j}": F.col("_u"), **{f"_q_{j}_{g}": F.col(f"_q{g}") for g in grid}})
                sums += [F.sum(f"_u_{j}").alias(f"u{j}"), *[F.sum(f"_q_{j}_{g}").alias(f"q{j}_{g}") for g in grid]]
            if j < len(self.keys):
                out = lookup(out, self.tables[j], self.keys[j], [_b(j, g) for g in grid])
                out = out.withColumns({"_u": F.when(F.col(_b(j, 0)).isNull(), F.col("_n")).otherwise(F.col("_u")),
                                       **{_b(j, g): F.coalesce(F.col(_b(j, g)), F.lit(0.0)) for g in grid}})
                out = out.withColumns({**{f"_q{g}": squares_less(F.col(_b(j, g)), "_n", f"_s{g}", f"_q{g}") for g in grid},
                                       **{f"_s{g}": F.col(f"_s{g}") - F.col(_b(j, g)) * F.col("_n") for g in grid}})
        row = out.agg(*sums).first()
        n = row["n"] or 0
        return {j: [{"penalties": p, "rmse": (max(row[f"q{j}_{g}"], 0.0) / n) ** 0.5 if n else None, "n_rows": n,
                     "n_unseen": row[f"u{j}"] or 0} for g, p in enumerate(self.penalties)] for j in lengths}


def squares_less(b: Column, n: str, s: str, q: str) -> Column:
    """Sum of squares after taking ``b`` from each of ``n`` numbers with sum ``s`` and sum of squares ``q``."""
    return F.col(q) - 2 * b * F.col(s) + b * b * F.col(n)


def _prefix_classes(penalties: list[tuple[float, ...]], length: int) -> list[int]:
    """For each grid point, the first grid point with the same first ``length`` penalties."""
    first: dict = {}
    return [first.setdefault(tuple(p[:length]), g) for g, p in enumerate(penalties)]


def _less_effects(fit: GridFit, j: int, residual_of: dict[int, int], done: list[int]) -> Callable[[DataFrame], DataFrame]:
    """Takes the effects of stage ``j`` from the residuals: ``_r{g}`` becomes that of ``residual_of[g]`` less its effect."""
    key, table = fit.keys[j], fit.tables[j]
    small = fit.is_small(j)

    def step(rows: DataFrame) -> DataFrame:
        if key == MANY:
            own = Window.partitionBy(key)
            effects = {g: F.sum(f"_r{r}").over(own) / (F.sum("_n").over(own) + fit.penalties[g][j]) for g, r in residual_of.items()}
            rows = rows.withColumns({_b(j, g): b for g, b in effects.items()})
        else:
            rows = lookup(rows, table, key, [_b(j, g) for g in residual_of], small)
        left = {f"_r{g}": F.col(f"_r{r}") - F.coalesce(F.col(_b(j, g)), F.lit(0.0)) * F.col("_n") for g, r in residual_of.items()}
        return rows.withColumns(left).drop(*[_b(j, g) for g in residual_of], *[f"_r{g}" for g in done])
    return step


def fit_grid(train: DataFrame, keys: list[str], penalties: list[tuple[float, ...]],
             label: str = "rating", workspace: Workspace | None = None, joint: int = 0) -> GridFit:
    """Fit the stages ``keys`` once for every penalty vector in ``penalties``.

    The last ``joint`` stages are fitted, and later scored, from one table of
    sums per combination of their keys instead of the rows. That saves the
    joins of the large stages before them, if such combinations are few.

    With a ``workspace`` each effect table is written and read back, which
    keeps later stages' plans short and lets the tables outlive the job.
    """
    if not penalties:
        raise ValueError("need at least one penalty vector")
    for p in penalties:
        if len(p) != len(keys):
            raise ValueError("each penalty vector needs one value per stage")
    stats = train.agg(F.avg(label).alias("mu"), F.count(F.lit(1)).alias("n")).first()
    mu = float(stats["mu"]) if stats["mu"] is not None else 0.0
    fit = GridFit(list(keys), [tuple(float(x) for x in p) for p in penalties], mu, int(stats["n"]), joint=joint)
    grid = range(len(penalties))
    # Grid points whose penalties agree on the stages fitted so far share
    # their residual: sums over the training rows are taken once per
    # distinct penalty prefix, and each grid point's effects are divided out
    # on the small effect table.
    res_of = _prefix_classes(fit.penalties, 0)
    steps = [lambda rows: rows.withColumns({"_r0": F.col(label) - F.lit(mu), "_n": F.lit(1).cast("long")})]
    rows = train.select(*sorted(set(keys)), label)
    cur = steps[0](rows)
    for j, key in enumerate(keys):
        if key == MANY and j < len(keys) - joint:
            cur = reduce(lambda df, step: step(df), steps, rows.repartition(key))
        reps = sorted(set(res_of))
        if joint and j == len(keys) - joint:
            cur = cur.groupBy(*keys[j:]).agg(*[F.sum(c).alias(c) for c in ("_n", *(f"_r{g}" for g in reps))])
            cur = workspace.write(cur, "joint-sums") if workspace is not None else cur
        agg = cur.groupBy(key).agg(F.sum("_n").alias("n"),
                                   *[F.sum(f"_r{g}").alias(f"_s{g}") for g in reps])
        table = agg.select(key, "n", *[
            (F.col(f"_s{res_of[g]}") / (F.col("n") + F.lit(fit.penalties[g][j]))).alias(_b(j, g))
            for g in grid])
        if workspace is not None:
            table = workspace.write(table, f"effect-{j}-{key}")
        fit.tables.append(table)
        if j + 1 < len(keys):
            eff_of = _prefix_classes(fit.penalties, j + 1)
            nxt = sorted(set(eff_of))
            step = _less_effects(fit, j, {g: res_of[g] for g in nxt}, [g for g in reps if g not in nxt])
            steps.append(step)
            cur = step(cur)
            res_of = eff_of
    return fit


class AdditiveEffects:
    """Estimator: ``AdditiveEffects(stages).fit(train)`` gives an ``EffectsModel``. ``joint`` is that of ``fit_grid``."""

    def __init__(self, stages: list[Stage], label: str = "rating", joint: int = 0):
        self.stages = list(stages)
        self.label = label
        self.joint = joint

    def fit(self, train: DataFrame, workspace: Workspace | None = None) -> "EffectsModel":
        grid = fit_grid(train, [s.key for s in self.stages],
                        [tuple(s.penalty for s in self.stages)], self.label, workspace, self.joint)
        return EffectsModel(self.stages, grid, self.label)


class EffectsModel:
    """A fitted mean and one effect table per stage (key, n, effect)."""

    def __init__(self, stages: list[Stage], grid: GridFit, label: str = "rating"):
        self.stages = stages
        self._grid = grid
        self.label = label

    @property
    def mu(self) -> float:
        return self._grid.mu

    @property
    def n_train(self) -> int:
        return self._grid.n_train

    def effects(self, j: int) -> DataFrame:
        """Effect table of stage ``j``: key, n, effect."""
        key = self.stages[j].key
        return self._grid.tables[j].select(key, "n", F.col(_b(j, 0)).alias("effect"))

    def transform(self, df: DataFrame, on_unseen: str = "zero", flag_keys: tuple[str, ...] = ()) -> DataFrame:
        """``df`` plus ``prediction`` and ``unseen``.

        ``on_unseen='zero'`` adds no effect for a key absent from training;
        ``'null'`` makes such a row's prediction null. ``flag_keys`` adds
        ``new_<key>`` for the stages on these keys: whether training lacked the row's key.
        """
        scored = self._grid.score(df, flag_keys).withColumnRenamed("_pred_0", "prediction")
        if on_unseen == "null":
            scored = scored.withColumn(
                "prediction", F.when(~F.col("unseen"), F.col("prediction")))
        elif on_unseen != "zero":
            raise ValueError("on_unseen must be 'zero' or 'null'")
        return scored

    def evaluate(self, df: DataFrame) -> dict:
        """RMSE, rows and rows with an unseen key on ``df``."""
        return self._grid.errors(df, self.label)[0]

    def effect_rows(self) -> DataFrame:
        """All effects as (stage, key, n, effect), plus a 'mean' row."""
        spark = self._grid.tables[0].sparkSession if self._grid.tables else None
        parts = []
        for j, stage in enumerate(self.stages):
            t = self.effects(j)
            dtype = dict(t.dtypes)[stage.key]
            key_text = (utc_date(F.unix_seconds(stage.key)).cast("string") if dtype.startswith("timestamp")
                        else F.col(stage.key).cast("string"))
            parts.append(t.select(F.lit(stage.label).alias("stage"), key_text.alias("key"),
                                  F.col("n").cast("long").alias("n"),
                                  F.col("effect").cast("double").alias("effect")))
        mean = spark.createDataFrame([("mean", None, self.n_train, self.mu)],
                                     "stage string, key string, n bigint, effect double")
        out = mean
        for p in parts:
            out = out.unionByName(p)
        return out


    def save(self, path: str) -> None:
        """Write the model to ``path``, a folder that holds no model yet.

        The description is written last, so a save that was stopped cannot
        be loaded as a model with effects missing.
        """
        for j in range(len(self.stages)):
            self.effects(j).write.mode("errorifexists").parquet(f"{path}/effects-{j}")
        about = {"label": self.label, "mu": self.mu, "n_train": self.n_train,
                 "stages": [asdict(s) for s in self.stages]}
        (SparkSession.active().createDataFrame([(json.dumps(about),)], "value string").coalesce(1)
         .write.mode("errorifexists").text(f"{path}/model"))


def load_model(spark: SparkSession, path: str) -> EffectsModel:
    """The model that ``EffectsModel.save`` wrote to ``path``."""
    about = json.loads(spark.read.text(f"{path}/model").first()[0])
    stages = [Stage(**s) for s in about["stages"]]
    tables = [spark.read.parquet(f"{path}/effects-{j}").withColumnRenamed("effect", _b(j, 0))
              for j in range(len(stages))]
    grid = GridFit([s.key for s in stages], [tuple(s.penalty for s in stages)], about["mu"], about["n_train"], tables)
    return EffectsModel(stages, grid, about["label"])


MOMENTS = ["_n", "_s", "_test_n", "_test_s", "_test_q"]


def moments(rows: DataFrame, *keys: str, label: str = "rating") -> DataFrame:
    """All that unregularised effects and their errors need of the ratings, per combination of ``keys``.

    ``rows`` has a column ``split``. Returns number and sum of the train
    ratings (``_n``, ``_s``) and number, sum and sum of squares of the test ones.
    """
    train, test = (F.when(F.col("split") == split, F.col(label).cast("double")) for split in ("train", "test"))
    sums = [F.count(train), F.sum(train), F.count(test), F.sum(test), F.sum(test * test)]
    return rows.groupBy(*keys).agg(*[F.coalesce(x, F.lit(0)).alias(name) for x, name in zip(sums, MOMENTS, strict=True)])


def _scores() -> list[Column]:
    return [F.sqrt(F.greatest(F.sum("_test_q"), F.lit(0.0)) / F.nullif(F.sum("_test_n"), F.lit(0))).alias("rmse"),
            F.coalesce(F.sum("_test_n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("_unseen"), F.col("_test_n"))), F.lit(0)).alias("n_unseen")]


def _take_out(table: DataFrame, b: Column) -> DataFrame:
    """The moments of what is left of the ratings after ``b``."""
    return table.withColumns({"_test_q": squares_less(b, "_test_n", "_test_s", "_test_q"),
                              "_test_s": F.col("_test_s") - b * F.col("_test_n"), "_s": F.col("_s") - b * F.col("_n")})


def score_single_effects(values: DataFrame, mu: float) -> DataFrame:
    """Scores of several models of the mean plus one effect each, in one pass.

    ``values`` holds moments by ``model`` and ``value``, the key's value as
    text; a value may have several rows. Returns model, rmse, n_rows, n_unseen.
    """
    table = _take_out(values.groupBy("model", "value").agg(*[F.sum(c).alias(c) for c in MOMENTS]), F.lit(mu))
    effect = F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).otherwise(0.0)
    table = table.withColumns({"_unseen": F.col("_n") == 0, "_b": effect})
    return _take_out(table, F.col("_b")).groupBy("model").agg(*_scores())


def score_stacked_effects(table: DataFrame, mu: float, keys: list[str]) -> DataFrame:
    """Score effects of ``keys`` fitted one after another, where all of them depend on the key of ``table``.

    ``table`` holds moments, say per item, with the item's ``keys``. No rating
    is read again. Returns one row: rmse, n_rows, n_unseen.
    """
    table = _take_out(table, F.lit(mu)).withColumn("_unseen", F.lit(False))
    for key in keys:
        effects = table.where("_n > 0").groupBy(key).agg((F.sum("_s") / F.sum("_n")).alias("_b"))
        table = lookup(table, effects, key, ["_b"]).withColumn("_unseen", F.col("_unseen") | F.col("_b").isNull())
        table = _take_out(table, F.coalesce(F.col("_b"), F.lit(0.0))).drop("_b")
    return table.agg(*_scores())


def score_grid(rows: DataFrame, table: DataFrame, mu: float, keys: list[str], penalties: list[tuple[float, ...]],
               lengths: list[int], workspace: Workspace, label: str = "rating") -> dict[int, list[dict]]:
    """Test errors for every penalty vector, of the models made of the first stages, for each number in ``lengths``.

    The first of ``keys`` has few values, the second is that of users, and
    combinations of the others are few. ``rows`` has a column ``split``;
    ``table`` holds their moments per first key, and whatever of the other
    keys depends on it. No effects are kept, so each user's train and test
    ratings are brought together once, which is all that is sent of them.
    """
    first, many, *rest = keys
    grid, n_first = range(len(penalties)), F.col("_n")
    columns = [c for c in rest if c in table.columns]
    effects = table.select(first, *columns, *[
        F.when(n_first > 0, (F.col("_s") - F.lit(mu) * n_first) / (n_first + F.lit(float(p[0])))).alias(_b(0, g)) for g, p in enumerate(penalties)])
    own, train = Window.partitionBy(many), F.col("split") == "train"
    out = rows.select(first, many, *[c for c in rest if c not in columns], label, train.alias("_train")).repartition(many)
    # Counting sorts the ratings by user while they are short; looking up effects keeps that order.
    out = out.withColumn("_known", F.count(F.when(F.col("_train"), 1)).over(own))
    out = lookup(out, effects, first, [*columns, *[_b(0, g) for g in grid]], table.count() <= BROADCAST_ROWS)
    out = out.withColumns({f"_r{g}": F.col(label) - F.lit(mu) - F.coalesce(F.col(_b(0, g)), F.lit(0.0)) for g in grid})
    known = F.col("_known")
    effect = {g: F.try_divide(F.sum(F.when(F.col("_train"), F.col(f"_r{g}"))).over(own), known + F.lit(float(penalties[g][1]))) for g in grid}
    out = out.withColumns({"_new": F.col(_b(0, 0)).isNull() | (known == 0), **{f"_e{g}": F.coalesce(b, F.lit(0.0)) for g, b in effect.items()}})
    left = {g: F.col(f"_r{g}") - F.col(f"_e{g}") for g in grid}

    def total(x: Column, of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, x)), F.lit(0.0))
    is_train, is_test = F.col("_train"), ~F.col("_train")
    sums = out.groupBy(*rest).agg(
        F.count_if(is_train).alias("_n"), F.count_if(is_test).alias("_test_n"), F.count_if(is_test & F.col("_new")).alias("_test_new"),
        *[x.alias(f"{name}{g}") for g, e in left.items() for name, x in (
            ("_s", total(e, is_train)), ("_test_s", total(e, is_test)), ("_test_q", total(e * e, is_test)))])
    sums = workspace.write(sums, "joint-sums")
    points = F.array(*[F.struct(F.lit(g).alias("_g"), *[F.col(f"{c}{g}").alias(c) for c in ("_s", "_test_s", "_test_q")]) for g in grid])
    sums = sums.select(*rest, "_n", "_test_n", "_test_new", F.inline(points))
    found = {}
    for j in range(2, len(keys) + 1):
        if j in lengths:
            errors = {r["_g"]: r for r in sums.groupBy("_g").agg(*[F.sum(c).alias(c) for c in ("_test_q", "_test_n", "_test_new")]).collect()}
            found[j] = [{"rmse": (max(r["_test_q"], 0.0) / r["_test_n"]) ** 0.5 if r and r["_test_n"] else None,
                         "n_rows": r["_test_n"] if r else 0, "n_unseen": r["_test_new"] if r else 0} for r in map(errors.get, grid)]
        if j < len(keys):
            penalty = F.get(F.array(*[F.lit(float(p[j])) for p in penalties]), F.col("_g"))
            b = sums.where("_n > 0").groupBy("_g", F.col(keys[j]).alias("_key")).agg(F.sum("_s").alias("_of"), F.sum("_n").alias("_by"))
            b = b.select(F.col("_g").alias("_point"), "_key", (F.col("_of") / (F.col("_by") + penalty)).alias("_b"))
            sums = sums.join(F.broadcast(b), (F.col("_g") == F.col("_point")) & F.col(keys[j]).eqNullSafe(F.col("_key")), "left").withColumn(
                "_test_new", F.when(F.col("_b").isNull(), F.col("_test_n")).otherwise(F.col("_test_new")))
            sums = _take_out(sums, F.coalesce(F.col("_b"), F.lit(0.0))).drop("_point", "_key", "_b")
    return found
