"""Exploratory statistics returned as DataFrames.

Histograms, quantiles, box statistics, error intervals and column profiles.
Each is a partial aggregate plus, where needed, a join to a small per-group
table (one row per group), so no group's rows are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import utc_text

QUARTILES = (0.25, 0.5, 0.75)
BIN_EPSILON = 1e-8


def _bin_geometry(lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    """Bin width and origin: width = range / (bins - 1), bins centred on
    multiples of the width."""
    width = (hi - lo) / F.lit(float(bins - 1))
    origin = width / 2 + F.floor(F.try_divide(lo - width / 2, width)) * width
    return width, origin


def _bin_index(x: Column, width: Column, origin: Column) -> Column:
    scaled = F.try_divide(x - origin, width) - F.lit(BIN_EPSILON)
    return F.greatest(F.lit(0), (F.ceil(scaled) - 1).cast("int"))


def histogram(df: DataFrame, value: str, bins: int = 30, by: list[str] | None = None,
              few_groups: bool = False) -> DataFrame:
    """Equal-width histogram of ``value``, optionally per group ``by``.

    Bins are right-closed and centred on multiples of the width
    ``(max - min) / (bins - 1)``; the first bin also takes values at its
    left edge. Returns ``by`` columns plus (bin, lo, hi, n) with one row per
    bin from 0 to the bin of the maximum, empty bins included. A constant
    input gives one bin with lo = hi = that value. ``few_groups`` says that the
    caller knows the groups to be few: their ranges are then broadcast, so
    that rows of a large group need not meet in one task.
    """
    by = list(by or [])
    vals = df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = vals.groupBy(*by).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"),
                                  F.count(F.lit(1)).alias("_n"))
    width, origin = _bin_geometry(F.col("_min"), F.col("_max"), bins)
    stats = stats.withColumns({"_w": width, "_o": origin})
    stats = stats.withColumn(
        "_last", F.when(F.col("_max") == F.col("_min"), F.lit(0))
        .otherwise(_bin_index(F.col("_max"), F.col("_w"), F.col("_o"))))
    geometry = ["_min", "_max", "_w", "_o"]
    if by:
        keyed = stats.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)], *geometry)
        binned = vals.join(F.broadcast(keyed) if few_groups else keyed, [vals[c].eqNullSafe(keyed[f"_g{i}"]) for i, c in enumerate(by)],
                           "inner").drop(*[f"_g{i}" for i in range(len(by))])
    else:
        first = stats.first()
        if first is None:
            return df.sparkSession.createDataFrame([], "bin int, lo double, hi double, n bigint")
        binned = vals.withColumns({c: F.lit(first[c]) for c in geometry})
    binned = binned.withColumn(
        "bin", F.when(F.col("_max") == F.col("_min"), F.lit(0))
        .otherwise(_bin_index(F.col("_x"), F.col("_w"), F.col("_o"))))
    counts = (binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
              .select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(by)],
                      F.col("bin").alias("_cbin"), "n"))
    frame = stats.select(*by, *geometry,
                         F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("bin"))
    cond = [frame[c].eqNullSafe(counts[f"_c{i}"]) for i, c in enumerate(by)]
    cond.append(frame["bin"] == counts["_cbin"])
    joined = frame.join(counts, cond, "left")
    same = F.col("_max") == F.col("_min")
    lo = F.when(same, F.col("_min")).otherwise(F.col("_o") + F.col("bin") * F.col("_w"))
    hi = F.when(same, F.col("_max")).otherwise(F.col("_o") + (F.col("bin") + 1) * F.col("_w"))
    return joined.select(*by, F.col("bin").cast("int").alias("bin"),
                         lo.alias("lo"), hi.alias("hi"),
                         F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def quantiles(df: DataFrame, value: str, probs=QUARTILES, names=("q1", "median", "q3"),
              approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Exact (linearly interpolated) or approximate quantiles, one row.

    Exact quantiles keep each distinct value with its count, which is cheap
    for counts and ratings; ``approx=True`` uses a bounded sketch whose rank
    error is at most ``1/accuracy`` of the row count.
    """
    arr = F.array(*[F.lit(float(p)) for p in probs])
    if approx:
        q = F.percentile_approx(F.col(value), arr, accuracy)
    else:
        q = F.percentile(F.col(value), arr)
    out = df.agg(q.alias("_q"))
    return out.select(*[F.get(F.col("_q"), i).cast("double").alias(n) for i, n in enumerate(names)])


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Box statistics of ``value`` per ``by``.

    (by, n, low, q1, median, q3, high, n_outliers): quartiles interpolate
    linearly; whiskers reach the furthest values within 1.5 IQR of the box.
    """
    qs = (df.groupBy(by)
          .agg(F.count(F.lit(1)).alias("n"),
               F.percentile(F.col(value), F.array(*[F.lit(p) for p in QUARTILES])).alias("_q"))
          .select(by, "n", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"),
                  F.get("_q", 2).alias("q3")))
    fences = qs.withColumns({"_lf": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                             "_uf": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    joined = df.select(by, F.col(value).cast("double").alias("_x")).join(
        fences.select(by, "_lf", "_uf"), by)
    inside = (F.col("_x") >= F.col("_lf")) & (F.col("_x") <= F.col("_uf"))
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(inside, F.col("_x"))).alias("low"),
        F.max(F.when(inside, F.col("_x"))).alias("high"),
        F.count_if(~inside).alias("n_outliers"))
    return qs.join(whiskers, by).select(
        by, F.col("n").cast("long"), F.col("low").cast("double"), F.col("q1").cast("double"),
        F.col("median").cast("double"), F.col("q3").cast("double"),
        F.col("high").cast("double"), F.col("n_outliers").cast("long"))


def mean_intervals(df: DataFrame, value: str, by: str, min_n: int = 0, k: float = 2.0) -> DataFrame:
    """Mean of ``value`` per ``by`` with +/- ``k`` standard errors, ordered by mean.

    (by, n, avg, se, lo, hi, position); groups with fewer than ``min_n`` rows
    are dropped; position ranks the kept groups by mean, then by the group
    value (code point order, null last).
    """
    agg = (df.groupBy(by)
           .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("avg"),
                F.stddev_samp(value).alias("_sd"))
           .where(F.col("n") >= F.lit(min_n)))
    se = F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    out = agg.withColumn("se", se).withColumns({
        "lo": F.col("avg") - k * F.col("se"), "hi": F.col("avg") + k * F.col("se")})
    order = Window.orderBy(F.col("avg").asc(), F.col(by).asc_nulls_last())
    return out.select(by, F.col("n").cast("long"), "avg", "se", "lo", "hi",
                      F.row_number().over(order).cast("int").alias("position"))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type, n_rows, n_null, min_value, max_value.

    One aggregate pass over the table; min and max are rendered as text, times in UTC.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, dtype) in enumerate(df.dtypes):
        c = F.col(f"`{name}`")
        text = utc_text if dtype == "timestamp" else lambda v: v.cast("string")
        aggs += [F.count_if(c.isNull()).alias(f"_null{i}"),
                 text(F.min(c)).alias(f"_min{i}"),
                 text(F.max(c)).alias(f"_max{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"),
                     F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
                     F.col("_rows").cast("long").alias("n_rows"),
                     F.col(f"_null{i}").cast("long").alias("n_null"),
                     F.col(f"_min{i}").alias("min_value"),
                     F.col(f"_max{i}").alias("max_value"))
            for i, (name, _) in enumerate(df.dtypes)]
    return one.select(F.inline(F.array(*rows)))


SELECT_BUCKETS = 1024
SELECT_MAX_ROWS = 100_000


def kth_smallest(df: DataFrame, group: str, value: str, ranks: dict,
                 buckets: int = SELECT_BUCKETS, max_rows: int = SELECT_MAX_ROWS) -> dict:
    """Exact ``ranks[g]``-th smallest ``value`` (1-based) within each group ``g``.

    No group is sorted in one task: per group, a histogram of at most
    ``buckets`` equal-width value buckets (a partial aggregate) locates the
    bucket holding the wanted rank; the bucket's own minimum and maximum
    become the next interval, which holds exactly that bucket's rows. Once
    an interval holds at most ``max_rows`` rows (or a single value) it is
    ranked. Only histograms and one row per group reach the driver; the
    number of groups is the caller's (a fixed grid, for instance). Groups
    whose rank exceeds their size get None.
    """
    vals = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")) \
             .where(F.col("_v").isNotNull() & F.col("_g").isin(list(ranks)))
    state = {}
    for r in vals.groupBy("_g").agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"),
                                    F.count(F.lit(1)).alias("n")).collect():
        rank = ranks[r["_g"]]
        if 1 <= rank <= r["n"]:
            state[r["_g"]] = (r["lo"], r["hi"], rank, r["n"])
    found = {g: None for g in ranks}
    while True:
        for g, (lo, hi, rank, n) in list(state.items()):
            if lo == hi:
                found[g] = lo
                del state[g]
        open_groups = {g: s for g, s in state.items() if s[3] > max_rows}
        if not open_groups:
            break
        geometry = df.sparkSession.createDataFrame(
            [(g, s[0], s[1]) for g, s in open_groups.items()], "_g2 " + dict(vals.dtypes)["_g"]
            + ", _lo double, _hi double")
        scaled = (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(float(buckets))
        bucket = F.least(F.floor(scaled).cast("int"), F.lit(buckets - 1))
        hist = (vals.join(F.broadcast(geometry), vals["_g"] == geometry["_g2"])
                .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                .groupBy("_g", bucket.alias("_b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
                .collect())
        per_group: dict = {}
        for r in hist:
            per_group.setdefault(r["_g"], []).append((r["_b"], r["n"], r["lo"], r["hi"]))
        for g, (_, _, rank, _) in open_groups.items():
            before = 0
            for _, n, lo, hi in sorted(per_group[g]):
                if before + n >= rank:
                    state[g] = (lo, hi, rank - before, n)
                    break
                before += n
    if state:
        cond = F.lit(False)
        for g, (lo, hi, _, _) in state.items():
            cond = cond | ((F.col("_g") == F.lit(g)) & (F.col("_v") >= F.lit(lo)) & (F.col("_v") <= F.lit(hi)))
        rank_map = F.create_map(*[x for g, s in state.items() for x in (F.lit(g), F.lit(s[2]))])
        order = Window.partitionBy("_g").orderBy("_v")
        for r in (vals.where(cond).withColumn("_r", F.row_number().over(order))
                  .where(F.col("_r") == F.element_at(rank_map, F.col("_g"))).collect()):
            found[r["_g"]] = r["_v"]
    return found
