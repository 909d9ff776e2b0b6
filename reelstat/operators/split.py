"""Seeded stratified holdouts with exact quotas, and coverage repair.

Holdout ``H(rows, salt, p)``:

1. Breaks are the distinct exact 0, 25, 50, 75 and 100% quantiles of the
   label (linear interpolation). A row's stratum is the number of interior
   breaks strictly below its label, so there are at most four strata.
2. Within a stratum rows are ordered by the hex md5 of
   ``salt:key1:key2``, then by the keys, and the first ``ceil(p * n)`` are
   held out, with ``p`` an exact decimal.
3. Coverage repair moves back every held-out row whose user or item does not
   occur among the rows not held out (one test against that remainder).

Exact quotas are found without sorting a stratum in one task: a histogram of
hash prefixes (bounded in size, whatever the data size) locates the bucket
holding each stratum's cut, buckets that are still large are refined by the
next prefix characters, and only the final small bucket is ranked. The cut
becomes a lexicographic bound on (hash, keys), so labelling is a plain
projection with no join.

A table that is split stores only the head of each hash, 4 bytes instead of
32. The whole hash is worked out again just for rows whose head equals that of
a cut.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
PREFIX_STEP = 3            # hex characters added per refinement (4096 buckets)
MAX_BOUNDARY_ROWS = 1_000_000
HEAD_DIGITS, HEAD_SHIFT = 8, 1 << 31


@dataclass(frozen=True)
class HoldoutCut:
    """Per-stratum bound: rows with (hash, keys) <= bound are held out."""
    stratum: int
    quota: int
    size: int
    bound: tuple | None        # (hash, key values...) of the last held row


def exact_quota(p, n: int) -> int:
    """ceil(p * n) with p taken as an exact decimal."""
    frac = Fraction(str(p)) if not isinstance(p, Fraction) else p
    return math.ceil(frac * n)


def quantile_breaks(df: DataFrame, label: str) -> list[float]:
    """Distinct exact quantile breaks of ``label`` (one aggregate)."""
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    row = df.agg(F.percentile(F.col(label), probs).alias("q")).first()
    values = row["q"] or []
    return sorted({float(v) for v in values if v is not None})


def stratum_column(label: str, breaks: list[float]) -> Column:
    """Number of interior breaks strictly below the label."""
    interior = breaks[1:-1]
    expr = F.lit(0)
    for b in interior:
        expr = expr + (F.col(label) > F.lit(b)).cast("int")
    return F.when(F.col(label).isNotNull(), expr)


def hash_column(salt: str, keys: list[str]) -> Column:
    parts = [F.lit(salt)] + [F.col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def hash_head(hashed: Column) -> Column:
    """The first 8 hex digits of a hash as an int, in the same order."""
    return (F.conv(F.substring(hashed, 1, HEAD_DIGITS), 16, 10).cast("long") - HEAD_SHIFT).cast("int")


def _head(digits: str, fill: str) -> int:
    return int(digits[:HEAD_DIGITS].ljust(HEAD_DIGITS, fill), 16) - HEAD_SHIFT


def _starts_with(prefix: str) -> Column:
    inside = F.col("_head").between(_head(prefix, "0"), _head(prefix, "f"))
    if len(prefix) <= HEAD_DIGITS:
        return inside
    return F.when(inside, F.col("_hash").startswith(prefix)).otherwise(False)


def _held(hash_col: Column, keys: list[str], cuts: list[HoldoutCut]) -> Column:
    """Whether (hash, keys...) is at most the bound of the row's stratum.

    One look-up serves all strata, which keeps the expression small enough for
    the JVM to compile.
    """
    bounds = {cut.stratum: cut.bound for cut in cuts if cut.bound is not None}
    if not bounds:
        return F.lit(False)
    of_stratum = [bounds.get(s) for s in range(max(bounds) + 1)]
    own = F.col("_stratum")
    head = F.get(F.array(*[F.lit(b and _head(b[0], "0")).cast("int") for b in of_stratum]), own)
    whole = F.get(F.array(*[F.struct(*[F.lit(v).alias(f"_{i}") for i, v in enumerate(b or next(iter(bounds.values())))])
                            for b in of_stratum]), own)
    row = F.struct(*[c.alias(f"_{i}") for i, c in enumerate([hash_col, *map(F.col, keys)])])
    return F.when(head.isNull(), False).when(F.col("_head") != head, F.col("_head") < head).otherwise(row <= whole)


def find_cuts(hashed: DataFrame, keys: list[str], p,
              max_boundary_rows: int = MAX_BOUNDARY_ROWS) -> list[HoldoutCut]:
    """Locate each stratum's quota cut in (hash, keys) order.

    ``hashed`` has columns ``_stratum``, ``_hash`` and its ``_head``. Only histograms of at
    most 4 x 4096 rows and one bound row per stratum reach the driver.
    """
    prefix_len = PREFIX_STEP
    first = F.shiftright(F.col("_head").cast("long") + HEAD_SHIFT, 4 * (HEAD_DIGITS - prefix_len))
    hist = hashed.groupBy("_stratum", first.alias("_prefix")).count().collect()
    by_stratum: dict = {}
    for r in hist:
        by_stratum.setdefault(r["_stratum"], []).append((f"{r['_prefix']:0{prefix_len}x}", r["count"]))

    cuts: list[HoldoutCut] = []
    pending = {}          # stratum -> (prefix, rank within prefix bucket, bucket size)
    for s, buckets in by_stratum.items():
        size = sum(c for _, c in buckets)
        quota = exact_quota(p, size)
        if quota <= 0 or s is None:
            cuts.append(HoldoutCut(s, 0 if s is not None else 0, size, None))
            continue
        pending[s] = (_locate(sorted(buckets), quota), quota, size)

    # Refine buckets that are still too large to rank in one task.
    state = {s: (prefix, rank, count) for s, ((prefix, rank, count), _, _) in pending.items()}
    while any(c > max_boundary_rows for _, _, c in state.values()):
        big = {s: v for s, v in state.items() if v[2] > max_boundary_rows}
        new_len = len(next(iter(big.values()))[0]) + PREFIX_STEP
        cond = F.lit(False)
        for s, (prefix, _, _) in big.items():
            cond = cond | ((F.col("_stratum") == F.lit(s)) & _starts_with(prefix))
        sub = (hashed.where(cond)
               .groupBy("_stratum", F.substring("_hash", 1, new_len).alias("_prefix"))
               .count().collect())
        grouped: dict = {}
        for r in sub:
            grouped.setdefault(r["_stratum"], []).append((r["_prefix"], r["count"]))
        for s, (prefix, rank, _) in big.items():
            state[s] = _locate(sorted(grouped[s]), rank)

    if state:
        cond = F.lit(False)
        ranks = {}
        for s, (prefix, rank, _) in state.items():
            cond = cond | ((F.col("_stratum") == F.lit(s)) & _starts_with(prefix))
            ranks[s] = rank
        rank_map = F.create_map(*[x for s, r in ranks.items() for x in (F.lit(s), F.lit(r))])
        order = Window.partitionBy("_stratum").orderBy("_hash", *keys)
        bounds = (hashed.where(cond)
                  .withColumn("_rn", F.row_number().over(order))
                  .where(F.col("_rn") == F.element_at(rank_map, F.col("_stratum")))
                  .select("_stratum", "_hash", *keys)
                  .collect())
        found = {r["_stratum"]: tuple([r["_hash"]] + [r[k] for k in keys]) for r in bounds}
        for s, ((_, _, _), quota, size) in pending.items():
            cuts.append(HoldoutCut(s, quota, size, found[s]))
    return cuts


def _locate(buckets: list[tuple[str, int]], rank: int) -> tuple[str, int, int]:
    """Bucket holding the ``rank``-th row (1-based), the rank inside it, its size."""
    before = 0
    for prefix, count in buckets:
        if before + count >= rank:
            return prefix, rank - before, count
        before += count
    raise ValueError("rank beyond the number of rows")


def holdout_flag(df: DataFrame, label: str, keys: list[str], salt: str, p,
                 flag: str, max_boundary_rows: int = MAX_BOUNDARY_ROWS, head_col: str | None = None) -> DataFrame:
    """Add boolean ``flag``: the row is held out before coverage repair.

    Several passes read the hash. Pass ``head_col`` when ``df`` carries
    ``hash_head(hash_column(salt, keys))``, written with it; that column is dropped.
    """
    whole = hash_column(salt, keys)
    rows = df.withColumn("_stratum", stratum_column(label, quantile_breaks(df, label)))
    rows = rows.withColumnRenamed(head_col, "_head") if head_col else rows.withColumn("_head", hash_head(whole))
    cuts = find_cuts(rows.withColumn("_hash", whole), keys, p, max_boundary_rows)
    return rows.withColumn(flag, _held(whole, keys, cuts)).drop("_stratum", "_head")


def check_coverage(df: DataFrame, flag: str, reason: str,
                   user: str = "user_id", item: str = "item_id") -> tuple[DataFrame, DataFrame]:
    """(rows not held out, held-out rows), both with ``reason``.

    The reason is null for rows that stay where they are. Held-out rows whose
    user or item is unknown to the remainder have 'user', 'item' or 'both'.
    Items without a row in the remainder are few and sent to all tasks, so
    held-out rows are sent on once, to be joined with the remainder's users.
    """
    remainder = df.where(~F.col(flag))
    held = df.where(F.col(flag))
    users = remainder.select(user).distinct().withColumn("_user_known", F.lit(True))
    gone = df.groupBy(item).agg(F.min(flag).alias("_item_gone")).where("_item_gone")
    item_gone = F.col("_item_gone").isNotNull() | F.col(item).isNull()
    checked = (held.join(F.broadcast(gone), item, "left").join(users, user, "left")
               .withColumn(reason,
                           F.when(F.col("_user_known").isNull() & item_gone, "both")
                           .when(F.col("_user_known").isNull(), "user")
                           .when(item_gone, "item"))
               .drop("_user_known", "_item_gone"))
    return remainder.withColumn(reason, F.lit(None).cast("string")), checked.select(*remainder.columns, reason)


def repair_coverage(df: DataFrame, flag: str, reason: str,
                    user: str = "user_id", item: str = "item_id") -> DataFrame:
    """All rows with the ``reason`` of ``check_coverage``: those that have one are moved back."""
    remainder, checked = check_coverage(df, flag, reason, user, item)
    return remainder.unionByName(checked)
