"""Trend smoothers whose data work runs in Spark.

``spline_trend``: penalised cubic regression spline (natural cubic spline
parametrised by its values at K knots placed at quantiles of x, with the
integrated squared second derivative as penalty, following Wood,
"Generalized Additive Models", 2nd ed., section 5.3.1). The basis is a
set of column expressions; one Spark aggregate returns X'X, X'y and y'y,
and only these K x K matrices reach the driver, where the penalty is
chosen by generalised cross-validation (Craven and Wahba, 1979).

``loess_trend``: local quadratic regression with tricube weights and span
0.75 (Cleveland and Devlin, 1988). Each point is paired with a fixed grid
of 80 evaluation points by ``explode``; per grid point the bandwidth is
the distance to the q-th nearest point (an exact selection from bounded
histograms, so no grid point's pairs are sorted in one task), and the
weighted moments are
grouped sums solved as 3 x 3 systems in column expressions. Standard
errors use the linear smoother weights at each grid point; the residual
scale uses fits interpolated from the grid, as surface interpolation does.

Both return (x, fit, se, lo, hi) on an evenly spaced grid, with a 95% band.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.stats import kth_smallest

GRID_POINTS = 80
SPLINE_KNOTS = 10
LOESS_SPAN = 0.75
Z_975 = 1.959963984540054


def t_quantile_975(df: float) -> float:
    """0.975 quantile of Student's t (Cornish-Fisher expansion in 1/df)."""
    if df is None or df <= 0 or math.isinf(df):
        return Z_975
    z = Z_975
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
    return z + g1 / df + g2 / df ** 2 + g3 / df ** 3 + g4 / df ** 4


def t_quantile(p: float, df: float) -> float:
    """Quantile (p over one half) of Student's t for any positive, also fractional, degrees of freedom.

    With t = sqrt(df) * tan(a) the density becomes a power of cos(a), which is
    integrated over [0, a]; the angle is then found by bisection.
    """
    nodes, weights = np.polynomial.legendre.leggauss(80)
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    low, high = 0.0, math.pi / 2
    for _ in range(100):
        a = (low + high) / 2
        if scale * a / 2 * float(weights @ np.cos(a / 2 * (nodes + 1)) ** (df - 1)) < p - 0.5:
            low = a
        else:
            high = a
    return math.sqrt(df) * math.tan(low)


def _grid(lo: float, hi: float, n: int = GRID_POINTS) -> np.ndarray:
    return np.linspace(lo, hi, n) if hi > lo else np.array([lo])


# --------------------------------------------------------------------------
# Penalised cubic regression spline
# --------------------------------------------------------------------------

def cr_matrices(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(F, S) of the cubic regression spline with the given knots.

    F maps knot values to second derivatives at the knots (zero at the ends:
    a natural spline); S is the penalty matrix of the integrated squared
    second derivative.
    """
    k = len(knots)
    h = np.diff(knots)
    D = np.zeros((k - 2, k))
    B = np.zeros((k - 2, k - 2))
    for i in range(k - 2):
        D[i, i] = 1 / h[i]
        D[i, i + 1] = -1 / h[i] - 1 / h[i + 1]
        D[i, i + 2] = 1 / h[i + 1]
        B[i, i] = (h[i] + h[i + 1]) / 3
        if i + 1 < k - 2:
            B[i, i + 1] = B[i + 1, i] = h[i + 1] / 6
    BinvD = np.linalg.solve(B, D)
    Fm = np.zeros((k, k))
    Fm[1:-1, :] = BinvD
    S = D.T @ BinvD
    return Fm, (S + S.T) / 2


def cr_basis_np(x: np.ndarray, knots: np.ndarray, Fm: np.ndarray) -> np.ndarray:
    """Basis values at ``x`` (driver side, for the small evaluation grid)."""
    k = len(knots)
    j = np.clip(np.searchsorted(knots, x, side="left") - 1, 0, k - 2)
    xl, xr = knots[j], knots[j + 1]
    h = xr - xl
    am, ap = (xr - x) / h, (x - xl) / h
    cm = ((xr - x) ** 3 / h - h * (xr - x)) / 6
    cp = ((x - xl) ** 3 / h - h * (x - xl)) / 6
    X = cm[:, None] * Fm[j, :] + cp[:, None] * Fm[j + 1, :]
    X[np.arange(len(x)), j] += am
    X[np.arange(len(x)), j + 1] += ap
    return X


def cr_basis_columns(x: Column, knots: np.ndarray, Fm: np.ndarray) -> list[Column]:
    """The same basis as Spark column expressions (executor side)."""
    k = len(knots)
    j = F.lit(0)
    for knot in knots[1:-1]:
        j = j + (x > F.lit(float(knot))).cast("int")
    idx = j + 1                       # 1-based index into array literals
    arr = lambda values: F.array(*[F.lit(float(v)) for v in values])
    xl = F.element_at(arr(knots[:-1]), idx)
    xr = F.element_at(arr(knots[1:]), idx)
    h = xr - xl
    am, ap = (xr - x) / h, (x - xl) / h
    cm = (F.pow(xr - x, 3) / h - h * (xr - x)) / 6
    cp = (F.pow(x - xl, 3) / h - h * (x - xl)) / 6
    cols = []
    for c in range(k):
        fcol = Fm[:, c]
        term = cm * F.element_at(arr(fcol[:-1]), idx) + cp * F.element_at(arr(fcol[1:]), idx)
        term = term + F.when(j == c, am).otherwise(0.0) + F.when(j + 1 == c, ap).otherwise(0.0)
        cols.append(term)
    return cols


def spline_trend(points: DataFrame, x: str, y: str, knots: int = SPLINE_KNOTS,
                 grid_points: int = GRID_POINTS) -> DataFrame:
    """Penalised regression spline of ``y`` on ``x`` with a 95% band on a grid."""
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
                .where(F.col("_x").isNotNull() & F.col("_y").isNotNull() & ~F.isnan("_x"))
    probs = [i / (knots - 1) for i in range(knots)]
    row = pts.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"),
                  F.count(F.lit(1)).alias("n")).first()
    schema = "x double, fit double, se double, lo double, hi double"
    if row is None or not row["n"]:
        return spark.createDataFrame([], schema)
    q = pts.select("_x").distinct().agg(
        F.percentile_approx("_x", F.array(*[F.lit(p) for p in probs]), 100000).alias("q")).first()["q"]
    kn = np.unique(np.array([row["lo"]] + list(q[1:-1]) + [row["hi"]], dtype=float))
    if len(kn) < 4:
        kn = np.unique(np.linspace(row["lo"], row["hi"], 4)) if row["hi"] > row["lo"] else kn
    if len(kn) < 4:
        mean = pts.agg(F.avg("_y"), F.stddev_samp("_y"), F.count(F.lit(1))).first()
        se = (mean[1] or 0.0) / math.sqrt(mean[2])
        return spark.createDataFrame([(float(row["lo"]), mean[0], se, mean[0] - Z_975 * se,
                                       mean[0] + Z_975 * se)], schema)
    Fm, S = cr_matrices(kn)
    K = len(kn)
    basis = cr_basis_columns(F.col("_x"), kn, Fm)
    with_basis = pts.select(*[b.alias(f"_b{i}") for i, b in enumerate(basis)], "_y")
    aggs = [F.sum(F.col(f"_b{i}") * F.col(f"_b{j}")).alias(f"xx{i}_{j}")
            for i in range(K) for j in range(i, K)]
    aggs += [F.sum(F.col(f"_b{i}") * F.col("_y")).alias(f"xy{i}") for i in range(K)]
    aggs += [F.sum(F.col("_y") * F.col("_y")).alias("yy"), F.count(F.lit(1)).alias("n")]
    m = with_basis.agg(*aggs).first()
    XtX = np.zeros((K, K))
    for i in range(K):
        for j in range(i, K):
            XtX[i, j] = XtX[j, i] = m[f"xx{i}_{j}"]
    Xty = np.array([m[f"xy{i}"] for i in range(K)])
    yy, n = float(m["yy"]), int(m["n"])
    beta, Vb, edf, sigma2 = _gcv_fit(XtX, Xty, yy, n, S)
    gx = _grid(row["lo"], row["hi"], grid_points)
    G = cr_basis_np(gx, kn, Fm)
    fit = G @ beta
    se = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", G, Vb, G), 0.0))
    t = t_quantile_975(n - edf)
    rows = [(float(a), float(b), float(c), float(b - t * c), float(b + t * c))
            for a, b, c in zip(gx, fit, se)]
    return spark.createDataFrame(rows, schema)


def _gcv_fit(XtX, Xty, yy, n, S):
    """Penalty by GCV over a log grid; returns beta, its covariance, edf, scale."""
    scale = np.trace(XtX) / max(np.trace(S), 1e-300)
    best = None
    for lg in np.linspace(-12, 12, 97):
        lam = scale * 10.0 ** lg
        A = XtX + lam * S
        try:
            Ainv = np.linalg.inv(A)
        except np.linalg.LinAlgError:
            continue
        beta = Ainv @ Xty
        rss = max(yy - 2 * beta @ Xty + beta @ XtX @ beta, 0.0)
        edf = float(np.trace(Ainv @ XtX))
        if n - edf <= 0:
            continue
        gcv = n * rss / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, beta, Ainv, edf, rss)
    _, beta, Ainv, edf, rss = best
    sigma2 = rss / (n - edf)
    return beta, Ainv * sigma2, edf, sigma2


# --------------------------------------------------------------------------
# Local quadratic regression
# --------------------------------------------------------------------------

SINGULAR = 1e-10  # determinant relative to the diagonal's product


def loess_trend(points: DataFrame, x: str, y: str, span: float = LOESS_SPAN,
                grid_points: int = GRID_POINTS) -> DataFrame:
    """Local quadratic regression of ``y`` on ``x`` with a 95% band on a grid.

    Each point weighs equally. ``x`` is rescaled to [0, 1] for conditioning.
    Where fewer than three distinct points carry weight, the local fit is a
    line or a constant; without any point the result is empty.
    """
    spark = points.sparkSession
    schema = "x double, fit double, se double, lo double, hi double"
    pts = points.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
                .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    row = pts.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"),
                  F.count(F.lit(1)).alias("n")).first()
    if row is None or not row["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, n = float(row["lo"]), float(row["hi"]), int(row["n"])
    width = (hi - lo) or 1.0
    G = grid_points if hi > lo else 1
    q = min(n, max(3, int(math.floor(n * span))))
    step = 1.0 / (G - 1) if G > 1 else 0.0
    u = (F.col("_x") - F.lit(lo)) / F.lit(width)
    pts_u = pts.select(u.alias("_u"), "_y")

    # Every point against every grid position: n x G rows, linear in n.
    pairs = pts_u.select("_u", "_y", F.explode(F.sequence(F.lit(0), F.lit(G - 1))).alias("k")) \
                 .withColumn("_g", F.col("k") * F.lit(step)) \
                 .withColumn("_d", F.col("_u") - F.col("_g"))
    # Bandwidth: distance to the q-th nearest point, selected exactly per grid
    # position from bounded histograms; one row per grid position.
    nearest = kth_smallest(pairs.select("k", F.abs(F.col("_d")).alias("_a")), "k", "_a",
                           {k: q for k in range(G)})
    band = spark.createDataFrame([(k, max(float(h), 1e-12)) for k, h in nearest.items()],
                                 "k int, _h double")
    # The q-th point keeps a trace of weight, so that no grid position goes without.
    tricube = F.pow(1 - F.pow(F.least(F.abs(F.col("_d")) / F.col("_h"), F.lit(1.0)), 3), 3)
    w = F.when(F.abs(F.col("_d")) <= F.col("_h"), F.greatest(tricube, F.lit(1e-15))).otherwise(0.0)
    weighted = pairs.join(F.broadcast(band), "k").withColumn("_w", w).where(F.col("_w") > 0)
    d = F.col("_d")
    mom = weighted.groupBy("k").agg(
        *[F.sum(F.col("_w") * F.pow(d, p)).alias(f"s{p}") for p in range(5)],
        *[F.sum(F.col("_w") * F.pow(d, p) * F.col("_y")).alias(f"t{p}") for p in range(3)])
    # Inverse of the symmetric 3 x 3 moment matrix [[s0 s1 s2][s1 s2 s3][s2 s3 s4]].
    s0, s1, s2, s3, s4 = (F.col(f"s{p}") for p in range(5))
    c00 = s2 * s4 - s3 * s3
    c01 = -(s1 * s4 - s3 * s2)
    c02 = s1 * s3 - s2 * s2
    det = s0 * c00 + s1 * c01 + s2 * c02
    # First row of the inverse; of the smaller matrix where this one is singular.
    det2 = s0 * s2 - s1 * s1
    quadratic, linear = det > SINGULAR * s0 * s2 * s4, det2 > SINGULAR * s0 * s2
    inv0 = [F.when(quadratic, F.try_divide(c, det)).when(linear, F.try_divide(line, det2)).otherwise(flat)
            for c, line, flat in ((c00, s2, 1 / s0), (c01, -s1, F.lit(0.0)), (c02, F.lit(0.0), F.lit(0.0)))]
    fit = inv0[0] * F.col("t0") + inv0[1] * F.col("t1") + inv0[2] * F.col("t2")
    local = mom.select("k", fit.alias("fit"), *[c.alias(f"i{j}") for j, c in enumerate(inv0)])
    # Smoother weights l_i(g) = e1' M^-1 [1, d, d^2] w_i; se(g) = sigma * ||l(g)||.
    lw = (F.col("i0") + F.col("i1") * d + F.col("i2") * d * d) * F.col("_w")
    norms = weighted.join(F.broadcast(local), "k").groupBy("k").agg(
        F.sum(lw * lw).alias("l2"))
    surface = local.join(norms, "k")
    # Residual scale from fits interpolated at the points; leverage is i0 there.
    lower = F.least(F.floor(F.col("_u") / F.lit(step if step else 1.0)).cast("int"), F.lit(max(G - 2, 0)))
    located = pts_u.withColumn("k", lower).withColumn("_k1", F.col("k") + F.lit(1 if G > 1 else 0))
    left = surface.select("k", F.col("fit").alias("_f0"), F.col("i0").alias("_a0"))
    right = surface.select(F.col("k").alias("_k1"), F.col("fit").alias("_f1"), F.col("i0").alias("_a1"))
    frac = (F.col("_u") - F.col("k") * F.lit(step)) / F.lit(step if step else 1.0)
    interp = (located.join(F.broadcast(left), "k").join(F.broadcast(right), "_k1")
              .withColumn("_fhat", F.col("_f0") + (F.col("_f1") - F.col("_f0")) * frac)
              .withColumn("_lev", F.col("_a0") + (F.col("_a1") - F.col("_a0")) * frac))
    resid = interp.agg(F.sum(F.pow(F.col("_y") - F.col("_fhat"), 2)).alias("rss"),
                       F.sum("_lev").alias("nu")).first()
    dof = max(n - float(resid["nu"] or 0.0), 1.0)
    sigma = math.sqrt(float(resid["rss"] or 0.0) / dof)
    t = t_quantile_975(dof)
    se = F.lit(sigma) * F.sqrt(F.col("l2"))
    return surface.select(
        (F.lit(lo) + F.col("k") * F.lit(step) * F.lit(width)).alias("x"),
        F.col("fit"), se.alias("se"),
        (F.col("fit") - F.lit(t) * se).alias("lo"),
        (F.col("fit") + F.lit(t) * se).alias("hi"))


def smoother_row(x: np.ndarray, at: float, span: float = LOESS_SPAN) -> np.ndarray:
    """Weights l with ``l @ y`` = the local quadratic at ``at``, for points of equal weight."""
    distance = np.abs(x - at)
    h = np.sort(distance)[max(int(span * len(x)), 1) - 1]
    inside = distance < h
    if not inside.any():
        inside = distance == distance.min()
    root = np.where(inside, (1 - np.minimum(distance / (h or 1.0), 1) ** 3) ** 1.5, 0.0)
    root = root if root.any() else inside.astype(float)
    u = (x - at) / (h or 1.0)
    return np.linalg.pinv(root[:, None] * np.stack([np.ones_like(u), u, u * u], axis=1))[0] * root


def exact_loess(x: np.ndarray, y: np.ndarray, grid_points: int = GRID_POINTS, span: float = LOESS_SPAN) -> list[tuple]:
    """(x, fit, se, lo, hi) of a local quadratic trend on an even grid, with a 95% band.

    The band rests on the whole smoother matrix, points by points, so this is
    for series with one value per week or the like. Where the trend meets all
    points there is no scatter left, and the band has no width.
    """
    away = np.eye(len(x)) - np.stack([smoother_row(x, g, span) for g in x])
    d1, d2 = float((away ** 2).sum()), float(((away.T @ away) ** 2).sum())
    scatter = d1 > 1e-8
    s = math.sqrt(float(((away @ y) ** 2).sum()) / d1) if scatter else 0.0
    t = t_quantile(0.975, d1 * d1 / d2) if scatter else 0.0
    out = []
    for g in np.linspace(x[0], x[-1], grid_points):
        row = smoother_row(x, g, span)
        fit, se = float(row @ y), s * float(np.sqrt(row @ row))
        out.append((float(g), fit, se, fit - t * se, fit + t * se))
    return out
