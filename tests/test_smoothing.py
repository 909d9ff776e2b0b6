import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.operators.smoothing import (cr_basis_np, cr_matrices, exact_loess, loess_trend, spline_trend, t_quantile,
                                          t_quantile_975)


def test_t_quantile():
    assert t_quantile_975(10) == pytest.approx(2.228139, abs=2e-3)
    assert t_quantile_975(100) == pytest.approx(1.983972, abs=1e-4)


def test_loess_reproduces_quadratic(spark):
    xs = np.arange(0, 200, dtype=float)
    df = spark.createDataFrame([(float(x), float(3 + 0.5 * x - 0.01 * x * x)) for x in xs], "x double, y double")
    rows = loess_trend(df, "x", "y").collect()
    assert len(rows) == 80
    for r in rows:
        assert r.fit == pytest.approx(3 + 0.5 * r.x - 0.01 * r.x * r.x, abs=1e-6)
        # The residual scale comes from fits interpolated between grid points,
        # so an exact quadratic still leaves a tiny band.
        assert 0.0 <= r.se < 0.01


def test_loess_matches_numpy_fit(spark):
    rng = np.random.default_rng(3)
    xs = np.sort(rng.uniform(0, 10, 150))
    ys = np.sin(xs) + rng.normal(0, 0.2, len(xs))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    rows = loess_trend(df, "x", "y").orderBy("x").collect()
    u = (xs - xs.min()) / (xs.max() - xs.min())
    q = int(np.floor(len(xs) * 0.75))
    for r in rows[::9]:
        g = (r.x - xs.min()) / (xs.max() - xs.min())
        d = u - g
        h = np.sort(np.abs(d))[q - 1]
        w = np.clip(1 - (np.abs(d) / h) ** 3, 0, None) ** 3
        X = np.vstack([np.ones_like(d), d, d * d]).T
        beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * ys))
        assert r.fit == pytest.approx(beta[0], abs=1e-8)


@pytest.mark.parametrize("xs", [[1.0], [1.0, 2.0], [0.0, 1.0, 2.0], [0.0, 1.0, 2.0, 3.0], [0.0, 1.0, 3.0, 4.0, 5.0],
                                [0.0, 1.0, 2.0, 3.0, 4.0, 6.0], [2.0, 2.0, 2.0], [0.0] * 5 + [1.0]])
def test_loess_is_finite_on_few_or_equal_points(spark, xs):
    df = spark.createDataFrame([(x, 1.0 + 2.0 * x) for x in xs], "x double, y double")
    rows = loess_trend(df, "x", "y").collect()
    assert len(rows) == (80 if len(set(xs)) > 1 else 1)
    assert all(np.isfinite([r.fit, r.se, r.lo, r.hi]).all() for r in rows)
    # Every fit stays within the range of the values: they lie on a line.
    assert all(min(xs) * 2 + 1 - 1e-6 <= r.fit <= max(xs) * 2 + 1 + 1e-6 for r in rows)


def test_spline_reproduces_line_and_numpy(spark):
    xs = np.linspace(0, 5, 400)
    df = spark.createDataFrame([(float(x), float(2 - 0.3 * x)) for x in xs], "x double, y double")
    rows = spline_trend(df, "x", "y").collect()
    for r in rows:
        assert r.fit == pytest.approx(2 - 0.3 * r.x, abs=1e-6)
    # Basis sanity: the cardinal basis sums to one and interpolates knot values.
    kn = np.linspace(0, 5, 10)
    Fm, S = cr_matrices(kn)
    B = cr_basis_np(kn, kn, Fm)
    assert np.allclose(B, np.eye(10))
    assert np.allclose(cr_basis_np(xs, kn, Fm).sum(axis=1), 1.0)
    assert np.allclose(S @ np.ones(10), 0.0) and np.allclose(S @ kn, 0.0)


def test_spline_spark_basis_equals_numpy(spark):
    from reelstat.operators.smoothing import cr_basis_columns
    kn = np.array([0.0, 0.7, 1.5, 2.0, 3.3, 4.1, 5.0])
    Fm, _ = cr_matrices(kn)
    xs = [0.0, 0.3, 0.7, 1.9, 2.0, 3.0, 4.99, 5.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = np.array([list(r) for r in df.select(*cr_basis_columns(F.col("x"), kn, Fm)).collect()])
    assert np.allclose(got, cr_basis_np(np.array(xs), kn, Fm))


@pytest.mark.parametrize("df, want", [(1, 12.706204736432095), (2, 4.302652729911275), (10, 2.2281388519649385),
                                      (30.5, 2.0408636), (1000, 1.9623390808264078)])
def test_exact_t_quantile(df, want):
    # Table values; the one for 30.5 lies between those of 30 (2.042272) and 31 (2.039513).
    assert t_quantile(0.975, df) == pytest.approx(want, abs=1e-9 if df == int(df) else 1e-4)


def test_exact_loess_meets_a_quadratic_and_is_symmetric():
    x = np.arange(40.0) * 7
    rows = exact_loess(x, 3 - 0.2 * x + 0.01 * x * x)
    assert len(rows) == 80 and rows[0][0] == 0 and rows[-1][0] == x[-1]
    for g, fit, se, lo, hi in rows:
        assert fit == pytest.approx(3 - 0.2 * g + 0.01 * g * g) and se < 1e-9 and lo <= fit <= hi
    y = np.where(np.arange(40) % 2, 1.0, -1.0)
    left, right = exact_loess(x, y), exact_loess(x, y[::-1])
    assert [r[1] for r in left] == pytest.approx([r[1] for r in right[::-1]])


def test_exact_loess_by_normal_equations():
    rng = np.random.default_rng(2)
    x, y = np.sort(rng.uniform(0, 9, 30)), rng.normal(size=30)

    def row(g):
        d = np.abs(x - g)
        h = sorted(d)[int(0.75 * 30) - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0)
        design = np.stack([np.ones(30), x - g, (x - g) ** 2], 1)
        return np.linalg.solve(design.T @ (w[:, None] * design), design.T * w)[0]

    away = np.eye(30) - np.stack([row(g) for g in x])
    a = away.T @ away
    s = np.sqrt(((away @ y) ** 2).sum() / np.trace(a))
    for g, fit, se, lo, hi in exact_loess(x, y, 9):
        assert fit == pytest.approx(row(g) @ y) and se == pytest.approx(s * np.sqrt((row(g) ** 2).sum()))
        assert (hi - lo) / (2 * se) == pytest.approx(t_quantile(0.975, np.trace(a) ** 2 / np.trace(a @ a)))


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_exact_loess_on_few_points_is_finite(n):
    assert np.isfinite(np.array(exact_loess(np.arange(n) * 604800.0, np.arange(n) * 1.0))).all()
