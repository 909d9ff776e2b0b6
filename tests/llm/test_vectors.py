"""Search and near-duplicate vectors against comparing every pair."""

import numpy as np
import pytest

from reelstat.llm import topk_search
from reelstat.llm.embedding_duplicates import near_duplicate_vectors
from reelstat.llm.topk_search import search

SCHEMA = "vec_id long, embedding array<double>, rank int"
ODD = [(9001, None, 1), (9002, [], 1), (9003, [float("nan")] * 16, 1), (9004, [1.0, None] * 8, 1),
       (9005, [float("inf")] * 16, 1)]


@pytest.fixture(scope="module")
def groups():
    """Random directions, each with copies at cosines around the threshold, one of them often."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(150):
        base = rng.normal(size=16)
        for _ in range(120 if i == 3 else 6):
            rows.append(base / np.linalg.norm(base) + rng.normal(size=16) * rng.choice([0, 0.05, 0.08, 0.12]))
    return np.array(rows)


def table(spark, rows):
    return spark.createDataFrame([(i * 2, v.tolist(), 0) for i, v in enumerate(rows)] + ODD, SCHEMA).repartition(6)


def test_links_are_real_and_few_are_missed(spark, groups):
    got = {r["vec_id"]: r for r in near_duplicate_vectors(
        spark.createDataFrame(table(spark, groups).union(spark.createDataFrame([(9006, [0.0] * 16, 1)], SCHEMA)).collect(), SCHEMA)).collect()}
    unit = groups / np.linalg.norm(groups, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    found = np.array([got[i * 2]["n_links"] for i in range(len(unit))])
    assert (found <= linked.sum(axis=1)).all()
    assert found.sum() >= 0.97 * linked.sum()
    for i in [9001, 9002, 9003, 9004, 9005, 9006]:
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert len(got) == len(groups) + 6


def test_top_answers_equal_brute_force(spark, groups):
    whole = np.floor(groups * 8)
    rows = table(spark, whole)
    got = search(rows, rows.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, len(whole), 5):
        scores = [(-int(whole[q] @ v), i * 2) for i, v in enumerate(whole) if i != q]
        want += [(q * 2, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert [tuple(r) for r in got] == want


def test_top_answers_over_many_tiles(spark, groups, monkeypatch):
    """With tiles of one block on either side, and repeated ids on both."""
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(topk_search, "TILE_VALUES", 16 * 16)
    # Sorted by length, so that long vectors fill blocks of their own and others can be ruled out.
    whole = np.floor(groups[:400] * 100 * np.linspace(0.1, 5, 400)[:, None])
    rows = table(spark, whole)
    asked = rows.where("vec_id % 10 = 0")
    again = spark.createDataFrame([(0, [1e6] * 16, 0)], SCHEMA)
    got = search(rows.union(rows.where("vec_id = 798")), asked.union(again), k=3).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, len(whole), 5):
        scores = [(-int(whole[q] @ whole[i]), i * 2) for i in [*range(len(whole)), 399] if i != q]
        want += [(q * 2, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:3], 1)]
    assert [tuple(r) for r in got] == want


def test_blocks_below_the_kth_score_are_left_out(monkeypatch):
    tile = topk_search._Tile(2, np.dtype(np.int64), 2)
    for i, length in enumerate([1, 900, 30, 800]):
        tile.ids.append(np.arange(3) + 10 * i)
        tile.values.append(np.array([[length, 0], [length + 1, 0], [0, length]]))
    scored = []
    product = topk_search._product
    monkeypatch.setattr(topk_search, "_product", lambda a, b: scored.append(b.shape) or product(a, b))
    got = tile.search(np.array([99]), np.array([[5, 0]])).to_pydict()
    assert (got["vec_id"], got["score"]) == ([11, 10], [4505, 4500])
    # Two products for the bounds, one for the only block that was needed.
    assert len(scored) == 3


def test_small_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert search(none, none).count() == 0 and near_duplicate_vectors(none).count() == 0
    two = spark.createDataFrame([(1, [2.0, 1.0], 0), (2, [3.0], 0)], SCHEMA)
    assert [tuple(r) for r in search(two, two).orderBy("query_id").collect()] == [(1, 1, 2, 6), (2, 1, 1, 6)]
    same = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in (4, 2, 7)], SCHEMA)
    assert {tuple(r) for r in near_duplicate_vectors(same).collect()} == {(4, 2, 2, False), (2, 2, 2, True), (7, 2, 2, False)}
