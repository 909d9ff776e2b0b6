"""Exact duplicates equal those of comparing the texts in one dictionary."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, strategies as st

from reelstat.llm.exact_duplicates import exact_duplicates, golomb_decode, golomb_encode
from reelstat.workspace import Workspace


@given(st.sets(st.integers(0, 2**48), min_size=1, max_size=200))
def test_golomb_code_comes_back(values):
    values = np.array(sorted(values), np.int64)
    assert golomb_decode(golomb_encode(values), len(values)).tolist() == values.tolist()


def test_golomb_code_is_short():
    values = np.unique(np.random.default_rng(1).integers(0, 2**40, 10_000))
    assert len(golomb_encode(values)) < 10_000 * (40 - 13 + 2) / 8


def brute_force(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


@pytest.mark.parametrize("spare_bits", [8, -5])
def test_equals_brute_force(spark, texts, spare_bits):
    # With few fingerprint bits most rows are suspected wrongly, and their texts must clear them.
    rows = [(i, t) for i, t in enumerate(texts + texts[:40] + ["copy"] * 500 + [f"only {i}" for i in range(300)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    docs = Workspace(spark).write(docs, "docs")
    assert sorted(map(tuple, exact_duplicates(docs, spare_bits=spare_bits).collect())) == brute_force(rows)


def test_several_rounds_and_owners(spark, monkeypatch):
    monkeypatch.setattr("reelstat.llm.exact_duplicates.BLOCKS_PER_ROUND", 2)
    rows = [(i, f"text {i % 70}" if i % 3 else f"own {i}") for i in range(400)]
    docs = Workspace(spark).write(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), "docs")
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == brute_force(rows)


def test_odd_rows(spark, no_documents):
    assert exact_duplicates(no_documents).count() == 0
    rows = [(None, "a", 1), (4, "a", 2), (None, "b", 3), (None, "b", 4), (7, None, 5), (8, "", 6), (9, "c", 7), (9, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = [tuple(r)[:4] for r in exact_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, 4, 2, False), (4, 4, 2, True), (None, None, 2, True), (None, None, 2, True),
         (7, 8, 2, False), (8, 8, 2, True), (9, 9, 2, True), (9, 9, 2, True)], key=str)
