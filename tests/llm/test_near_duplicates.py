"""Near-duplicate groups equal those of comparing every pair."""

import itertools

import pytest
from pyspark.sql import functions as F

from reelstat.llm.near_duplicates import fewest_matches, near_duplicate_groups


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else ({tuple(words)} if words else set())


def brute_force(rows, k, percent):
    sets = {i: shingles(t, k) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_brute_force(documents, words):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_duplicate_groups(documents, words=words).collect()}
    want = brute_force([(r["doc_id"], r["text"]) for r in documents.collect()], words, 80)
    assert got == want
    assert len({c for _, c, _ in want.values()}) < len(want) - 20


def test_members_linked_only_through_others(spark):
    # Each text differs from the next by little, and the first from the last by much.
    words = [f"w{i}" for i in range(80)]
    rows = [(100 - i, " ".join(words[i * 4:] + [f"new{j}" for j in range(i * 4)])) for i in range(8)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert {r["component_id"] for r in got.collect()} == {93}


def test_odd_rows(spark, no_documents):
    assert near_duplicate_groups(no_documents).count() == 0
    rows = [(1, "a b c d e f", 1), (1, "a b c d e f", 2), (None, "a b c d e f", 3), (2, None, 4), (3, "", 5)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, kept int"))
    assert sorted(got.select(F.coalesce("doc_id", F.lit(-1)), "component_id", "kept").collect(), key=str) == sorted(
        [(1, 1, True), (1, 1, True), (-1, None, True), (2, 2, True), (3, 3, True)], key=str)


def test_match_threshold_misses_few():
    assert fewest_matches(80, 32) == 15
    assert fewest_matches(100, 10) == 10
