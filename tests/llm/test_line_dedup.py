"""Common lines go from every document, and come back when copies are deleted."""

from collections import Counter

import numpy as np
import pytest

from reelstat.llm import line_dedup
from reelstat.llm.line_dedup import CuckooFilter, LineIndex


def key(line):
    return line.encode().strip().lower()


def brute_force(rows, min_docs, counted=None):
    seen = Counter()
    for _, text in counted or rows:
        seen.update({key(x) for x in (text or "").split("\n")} - {b""})
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < min_docs]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def cleaned(index, docs, **options):
    return {r["doc_id"]: (r["text"] or "", r["n_lines"], r["n_dropped"]) for r in index.remove_common(docs, **options).collect()}


@pytest.mark.parametrize("min_docs", [2, 10])
def test_equals_brute_force(spark, documents, min_docs):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    index = LineIndex(spark, min_docs)
    index.insert(documents)
    want = brute_force(rows, min_docs)
    assert cleaned(index, documents) == want
    assert sum(dropped for _, _, dropped in want.values()) > 20


def test_deletion_is_reversible(spark, documents):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    index = LineIndex(spark, 10)
    index.insert(documents.where("doc_id % 2 = 0"))
    index.insert(documents.where("doc_id % 2 = 1"))
    assert cleaned(index, documents) == brute_force(rows, 10)
    index.delete(documents.where("doc_id % 2 = 1"))
    assert cleaned(index, documents) == brute_force(rows, 10, [r for r in rows if r[0] % 2 == 0])
    index.delete(documents.where("doc_id % 2 = 0"))
    assert index.counts.count() == 0 and sum(d for _, _, d in cleaned(index, documents).values()) == 0


def test_filters_are_made_anew_as_lines_grow(spark, documents, monkeypatch):
    """With a shard for every two common lines, and one line to a task."""
    monkeypatch.setattr(line_dedup, "SHARDS", 1)
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 2)
    monkeypatch.setattr(line_dedup, "LINES_PER_TASK", 1)
    monkeypatch.setattr(line_dedup, "FREQUENT", 1000)
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    index = LineIndex(spark, 3)
    index.insert(documents.where("doc_id % 6 = 0"))
    first = index.shards
    assert cleaned(index, documents) == brute_force(rows, 3, [r for r in rows if r[0] % 6 == 0])
    index.insert(documents.where("doc_id % 6 <> 0"))
    assert index.shards > first >= 1 and index.salts > 16 and 0 < index.frequent.count()
    assert cleaned(index, documents) == brute_force(rows, 3)
    index.delete(documents.where("doc_id % 6 <> 0"))
    assert cleaned(index, documents) == brute_force(rows, 3, [r for r in rows if r[0] % 6 == 0])


def test_first_copy_stays(spark):
    docs = spark.createDataFrame([(i, f"Same\nown {i}", 0) for i in (5, 3, 9)], "doc_id long, text string, n_lines int")
    index = LineIndex(spark, 2)
    index.insert(docs)
    assert cleaned(index, docs, keep_first=True) == {3: ("Same\nown 3", 2, 0), 5: ("own 5", 2, 1), 9: ("own 9", 2, 1)}


def test_filter_holds_what_was_inserted_and_forgets_what_was_deleted():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-2**63, 2**63 - 1, 40000) for _ in range(2))
    held = CuckooFilter()
    held.insert(a[:20000], b[:20000])
    held = CuckooFilter(held.to_bytes())
    assert held.contains(a[:20000], b[:20000]).all() and held.contains(a[20000:], b[20000:]).mean() < 0.01
    held.delete(a[:10000], b[:10000])
    assert held.contains(a[10000:20000], b[10000:20000]).all() and held.contains(a[:10000], b[:10000]).mean() < 0.01


def test_no_documents(spark, no_documents):
    index = LineIndex(spark)
    index.insert(no_documents)
    assert index.remove_common(no_documents).count() == 0
