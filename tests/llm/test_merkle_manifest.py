"""Manifest and proofs equal those of a plain tree built in one place."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from reelstat.llm.merkle_manifest import build_manifest, check_rows, missing_nodes, row_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([h(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels, place):
    out = []
    for nodes in levels[:-1]:
        out += nodes[place ^ 1:(place ^ 1) + 1]
        place >>= 1
    return out


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@given(st.integers(1, 70), st.data())
def test_missing_nodes_complete_all_proofs_and_no_more(width, data):
    places = sorted(data.draw(st.sets(st.integers(0, width - 1), min_size=1)))
    known, level, need = set(places), 0, {}
    n = width
    wanted = [set() for _ in range(width.bit_length() + 1)]
    for p in places:
        w, lv = width, 0
        while w > 1:
            if p ^ 1 < w:
                wanted[lv].add(p ^ 1)
            p, w, lv = p >> 1, (w + 1) >> 1, lv + 1
    while n > 1:
        need[level] = wanted[level] - known
        known, n, level = {p >> 1 for p in known}, (n + 1) >> 1, level + 1
    assert {lv: set(x.tolist()) for lv, x in missing_nodes(np.array(places), width)} == need


@pytest.mark.parametrize("levels, part_bits", [(12, 15), (2, 2)])
def test_equals_a_plain_tree(spark, levels, part_bits):
    # Small passes and partitions make proofs cross them.
    sizes = {None: 7, "": 1, "en": 83, "é": 2, "z": 16}
    rows = [(i * 5 % 109, lang, f"text {i} é" if i % 6 else None) for i, lang in
            enumerate(x for lang, n in sizes.items() for x in [lang] * n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    docs = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    manifest = build_manifest(docs, "lang", "doc_id", "leaf", levels, part_bits)
    claimed = F.when(F.col("row.doc_id") % 7 == 0, F.lit("0" * 64)).otherwise(F.col("digest"))

    lower = {lang: sorted(r for r in rows if r[1] == lang) if lang is not None
             else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for lang in sizes}
    trees = {lang: tree([leaf(r) for r in own]) for lang, own in lower.items()}
    names = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    top = tree([trees[x][-1][0] for x in names])
    want = {}
    for lang, own in lower.items():
        for place, r in enumerate(own):
            proof = siblings(trees[lang], place) + siblings(top, names.index(lang))
            want[r[0]] = (leaf(r), trees[lang][-1][0], top[-1][0], h(*proof), r[0] % 7 != 0)
    got = {r["row"]["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"])
           for r in check_rows(manifest, claimed).collect()}
    assert got == want
    good = [r for r in check_rows(manifest, F.col("digest")).collect()]
    assert all(r["folded_root"] == manifest.root for r in good)


def test_odd_rows(spark, no_documents):
    def manifest(docs):
        return build_manifest(docs.withColumn("leaf", row_digest(*map(F.col, docs.columns))), "lang", "doc_id", "leaf")

    empty = manifest(no_documents)
    assert empty.root is None and check_rows(empty, F.col("digest")).count() == 0
    one = manifest(spark.createDataFrame([(None, None, None)], "doc_id long, text string, lang string"))
    assert one.root == leaf((None, None, None))
    repeated = spark.createDataFrame([(1, "a", "en", 5, "x")] * 3 + [(None, "a", "en", 6, "y")] * 2,
                                     "doc_id long, text string, lang string, place long, digest string")
    got = check_rows(manifest(repeated), F.col("digest")).collect()
    assert len(got) == 5 and all(r["verified"] for r in got) and len({r["proof_sha256"] for r in got}) > 2
