"""Mixes stay within a block of their weights; shards have exact sizes."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm.sharding import communication_matrix, shuffle_into_shards
from reelstat.llm.source_mixing import mix_sources, schedule, source_weights


def check_schedule(available, weights):
    """Every block is sent once, and until a source runs out each is within a block of its exact weight."""
    sent, total = Counter(), sum(weights.values())
    first_end = min(available[s] / w for s, w in weights.items()) * total
    for at, (source, block, release, deadline, slot) in enumerate(schedule(available, weights)):
        assert slot == at and release <= slot < deadline and block == sent[source]
        sent[source] += 1
        if slot + 1 <= first_end:
            # A source is furthest behind just before it sends a block, and furthest ahead just after.
            share = weights[source] / total
            assert slot * share - block < 1 and block + 1 - (slot + 1) * share < 1
    assert sent == available


def test_schedule_deviates_by_less_than_a_block_from_the_weights():
    check_schedule({"a": 50_000, "b": 30_000, "c": 20_000, "d": 12}, {"a": 0.5, "b": 0.3, "c": 0.1999, "d": 0.0001})


def test_large_mixes_do_not_drift_from_the_default_weights():
    sizes = {f"s{i}": 10_000_000_000 if i == 0 else 20_000_000_000 // 19 for i in range(20)}
    check_schedule({s: -(-n // (64 << 10)) for s, n in sizes.items()}, source_weights(sizes))


def test_thousands_of_sources_are_mixed():
    check_schedule({f"s{i}": 1 + i % 7 for i in range(3000)}, {f"s{i}": 1 + i % 5 for i in range(3000)})


def test_sources_run_out_one_by_one():
    available = {"a": 5000, "b": 10, "c": 1500}
    check_schedule(available, {"a": 1, "b": 1, "c": 1})
    sent = Counter()
    for source, _, _, _, slot in schedule(available, {"a": 1, "b": 1, "c": 1}):
        sent[source] += 1
        # After b has run out, a and c go on at equal weights; after c, a is alone.
        if 30 <= slot < 3000:
            assert abs(sent["a"] - sent["c"]) < 2


def test_every_document_is_mixed_once(documents, no_documents):
    sized = documents.select("doc_id", "source", F.length("text").cast("long").alias("n_bytes"), F.lit(1).alias("slot"))
    rows = mix_sources(sized, block_bytes=500).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in documents.collect())
    assert len({(r["slot"], r["block_offset"]) for r in rows}) == len(rows)
    total = Counter()
    for r in rows:
        total[r["source"]] += (r["n_bytes"] or 0) + 1
    for source in total:
        own = sorted((r for r in rows if r["source"] == source), key=lambda r: (r["slot"], r["block_offset"]))
        at = 0
        for r in own:
            assert (r["source_block"], r["block_offset"]) == divmod(at, 500)
            at += (r["n_bytes"] or 0) + 1
    assert mix_sources(no_documents.select("doc_id", "source", F.col("n_chars").alias("n_bytes"))).count() == 0


def test_unusable_weights_are_refused():
    with pytest.raises(ValueError):
        source_weights({"a": 1}, {"a": 0})


def test_matrix_has_the_sizes_asked_for():
    sent = communication_matrix([10, 0, 55, 7], 5, 3)
    assert sent.sum(axis=1).tolist() == [10, 0, 55, 7] and sorted(sent.sum(axis=0)) == [14, 14, 14, 15, 15]


def test_shards_are_even_and_slots_gapless(spark, documents, no_documents):
    rows = spark.range(50_000).select((F.col("id") % 40_000).alias("doc_id"), F.lit("x").alias("shard"))
    got = shuffle_into_shards(rows, ["doc_id"], 7).toPandas()
    assert np.ptp(got.groupby("shard").size()) <= 1 and len(got) == 50_000
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert got["doc_id"].value_counts().sum() == 50_000
    # A uniform shuffle spreads neighbours evenly over shards and slots.
    assert abs(np.corrcoef(got["doc_id"], got["slot"])[0, 1]) < 0.02
    assert shuffle_into_shards(no_documents, ["doc_id"], 3).count() == 0
    assert shuffle_into_shards(documents.select("doc_id"), ["doc_id"], 1000).count() == documents.count()
