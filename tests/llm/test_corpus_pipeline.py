"""Stages of the corpus pipeline lose no document and multiply none."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_mixing_keeps_every_row_once(spark):
    rows = [(None, f"no id {i}", "en", "a", 7) for i in range(5)] + [(1, "same", "en", "b", 4)] * 4 + [(2, None, None, None, None)]
    mixed = corpus_pipeline.order_by_source_mix(spark, spark.createDataFrame(rows, DOCS), "")
    assert Counter(map(tuple, mixed.collect())) == Counter(rows)


def test_one_of_equal_rows_is_kept(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "en", "a", 33)] * 3 + [(None, text, "en", "a", 33)] * 2 + [(None, "other", "en", "a", 5), (4, text, "en", "b", 33)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert Counter(map(tuple, kept.collect())) == Counter({rows[0], rows[3], rows[5]})


def test_language_fit_decides_what_is_kept(spark):
    # Texts made up for the test: two labelled languages of invented syllables, and an unlabelled one unlike both.
    rng = random.Random(5)
    sounds = {"aa": ["th", "er", "on", "an"], "bb": ["ü", "ch", "ei", "sk"], None: ["zy", "wq", "xo", "vij"]}
    rows = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(60)), lang, "a", 0)
            for lang, s in sounds.items() for i in range(40)]
    rows += [(99, "theron", None, "a", 6), (100, "12 34", "aa", "a", 5)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert Counter(r["lang"] for r in kept.collect()) == {"aa": 40, "bb": 40, None: 1}


def test_stages_send_few_texts_at_a_time_to_python(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        yield from (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in batches)

    try:
        spark.conf.set(name, 10_000)
        docs = spark.range(2500).coalesce(1).selectExpr("id doc_id", "concat('text ', id) text", "'en' lang", "'a' source", "5L n_chars")
        kept = corpus_pipeline.order_by_source_mix(spark, docs, "")
        assert kept.count() == 2500
        assert max(r["n"] for r in docs.mapInArrow(sizes, "n long").collect()) <= 1000
    finally:
        spark.conf.set(name, before)


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "a clean text", None, "a", 12), (2, "Ещё один", None, "a", 8), (3, "12 34", None, "a", 5)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_copies_left_with_blank_lines_only_are_dropped(spark):
    rows = [(i, "the same line\n\n \t\n \n", "en", "a", 20) for i in range(12)] + [(20, "\n\n", "en", "a", 2), (21, "the same line\n\nown", "en", "a", 18)]
    kept = corpus_pipeline.drop_common_lines(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 20, 21]


def test_different_texts_with_one_id_are_all_kept(spark):
    copied, own = "one two three four five six seven", "a text that no other document has at all"
    rows = [(3, copied, "en", "a", 33), (5, copied, "en", "b", 33), (5, own, "en", "b", 40), (5, own, "en", "b", 40)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r["text"] for r in kept.collect()) == sorted([copied, own])


def test_stages_leave_further_columns_as_they_are(spark):
    extra = ["n_lines", "n_dropped", "slot", "release", "deadline", "source_block", "block_offset", "n_bytes", "row_hash", "_row_id"]
    rows = [(i, f"text number {i}\nwith a common line", "en", "a", 36) for i in range(12)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in extra})
    for stage in (corpus_pipeline.drop_common_lines, corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.order_by_source_mix):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        found = out.collect()
        assert len(found) == 12 and all(r[c] == f"{c}{r['doc_id']}" for r in found for c in extra)


def test_sequences_follow_the_order_in_which_documents_were_written(spark, tmp_path):
    # Later files are larger, and Spark reads the largest first.
    rows = [(i, "word " * (3000 * (1 + i // 4)), "en", "a", 0) for i in range(20)]
    for i in range(5):
        spark.createDataFrame(rows[4 * i:4 * i + 4], DOCS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{i}")
    docs = spark.read.parquet(*[f"{tmp_path}/{i}" for i in range(5)])
    files = docs.select("_metadata.file_name", "doc_id").orderBy("file_name", "doc_id").collect()
    assert [r["doc_id"] for r in corpus_pipeline.in_written_order(docs).collect()] == [r["doc_id"] for r in files]


@pytest.mark.parametrize("empty", [False, True])
def test_whole_run(spark, documents, no_documents, tmp_path, empty):
    docs = no_documents if empty else documents
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(packed) != empty
    pieces, sequences = {}, {}
    for r in packed:
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in pieces.values():
        assert sum(n for _, n, _ in parts) == parts[0][2] and min(parts)[0] == 0
    assert all(sum(n for _, n in parts) <= 4096 for parts in sequences.values())
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    assert all(any(c.isalpha() for c in texts[i]) for i in pieces)
