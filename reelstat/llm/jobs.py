"""The corpus jobs over whole tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import chat_format
from reelstat.llm.embedding_duplicates import near_duplicate_vectors
from reelstat.llm.exact_duplicates import exact_duplicates
from reelstat.llm.language_id import fit_language_model, identify_language
from reelstat.llm.line_dedup import LineIndex
from reelstat.llm.merkle_manifest import build_manifest, check_rows, row_digest
from reelstat.llm.near_duplicates import near_duplicate_groups
from reelstat.llm.packing import pack_documents
from reelstat.llm.sharding import shuffle_into_shards
from reelstat.llm.source_mixing import mix_sources
from reelstat.llm.token_alignment import align_tokenizers
from reelstat.llm.tokens import default_vocabulary
from reelstat.llm.topk_search import search
from reelstat.llm.training_order import read_records, write_in_training_order
from reelstat.session import share_package
from reelstat.sources.tables import read_table
from reelstat.workspace import Workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, data_dir, name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), words=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 4,096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), default_vocabulary())


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token sequences in training order and list the records.

    One row per record, read back from the files: its place, shard and offset,
    the ids of its documents, its number of tokens and its checksum.
    """
    length, per_shard = 2048, 4096
    docs = _table(spark, data_dir, "documents")
    path = Workspace(spark, label="training-order").table_path("shards")
    index = write_in_training_order(docs, default_vocabulary(), path, length, per_shard=per_shard)
    if not index.take(1):
        return index.withColumns({"record_offset": F.lit(0).cast("long"), "ids_crc32": F.lit(0).cast("long")})
    records = read_records(spark, path, 2 * length + 1, per_shard)
    return index.join(records.select("slot", "record_offset", F.crc32("ids").alias("ids_crc32")), "slot")


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows most similar to every 50th vector, by integer inner product."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", _scaled).alias("embedding"))
    return search(rows, rows.where("vec_id % 50 = 0"), k=5)


def _scaled(component):
    """A component in steps of 1/256; null and non-finite ones stay as they are."""
    x = component.cast("double")
    finite = ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(finite, F.floor(x * 256).cast("double")).otherwise(x)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them are never learnt from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources, weighted by the root of their size."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", F.octet_length("text").cast("long").alias("n_bytes"))
    return mix_sources(docs)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that 10 or more documents have."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark, min_docs=10)
    index.insert(docs)
    return index.remove_common(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(
        F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards of equal row counts."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(docs, ["doc_id", "text_crc32"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.9."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which of them stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))[0]


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the root of a manifest, a seventh of them with a changed length."""
    def digest(n_chars):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
        F.when(altered, digest(F.col("n_chars") + 1)).alias("altered"))
    manifest = build_manifest(docs, "lang", "doc_id", "leaf")
    checked = check_rows(manifest, F.coalesce("row.altered", "digest"))
    return checked.select("row.doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the result.

    ``turns`` has conv_id, turn, role and text. Per conversation: ``n_turns``,
    ``turns_sha256`` (of role, newline, text, newline per turn), ``loss_chars``
    and ``loss_sha256`` (of all text to learn from) and ``formatted_chars``.
    """
    parts = turns.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))
    read = chat_format.format_conversations(parts).select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_spans(F.col("formatted"), F.col("spans")).alias("learnt"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
