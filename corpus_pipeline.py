"""A corpus from raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, sf_dir) and returns documents with the columns
it was given; the last one returns where each piece of text goes. ``run``
writes each stage's result to the session's shared folder, so a failure or a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.jobs import share_package
from reelstat.llm.language_id import fit_language_model, keep_recognised
from reelstat.llm.line_dedup import LineIndex
from reelstat.llm.near_duplicates import near_duplicate_groups
from reelstat.llm.packing import pack_documents
from reelstat.llm.source_mixing import mix_sources
from reelstat.llm.tokens import default_vocabulary
from reelstat.sources.tables import read_table
from reelstat.workspace import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TEXTS_PER_BATCH = 1000


def ready_workers(spark: SparkSession) -> None:
    """Let Python workers import the package, and send them at most ``TEXTS_PER_BATCH`` texts at a time.

    An executor and its workers each hold whole batches. The setting stays with
    the session, as a stage's texts are only sent when its result is read.
    """
    share_package(spark)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    spark.conf.set(name, min(now, TEXTS_PER_BATCH) if now > 0 else TEXTS_PER_BATCH)


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but those of documents renamed, so that none clashes with what a stage adds."""
    return docs.toDF(*[c if c in COLUMNS else f"_extra_{i}" for i, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that fit none of the languages the labels know.

    Without any label, every document with letters stays.
    """
    ready_workers(spark)
    return keep_recognised(docs, fit_language_model(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line that 10 or more documents have in the first of them only.

    A document that had nothing but such lines is a copy of others, and goes.
    """
    ready_workers(spark)
    rows = set_aside(docs)
    index = LineIndex(spark, min_docs=10)
    index.insert(rows)
    cleaned = index.remove_common(rows, keep_first=True)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"(?U)\S")
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.where(~emptied).withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(
        rows.columns).toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80 % of its five-word shingles.

    Of rows equal in every column one is kept, with or without an id. Different
    rows with the same id are documents of their own.
    """
    ready_workers(spark)
    rows = set_aside(docs)
    row_hash = F.xxhash64(*rows.columns)
    shared = rows.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(row_hash).alias("low"), F.max(row_hash).alias("high")).where("low < high")
    shared = Workspace(spark, label="corpus").write(shared.select("doc_id", F.lit(True).alias("_shared")), "shared-ids")
    own_id = F.when(F.col("_shared"), row_hash).otherwise(F.col("doc_id"))
    rows = rows.join(shared, "doc_id", "left").withColumn("_row_id", own_id).select(*rows.columns, "_row_id")
    copies = near_duplicate_groups(rows, "_row_id", words=5).where(~F.col("kept")).select("_row_id")
    return rows.dropDuplicates().join(copies, "_row_id", "left_anti").drop("_row_id").toDF(*docs.columns)


def order_by_source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in an order that holds every source at its target weight.

    The order is that of the files and of the rows in them, which the next
    stage reads and packs piece by piece.
    """
    ready_workers(spark)
    rows = set_aside(docs)
    # Drawn by the whole row, so that rows without an id or with the same one are spread out too.
    sized = rows.withColumns({"n_bytes": F.octet_length("text").cast("long"), "row_hash": F.xxhash64(*rows.columns)})
    return mix_sources(sized, id_col="row_hash").repartitionByRange("slot", "block_offset").sortWithinPartitions(
        "slot", "block_offset").select(rows.columns).toDF(*docs.columns)


def in_written_order(docs: DataFrame) -> DataFrame:
    """Ids and texts in the order in which they were written: by file, then by row.

    Spark reads large files first. Rows that come from no file keep the order they have.
    """
    name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    try:
        placed = docs.select("doc_id", "text", F.length(name).alias("digits"), name.alias("file"), row.alias("row"))
    except AnalysisException:
        return docs.select("doc_id", "text")
    order = ["digits", "file", "row"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all text in training sequences of 4,096 tokens, numbered in the order of the documents.

    Only what a task's last sequence has no room for goes to sequences at the end.
    """
    ready_workers(spark)
    return pack_documents(in_written_order(docs), default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("mixing", order_by_source_mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    space = Workspace(spark, label="corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.write(stage(spark, docs, sf_dir), name)
    return docs
