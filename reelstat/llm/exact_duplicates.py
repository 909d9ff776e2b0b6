"""Exact copies of texts, found by exchanging compressed fingerprints before texts.

Every block of rows sends its sorted fingerprints, Golomb-coded, to the owners
of their hash ranges. An owner answers with one bit per fingerprint: whether
another row has it too. Only the texts of rows marked that way are shuffled
and compared byte for byte; all others never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.workspace import Workspace

BLOCK_BITS = 16                  # rows of a block: their places fit in 16 bits
SPARE_BITS = 8                   # one row in 2 ** SPARE_BITS is suspected without having a copy
PRINTS_PER_OWNER, LEAST_OWNERS = 1 << 22, 16
BLOCKS_PER_ROUND = 4096          # of at most 8 KB each, so a broadcast holds 32 MB at most

MESSAGE = "file long, block long, piece long, owner int, start int, n int, data binary"
_PLACES, _REPEATS = -1, -2       # stand in the owner column for what a block tells itself


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending distinct integers from 0 by their gaps.

    The divisor is the power of two next below the mean gap, which the first
    byte names. All quotients come first, in unary, then all remainders.
    """
    gaps = np.diff(values, prepend=-1) - 1
    shift = max(int(gaps.mean()).bit_length() - 1, 0)
    stops = np.cumsum((gaps >> shift) + 1) - 1
    quotients = np.zeros(stops[-1] + 1, np.uint8)
    quotients[stops] = 1
    remainders = (gaps[:, None] >> np.arange(shift)) & 1
    return bytes([shift]) + np.packbits(np.concatenate([quotients, remainders.ravel().astype(np.uint8)])).tobytes()


def golomb_decode(data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that ``golomb_encode`` coded."""
    shift = data[0]
    bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=1))
    stops = np.flatnonzero(bits)[:n]
    remainders = bits[stops[-1] + 1:stops[-1] + 1 + n * shift].reshape(n, shift).astype(np.int64)
    gaps = ((np.diff(stops, prepend=-1) - 1) << shift) + remainders @ (1 << np.arange(shift, dtype=np.int64))
    return np.cumsum(gaps + 1) - 1


def _rows(rows: list[tuple]) -> pa.Table:
    types = [pa.int64()] * 3 + [pa.int32()] * 3 + [pa.binary()]
    names = [c.split()[0] for c in MESSAGE.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Neighbouring rows of the same file and block: (file, block), places in it, fingerprints."""
    held, key = [], None
    for batch in batches:
        file, place, prints = (batch.column(i).to_numpy() for i in range(3))
        block = place >> BLOCK_BITS
        cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(file)], strict=True):
            if a == b:
                continue
            if held and key != (file[a], block[a]):
                yield key, *map(np.concatenate, zip(*held, strict=True))
                held = []
            key = (file[a], block[a])
            held.append((place[a:b] & ((1 << BLOCK_BITS) - 1), prints[a:b]))
    if held:
        yield key, *map(np.concatenate, zip(*held, strict=True))


def _send(owner_shift: int):
    """Arrow function: (file, place, fingerprint) to one message per block and owner."""

    def run(batches):
        piece = TaskContext.get().partitionId() << 32
        for (file, block), places, prints in _blocks(batches):
            distinct, first, of, count = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
            about = int(file), int(block), piece
            rows = [(*about, _PLACES, 0, len(distinct), places[first].astype("<u2").tobytes())]
            repeats = places[count[of] > 1]
            if len(repeats):
                rows.append((*about, _REPEATS, 0, len(repeats), repeats.astype("<u2").tobytes()))
            owner = distinct >> owner_shift
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(owner)], strict=True):
                own = distinct[a:b] - (owner[a] << owner_shift)
                rows.append((*about, int(owner[a]), int(a), int(b - a), golomb_encode(own)))
            yield from _rows(rows).to_batches()
            piece += 1

    return run


def _answer(messages: pa.Table) -> pa.Table:
    """An owner's bitmaps for the messages with a fingerprint that another message has too."""
    rows = messages.to_pylist()
    prints = np.concatenate([golomb_decode(r["data"], r["n"]) for r in rows])
    order = np.argsort(prints, kind="stable")
    same = np.diff(prints[order]) == 0
    shared = np.zeros(len(prints), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    bits = np.split(shared, np.cumsum([r["n"] for r in rows])[:-1])
    return _rows([(*(r[c] for c in ("file", "block", "piece", "owner", "start", "n")), np.packbits(b).tobytes())
                  for r, b in zip(rows, bits, strict=True) if b.any()])


def _mark(told: pa.Table) -> pa.Table:
    """One bit per row of a block, from the owners' bitmaps and the block's own places."""
    rows = told.to_pylist()
    places = {r["piece"]: np.frombuffer(r["data"], "<u2") for r in rows if r["owner"] == _PLACES}
    marked = np.zeros(1 << BLOCK_BITS, bool)
    for r in rows:
        if r["owner"] == _REPEATS:
            marked[np.frombuffer(r["data"], "<u2")] = True
        elif r["owner"] >= 0:
            bits = np.unpackbits(np.frombuffer(r["data"], np.uint8), count=r["n"]).astype(bool)
            marked[places[r["piece"]][r["start"]:r["start"] + r["n"]][bits]] = True
    words = np.packbits(marked, bitorder="little").view("<i8")
    used = int(np.flatnonzero(words).max(initial=-1)) + 1
    found = [rows[0]] if used else []
    return pa.table({"file": pa.array([r["file"] for r in found], pa.int64()),
                     "block": pa.array([r["block"] for r in found], pa.int64()),
                     "words": pa.array([words[:used] for _ in found], pa.list_(pa.int64()))})


def _suspected_blocks(rows: DataFrame, n_rows: int, spare_bits: int) -> DataFrame:
    """(file, block, words): a set bit for every row whose fingerprint is not the only one of its kind."""
    width = min(n_rows.bit_length() + spare_bits, 62)
    owners = max(LEAST_OWNERS, n_rows // PRINTS_PER_OWNER)
    prints = rows.select("file", "place", F.shiftrightunsigned("print", 64 - width))
    sent = Workspace(rows.sparkSession, label="fingerprints").write(
        prints.mapInArrow(_send(max(width - owners.bit_length() + 1, 0)), MESSAGE), "messages")
    answers = sent.where("owner >= 0").groupBy("owner").applyInArrow(_answer, MESSAGE)
    return answers.union(sent.where("owner < 0")).groupBy("file", "block").applyInArrow(
        _mark, "file long, block long, words array<long>")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     spare_bits: int = SPARE_BITS) -> DataFrame:
    """Which of equal texts to keep: the row with the largest id.

    Returns one row per document: its id, ``keep_id`` (the id of the row that
    stays), ``group_size`` (rows with this text), ``kept`` and
    ``text_sha256``. A null text counts as empty. A row without an id gives
    way to one with an id; rows of equal text that agree in their id, or all
    lack one, cannot be told apart and get the same answer.

    ``docs`` is read twice and must give the same rows each time. Rows are
    told apart by their place in a Parquet file, so documents that do not come
    straight from Parquet files are written to the shared folder first.
    """
    space = Workspace(docs.sparkSession, label="exact-duplicates")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = space.write(docs, "documents")
    read = docs.select("id", text.alias("text"), F.xxhash64("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("place"))
    rows = space.write(read.select("id", "file", "place", F.xxhash64("text").alias("print"),
                                   F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), "rows")
    blocks = space.write(_suspected_blocks(rows, rows.count(), spare_bits), "suspected")

    rounds = 1 + blocks.count() // BLOCKS_PER_ROUND
    suspects = None
    for i in range(rounds):
        # Only this round's files are opened: the condition on the path is checked before reading.
        mine = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(rounds)) == i
        marks = blocks.where(F.pmod("file", F.lit(rounds)) == i)
        place = F.col("_metadata.row_index")
        part = docs.where(mine).select("id", text.alias("text"), F.xxhash64("_metadata.file_path").alias("file"),
                                       F.shiftright(place, BLOCK_BITS).alias("block"),
                                       (place % (1 << BLOCK_BITS)).cast("int").alias("place"))
        word = F.get("words", F.shiftright("place", 6))
        part = part.join(F.broadcast(marks), ["file", "block"]).where(
            F.getbit(word, F.col("place") % 64) == 1).select("id", "text")
        suspects = part if suspects is None else suspects.union(part)
    groups = (suspects.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
    found = rows.select("id", "text_sha256").join(space.write(groups, "groups"), "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")
