"""Packing documents into fixed-length training sequences of similar cost.

A sequence's cost is linear in its tokens plus quadratic in the length of each
piece, as attention within a document is. Documents go in descending length to
the cheapest sequence that has room for them; one that fits nowhere whole is
cut to fill what room is left, so sequences come out full. Each task packs the
documents it reads, a few megabytes of text at a time, and hands on what does
not fill a sequence; a second, small pass packs those remainders together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import text_slices
from reelstat.llm.tokens import word_tokenizer
from reelstat.workspace import Workspace

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
LINEAR_COST, QUADRATIC_COST = 1.0, 1 / 2048

# A piece still to be placed: document id, first token, ids, tokens in the document.
Piece = tuple[int, int, np.ndarray, int]


def assign(lengths: list[int], sequences: int, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place pieces in empty sequences: (piece, from, to, sequence, offset).

    Longest first, each to the lowest-cost sequence with room for it, or cut
    over the lowest-cost ones with any room. Tokens beyond the room of all
    sequences get sequence -1.
    """
    cost, room = np.zeros(sequences), np.full(sequences, capacity)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        done = 0
        while done < lengths[i]:
            left = lengths[i] - done
            open_ = room >= left
            if not open_.any():
                open_ = room > 0
                if not open_.any():
                    yield i, done, lengths[i], -1, 0
                    break
            s = int(np.argmin(np.where(open_, cost, np.inf)))
            n = min(left, int(room[s]))
            yield i, done, done + n, s, capacity - int(room[s])
            cost[s] += LINEAR_COST * n + QUADRATIC_COST * n * n
            room[s] -= n
            done += n


def _packed(groups: Iterator[list[Piece]], capacity: int, level: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Pack each group with what the one before it left over.

    What the final group leaves is handed on with its ids, or with ``last``
    put into one more, partly filled sequence.
    """
    number = (level << 60) + (TaskContext.get().partitionId() << 30)
    waiting: list[Piece] = []

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], _NAMES)

    def row(piece: Piece, a: int, b: int, sequence: int | None, offset: int | None) -> tuple:
        ids = piece[2][a:b].astype("<u4").tobytes()
        return (piece[0], piece[1] + a, b - a, zlib.crc32(ids), piece[3], sequence, offset,
                ids if sequence is None else None)

    for group in groups:
        rows, rest = [], []
        for piece in waiting + group:
            whole = len(piece[2]) // capacity * capacity
            for a in range(0, whole, capacity):
                rows.append(row(piece, a, a + capacity, number, 0))
                number += 1
            if whole < len(piece[2]):
                rest.append((piece[0], piece[1] + whole, piece[2][whole:], piece[3]))
        waiting = []
        lengths = [len(p[2]) for p in rest]
        sequences = sum(lengths) // capacity
        for i, a, b, s, offset in assign(lengths, sequences, capacity):
            if s >= 0:
                rows.append(row(rest[i], a, b, number + s, offset))
            else:
                p = rest[i]
                waiting.append((p[0], p[1] + a, p[2][a:b], p[3]))
        number += sequences
        if rows:
            yield batch(rows)
    if waiting:
        offset, rows = 0, []
        for piece in waiting:
            rows.append(row(piece, 0, len(piece[2]), number if last else None, offset if last else None))
            offset += len(piece[2])
        yield batch(rows)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut documents into pieces and place them in sequences of ``capacity`` tokens.

    A document's ids are those of its text and then ``end_id``; a null or empty
    text has only that one. Returns one row per piece: the document's id,
    ``start`` and ``length`` in its ids, ``ids_crc32`` (of the piece's ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` there. Every token is in exactly one piece. All sequences are
    full except the last of each task of the second pass. Rows that repeat an
    id, or have none, are packed as documents of their own.
    """
    space = Workspace(docs.sparkSession, label="packing")

    def from_texts(batches):
        tokenizer = word_tokenizer(vocabulary)

        def groups():
            end = np.array([end_id], tokenizer.dtype).tobytes()
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for first, texts in text_slices(batch.column(1)):
                    found = [np.frombuffer(x + end, tokenizer.dtype) for x in tokenizer.encode(texts)]
                    yield [(i, 0, x, len(x)) for i, x in zip(ids[first:], found, strict=False)]

        yield from _packed(groups(), capacity, 0, last=False)

    def from_remainders(batches):
        def groups():
            for batch in batches:
                rows = batch.to_pylist()
                yield [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"]) for r in rows]

        yield from _packed(groups(), capacity, 1, last=True)

    texts = docs.select(F.col(id_col).cast("long"), text_col)
    first = space.write(texts.mapInArrow(from_texts, PIECES + ", ids binary"), "pieces")
    open_ = first.where("sequence_id is null")
    # A task leaves less than one sequence, so even the remainders of thousands of tasks are small.
    tasks = 1 + open_.agg(F.sum("length")).first()[0] // (4096 * capacity) if open_.take(1) else 1
    second = space.write(open_.coalesce(int(tasks)).mapInArrow(from_remainders, PIECES + ", ids binary"), "remainders")
    return (first.where("sequence_id is not null").union(second).drop("ids")
            .withColumnRenamed("doc_id", id_col))
