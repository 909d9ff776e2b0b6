"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers encode every text; wherever a token of each ends at the same
byte, a group of tokens ends. Tokens of the same group are linked, and how many
documents link a pair of ids tells how far one vocabulary's entry stands for
the other's.

Token ends come from the tokenizers' own spans. Where several tokens share a
character, spans only say which one, and the tokens' decoded bytes tell where
inside it each ends.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.text import text_slices
from reelstat.workspace import Workspace

SPACE = "▁"                 # stands for a space in sentencepiece vocabularies
CHUNKS_REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
CHUNKS_PER_TEXT = 4096
WIDE_GROUP = 4096                # links of a group that are listed one by one
PAIRS_HELD = 1 << 18             # pairs looked up in memory: 4 MB; all others are joined
SLICE_BYTES = 2 << 20

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, links array<long>")


def token_ends(begins: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from the spans (in bytes) and lengths of all tokens of a text.

    A span is taken as it is unless the token shares its last character with
    the next one: then spans overlap, or all but the last are empty.
    """
    inside = ends <= np.concatenate([[0], ends[:-1]])
    inside[:-1] |= begins[1:] < ends[:-1]
    whole = np.where(inside, -1, np.arange(len(ends)))
    last = np.maximum.accumulate(whole)
    ends, total = np.append(ends, 0), np.append(np.cumsum(lengths), 0)   # the 0 is for tokens before the first whole one
    return ends[last] + total[:-1] - total[last]


class Tokens:
    """A text's tokens: ids and the bytes where they end, and whether their bytes amount to the text."""

    def __init__(self, ids: np.ndarray, begins: np.ndarray, ends: np.ndarray, vocabulary: list[bytes],
                 lengths: np.ndarray, text: bytes):
        self.ids = ids
        self.ends = token_ends(begins, ends, lengths[ids])
        self.exact = b"".join([vocabulary[i] for i in ids.tolist()]) == text


class ByteTokenizer:
    """Byte-level BPE by the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # The printable stand-ins that byte-level vocabularies use for bytes.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        entries = self.tokenizer.get_vocab()
        self.vocabulary = [b""] * (max(entries.values()) + 1)
        for token, i in entries.items():
            self.vocabulary[i] = bytes(byte[c] for c in token) if byte.keys() >= set(token) else token.encode()
        self.lengths = np.array([len(t) for t in self.vocabulary])
        with open(path, encoding="utf-8") as file:
            before = json.load(file)["pre_tokenizer"] or {}
        self.cuts_at_space = before.get("type") == "ByteLevel" and before.get("use_regex", True)

    def encode(self, text: str) -> Tokens:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        spans = np.fromiter(itertools.chain.from_iterable(found.offsets), np.int64, 2 * len(found)).reshape(-1, 2)
        if not text.isascii():
            code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            sizes = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
            spans = np.concatenate([[0], np.cumsum(sizes)])[spans]
        return Tokens(np.array(found.ids, np.int64), spans[:, 0], spans[:, 1], self.vocabulary, self.lengths, text.encode())


class PieceTokenizer:
    """BPE with byte fallback by the sentencepiece library, which puts a space before a text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.vocabulary = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                           for i, p in enumerate(pieces)]
        self.lengths = np.array([len(t) for t in self.vocabulary])
        self.cuts_at_space = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)

    def encode(self, text: str) -> Tokens:
        """The tokens of a text that begins with a space: the one that the library adds."""
        found = self.model.encode(text[1:], return_type="proto")
        ids, ends = (np.array(x, np.int64) for x in ([p.id for p in found.pieces], [p.end + 1 for p in found.pieces]))
        begins = np.concatenate([[0], ends[:-1]])        # where the span before ends
        return Tokens(ids, begins, ends, self.vocabulary, self.lengths, text.encode())


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Aligner:
    """Aligns texts chunk by chunk, and remembers the chunks it has seen.

    A chunk is white space and what follows it. Neither tokenizer joins tokens
    over its beginning (if a vocabulary might, texts are aligned whole), so a
    text's tokens and groups are those of its chunks one after another.
    """

    _ANY_CUT = re.compile(r"(?<=\S)(?=[ \n])")
    _LONG_SPACE = re.compile(r"\s[ \n]")

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.a, self.b = ByteTokenizer(byte_vocabulary), PieceTokenizer(piece_model)
        self.cut = self.a.cuts_at_space and self.b.cuts_at_space
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        # Of each chunk: whether it has no tokens, tokens of both, groups, links, and where its pairs lie.
        self.counts = np.zeros((0, 7), np.int64)
        self.pairs = np.zeros((0, 2), np.int64)          # the pair, and its number of links
        self.used = np.zeros(0, np.int64)                # times that the chunk came up since others were forgotten

    def _forget(self) -> None:
        """Keep only chunks that came up again, and of too many of these the most frequent ones."""
        again = (self.used > 1).sum() < CHUNKS_REMEMBERED // 2
        keep = self.used > (1 if again else 2 * self.used.mean())
        keep[[i for i, g in enumerate(self.groups) if g is None]] = False
        new = np.cumsum(keep) - 1
        self.known = {c: int(new[i]) for c, i in self.known.items() if keep[i]}
        self.groups = [g for g, k in zip(self.groups, keep.tolist(), strict=True) if k]
        self.counts = self.counts[keep]
        self.pairs = self.pairs[_ranges(self.counts[:, 5], self.counts[:, 6])]
        self.counts[:, 5] = np.cumsum(self.counts[:, 6]) - self.counts[:, 6]
        self.used = np.zeros(len(self.groups), np.int64)

    def chunks(self, text: str) -> list[str]:
        text = " " + text
        if not self.cut:
            return [text]
        if "\0" in text or self._LONG_SPACE.search(text):
            return self._ANY_CUT.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]

    def _learn(self, chunks: list[str]) -> None:
        """Align new chunks, many in one text where the next one can't change their tokens."""
        joined = [c for c in chunks if self.cut and not c[-1].isspace()]
        apart = [[c] for c in chunks if not self.cut or c[-1].isspace()]
        runs = [joined[i:i + CHUNKS_PER_TEXT] for i in range(0, len(joined), CHUNKS_PER_TEXT)] + apart
        counts, pairs, start = [self.counts], [self.pairs], len(self.pairs)
        while runs:
            run = runs.pop()
            found = self._align_run(run)
            if found is None and len(run) > 1:           # look for the chunk that doesn't come back
                runs += [run[:len(run) // 2], run[len(run) // 2:]]
                continue
            self.known.update(zip(run, range(len(self.groups), len(self.groups) + len(run)), strict=True))
            if found is None:
                self.groups.append("")
                counts.append(np.array([[1, 0, 0, 0, 0, 0, 0]]))
                continue
            texts, numbers, linked = found
            self.groups += texts
            starts = start + np.cumsum(numbers[:, -1]) - numbers[:, -1]
            counts.append(np.column_stack([np.zeros(len(run), np.int64), numbers[:, :-1], starts, numbers[:, -1]]))
            pairs.append(linked)
            start += len(linked)
        self.counts, self.pairs = np.concatenate(counts), np.concatenate(pairs)

    def _align_run(self, chunks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray] | None:
        """Of each chunk: its groups as text, its numbers of tokens, groups, links and pairs; and all pairs."""
        lead = " a" if self.cut else ""                  # a text has to begin with a space, a chunk may not
        text = lead + "".join(chunks)
        a, b = self.a.encode(text), self.b.encode(text)
        if not (a.exact and b.exact):
            return None
        ends = len(lead) + np.cumsum([len(c.encode()) for c in chunks])
        common = np.intersect1d(a.ends, b.ends)
        common = common[common > len(lead)]
        ids, first, size = [], [], []
        for t in (a, b):
            own = t.ends > len(lead)
            of = np.searchsorted(common, t.ends[own])
            ids.append(t.ids[own])
            size.append(np.bincount(of, minlength=len(common)))
            first.append(np.cumsum(size[-1]) - size[-1])
        chunk = np.searchsorted(ends, common)            # of each group
        links = size[0] * size[1]

        wide = links > WIDE_GROUP
        n = np.where(wide, 0, links)
        at = np.repeat(np.arange(len(common)), n)
        step = _ranges(np.zeros(len(n), np.int64), n)
        codes = ids[0][first[0][at] + step // size[1][at]] << 32 | ids[1][first[1][at] + step % size[1][at]]
        pairs, of = np.column_stack([codes, np.ones_like(codes)]), chunk[at]
        for g in np.flatnonzero(wide):                   # too many links to list: count equal ones
            (x, m), (y, k) = (np.unique(i[f[g]:f[g] + s[g]], return_counts=True) for i, f, s in zip(ids, first, size, strict=True))
            more = np.column_stack([(x[:, None] << 32 | y).ravel(), np.outer(m, k).ravel()])
            pairs, of = np.concatenate([pairs, more]), np.append(of, np.full(len(more), chunk[g]))
        if wide.any():
            pairs, of = pairs[np.argsort(of, kind="stable")], np.sort(of)

        x, y = (list(map(str, i.tolist())) for i in ids)
        if (links == 1).all():
            groups = [f"{p}|{q}" for p, q in zip(x, y, strict=True)]
        else:
            groups = [f"{x[i]}|{y[j]}" if m == n == 1 else f"{','.join(x[i:i + m])}|{','.join(y[j:j + n])}"
                      for i, m, j, n in zip(*(v.tolist() for v in (first[0], size[0], first[1], size[1])), strict=True)]
        n_groups = np.bincount(chunk, minlength=len(chunks))
        cuts = [0, *np.cumsum(n_groups).tolist()]
        texts = [";".join(groups[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]
        sums = [np.bincount(chunk, w, len(chunks)).astype(np.int64) for w in (*size, np.ones(len(common)), links)]
        return texts, np.column_stack([*sums, np.bincount(of, minlength=len(chunks))]), pairs

    def align(self, texts: list[bytes | None]) -> pa.RecordBatch:
        """One row per text, as in ALIGNED but for the id."""
        cut = [self.chunks(t.decode()) if t else [] for t in texts]
        distinct = set().union(*cut)
        if len(self.known) > CHUNKS_REMEMBERED:
            self._forget()
        self._learn([c for c in distinct if c not in self.known])
        at = [list(map(self.known.__getitem__, chunks)) for chunks in cut]
        ends = np.cumsum([0, *map(len, at)])
        flat = np.fromiter(itertools.chain.from_iterable(at), np.int64, ends[-1])
        self.used = np.append(self.used, np.zeros(len(self.groups) - len(self.used), np.int64)) + np.bincount(
            flat, minlength=len(self.groups))
        counts = self.counts[flat]
        sums = np.concatenate([np.zeros((1, 7), np.int64), np.cumsum(counts, axis=0)])[ends]
        sums = np.diff(sums, axis=0)
        sums[sums[:, 0] > 0] = 0                         # a text with a chunk that doesn't come back has no tokens
        hashes, pairs, links = [], [], []
        for i, chunks in enumerate(at):
            if not sums[i, 1]:
                hashes.append("")
                pairs.append(np.zeros(0, np.int64))
                links.append(pairs[-1])
                continue
            hashes.append(hashlib.sha256(";".join(map(self.groups.__getitem__, chunks)).encode()).hexdigest())
            own = counts[ends[i]:ends[i + 1]]
            linked = self.pairs[_ranges(own[:, 5], own[:, 6])]
            found, of = np.unique(linked[:, 0], return_inverse=True)
            pairs.append(found)
            links.append(np.bincount(of, linked[:, 1]).astype(np.int64))
        for chunk in distinct:
            if len(chunk) > LONGEST_REMEMBERED:
                self.groups[self.known.pop(chunk)] = None
        offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (pairs, links)]
        return pa.RecordBatch.from_arrays([*(pa.array(sums[:, i]) for i in range(1, 5)), pa.array(hashes, pa.string()), *lists],
                                          ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])


_LOADED: dict[tuple[str, str], Aligner] = {}


def _aligned(byte_vocabulary: str, piece_model: str):
    def run(batches):
        key = byte_vocabulary, piece_model
        if key not in _LOADED:
            _LOADED[key] = Aligner(*key)
        for batch in batches:
            for first, texts in text_slices(batch.column(1), SLICE_BYTES):
                found = _LOADED[key].align(texts)
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *found.columns], ["doc_id", *found.schema.names])

    return run


def _held_pairs(counted: DataFrame, most: int) -> int:
    """The lowest count such that at most ``most`` pairs have it or a higher one (within a fifth)."""
    step = F.floor(F.log2("docs") * 4).cast("int")
    least = counted.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("docs").alias("docs"))
    total, lowest = 0, (1 << 62)
    for row in sorted(least.collect(), key=lambda r: -r["docs"]):
        total += row["n"]
        if total > most:
            break
        lowest = row["docs"]
    return lowest


def _look_up(pairs: np.ndarray, docs: np.ndarray, best: np.ndarray):
    """Arrow function: sum what is known of each row's pairs, and hand on the others."""

    def run(batches):
        for batch in batches:
            lists = batch.column(1), batch.column(2)
            ends = lists[0].offsets.to_numpy().astype(np.int64)
            of = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            found, links = (x.flatten().to_numpy() for x in lists)
            at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
            known = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
            sums = [np.bincount(of[known], links[known] * x[at[known]], batch.num_rows).astype(np.int64)
                    for x in (best.astype(np.int64), docs)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(of[~known], minlength=batch.num_rows))]), pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[~known])) for x in (found, links)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), *rest],
                                             ["row", "n_best", "count_sum", "pairs", "links"])

    return run


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id",
                     text_col: str = "text", pairs_held: int = PAIRS_HELD) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE (A) with a sentencepiece BPE (B) over all texts.

    Each text is encoded with a space before it. Returns two tables. The first
    has one row per document: its id, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (pairs of tokens that share a group), ``n_best``
    (those whose pair is its A id's most frequent one, ties included),
    ``count_sum`` (of their pairs' counts) and ``groups_sha256`` (of the groups'
    ids). The second has one row per linked pair of ids: ``a``, ``b``, ``docs``
    (documents that link them) and ``best``.

    Texts that are null or empty, or that a tokenizer does not give back byte
    by byte, have no tokens: zeros and an empty digest. Every row counts as a
    document, whether its id is null, repeated or neither.
    """
    space = Workspace(docs.sparkSession, label="alignment")
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    aligned = texts.mapInArrow(_aligned(byte_vocabulary, piece_model), ALIGNED)
    aligned = space.write(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")

    # An A id has no more partners than the other vocabulary has entries.
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    best = F.col("docs") == F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counted = space.write(counted.withColumn("best", best), "pairs")

    # Frequent pairs are few, and would make hot keys: look them up in memory and join only the rare ones.
    lowest = _held_pairs(counted, pairs_held)
    held = counted.where(F.col("docs") >= lowest).toArrow().sort_by("pair")
    looked_up = _look_up(*(held.column(c).to_numpy() for c in ("pair", "docs", "best")))
    sums = space.write(aligned.select("row", "pairs", "links").mapInArrow(
        looked_up, "row long, n_best long, count_sum long, pairs array<long>, links array<long>"), "sums")
    rare = (sums.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("n"))))
            .join(counted.where(F.col("docs") < lowest), "pair")
            .select("row", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"),
                    (F.col("n") * F.col("docs")).alias("count_sum")))
    total = sums.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    per_document = aligned.join(total, "row").select(
        F.col("doc_id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    table = counted.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "docs", "best")
    return per_document, table
