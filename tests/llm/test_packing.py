"""Packed pieces rebuild every document's ids, in full sequences."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstat.llm.packing import assign, pack_documents
from reelstat.llm.tokens import WordTokenizer, default_vocabulary


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(default_vocabulary())


def test_ids_equal_the_tokenizers(texts, plain):
    odd = ["J̌ aé É", "It's they'LL. end..", "a,b ,, c.). 'S", "x y z\x1ca", "日本語 ok ΑΣ Σ", "İstanbul ǅ", "l'été, d'art;"]
    texts = [t for t in texts if t] + odd
    mine = WordTokenizer(default_vocabulary())
    for _ in range(2):
        got = [np.frombuffer(x, mine.dtype).tolist() for x in mine.encode([t.encode() for t in texts])]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_token_once_and_little_padding(documents, plain):
    capacity = 512
    pieces = pack_documents(documents, default_vocabulary(), capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    total = 0
    for r in documents.collect():
        ids = np.array(plain.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for p in sorted(by_doc[r["doc_id"]], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            assert p["ids_crc32"] == zlib.crc32(ids[at:at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
        total += at
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    assert len(by_sequence) == -(-total // capacity)


def test_longest_go_first_to_the_cheapest_with_room():
    placed = list(assign([5, 9, 2, 4], 2, 10))
    assert placed == [(1, 0, 9, 0, 0), (0, 0, 5, 1, 0), (3, 0, 4, 1, 5), (2, 0, 1, 1, 9), (2, 1, 2, 0, 9)]


def test_no_documents(no_documents):
    assert pack_documents(no_documents, default_vocabulary()).count() == 0
