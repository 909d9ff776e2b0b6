"""Alignment equals that of encoding each text on its own and comparing decoded bytes."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstat.llm.token_alignment import Aligner, align_tokenizers

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = ["héllo  wörld 😀😀 x", "\U00012345\U00012345z", " lead", "  two\n\n three \n", "tab\there\x1f and", "x▁y fine", "fine too",
       "</s> <0x41> <|endoftext|>", "don't. We'll; it's", "\n", " ", "a\n", "\0 nul", "日本語のテキスト。 次", "é éé",
       "ไทย ภาษา", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx" * 50, "…—“q”", "﻿mark", "a　b  c", "𝔘𝔫𝔦 𝔠𝔬"]


def plain(text, a, b, names):
    """(ids, ends) of both and the groups between common ends, from decoded bytes alone."""
    data = (" " + (text or "")).encode()
    ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    bytes_a = [names[i] for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i in ids_b for p in [b.id_to_piece(i)]]
    if not text or b"".join(bytes_a) != data or b"".join(bytes_b) != data:
        return []
    groups, at_a, at_b, x, y = [], 0, 0, [], []
    ids_a, ids_b = list(zip(ids_a, bytes_a)), list(zip(ids_b, bytes_b))
    while ids_a or ids_b:
        if at_a <= at_b:
            i, token = ids_a.pop(0)
            x, at_a = [*x, i], at_a + len(token)
        else:
            i, token = ids_b.pop(0)
            y, at_b = [*y, i], at_b + len(token)
        if at_a == at_b:
            groups.append((x, y))
            x, y = [], []
    return groups


@pytest.fixture(scope="module")
def tools():
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    return a, b, {i: bytes(byte.get(c, 0) for c in t) for t, i in a.get_vocab().items()}


def brute_force(texts, tools):
    groups = [plain(t, *tools) for t in texts]
    links = [Counter((p, q) for x, y in g for p in x for q in y) for g in groups]
    docs = Counter(pair for own in links for pair in own)
    best = Counter()
    for (p, _), n in docs.items():
        best[p] = max(best[p], n)
    return docs, [(sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values()),
                   sum(n for pair, n in own.items() if docs[pair] == best[pair[0]]), sum(n * docs[p] for p, n in own.items()),
                   hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g).encode()).hexdigest()
                   if g else "") for g, own in zip(groups, links)]


@pytest.mark.parametrize("held", [1 << 18, 30, 0])
def test_equals_brute_force(spark, texts, tools, held):
    texts = [t if t is None or len(t) < 9000 else t[:9000] for t in texts] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found, pairs = align_tokenizers(docs, A, B, pairs_held=held)
    counts, want = brute_force(texts, tools)
    got = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert sum(1 for w in want if not w[0]) < 8
    if held == 30:
        assert {(r["a"], r["b"]): r["docs"] for r in pairs.collect()} == counts


def test_forgotten_chunks_are_learnt_again(monkeypatch, texts):
    texts = [(t or "").encode() for t in texts[:60]] + [t.encode() for t in ODD]
    whole = Aligner(A, B).align(texts)
    monkeypatch.setattr("reelstat.llm.token_alignment.CHUNKS_REMEMBERED", 50)
    monkeypatch.setattr("reelstat.llm.token_alignment.WIDE_GROUP", 1)
    aligner = Aligner(A, B)
    for _ in range(2):
        rows = [aligner.align([t]).to_pylist()[0] for t in texts]
        assert rows == whole.to_pylist()


def test_texts_are_aligned_whole_if_a_vocabulary_joins_words(texts):
    aligner = Aligner(A, B)
    data = [(t or "").encode()[:5000].decode(errors="ignore").encode() for t in texts[:60] + ODD]
    want = aligner.align(data)
    whole = Aligner(A, B)
    whole.cut = False
    assert whole.align(data) == want


def test_odd_rows(spark, no_documents):
    found, pairs = align_tokenizers(no_documents, A, B)
    assert found.count() == pairs.count() == 0
    docs = spark.createDataFrame([(None, "a b", 1), (1, "a b", 2), (1, "a b", 3), (2, None, 4)], "doc_id long, text string, n_a int")
    got = sorted((r["doc_id"] or 0, r["n_a"], r["n_best"], r["count_sum"]) for r in align_tokenizers(docs, A, B)[0].collect())
    assert got == [(0, 2, 2, 6), (1, 2, 2, 6), (1, 2, 2, 6), (2, 0, 0, 0)]
