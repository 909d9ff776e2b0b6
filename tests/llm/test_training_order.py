"""Records hold every document's ids once, at the permuted places."""

import numpy as np
from tokenizers import Tokenizer

from reelstat.llm.tokens import default_vocabulary
from reelstat.llm.training_order import permuted, read_records, write_in_training_order


def test_permutation_is_one_to_one_and_keyed():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        assert sorted(permuted(np.arange(size), size, 1)) == list(range(size))
    assert (permuted(np.arange(1000), 1000, 1) != permuted(np.arange(1000), 1000, 2)).mean() > 0.9


def test_records_round_trip(spark, documents, tmp_path):
    length, per_shard, path = 256, 10, f"{tmp_path}/order"
    index = write_in_training_order(documents, default_vocabulary(), path, length, per_shard=per_shard).collect()
    records = {r["slot"]: r for r in read_records(spark, path, 2 * length + 1, per_shard).collect()}
    assert sorted(records) == list(range(len(index))) == sorted(r["slot"] for r in index)
    assert all(r["record_offset"] == slot % per_shard * (2 * length + 1) for slot, r in records.items())
    tokenizer = Tokenizer.from_file(default_vocabulary())
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in documents.collect()}
    found = {i: 0 for i in ids}
    for r in index:
        held = np.frombuffer(records[r["slot"]]["ids"], "<u2").tolist()
        assert len(held) == length and set(held[r["n_tokens"]:]) <= {2}
        at = 0
        for i in r["doc_ids"]:
            part = ids[i][found[i]:found[i] + r["n_tokens"] - at]
            assert held[at:at + len(part)] == part
            found[i] += len(part)
            at += len(part)
        assert at == r["n_tokens"]
    later = read_records(spark, path, 2 * length + 1, per_shard, from_slot=25)
    assert later.count() == len(index) - 25


def test_no_documents(no_documents, tmp_path):
    assert write_in_training_order(no_documents, default_vocabulary(), f"{tmp_path}/none").count() == 0
