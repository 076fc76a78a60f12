import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartlake.llm.packing import pack_documents, plan_packing
from chartlake.llm.sharding import difference, shard_documents
from chartlake.llm import sharding
from chartlake.llm.tokens import vocabulary_path, word_encoder


def odd_texts():
    rng = random.Random(5)
    words = ["one", "Two,", "three.", "vier", "été", "...", "a1b", "<|endoftext|>"]
    texts = [None, "", " \n ", "same text", "same text", "same text"]
    return texts + [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))) for _ in range(60)]


def test_plan_uses_each_piece_once_and_fills_exactly():
    counts = {5: 3, 3: 5, 2: 4, 1: 2, 8: 1, 4: 2}
    plan = plan_packing(counts, 8)
    assert plan.n_sequences == -(-sum(k * n for k, n in counts.items()) // 8)


def test_packing_keeps_every_id(make_docs):
    texts = odd_texts()
    rows = [r.asDict() for r in pack_documents(make_docs(enumerate(texts)), capacity=64).collect()]
    tokenizer = word_encoder(vocabulary_path()).tokenizer
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert len(pieces[i]) == -(-len(ids) // 64)
        for k, r in pieces[i].items():
            own = ids[64 * k:64 * k + 64]
            assert (r["start"], r["length"], r["ids_crc32"]) == (64 * k, len(own), zlib.crc32(own.tobytes()))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 1


def test_packing_of_an_empty_table(make_docs):
    assert pack_documents(make_docs([])).count() == 0


def test_differencing_beats_longest_first():
    assert sorted(Counter(difference([8, 7, 6, 5, 4], 2)).values()) == [2, 3]
    rng = random.Random(1)
    sizes = [rng.randrange(1, 1000) for _ in range(500)]
    held = [0] * 16
    for size, shard in zip(sizes, difference(sizes, 16)):
        held[shard] += size
    assert max(held) - min(held) <= 5


@pytest.mark.parametrize("large", [20_000, 8])
def test_shards(make_docs, monkeypatch, large):
    monkeypatch.setattr(sharding, "LARGE_GROUPS", large)
    texts = odd_texts()
    rows = shard_documents(make_docs(enumerate(texts)), 4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    home, slots, held = {}, defaultdict(list), Counter()
    for r in rows:
        text = texts[r["doc_id"]]
        data = (text or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert home.setdefault(text, r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
        held[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(held.values()) - min(held.values()) < 0.05 * sum(held.values())


def test_shards_of_an_empty_table(make_docs):
    assert shard_documents(make_docs([])).count() == 0
