import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from chartlake.llm import prefix_trie
from chartlake.llm.prefix_trie import DigestSlots, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                 leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_equals_a_trie_built_in_memory(spark):
    # Made-up chat turns: few different ones, so that openings are shared.
    rng = random.Random(4)
    turns = [("user", "a b c"), ("assistant", "a b"), ("user", ""), ("", "d"), ("assistant", "x y  z\nw")]
    made = {c: tuple(rng.choice(turns) for _ in range(rng.randrange(6))) for c in range(300)}
    made |= {c: (turns[0],) for c in range(300, 500)} | {500: tuple(turns * 20)}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, t in made.items() for i, (role, text) in enumerate(t)]
    rows.append((None, 1, "user", "no conversation", "x"))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in made] + [(None,)], "conv_id long")
    got = conversation_trie(df, ids)
    found = [tuple(r) for r in got.select(COLUMNS).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(made)
    assert got.select("node").distinct().count() == len(found)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(empty).count() == 0


def test_slots_are_a_perfect_hash_and_tell_others_apart():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = DigestSlots(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()


def test_conversations_longer_than_a_shard_are_summed_in_pieces(monkeypatch):
    rng = random.Random(5)
    paths = {1: "abcdefghij" * 3, 2: "abcx", 3: "abcx", 4: "q" * 25, 5: "ab", 6: "q" * 3}
    steps, want = [], defaultdict(int)
    for conv, path in paths.items():
        for d in range(len(path), -1, -1):
            value = rng.randrange(9)
            steps.append((conv, d, hashlib.md5(path[:d].encode()).digest(), hashlib.md5(path[:d - 1].encode()).digest() if d else b"\xff" * 16, value, 1))
            for above in range(d + 1):
                want[hashlib.md5(path[:above].encode()).digest()] += value
    names = ["conv_id", "depth", "node", "parent", "n_leaves", "saved_tokens"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, s)) for s in steps[i:i + 4]]) for i in range(0, len(steps), 4)]
    for limit in (5, 8, 1000):
        monkeypatch.setattr(prefix_trie, "SHARD_STEPS", limit)
        got = defaultdict(int)
        for batch in prefix_trie._sum_shards(iter(batches)):
            for r in batch.to_pylist():
                got[r["node"]] += r["n_leaves"]
        assert got == want
