import random

import numpy as np
import pytest

from chartlake.llm import windows
from chartlake.llm.earlier_passages import remove_earlier_passages
from chartlake.llm.repeated_bytes import remove_repeated_bytes


def texts_with_repeats():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 4)))
    shared = [" ".join(word() for _ in range(rng.randint(10, 40))) for _ in range(5)]
    texts = [None, "", " ", "x" * 90, "ab " * 60, "one two three"]
    for _ in range(70):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(1, 25))) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[10:16]


def uncovered(items, starts, window):
    covered = {i for s in starts for i in range(s, s + window)}
    return [x for i, x in enumerate(items) if i not in covered], covered


@pytest.mark.parametrize("bucket", [8 << 20, 500])
def test_repeated_bytes_match_brute_force(make_docs, monkeypatch, bucket):
    monkeypatch.setattr(windows, "BUCKET_BYTES", bucket)
    texts, window = texts_with_repeats(), 24
    places = {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        for s in range(len(data) - window + 1):
            places.setdefault(data[s:s + window], []).append((i, s))
    repeated = {p for found in places.values() if len(found) > 1 for p in found}
    rows = {r["doc_id"]: r for r in remove_repeated_bytes(make_docs(enumerate(texts)), window, 8).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        kept, covered = uncovered(data, [s for s in range(len(data)) if (i, s) in repeated], window)
        n_spans = sum(x - 1 not in covered for x in covered)
        assert (bytes(rows[i]["kept"]), rows[i]["n_bytes"], rows[i]["n_removed"], rows[i]["n_spans"]) == (bytes(kept), len(data), len(covered), n_spans)


@pytest.mark.parametrize("bucket", [8 << 20, 500])
def test_earlier_passages_match_brute_force(make_docs, monkeypatch, bucket):
    monkeypatch.setattr(windows, "BUCKET_BYTES", bucket)
    texts, window = texts_with_repeats(), 9
    words = [(t or "").split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s:s + window]), i)
    rows = {r["doc_id"]: r for r in remove_earlier_passages(make_docs(enumerate(texts)), window, 4).collect()}
    assert len(rows) == len(texts)
    for i, w in enumerate(words):
        kept, covered = uncovered(w, [s for s in range(len(w) - window + 1) if first[tuple(w[s:s + window])] < i], window)
        assert (rows[i]["kept"], rows[i]["n_words"], rows[i]["n_removed"]) == (" ".join(kept), len(w), len(covered))


def test_a_frequent_gram_is_parted_by_its_surroundings():
    rng = np.random.default_rng(5)
    around = lambda n: rng.integers(0, 256, n, np.uint8).tobytes()
    none = np.zeros(0, np.uint64)
    # The gram with the smallest hash of a long text is the key of every window that holds it.
    long = around(300_000)
    first, last, keys, _ = windows._segments(*windows.byte_symbols([long])[2:], 200, 32, none)
    phrase = long[last[keys.argmin()]:first[keys.argmin()] + 200]
    texts = [around(168) + phrase + around(168) for _ in range(300)]
    texts += [around(9) + texts[0][100:300] + around(5), around(3) + texts[1][20:220], texts[2][168:368] + around(7)]
    _, _, hashes, counts = windows.byte_symbols(texts)
    _, _, keys, _ = windows._segments(hashes, counts, 200, 32, none)
    found, times = np.unique(keys, return_counts=True)
    frequent = found[times > 50].astype(np.uint64)
    first, last, parted, _ = windows._segments(hashes, counts, 200, 32, frequent)
    assert len(frequent) and np.unique(parted, return_counts=True)[1].max() < 10
    key_at = {int(s): int(k) for a, b, k in zip(first, last, parted) for s in range(a, b + 1)}
    begin = np.cumsum(counts) - counts
    for copy, at, original, place in ((300, 9, 0, 100), (301, 3, 1, 20), (302, 0, 2, 168)):
        assert key_at[begin[copy] + at] == key_at[begin[original] + place]


def test_empty_tables(make_docs):
    assert remove_repeated_bytes(make_docs([])).count() == 0
    assert remove_earlier_passages(make_docs([])).count() == 0
