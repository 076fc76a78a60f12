import random

import numpy as np
import pytest

from chartlake.llm import similar_documents
from chartlake.llm.similar_documents import drop_similar_documents, group_similar_documents, parity_bits, possible_links, shingle_sets


def texts_with_copies():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    texts = [None, "", " ", "a b", "A b", "a b c", "x y z w", "X Y Z W"]
    for n in (9, 30, 60, 110, 130, 400):
        for _ in range(3):
            base = [word() for _ in range(n)]
            texts.append(" ".join(base))
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, n // 22))):
                    copy[rng.randrange(len(copy))] = word()
                texts.append("  ".join(copy[rng.randint(0, n // 20):]))
                if rng.random() < 0.3:
                    base = copy  # chains of copies link through others
    return texts + texts[8:12]


def shingles(text, n=4):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


@pytest.mark.parametrize("n_words, percent", [(4, 85), (5, 80)])
def test_groups_match_brute_force(make_docs, n_words, percent):
    texts = texts_with_copies()
    sets = [shingles(t, n_words) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = {r["doc_id"]: r for r in group_similar_documents(make_docs(enumerate(texts)), n_words, percent).collect()}
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i]["component_id"] for i in range(len(texts))] == group


def test_small_parts_give_the_same_groups(make_docs, monkeypatch):
    docs = make_docs(enumerate(texts_with_copies()))
    whole = sorted(map(tuple, group_similar_documents(docs).collect()))
    monkeypatch.setattr(similar_documents, "PART", 2)
    assert sorted(map(tuple, group_similar_documents(docs).collect())) == whole


def test_parity_bits_keep_every_linked_pair():
    rng = np.random.default_rng(3)
    sets = []
    for n in (1, 20, 31, 33, 500, 530, 40_000):
        base = rng.integers(0, 2**63, n)
        sets += [np.unique(base), np.unique(np.concatenate([base[n // 10:], rng.integers(0, 2**63, n // 25)]))]
    sizes = np.array([len(s) for s in sets])
    bits = parity_bits(np.concatenate(sets).astype(np.uint64), sizes)
    able = possible_links(bits, sizes, bits, sizes, 85)
    shared = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    linked = 100 * shared >= 85 * (sizes[:, None] + sizes - shared)
    assert able[linked].all() and linked.sum() > len(sets)
    assert able.sum() < 2 * linked.sum()


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(3, "a b c d e"), (1, "A b c d e"), (2, None), (4, ""), (None, "q r s")])
    kept = drop_similar_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 4, None}


def test_repeated_and_null_ids_leave_one_row_of_each_group(make_docs):
    docs = make_docs([(1, "a b c d e"), (1, "a b c d e"), (2, "A b c d e"), (2, "x y z"), (None, "q r s"), (None, "q r s"), (None, "Q r s")])
    kept = sorted((r["doc_id"] or 0, r["text"].lower()) for r in drop_similar_documents(docs).collect())
    assert kept == [(0, "q r s"), (1, "a b c d e"), (2, "x y z")]


def test_training_data_keep_no_copy_with_one_word_changed(make_docs):
    words = [f"w{i}" for i in range(51)]
    docs = make_docs([(1, " ".join(words)), (2, " ".join(words[:25] + ["other"] + words[26:]))])
    assert {r["component_id"] for r in group_similar_documents(docs).collect()} == {1, 2}
    assert [r["doc_id"] for r in drop_similar_documents(docs).collect()] == [1]


def test_empty_table(make_docs):
    assert group_similar_documents(make_docs([])).count() == 0


def test_long_words_that_differ_only_in_the_order_of_far_letters_have_other_sets():
    word = "a" + "x" * 255 + "b" + "x" * 300
    swapped = "b" + "x" * 255 + "a" + "x" * 300
    hashes, _ = shingle_sets([f"{w} c d e".encode() for w in (word, swapped)], 4)
    assert hashes[0] != hashes[1]
