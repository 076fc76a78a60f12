import math
import random
import re
from collections import Counter

import numpy as np

from chartlake.llm.ranked_search import ImpactGrid, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * c.total() * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text)), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out)


def test_equals_scoring_every_document(spark, make_docs):
    rng = random.Random(6)
    words = ["a", "B", "b", "Été", "été", "x1", "x-1", "ü", " ", "long", "longer", "İ"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(400)]
    docs += [(i, "Equal words rank by number") for i in range(400, 440)] + [(500, None), (501, ""), (502, "?!"), (503, "w1 " * 20_000)]
    items = [(0, "a b été w1 w2 w2"), (1, "equal WORDS"), (2, None), (3, ""), (4, "unknown"), (5, "X1, ü; W3 w4 w5 w6 w7!")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    got = rank_documents(make_docs(docs), table, 20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(docs, items, 20)


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(make_docs([]), items).count() == 0
    assert rank_documents(make_docs([(1, "a")]), items.where("false")).count() == 0


def test_grid_finds_the_best_columns_and_keeps_earlier_ones():
    rng = np.random.default_rng(7)
    values = rng.integers(0, 50, (37, 500)) * (rng.random((37, 500)) < 0.3)
    rows, columns = np.nonzero(values)
    grid = ImpactGrid(rows, columns, values[rows, columns])
    asked, times = np.array([0, 5, 9, 36]), np.array([1, 3, 1, 2])
    scores = times @ values[asked]
    held = np.array([scores.max(), 1]), np.array([-5, -4])
    ids = np.arange(500)
    want = sorted([*zip(-scores, ids), *zip(-held[0], held[1])])[:10]
    got = grid.best(asked, times, ids, held, 10)
    assert list(zip(-got[0], got[1])) == want
