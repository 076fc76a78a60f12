"""Neighbours by cells against comparing all pairs."""

import numpy as np
import pyarrow as pa

from chartlake.operators import neighbours


def brute_force(rows, k):
    out = set()
    for own, v in rows:
        distances = sorted((float(np.sqrt(((np.array(v) - np.array(w))**2).sum())), i) for i, w in rows if i != own)
        out |= {(own, rank + 1, i) for rank, (_, i) in enumerate(distances[:k])}
    return out


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 40)
    rng = np.random.default_rng(1)
    # Crowded and lonely rows, and more equal ones than have room among the neighbours.
    v = np.concatenate([rng.random((300, 4)), 0.5 + 0.01 * rng.random((200, 4)), np.full((60, 4), 0.25), [[5, 5, 5, 5]]])
    rows = [(f"t{i:04}", x.tolist()) for i, x in enumerate(v)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "id string, v array<double>").repartition(4), 10)
    found = {(r["id"], r["rank"], r["neighbour_id"]) for r in got.collect()}
    assert len(found) == 10 * len(rows) and found == brute_force(rows, 10)


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([("a", [0.0]), ("b", [3.0]), ("c", [1.0])], "id string, v array<double>")
    got = sorted(tuple(r) for r in neighbours.nearest_neighbours(df).collect())
    assert got == [("a", 1, "c", 1.0), ("a", 2, "b", 3.0), ("b", 1, "c", 2.0), ("b", 2, "a", 3.0), ("c", 1, "a", 1.0), ("c", 2, "b", 2.0)]
    assert neighbours.nearest_neighbours(df.where("false")).count() == 0


def test_cells_fill_the_space_without_overlap():
    sample = np.random.default_rng(2).integers(0, 5, (2000, 3)).astype(float)
    low, high = neighbours.cut_cells(sample, 30)
    inside = ((sample[:, None] >= low) & (sample[:, None] < high)).all(axis=2).sum(axis=1)
    assert (inside == 1).all() and len(low) > 10


def test_boxes_of_a_cell_spare_comparisons_and_lose_nothing():
    rng = np.random.default_rng(3)
    v = np.round(rng.random((6000, 3)), 2) + 1000
    index = neighbours.CellIndex(v, pa.array([[f"t{i:04}"] for i in range(len(v))]))
    queries = v[:40] + 0.001
    reach, found = index.nearest(queries, 5, np.full(40, 0.2))
    for query, last, near in zip(queries, reach, found.to_pylist()):
        distances = np.sqrt(((v - query)**2).sum(axis=1))
        assert [n["id"] for n in near] == [f"t{i:04}" for i in np.lexsort((np.arange(len(v)), distances))[:5]]
        assert abs(last - np.sort(distances)[4]) < 1e-12
    touched = [len(neighbours._touching(queries, reach, low, high)) for _, _, low, high in index.boxes]
    assert len(touched) > 10 and sum(touched) < 0.5 * len(queries) * len(touched)
