import numpy as np

from chartlake.llm.nearest_vectors import fit_code, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_force(vectors, queries, k):
    out = []
    for own in queries:
        q = vectors[own]
        near = sorted((-(v @ q / np.linalg.norm(v) / np.linalg.norm(q)).round(12), i) for i, v in vectors.items() if i != own)
        out += [(own, rank + 1, i) for rank, (_, i) in enumerate(near[:k])]
    return sorted(out)


def test_finds_nearly_all_true_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(10, 24))
    vectors = {i: np.float32(centres[i % 10] + rng.normal(size=24)).astype(float) for i in range(3000)}
    df = table(spark, vectors.items())
    got = nearest_vectors(df, df.where("vec_id % 50 = 0"), 5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    rows = got.collect()
    assert len(rows) == 60 * 5
    want = {(q, i) for q, _, i in brute_force(vectors, range(0, 3000, 50), 5)}
    assert len(want & {(r["query_id"], r["vec_id"]) for r in rows}) >= 0.95 * len(want)
    r = rows[0]
    a, b = vectors[r["query_id"]], vectors[r["vec_id"]]
    assert abs(r["score"] - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_equal_vectors_rank_by_id_and_unusable_ones_take_no_part(spark):
    rng = np.random.default_rng(2)
    same = rng.normal(size=8)
    vectors = {i: same for i in range(40)} | {i: rng.normal(size=8) for i in range(40, 60)}
    odd = [(100, None), (101, [0] * 8), (102, [1, None] + [0] * 6), (103, [float("nan")] * 8), (104, [float("inf")] + [1] * 7), (105, [1, 2]), (None, same), (106, [])]
    df = table(spark, [*vectors.items(), *odd])
    got = nearest_vectors(df, df.where("vec_id in (0, 7, 100, 101, 103)"), 5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, i) for i in (1, 2, 3, 4, 5)] + [(7, i) for i in (0, 1, 2, 3, 4)]


def test_few_or_no_vectors(spark):
    df = table(spark, [(1, [1, 0]), (2, [1, 1]), (3, [0, 1])])
    assert [(r["vec_id"], r["rank"]) for r in nearest_vectors(df, df.where("vec_id = 1"), 5).orderBy("rank").collect()] == [(2, 1), (3, 2)]
    assert nearest_vectors(df.where("false"), df, 5).count() == 0
    assert nearest_vectors(df, df.where("false"), 5).count() == 0


def test_codes_of_long_vectors_differ_with_the_angle():
    rng = np.random.default_rng(3)
    sample = rng.normal(size=(2000, 200))
    code = fit_code(sample, 5)
    near = sample + 0.3 * rng.normal(size=sample.shape)
    differ = np.bitwise_count(code.encode(sample) ^ code.encode(near))
    assert differ.mean() < 12 and np.bitwise_count(code.encode(sample[1:]) ^ code.encode(sample[:-1])).mean() > 28
