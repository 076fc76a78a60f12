"""Genre graph operators against brute force on small built inputs."""

import itertools

import numpy as np
import pytest

from chartlake.operators import genre as gn
from chartlake.plans import genre


def sequential_complete_linkage(n, dist):
    """Textbook complete linkage: merge the closest pair (ties to lower ids), one at a time."""
    d = {}
    for (a, b), v in dist.items():
        d[(min(a, b), max(a, b))] = v
    members = {i: {i} for i in range(n)}
    heights = []
    while len(members) > 1:
        best = None
        for a, b in itertools.combinations(sorted(members), 2):
            h = max(d.get((min(x, y), max(x, y)), 1.0) for x in members[a] for y in members[b])
            if best is None or (h, a, b) < best:
                best = (h, a, b)
        h, a, b = best
        new = max(members) + 1 if max(members) >= n else n
        new = max(max(members) + 1, n + len(heights))
        members[new] = members.pop(a) | members.pop(b)
        heights.append(h)
    return sorted(heights)


def test_complete_linkage_matches_sequential(spark):
    rng = np.random.default_rng(7)
    n = 9
    names = [f"g{i}" for i in range(n)]
    dist = {}
    for a, b in itertools.combinations(range(n), 2):
        if rng.random() < 0.7:
            dist[(a, b)] = round(float(rng.random()) * 0.9, 6)
    nodes = spark.createDataFrame([(x,) for x in names], "node string")
    edges = spark.createDataFrame([(names[a], names[b], v) for (a, b), v in dist.items()], "a string, b string, d double")
    leaves, merges = gn.complete_linkage(nodes, edges)
    got = sorted(r["distance"] for r in merges.collect())
    assert got == pytest.approx(sequential_complete_linkage(n, dist))
    sizes = {r["id"]: r["size"] for r in merges.collect()}
    assert max(sizes.values()) == n
    flat = gn.flat_clusters(leaves, merges, 3).collect()
    assert len(flat) == n and len({r["cluster"] for r in flat}) == 3


def test_complete_linkage_takes_few_jobs_a_round(spark):
    """A chain of close pairs merges one pair a round, so what a round costs decides how long a tree takes."""
    n = 8
    nodes = spark.createDataFrame([(f"g{i}",) for i in range(n)], "node string")
    edges = spark.createDataFrame([(f"g{a}", f"g{b}", b / 10) for a, b in itertools.combinations(range(n), 2)],
                                  "a string, b string, d double")
    spark.sparkContext.setJobGroup("linkage-rounds", "linkage")
    try:
        _, merges = gn.complete_linkage(nodes, edges)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("linkage-rounds"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r["distance"] for r in merges.orderBy("id").collect()] == pytest.approx([b / 10 for b in range(1, n)])
    assert jobs < 12 * n, jobs


def test_pagerank_sums_to_one(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcd"], "node string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("b", "c", 0.5), ("c", "b", 0.5),
                                   ("a", "a", 1.0)], "src string, dst string, w double")
    ranks = {r["node"]: r["score"] for r in gn.pagerank(nodes, edges).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-6)
    assert ranks["d"] < ranks["b"]


def test_playlist_rules_order(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("Unknown", "Acid Jazz & Funk & Soulful House"), ("Pop", "Hip Hop Hits"),
                                ("Unknown", "Hip Hop Hits"), ("Unknown", None)], "genre string, playlist string")
    out = [r[0] for r in df.select(gn.apply_playlist_rules(F.col("genre"), F.col("playlist"))).collect()]
    assert out == ["R&B & Soul", "Pop", "Hip hop & Rap", "Unknown"]


def test_genre_pagerank_matches_power_iteration(spark, data_root):
    from chartlake.plans import genre as plans

    sf_dir = f"{data_root}/sf0.01"
    vocab = sorted(r["genre"] for r in plans.genre_vocabulary(spark, sf_dir).collect())
    idx = {g: i for i, g in enumerate(vocab)}
    n = len(vocab)
    w = np.zeros((n, n))
    for r in plans.genre_similarity(spark, sf_dir).collect():
        w[idx[r["genre_a"]], idx[r["genre_b"]]] = r["cosine"]
    strength = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(100):
        spread = np.where(strength[:, None] > 0, w / np.where(strength > 0, strength, 1)[:, None], 0.0)
        dangling = rank[strength == 0].sum()
        new = (1 - 0.85) / n + 0.85 * (rank @ spread + dangling / n)
        done = np.abs(new - rank).sum() < n * 1e-6
        rank = new
        if done:
            break
    got = {r["genre"]: (r["score"], r["rank"]) for r in plans.genre_pagerank(spark, sf_dir).collect()}
    assert sum(s for s, _ in got.values()) == pytest.approx(1.0)
    for g, i in idx.items():
        assert got[g][0] == pytest.approx(rank[i], rel=1e-6)
    order = sorted(vocab, key=lambda g: (got[g][0], g), reverse=True)
    assert [got[g][1] for g in order] == list(range(1, n + 1))


def test_cooccurrence_counts_pairs_within_a_song(spark):
    bow = spark.createDataFrame([("s", "pop", 2), ("s", "rock", 3), ("t", "pop", 1), (None, "pop", 5)], "track_id string, genre string, n bigint")
    assert {tuple(r) for r in gn.cooccurrence(bow).collect()} == {("pop", "pop", 5), ("rock", "rock", 9), ("pop", "rock", 6), ("rock", "pop", 6)}


def test_songs_are_read_once_for_similarities_and_vectors(spark, data_root):
    root = f"{data_root}/sf0.001"
    for df in (genre.genre_similarity(spark, root), genre.similarity_vectors(spark, root)):
        assert not any(name in path for path in df.inputFiles() for name in ("playlist_tracks", "artist_profiles"))
    # A fit's tasks all report to the driver, in each of its rounds.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        assert genre.similarity_vectors(spark, root).rdd.getNumPartitions() < 10
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
