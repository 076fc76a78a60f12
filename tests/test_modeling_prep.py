"""Modelling preparation and approximate summaries against a Python reading of their
definitions and laws."""

import math

import pyarrow.parquet as pq
import pytest

from chartlake.plans import catalog, modeling


def load(sf_dir, name, columns=None):
    return pq.read_table(f"{sf_dir}/{name}.parquet", columns=columns).to_pylist()


def first_items(items):
    best = {}
    for r in items:
        t = r["track"]
        if t is None or t["id"] is None:
            continue
        key = (r["fetched_at"], r["playlist_id"], r["position"])
        if t["id"] not in best or key < best[t["id"]][0]:
            best[t["id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def cls(p):
    return -1 if p is None else 0 if p < 25 else 1 if p < 65 else 2


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.01"


def test_approx_track_reach_within_tolerance(spark, sf_dir):
    items = load(sf_dir, "playlist_tracks", ["playlist_id", "track"])
    countries = {}
    for lst in load(sf_dir, "category_playlists"):
        for it in ((lst["playlists"] or {}).get("items") or []):
            if it is not None and it["id"] is not None:
                countries.setdefault(it["id"], set()).add(lst["country"].upper())
    pls, cts = {}, {}
    for r in items:
        if r["track"] is None or r["track"]["id"] is None:
            continue
        tid = r["track"]["id"]
        pls.setdefault(tid, set()).add(r["playlist_id"])
        cts.setdefault(tid, set()).update(countries.get(r["playlist_id"], set()))

    def close(got, exact):
        return abs(got - exact) <= (1 if exact < 20 else 0.05 * exact)

    got = {r["track_id"]: r for r in catalog.approx_track_reach(spark, sf_dir).collect()}
    assert set(got) == set(pls)
    for tid in pls:
        assert close(got[tid]["playlists"], len(pls[tid])) and close(got[tid]["countries"], len(cts[tid]))


def test_popularity_quantiles_within_rank_bounds(spark, sf_dir):
    by_year = {}
    for r in first_items(load(sf_dir, "playlist_tracks")).values():
        t = r["track"]
        date = (t["album"] or {}).get("release_date")
        if date is None or t["popularity"] is None:
            continue
        by_year.setdefault(int(date[:4]), []).append(t["popularity"])
    got = {r["year"]: r for r in catalog.popularity_quantiles(spark, sf_dir).collect()}
    for year, vals in by_year.items():
        vals.sort()
        n = len(vals)
        assert got[year]["n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = vals[max(0, math.floor((p - 0.01) * (n - 1)))]
            hi = vals[min(n - 1, math.ceil((p + 0.01) * (n - 1)))]
            assert lo <= got[year][col] <= hi


def test_minmax_scale(spark, sf_dir):
    first = {}
    for r in load(sf_dir, "track_features"):
        first.setdefault(r["id"], r)
    got = {r["id"]: r for r in modeling.minmax_scale(spark, sf_dir).collect()}
    assert set(got) == set(first)
    for c in ("danceability", "energy", "loudness", "tempo"):
        vals = [r[c] for r in first.values() if r[c] is not None]
        lo, hi = min(vals), max(vals)
        for i, r in first.items():
            want = None if r[c] is None else (0.0 if hi == lo else (r[c] - lo) / (hi - lo))
            assert got[i][c] == pytest.approx(want)


def test_split_and_folds_laws(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    ids = {r["id"] for r in load(sf_dir, "track_features", ["id"])}
    split = modeling.holdout_split(spark, sf_dir).collect()
    assert len(split) == len(ids) and {r["id"] for r in split} == ids
    if len(ids) > 10_000:
        assert abs(sum(r["test"] for r in split) / len(ids) - 0.10) <= 0.01
    again = {r["id"]: r["test"] for r in modeling.holdout_split(spark, sf_dir).collect()}
    assert again == {r["id"]: r["test"] for r in split}
    folds = modeling.kfold_assign(spark, sf_dir).collect()
    assert {r["id"] for r in folds} == ids and {r["fold"] for r in folds} <= set(range(5))
    if len(ids) > 10_000:
        for k in range(5):
            assert 0.18 <= sum(r["fold"] == k for r in folds) / len(ids) <= 0.22


def test_stratified_folds_and_class_weights(spark, sf_dir):
    tracks = {tid: cls(r["track"]["popularity"]) for tid, r in first_items(load(sf_dir, "playlist_tracks")).items()}
    tracks = {t: c for t, c in tracks.items() if c >= 0}
    want_fold = {}
    for c in set(tracks.values()):
        members = sorted(t for t, k in tracks.items() if k == c)
        for i, t in enumerate(members):
            want_fold[t] = (c, i * 5 // len(members))
    got = {r["track_id"]: (r["class"], r["fold"]) for r in modeling.stratified_kfold_assign(spark, sf_dir).collect()}
    assert got == want_fold
    n, classes = len(tracks), set(tracks.values())
    counts = {c: sum(1 for k in tracks.values() if k == c) for c in classes}
    for r in modeling.class_weights(spark, sf_dir).collect():
        c = tracks[r["track_id"]]
        assert r["class"] == c and r["weight"] == pytest.approx(n / (len(classes) * counts[c]))
        assert list(r["onehot"]) == [1.0 if i == c else 0.0 for i in range(3)]
