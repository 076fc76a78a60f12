"""Whole catalogue and lyrics jobs against a Python reading of their definitions. Descriptor
repeats are resolved by stored order, which pyarrow reads as written."""

import pyarrow.parquet as pq
import pytest

from chartlake.plans import catalog, text

ORDER = ("fetched_at", "playlist_id", "position")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    sf_dir = f"{data_root}/{request.param}"
    names = ("playlist_tracks", "track_features", "playlists", "category_playlists")
    return sf_dir, {n: pq.read_table(f"{sf_dir}/{n}.parquet").to_pylist() for n in names}


def first_items(items, keep=lambda r: True):
    best = {}
    for r in items:
        t = r["track"]
        if t is None or t["id"] is None or not keep(r):
            continue
        key = tuple(r[c] for c in ORDER)
        if t["id"] not in best or key < best[t["id"]][0]:
            best[t["id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def descriptors(rows):
    first = {}
    for r in rows:
        first.setdefault(r["id"], r)
    return first


def test_vocal_tracks(spark, tables):
    sf_dir, t = tables
    want = {i: (r["instrumentalness"] is not None and r["instrumentalness"] <= 0.6)
            for i, r in descriptors(t["track_features"]).items()}
    got = {r["track_id"]: r["eligible"] for r in catalog.vocal_tracks(spark, sf_dir).collect()}
    assert got == want


def test_build_track_catalog(spark, tables):
    sf_dir, t = tables
    desc = descriptors(t["track_features"])
    playable = first_items(t["playlist_tracks"],
                           lambda r: r["track"]["preview_url"] is not None and r["track"]["id"] in desc)
    names = {}
    for p in sorted(t["playlists"], key=lambda p: p["fetched_at"]):
        names.setdefault(p["id"], p["name"])
    country = {}
    for lst in t["category_playlists"]:
        if lst["category_id"] == "audiobooks" or lst["playlists"] is None:
            continue
        for item in lst["playlists"]["items"] or []:
            if item is None or item["id"] is None:
                continue
            cur = country.get(item["id"])
            if cur is None or lst["country_rank"] < cur[0]:
                country[item["id"]] = (lst["country_rank"], lst["country"].upper())
    want = {}
    for tid, r in playable.items():
        tr, d = r["track"], desc[tid]
        want[tid] = (tr["name"], tr["popularity"], tr["preview_url"], d["duration_ms"], len(tr["artists"] or []),
                     (tr["album"] or {}).get("id"), names.get(r["playlist_id"]),
                     country.get(r["playlist_id"], (None, None))[1],
                     d["danceability"], d["energy"], d["instrumentalness"], d["tempo"], d["key"], d["mode"])
    cols = ["name", "popularity", "preview_url", "duration_ms", "n_artists", "album_id", "playlist", "country",
            "danceability", "energy", "instrumentalness", "tempo", "key", "mode"]
    got = {r["id"]: tuple(r[c] for c in cols) for r in catalog.build_track_catalog(spark, sf_dir).collect()}
    assert got == want


def test_attach_lyrics(spark, tables):
    sf_dir, t = tables
    desc = descriptors(t["track_features"])
    tracks = [tid for tid in first_items(t["playlist_tracks"]) if tid in desc]
    url = {r["track_id"]: r["url"] for r in text.match_lyrics(spark, sf_dir).collect()}
    lyrics = {r["url"]: r["lyrics"] for r in text.extract_lyrics(spark, sf_dir).collect()}
    want = {}
    for tid in tracks:
        inst = desc[tid]["instrumentalness"]
        if inst is None or inst > 0.6:
            want[tid] = "-99"
            continue
        page = url.get(tid)
        text_ = lyrics.get(page) if page is not None else None
        want[tid] = "-99" if text_ is None else text_
    got = {r["track_id"]: r["lyrics"] for r in text.attach_lyrics(spark, sf_dir).collect()}
    assert got == want


def test_modality_coverage_counts_each_catalogue_track_once(spark, data_root):
    from chartlake.plans import audio, catalog, text, training

    root = f"{data_root}/sf0.001"
    tracks = {r["id"]: r["country"] for r in catalog.build_track_catalog(spark, root).collect()}
    lyrics = {r["track_id"] for r in text.attach_lyrics(spark, root).collect() if r["lyrics"] not in ("", "-99")}
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    clips = {r["track_id"] for name in ("clip_files", "preview_excerpts")
             for r in audio.af.load_waveforms(read(name), with_samples=False).where("error is null").collect()}
    readings = {r["id"] for r in read("popularity_readings").collect()}
    expected = {}
    for track, country in tracks.items():
        has = [track in lyrics, track in clips, track in readings]
        own = expected.setdefault(country, [0] * 5)
        for i, x in enumerate([True, *has, all(has)]):
            own[i] += x
    assert {r[0]: list(r[1:]) for r in training.modality_coverage(spark, root).collect()} == expected


def test_track_reach_counts_with_sketches_that_grow(spark, data_root):
    """A sketch of fixed size per track would fill a task's memory; those that grow are kept by an object aggregate."""
    from chartlake.plans import catalog

    reach = catalog.approx_track_reach(spark, f"{data_root}/sf0.001")
    items = spark.read.parquet(f"{data_root}/sf0.001/playlist_tracks.parquet").where("track.id is not null")
    exact = {r[0]: r[1] for r in items.selectExpr("track.id as t", "playlist_id").distinct().groupBy("t").count().collect()}
    assert {r["track_id"]: r["playlists"] for r in reach.collect()} == exact
    assert "ObjectHashAggregate" in reach._jdf.queryExecution().sparkPlan().toString()
