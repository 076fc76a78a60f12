"""Jobs compared with their reference SQL, run by DuckDB over the same stored tables."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from chartlake.plans import audio, catalog, genre, text


def _norm(v):
    if isinstance(v, np.ndarray):
        v = list(v)
    if isinstance(v, list):
        return tuple(str(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, float) and v == int(v):
        return str(int(v))
    if isinstance(v, float):
        return f"{v:.9f}"
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return str(v)


def _rows(pdf, cols):
    return sorted((tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)),
                  key=lambda r: tuple("" if x is None else str(x) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.fixture(scope="module")
def duck(sf_dir):
    """DuckDB with every stored table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    for f in glob.glob(f"{sf_dir}/*.parquet"):
        con.execute(f"create view {os.path.basename(f)[:-8]} as select * from read_parquet('{f}')")
    return con


@pytest.mark.parametrize("job, sql", [
    (catalog.dedup_first, catalog.FIRST_ITEM_SQL),
    (catalog.market_count, catalog.MARKET_COUNT_SQL),
    (catalog.artist_rollup, catalog.ARTIST_ROLLUP_SQL),
    (catalog.popularity_by_class_summary, catalog.CLASS_SUMMARY_SQL),
    (catalog.primary_artist, catalog.PRIMARY_ARTIST_SQL),
    (catalog.track_details, catalog.TRACK_DETAILS_SQL),
    (catalog.flatten_albums, catalog.FLATTEN_ALBUMS_SQL),
    (catalog.flatten_artists, catalog.FLATTEN_ARTISTS_SQL),
    (catalog.playable_tracks, catalog.PLAYABLE_ITEMS_SQL),
    (catalog.playlist_catalog, catalog.PLAYLIST_CATALOG_SQL),
    (catalog.popularity_class, catalog.POPULARITY_CLASS_SQL),
    (catalog.market_coverage, catalog.MARKET_COVERAGE_SQL),
    (catalog.artist_top_tracks, catalog.ARTIST_TOP_TRACKS_SQL),
    (catalog.weekly_trending_tracks, catalog.WEEKLY_TRENDING_SQL),
    (catalog.clean_title, catalog.CLEAN_TITLE_SQL),
    (catalog.clean_playlist_name, catalog.CLEAN_PLAYLIST_NAME_SQL),
    (audio.scan_audio_files, audio.CLIP_LISTING_SQL),
    (text.extract_lyrics, text.EXTRACT_LYRICS_SQL),
    (text.clean_lyrics, text.CLEAN_LYRICS_SQL),
    (text.usable_lyrics, text.USABLE_LYRICS_SQL),
    (text.split_lines, text.SPLIT_LINES_SQL),
    (text.lyrics_search_key, text.SEARCH_KEY_SQL),
    (text.match_lyrics, text.MATCH_LYRICS_SQL),
    (genre.genre_vocabulary, genre.GENRE_VOCABULARY_SQL),
    (genre.genre_bag_of_words, genre.GENRE_BAG_OF_WORDS_SQL),
    (genre.genre_cooccurrence, genre.GENRE_COOCCURRENCE_SQL),
    (genre.genre_similarity, genre.GENRE_SIMILARITY_SQL),
    (genre.genre_taxonomy, genre.GENRE_TAXONOMY_SQL),
    (genre.fill_genre_by_playlist, genre.FILL_GENRE_BY_PLAYLIST_SQL),
    (genre.playlist_rules, genre.PLAYLIST_RULES_SQL),
])
def test_job_matches_reference_sql(spark, duck, sf_dir, job, sql):
    got = job(spark, sf_dir).toPandas()
    expected = duck.execute(sql).df()
    cols = list(got.columns)
    assert _rows(got, cols) == _rows(expected, cols)
