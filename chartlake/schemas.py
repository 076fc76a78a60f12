"""Declared schemas of the stored catalogue tables.

Reading with a declared schema means a drifted or corrupted export fails at the scan instead of
changing column types silently, and lets Spark prune nested fields without inferring anything.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ARTIST_REF = _s(("id", StringType()), ("name", StringType()))

CATEGORY_PLAYLISTS = _s(
    ("country", StringType()), ("country_rank", IntegerType()), ("category_id", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("playlists", _s(("items", ArrayType(_s(("id", StringType())))))))

PLAYLISTS = _s(
    ("id", StringType()), ("name", StringType()), ("description", StringType()),
    ("owner_id", StringType()), ("followers", LongType()), ("snapshot_id", StringType()),
    ("fetched_at", TimestampNTZType()))

TRACK = _s(
    ("id", StringType()), ("name", StringType()), ("popularity", IntegerType()),
    ("preview_url", StringType()), ("available_markets", ArrayType(StringType())),
    ("disc_number", IntegerType()), ("duration_ms", LongType()), ("explicit", BooleanType()),
    ("href", StringType()), ("track_number", IntegerType()), ("type", StringType()),
    ("is_local", BooleanType()), ("artists", ArrayType(ARTIST_REF)),
    ("album", _s(("id", StringType()), ("name", StringType()), ("release_date", StringType()),
                 ("release_date_precision", StringType()), ("artists", ArrayType(ARTIST_REF)))))

PLAYLIST_TRACKS = _s(
    ("playlist_id", StringType()), ("position", IntegerType()), ("added_at", TimestampNTZType()),
    ("fetched_at", TimestampNTZType()), ("track", TRACK))

DESCRIPTOR_COLUMNS = ("danceability", "energy", "key", "loudness", "mode", "speechiness",
                      "acousticness", "instrumentalness", "liveness", "valence", "tempo")

TRACK_FEATURES = _s(
    ("id", StringType()), ("danceability", DoubleType()), ("energy", DoubleType()),
    ("key", IntegerType()), ("loudness", DoubleType()), ("mode", IntegerType()),
    ("speechiness", DoubleType()), ("acousticness", DoubleType()),
    ("instrumentalness", DoubleType()), ("liveness", DoubleType()), ("valence", DoubleType()),
    ("tempo", DoubleType()), ("type", StringType()), ("uri", StringType()),
    ("track_href", StringType()), ("analysis_url", StringType()), ("duration_ms", LongType()),
    ("time_signature", IntegerType()))

ARTIST_PROFILES = _s(
    ("id", StringType()), ("name", StringType()), ("genres", ArrayType(StringType())),
    ("popularity", IntegerType()),
    ("followers", _s(("href", StringType()), ("total", LongType()))),
    ("fetched_at", TimestampNTZType()))

LYRIC_SEARCH_HITS = _s(
    ("q", StringType()), ("hit_rank", IntegerType()),
    ("result", _s(("url", StringType()), ("title", StringType()),
                  ("primary_artist", _s(("name", StringType()))))))

LYRIC_PAGES = _s(("url", StringType()), ("html", StringType()), ("fetched_at", TimestampNTZType()))

CLIP_FILES = _s(("path", StringType()), ("modificationTime", TimestampNTZType()),
                ("length", LongType()), ("content", BinaryType()))

FIT_HISTORIES = _s(("path", StringType()), ("content", StringType()))

GENRE_TAXONOMY_ITEMS = _s(("pos", IntegerType()), ("text", StringType()))

STOP_WORDS = _s(("lang", StringType()), ("word", StringType()))

RAW_SCHEMAS = {
    "category_playlists": CATEGORY_PLAYLISTS, "playlists": PLAYLISTS,
    "playlist_tracks": PLAYLIST_TRACKS, "track_features": TRACK_FEATURES,
    "artist_profiles": ARTIST_PROFILES, "lyric_search_hits": LYRIC_SEARCH_HITS,
    "lyric_pages": LYRIC_PAGES, "clip_files": CLIP_FILES, "fit_histories": FIT_HISTORIES,
    "genre_taxonomy_items": GENRE_TAXONOMY_ITEMS, "stop_words": STOP_WORDS,
}
