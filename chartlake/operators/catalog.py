"""Catalogue shaping: playlist listings, playlist items, tracks, albums and artists.

The raw tables are API payloads as fetched: playlist items repeat, arrive late, and one hit
track can fill a large share of all items. "The first item of a track" is therefore always an
aggregate (``min_by`` over the item order) and never a window partitioned by track id: the
aggregate combines rows map-side, so a hot track costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from chartlake.functions.columns import col
from chartlake.operators.frequent_keys import join_by_key

# Order that decides which playlist item of a track is "first".
ITEM_ORDER = ("fetched_at", "playlist_id", "position")


def item_order() -> Column:
    return F.struct(*[F.col(c) for c in ITEM_ORDER])


def first_item_per_track(items: DataFrame, **fields: Column) -> DataFrame:
    """One row per non-null ``track.id``: ``fields`` of its first item by ITEM_ORDER.

    Output columns: ``track_id`` then the keyword names in order. Only the referenced nested
    fields are read from storage.
    """
    payload = F.struct(*[c.alias(n) for n, c in fields.items()])
    return (items.where(F.col("track.id").isNotNull())
            .groupBy(F.col("track.id").alias("track_id"))
            .agg(F.min_by(payload, item_order()).alias("_first"))
            .select("track_id", *[F.col(f"_first.{n}").alias(n) for n in fields]))


def first_in_file_order(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per ``key``: the first stored row (file, then row index within the file)."""
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    payload = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.min_by(payload, order).alias("_first"))
              .select(key, *[F.col(f"_first.{c}").alias(c) for c in cols]))


PROFILE_FIELDS = ("name", "genres", "artist_popularity", "followers", "fetched_at")


def earliest_profiles(artists: DataFrame, fields: Sequence[str] = PROFILE_FIELDS) -> DataFrame:
    """One profile per artist id: the earliest fetched one.

    Output: ``artist_id`` and the requested ``fields`` (default: ``name, genres,
    artist_popularity, followers, fetched_at``). Asking only for what is used keeps the other
    profile columns out of the scan.
    """
    available = {"name": F.col("name"), "genres": F.col("genres"),
                 "artist_popularity": F.col("popularity"), "followers": F.col("followers.total"),
                 "fetched_at": F.col("fetched_at")}
    payload = F.struct(*[available[f].alias(f) for f in fields])
    return (artists.groupBy(F.col("id").alias("artist_id"))
            .agg(F.min_by(payload, F.col("fetched_at")).alias("_p"))
            .select("artist_id", *[F.col(f"_p.{f}").alias(f) for f in fields]))


def earliest_playlist_names(playlists: DataFrame) -> DataFrame:
    """``playlist_id, playlist_name`` from the earliest fetched header of each playlist."""
    return (playlists.groupBy(F.col("id").alias("playlist_id"))
            .agg(F.min_by("name", "fetched_at").alias("playlist_name")))


def playlist_catalog(listings: DataFrame, excluded_category: str = "audiobooks") -> DataFrame:
    """Distinct playlists offered by the listings, tagged with a country.

    Listings of ``excluded_category`` are ignored. ``country`` is the upper-cased country of the
    lowest ``country_rank`` offering the playlist; ``n_listings`` counts listing rows naming it
    (a repeat inside one listing counts once).
    """
    ids = F.array_distinct(F.filter(F.col("playlists.items.id"), lambda x: x.isNotNull()))
    candidates = (listings
                  .where((F.col("category_id") != excluded_category) & F.col("playlists").isNotNull())
                  .select("country", "country_rank", F.explode(ids).alias("playlist_id")))
    return (candidates.groupBy("playlist_id")
            .agg(F.upper(F.min_by("country", "country_rank")).alias("country"),
                 F.count(F.lit(1)).alias("n_listings")))


def playable_items(items: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Playlist items that can enter the catalogue: a track with an id and a preview URL whose
    id has an audio descriptor row. Every stored row is kept (repeats included)."""
    ids = descriptors.select(F.col("id").alias("_track_id")).distinct()
    ok = items.where(F.col("track").isNotNull() & F.col("track.id").isNotNull()
                     & F.col("track.preview_url").isNotNull()).withColumn("_track_id", F.col("track.id"))
    return join_by_key(ok, ids, "_track_id", "left_semi", ["playlist_id", "position"]).drop("_track_id")


def item_rejections(items: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Count of playlist items per reason they cannot enter the catalogue (or ``accepted``)."""
    ids = descriptors.select(F.col("id").alias("_id")).distinct().withColumn("_has", F.lit(True))
    per_track = (items.groupBy(F.col("track.id").alias("_tid"))
                 .agg(F.count_if(F.col("track").isNull()).alias("no_track"),
                      F.count_if(F.col("track").isNotNull() & F.col("track.preview_url").isNull())
                      .alias("no_preview"),
                      F.count_if(F.col("track.preview_url").isNotNull()).alias("with_preview")))
    joined = per_track.join(ids, per_track["_tid"] == ids["_id"], "left")
    reason = (joined.select(
        F.when(F.col("_tid").isNull(), F.col("no_track")).otherwise(0).alias("no_track"),
        F.when(F.col("_tid").isNull(), F.col("no_preview") + F.col("with_preview"))
        .otherwise(0).alias("no_track_id"),
        F.when(F.col("_tid").isNotNull(), F.col("no_preview")).otherwise(0).alias("no_preview"),
        F.when(F.col("_tid").isNotNull() & F.col("_has").isNull(), F.col("with_preview"))
        .otherwise(0).alias("no_descriptor"),
        F.when(F.col("_tid").isNotNull() & F.col("_has").isNotNull(), F.col("with_preview"))
        .otherwise(0).alias("accepted")))
    totals = reason.agg(*[F.sum(c).alias(c) for c in reason.columns])
    stack = ", ".join(f"'{c}', {c}" for c in reason.columns)
    return totals.selectExpr(f"stack({len(reason.columns)}, {stack}) as (reason, n_items)")


def flatten_albums(items: DataFrame) -> DataFrame:
    """One album record per track, from its first item that has an album id."""
    with_album = items.where(F.col("track.album.id").isNotNull())
    return first_item_per_track(
        with_album,
        album_id=F.col("track.album.id"),
        name=F.col("track.album.name"),
        release_date=F.col("track.album.release_date"),
        release_date_precision=F.col("track.album.release_date_precision"),
        artist_id=F.get(F.col("track.album.artists"), 0)["id"],
    )


def track_artists(items: DataFrame) -> DataFrame:
    """``track_id, pos, artist_id, artist_name`` for each listed artist of each track's first
    item (0-based list position, repeats kept)."""
    first = first_item_per_track(items, artists=F.col("track.artists"))
    return first.select("track_id", F.posexplode("artists").alias("pos", "a")).select(
        "track_id", "pos", F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist_name"))


def flatten_artists(items: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per track and listed artist that has a profile, with the profile's fields."""
    listed = track_artists(items)
    profiles = earliest_profiles(artists)
    return (join_by_key(listed, profiles, "artist_id", "inner", ["track_id"])
            .select("track_id", "pos", "artist_id", "name", "genres", "artist_popularity",
                    "followers"))


def track_catalog(listings: DataFrame, playlists: DataFrame, items: DataFrame,
                  descriptors: DataFrame) -> DataFrame:
    """One clean row per playable track.

    The first playable item (by ITEM_ORDER) supplies the track fields and the playlist; the
    playlist's earliest header gives its name and the listings give its country; the first
    stored descriptor row of the id supplies the audio descriptors, which win on name clashes.
    Playability by descriptor is a property of the id, so choosing the first item among items
    with a preview and then joining descriptors equals choosing among fully playable items.
    """
    with_preview = items.where(F.col("track").isNotNull() & F.col("track.id").isNotNull()
                               & F.col("track.preview_url").isNotNull())
    first = first_item_per_track(
        with_preview,
        name=F.col("track.name"), popularity=F.col("track.popularity"),
        preview_url=F.col("track.preview_url"), n_artists=F.size(F.col("track.artists")),
        album_id=F.col("track.album.id"), playlist_id=F.col("playlist_id"))
    desc = first_in_file_order(descriptors, "id", "duration_ms", "danceability", "energy",
                               "instrumentalness", "tempo", "key", "mode")
    names = earliest_playlist_names(playlists)
    countries = playlist_catalog(listings).select("playlist_id", "country")
    return (first.join(desc, first["track_id"] == desc["id"], "inner")
            .join(names, "playlist_id", "left")
            .join(countries, "playlist_id", "left")
            .select("id", "name", "popularity", "preview_url", "duration_ms", "n_artists",
                    "album_id", F.col("playlist_name").alias("playlist"), "country",
                    "danceability", "energy", "instrumentalness", "tempo", "key", "mode"))
