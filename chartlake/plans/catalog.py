"""Catalogue queries: tracks, playlists, albums, artists and their summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from chartlake.functions import columns as fn
from chartlake.operators import catalog as cat
from chartlake.operators import enrich
from chartlake.operators.features import fit_min_max
from chartlake.operators.neighbours import nearest_neighbours
from chartlake.operators.ranking import top_k_per_group
from chartlake.session import new_work_dir
from chartlake.sources.keyed_table import KeyedTable
from chartlake.sources.tables import Tables


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    """First stored item of every track id by (fetched_at, playlist_id, position)."""
    items = Tables(spark, root).playlist_tracks
    return cat.first_item_per_track(items, playlist_id=F.col("playlist_id"),
                                    position=F.col("position"), fetched_at=F.col("fetched_at"),
                                    popularity=F.col("track.popularity"))


def track_classes(items: DataFrame) -> DataFrame:
    """``track_id, popularity, class`` from each track's first item."""
    first = cat.first_item_per_track(items, popularity=F.col("track.popularity"))
    return first.withColumn("class", fn.popularity_class("popularity"))


def popularity_class(spark: SparkSession, root: str) -> DataFrame:
    """Popularity class per track: 0 (Low) below 25, 1 (Medium) below 65, else 2 (High)."""
    return track_classes(Tables(spark, root).playlist_tracks)


def market_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of markets each track is available in (0 when empty or missing)."""
    items = Tables(spark, root).playlist_tracks
    first = cat.first_item_per_track(items, markets=F.col("track.available_markets"))
    return first.select("track_id", fn.market_count("markets").alias("n_markets"))


def artist_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean popularity and followers of each track's listed artists (-99 when none known)."""
    t = Tables(spark, root)
    return enrich.artist_rollup(t.playlist_tracks, t.artist_profiles)


def popularity_by_class_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per popularity class: tracks, tracks without a known artist, and the summed artist
    popularity of the others."""
    t = Tables(spark, root)
    first = cat.first_item_per_track(t.playlist_tracks, popularity=F.col("track.popularity"),
                                     artists=F.col("track.artists"))
    classes = first.withColumn("class", fn.popularity_class("popularity"))
    rollup = enrich.rollup_first_items(classes, t.artist_profiles, carry=("class",))
    known = F.col("artist_popularity") != enrich.NO_ARTIST
    return (rollup.groupBy("class")
            .agg(F.count(F.lit(1)).alias("n_tracks"),
                 F.count_if(~known).alias("n_no_artist"),
                 F.coalesce(F.sum(F.when(known, F.col("artist_popularity"))), F.lit(0))
                 .cast("bigint").alias("sum_artist_popularity")))


def primary_artist(spark: SparkSession, root: str) -> DataFrame:
    """First listed artist of each track and its profile name."""
    t = Tables(spark, root)
    return enrich.primary_artist(t.playlist_tracks, t.artist_profiles)


def track_details(spark: SparkSession, root: str) -> DataFrame:
    """Name, ordered artist names and preview URL per track, with display defaults."""
    t = Tables(spark, root)
    return enrich.track_details(t.playlist_tracks, t.artist_profiles)


SOUND = ("danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo")


def similar_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten tracks that sound most like each one, by nine descriptors scaled to [0, 1]. Tracks that lack one are left out."""
    rows = cat.first_in_file_order(Tables(spark, root).track_features, "id", *SOUND).dropna()
    scaled = fit_min_max(rows, SOUND).transform(rows)
    return nearest_neighbours(scaled.select("id", F.array(*SOUND).alias("v"))).withColumnRenamed("id", "track_id")


def flatten_albums(spark: SparkSession, root: str) -> DataFrame:
    """Album record per track with the album's first artist id."""
    return cat.flatten_albums(Tables(spark, root).playlist_tracks)


def flatten_artists(spark: SparkSession, root: str) -> DataFrame:
    """One row per track and listed artist with a profile."""
    t = Tables(spark, root)
    return cat.flatten_artists(t.playlist_tracks, t.artist_profiles)


def playable_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Playlist items with a track id, a preview URL and an audio descriptor."""
    t = Tables(spark, root)
    return cat.playable_items(t.playlist_tracks, t.track_features).select(
        "playlist_id", "position", "fetched_at", F.col("track.id").alias("track_id"))


def playlist_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct offered playlists with the first listing country and listing count."""
    return cat.playlist_catalog(Tables(spark, root).category_playlists)


def weekly_trending_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten tracks that most playlists added in each week, and the change from the week before.

    A week begins on Monday; a playlist counts once for a track and week."""
    added = F.to_date("added_at")
    items = Tables(spark, root).playlist_tracks.where(F.col("track.id").isNotNull() & F.col("added_at").isNotNull())
    items = items.select(F.date_sub(added, F.weekday(added)).alias("week"), F.col("track.id").alias("track_id"), "playlist_id")
    weeks = items.distinct().groupBy("week", "track_id").agg(F.count("playlist_id").alias("n_playlists"))
    # A track has one row per week, so its window stays small however many playlists hold it.
    track = Window.partitionBy("track_id").orderBy("week")
    before = F.when(F.lag("week").over(track) == F.date_sub("week", 7), F.lag("n_playlists").over(track)).otherwise(0)
    weeks = weeks.withColumn("change", F.col("n_playlists") - before)
    ranked = top_k_per_group(weeks, ["week"], [F.col("n_playlists").desc(), F.col("track_id")], 10)
    return ranked.select("week", "rank", "track_id", "n_playlists", "change")


def build_track_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Whole catalogue job: one clean row per playable track, stored as a keyed table.

    Rejected items are counted per reason and stored beside the table. Upserting the same
    catalogue again leaves the table unchanged, so a rerun gives the same table.
    """
    t = Tables(spark, root)
    work = new_work_dir(spark, "track_catalog")
    catalog = cat.track_catalog(t.category_playlists, t.playlists, t.playlist_tracks,
                                t.track_features)
    cat.item_rejections(t.playlist_tracks, t.track_features).write.parquet(f"{work}/rejections")
    table = KeyedTable(spark, f"{work}/tracks", ["id"])
    table.upsert(catalog)
    return table.read()


def clean_title(spark: SparkSession, root: str) -> DataFrame:
    """Track titles cleaned for lyrics matching."""
    first = cat.first_item_per_track(Tables(spark, root).playlist_tracks, name=F.col("track.name"))
    return first.select("track_id", fn.clean_title("name").alias("clean"))


def clean_playlist_name(spark: SparkSession, root: str) -> DataFrame:
    """Playlist names normalised to printable ASCII without quotes, bars or slashes."""
    names = cat.earliest_playlist_names(Tables(spark, root).playlists)
    return names.select(F.col("playlist_id").alias("id"),
                        fn.clean_playlist_name("playlist_name").alias("clean_name"))


def vocal_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks eligible for a lyrics search: instrumentalness at most 0.6."""
    desc = cat.first_in_file_order(Tables(spark, root).track_features, "id", "instrumentalness")
    return desc.select(F.col("id").alias("track_id"),
                       F.coalesce(F.col("instrumentalness") <= 0.6, F.lit(False)).alias("eligible"))


def market_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per market code: tracks available there and their mean popularity."""
    first = cat.first_item_per_track(Tables(spark, root).playlist_tracks,
                                     markets=F.col("track.available_markets"),
                                     popularity=F.col("track.popularity"))
    per_market = first.select(F.explode(F.array_distinct("markets")).alias("market"), "popularity").where("market is not null")
    return (per_market.groupBy("market")
            .agg(F.count(F.lit(1)).alias("n_tracks"),
                 F.avg("popularity").alias("mean_popularity")))


def artist_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The three most popular tracks of each listed artist (ties by track id)."""
    first = cat.first_item_per_track(Tables(spark, root).playlist_tracks,
                                     popularity=F.col("track.popularity"),
                                     artist_ids=F.col("track.artists.id"))
    pairs = first.select(F.explode(F.array_distinct(F.filter("artist_ids", lambda x: x.isNotNull())))
                         .alias("artist_id"), "track_id", "popularity")
    ranked = top_k_per_group(pairs, ["artist_id"],
                             [F.col("popularity").desc_nulls_last(), F.col("track_id")], 3)
    return ranked.select("artist_id", F.col("rank").cast("int"), "track_id", "popularity")


def approx_track_reach(spark: SparkSession, root: str, log_size: int = 14) -> DataFrame:
    """Approximate distinct playlists and listing countries reaching each track.

    HyperLogLog sketches of up to 2 ** ``log_size`` bytes, merged map-side. A sketch grows with what it holds, so the many tracks
    in few playlists take some bytes each."""
    t = Tables(spark, root)
    pairs = (t.playlist_tracks.where(F.col("track.id").isNotNull())
             .select(F.col("track.id").alias("track_id"), "playlist_id").distinct())
    countries = (t.category_playlists
                 .select(F.upper("country").alias("country"),
                         F.explode("playlists.items.id").alias("playlist_id"))
                 .where(F.col("playlist_id").isNotNull()).distinct())
    def distinct(column: str) -> Column:
        # Hashed, as sketches leave out empty strings.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), log_size))

    return (pairs.join(countries, "playlist_id", "left").groupBy("track_id")
            .agg(distinct("playlist_id").alias("playlists"), distinct("country").alias("countries")))


def popularity_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate popularity quartiles per album release year."""
    first = cat.first_item_per_track(Tables(spark, root).playlist_tracks,
                                     popularity=F.col("track.popularity"),
                                     release_date=F.col("track.album.release_date"))
    years = first.select(F.expr("try_cast(substring(release_date, 1, 4) as int)").alias("year"),
                         "popularity").where(F.col("year").isNotNull())
    q = F.percentile_approx("popularity", [0.25, 0.5, 0.75], accuracy)
    return (years.groupBy("year").agg(F.count("popularity").alias("n"), q.alias("_q"))
            .select("year", "n", F.col("_q")[0].cast("int").alias("q25"),
                    F.col("_q")[1].cast("int").alias("q50"), F.col("_q")[2].cast("int").alias("q75")))


# Reference SQL over the stored tables (registered as views under their table names), used by
# the tests to check the queries above. FIRST_ITEMS is the first item of each track id.
FIRST_ITEMS = """
first_items as (
  select * from (select *, row_number() over (partition by track.id order by fetched_at, playlist_id, position) as rn
                 from playlist_tracks where track.id is not null) where rn = 1),
profiles as (
  select * from (select *, row_number() over (partition by id order by fetched_at) as rn
                 from artist_profiles) where rn = 1)"""

FIRST_ITEM_SQL = f"""
with {FIRST_ITEMS}
select track.id as track_id, playlist_id, position, fetched_at, track.popularity as popularity from first_items
"""

MARKET_COUNT_SQL = f"""
with {FIRST_ITEMS}
select track.id as track_id, cast(coalesce(len(track.available_markets), 0) as int) as n_markets from first_items
"""

ARTIST_ROLLUP_SQL = f"""
with {FIRST_ITEMS},
listed as (select track.id as track_id, unnest(track.artists) as a from first_items),
matched as (select track_id, p.popularity as pop, p.followers.total as fol
            from listed join profiles p on p.id = listed.a.id)
select f.track.id as track_id,
       coalesce(cast(trunc(avg(pop)) as bigint), -99) as artist_popularity,
       coalesce(cast(trunc(avg(fol)) as bigint), -99) as artist_followers
from first_items f left join matched m on m.track_id = f.track.id
group by f.track.id
"""

CLASS_SUMMARY_SQL = f"""
with rollup as ({ARTIST_ROLLUP_SQL}),
{FIRST_ITEMS},
classes as (
  select track.id as track_id,
         case when track.popularity is null then -1 when track.popularity < 25 then 0
              when track.popularity < 65 then 1 else 2 end as class
  from first_items)
select cast(class as int) as class, count(*) as n_tracks,
       count(*) filter (where artist_popularity = -99) as n_no_artist,
       coalesce(sum(artist_popularity) filter (where artist_popularity <> -99), 0) as sum_artist_popularity
from classes join rollup using (track_id)
group by class
"""

PRIMARY_ARTIST_SQL = f"""
with {FIRST_ITEMS}
select f.track.id as track_id, f.track.artists[1].id as artist_id, p.name as artist_name
from first_items f left join profiles p on p.id = f.track.artists[1].id
"""

TRACK_DETAILS_SQL = f"""
with {FIRST_ITEMS},
listed as (select track.id as track_id, unnest(track.artists) as a,
                  generate_subscripts(track.artists, 1) as pos from first_items),
names as (select track_id, list(p.name order by pos) as names
          from listed join profiles p on p.id = listed.a.id group by track_id)
select f.track.id as track_id, coalesce(f.track.name, 'Unknown') as name,
       coalesce(n.names, ['Unknown']) as artist_names, coalesce(f.track.preview_url, '') as preview_url
from first_items f left join names n on n.track_id = f.track.id
"""

FLATTEN_ALBUMS_SQL = """
select track.id as track_id, track.album.id as album_id, track.album.name as name,
       track.album.release_date as release_date, track.album.release_date_precision as release_date_precision,
       track.album.artists[1].id as artist_id
from (select *, row_number() over (partition by track.id order by fetched_at, playlist_id, position) as rn
      from playlist_tracks where track.id is not null and track.album.id is not null)
where rn = 1
"""

FLATTEN_ARTISTS_SQL = f"""
with {FIRST_ITEMS},
listed as (select track.id as track_id, unnest(track.artists) as a,
                  generate_subscripts(track.artists, 1) - 1 as pos from first_items)
select track_id, cast(pos as int) as pos, a.id as artist_id, p.name, p.genres,
       p.popularity as artist_popularity, p.followers.total as followers
from listed join profiles p on p.id = listed.a.id
"""

PLAYABLE_ITEMS_SQL = """
select playlist_id, position, fetched_at, track.id as track_id
from playlist_tracks
where track is not null and track.id is not null and track.preview_url is not null
  and track.id in (select id from track_features)
"""

PLAYLIST_CATALOG_SQL = """
with listings as (
  select row_number() over () as listing, * from category_playlists
  where category_id <> 'audiobooks' and playlists is not null),
candidates as (
  select listing, upper(country) as country, country_rank, unnest(playlists.items).id as playlist_id from listings)
select playlist_id, arg_min(country, country_rank) as country, count(distinct listing) as n_listings
from candidates where playlist_id is not null group by playlist_id
"""

POPULARITY_CLASS_SQL = f"""
with {FIRST_ITEMS}
select track.id as track_id, track.popularity as popularity,
       cast(case when track.popularity is null then -1 when track.popularity < 25 then 0
                 when track.popularity < 65 then 1 else 2 end as int) as class
from first_items
"""

MARKET_COVERAGE_SQL = f"""
with {FIRST_ITEMS},
listed as (select distinct track.id as track_id, track.popularity as popularity,
                  unnest(track.available_markets) as market from first_items)
select market, count(*) as n_tracks, avg(popularity) as mean_popularity
from listed where market is not null group by market
"""

ARTIST_TOP_TRACKS_SQL = f"""
with {FIRST_ITEMS},
listed as (select distinct unnest(track.artists).id as artist_id, track.id as track_id,
                  track.popularity as popularity from first_items),
ranked as (select *, row_number() over (partition by artist_id
                                        order by popularity desc nulls last, track_id) as rank
           from listed where artist_id is not null)
select artist_id, cast(rank as int) as rank, track_id, popularity from ranked where rank <= 3
"""

CLEAN_TITLE_SQL = f"""
with {FIRST_ITEMS},
step as (
  select track.id as track_id,
         regexp_replace(regexp_replace(regexp_replace(track.name, '\\([^)]*\\)', '', 'g'),
                                       '\\[[^\\]]*\\]', '', 'g'), 'remix|Remix', '', 'g') as t
  from first_items)
select track_id, case when t is null then null else split_part(t, ' - ', 1) end as clean from step
"""

CLEAN_PLAYLIST_NAME_SQL = """
select id, replace(translate(regexp_replace(name, '[^\\x09-\\x0D\\x20-\\x7E]', '', 'g'), '"''|/', ''), '  ', ' ')
       as clean_name
from (select *, row_number() over (partition by id order by fetched_at) as rn from playlists)
where rn = 1
"""

WEEKLY_TRENDING_SQL = """
with weeks as (
  select cast(date_trunc('week', added_at) as date) as week, track.id as track_id,
         count(distinct playlist_id) as n_playlists
  from playlist_tracks where track.id is not null and added_at is not null group by all),
ranked as (
  select *, row_number() over (partition by week order by n_playlists desc, track_id) as rank from weeks)
select r.week, r.rank, r.track_id, r.n_playlists, r.n_playlists - coalesce(b.n_playlists, 0) as change
from ranked r left join weeks b on b.track_id = r.track_id and b.week = r.week - interval 7 day
where r.rank <= 10
"""
