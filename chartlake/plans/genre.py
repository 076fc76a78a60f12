"""Genre queries: tag statistics, similarity graph, ranking, taxonomy and genre assignment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.operators import genre as gn
from chartlake.operators.ranking import index_within_groups
from chartlake.session import stored
from chartlake.sources.tables import Tables


def _tags(t: Tables) -> DataFrame:
    return gn.song_tags(t.playlist_tracks, t.artist_profiles)


def genre_vocabulary(spark: SparkSession, root: str, threshold: int = 0) -> DataFrame:
    """Genre tags with their total occurrences over all songs."""
    return gn.genre_vocabulary(_tags(Tables(spark, root)), threshold)


def genre_bag_of_words(spark: SparkSession, root: str) -> DataFrame:
    """Tag counts per song."""
    tags = stored(_tags(Tables(spark, root)), "song-tags")
    return gn.bag_of_words(tags, gn.genre_vocabulary(tags))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Co-occurrence counts of ordered tag pairs over songs."""
    return gn.cooccurrence(genre_bag_of_words(spark, root))


def genre_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of tag pairs from their co-occurrence counts."""
    return gn.cosine_similarity(genre_cooccurrence(spark, root))


def genre_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of tags on the similarity graph, with ranks (score, then tag, both
    descending)."""
    tags = stored(_tags(Tables(spark, root)), "song-tags")
    vocab = gn.genre_vocabulary(tags)
    sim = gn.cosine_similarity(gn.cooccurrence(gn.bag_of_words(tags, vocab)))
    nodes = vocab.select(F.col("genre").alias("node"))
    edges = sim.select(F.col("genre_a").alias("src"), F.col("genre_b").alias("dst"), F.col("cosine").alias("w"))
    scores = gn.pagerank(nodes, edges).select(F.col("node").alias("genre"), "score")
    ranked = index_within_groups(scores, [], [F.col("score").desc(), F.col("genre").desc()])
    return ranked.select("genre", "score", (F.col("_idx") + 1).cast("int").alias("rank"))


def genre_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Parent genres and their sub-genres from the overview page's list items."""
    return gn.taxonomy(Tables(spark, root).genre_taxonomy_items)


def _songs(t: Tables) -> DataFrame:
    return gn.song_playlists(t.playlist_tracks, t.playlists)


def parent_genre(spark: SparkSession, root: str) -> DataFrame:
    """Parent genre per song by the tag, token and playlist-name vote."""
    t = Tables(spark, root)
    tax = gn.taxonomy(t.genre_taxonomy_items).cache()
    songs = _songs(t)
    voted = gn.vote_parent_genre(songs, _tags(t), tax)
    return songs.join(voted, "track_id").select("track_id", "playlist", "general_genre")


def fill_genre_by_playlist(spark: SparkSession, root: str) -> DataFrame:
    """First-artist genre per song, filled from the playlist's majority where few are unknown."""
    t = Tables(spark, root)
    songs = _songs(t).join(gn.first_artist_genre(t.playlist_tracks, t.artist_profiles), "track_id")
    return gn.fill_by_playlist(songs).select("track_id", "playlist", "genre")


def playlist_rules(spark: SparkSession, root: str) -> DataFrame:
    """First-artist genre per song after the ordered playlist-name rules."""
    t = Tables(spark, root)
    songs = _songs(t).join(gn.first_artist_genre(t.playlist_tracks, t.artist_profiles), "track_id")
    return songs.select("track_id", gn.apply_playlist_rules(F.col("genre"), F.col("playlist")).alias("genre"))


def assign_track_genres(spark: SparkSession, root: str) -> DataFrame:
    """Whole genre job: vote parent genres, fill by playlist majority, then playlist rules."""
    voted = parent_genre(spark, root).withColumnRenamed("general_genre", "genre")
    filled = gn.fill_by_playlist(voted)
    return filled.select("track_id", "playlist",
                         gn.apply_playlist_rules(F.col("genre"), F.col("playlist")).alias("genre"))


def similarity_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``genre, features``: each tag's row of the similarity matrix as a sparse vector over
    the vocabulary (one row per tag), stored in a few files: a fit reads it many times, and
    every task reports to the driver."""
    sim = stored(genre_similarity(spark, root), "genre-similarity")
    vocab = index_within_groups(sim.select(F.col("genre_a").alias("genre")).distinct(), [], ["genre"])
    size = vocab.count()
    idx = vocab.select(F.col("genre").alias("genre_b"), F.col("_idx").cast("int").alias("j"))
    rows = (sim.join(idx, "genre_b").groupBy(F.col("genre_a").alias("genre"))
            .agg(F.array_sort(F.collect_list(F.struct("j", "cosine"))).alias("_e")))

    @F.udf(VectorUDT())
    def to_vector(entries):
        return SparseVector(size, [e[0] for e in entries], [e[1] for e in entries])

    return stored(rows.select("genre", to_vector("_e").alias("features")).orderBy("genre"), "genre-vectors")


def kmeans_elbow(spark: SparkSession, root: str, k_min: int = 5, k_max: int = 29, seed: int = 42,
                 parallelism: int = 4) -> DataFrame:
    """K-means inertia of the tags' similarity rows for each k (capped below the tag count).

    The fits are independent distributed jobs; up to ``parallelism`` of them are submitted at
    once from driver threads, as Spark ML's own model selection does."""
    from concurrent.futures import ThreadPoolExecutor

    vectors = similarity_vectors(spark, root).cache()
    n = vectors.count()
    ks = list(range(k_min, min(k_max, n - 1) + 1))

    def fit(k: int) -> tuple[int, float]:
        model = KMeans(k=k, seed=seed, featuresCol="features").fit(vectors)
        return k, float(model.summary.trainingCost)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = sorted(pool.map(fit, ks))
    return spark.createDataFrame(rows, "k int, inertia double")


def genre_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Complete-linkage merge tree over tags on the cosine distance between their similarity
    rows: ``id, left, right, distance, size`` (leaves are 0..N-1 in tag order, see
    ``genre_leaves``)."""
    sim = genre_similarity(spark, root).cache()
    nodes = sim.select(F.col("genre_a").alias("node")).distinct()
    _, merges = gn.complete_linkage(nodes, gn.row_cosine_distance(sim))
    return merges


def genre_leaves(spark: SparkSession, root: str) -> DataFrame:
    """``genre, id``: the leaf id of each tag in the merge trees."""
    nodes = genre_similarity(spark, root).select(F.col("genre_a").alias("genre")).distinct()
    return index_within_groups(nodes, [], ["genre"]).select("genre", F.col("_idx").alias("id"))


def genre_clusters(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """``genre, cluster``: ``k`` flat complete-linkage clusters on one minus the tags' cosine
    similarity (labels from 1)."""
    sim = genre_similarity(spark, root).cache()
    nodes = sim.select(F.col("genre_a").alias("node")).distinct()
    dist = sim.where(F.col("genre_a") != F.col("genre_b")).select(
        F.col("genre_a").alias("a"), F.col("genre_b").alias("b"), (1.0 - F.col("cosine")).alias("d"))
    leaves, merges = gn.complete_linkage(nodes, dist.where(F.col("d") < 1.0))
    return gn.flat_clusters(leaves, merges, k).select(F.col("node").alias("genre"), "cluster")


def name_clusters(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """Tags with their flat cluster id and the fixed name of ids 1 to 9 ('' otherwise)."""
    return genre_clusters(spark, root, k).withColumn("name", gn.name_clusters(F.col("cluster")))


# Reference SQL over the stored tables (registered as views under their table names), used by
# the tests to check the queries above.
SONG_TAGS = """
first_items as (
  select * from (select *, row_number() over (partition by track.id order by fetched_at, playlist_id, position) as rn
                 from playlist_tracks where track.id is not null) where rn = 1),
profiles as (
  select * from (select *, row_number() over (partition by id order by fetched_at) as rn
                 from artist_profiles) where rn = 1),
listed as (select track.id as track_id, unnest(track.artists) as a from first_items),
raw_tags as (select track_id, unnest(p.genres) as genre from listed join profiles p on p.id = listed.a.id),
tags as (select * from raw_tags where genre is not null and genre <> ''),
bow as (select track_id, genre, count(*) as n from tags group by track_id, genre),
cooc as (select a.genre as genre_a, b.genre as genre_b, sum(a.n * b.n) as c
         from bow a join bow b using (track_id) group by a.genre, b.genre)"""

GENRE_VOCABULARY_SQL = f"""
with {SONG_TAGS}
select genre, count(*) as n from tags group by genre having count(*) > 0
"""

GENRE_BAG_OF_WORDS_SQL = f"""
with {SONG_TAGS}
select track_id, genre, n from bow
"""

GENRE_COOCCURRENCE_SQL = f"""
with {SONG_TAGS}
select genre_a, genre_b, cast(c as bigint) as c from cooc
"""

GENRE_SIMILARITY_SQL = f"""
with {SONG_TAGS},
diag as (select genre_a as g, c as d from cooc where genre_a = genre_b)
select genre_a, genre_b, c / sqrt(cast(da.d as double) * db.d) as cosine
from cooc join diag da on da.g = genre_a join diag db on db.g = genre_b
"""

_RANGE_ROWS = ", ".join(f"({r}, '{p}', {lo}, {hi})" for r, (p, lo, hi) in enumerate(gn.TAXONOMY_RANGES, start=1))
_ADDED_ROWS = ", ".join(f"('{p}', '{g}')" for p, g in gn.TAXONOMY_ADDITIONS)
_REMOVED_ROWS = ", ".join(f"('{p}', '{g}')" for p, g in gn.TAXONOMY_REMOVALS)

GENRE_TAXONOMY_SQL = f"""
with ranges(parent_rank, parent, lo, hi) as (values {_RANGE_ROWS}),
added(parent, subgenre) as (values {_ADDED_ROWS}),
removed(parent, subgenre) as (values {_REMOVED_ROWS}),
parts as (select pos, unnest(string_split(text, chr(10))) as part from genre_taxonomy_items),
found as (
  select parent_rank, parent, replace(lower(part), '-', ' ') as subgenre
  from parts join ranges on pos >= lo and pos < hi),
everything as (
  select * from found where subgenre <> ''
  union select r.parent_rank, a.parent, a.subgenre from added a join ranges r using (parent))
select distinct cast(parent_rank as int) as parent_rank, parent, subgenre from everything
where (parent, subgenre) not in (select (parent, subgenre) from removed)
"""

SONG_PLAYLIST_GENRE = """
first_items as (
  select * from (select *, row_number() over (partition by track.id order by fetched_at, playlist_id, position) as rn
                 from playlist_tracks where track.id is not null) where rn = 1),
profiles as (
  select * from (select *, row_number() over (partition by id order by fetched_at) as rn
                 from artist_profiles) where rn = 1),
headers as (
  select * from (select *, row_number() over (partition by id order by fetched_at) as rn
                 from playlists) where rn = 1),
songs as (
  select f.track.id as track_id, f.playlist_id, coalesce(p.genres[1], 'Unknown') as genre
  from first_items f left join profiles p on p.id = f.track.artists[1].id),
song_pl as (
  select s.track_id, s.genre,
         replace(translate(regexp_replace(h.name, '[^\\x09-\\x0D\\x20-\\x7E]', '', 'g'), '"''|/', ''), '  ', ' ')
           as playlist
  from songs s left join headers h on h.id = s.playlist_id)"""

FILL_GENRE_BY_PLAYLIST_SQL = f"""
with {SONG_PLAYLIST_GENRE},
counts as (select playlist, genre, count(*) as c from song_pl group by playlist, genre),
shares as (select playlist, sum(case when genre = 'Unknown' then c else 0 end) * 1.0 / sum(c) as share
           from counts group by playlist),
modes as (select playlist, genre as mode from (
            select *, row_number() over (partition by playlist order by c desc, genre) as rk
            from counts where genre <> 'Unknown') where rk = 1)
select s.track_id, s.playlist,
       case when s.genre = 'Unknown' and sh.share <= 0.5 and m.mode is not null then m.mode else s.genre end as genre
from song_pl s join shares sh on sh.playlist is not distinct from s.playlist
left join modes m on m.playlist is not distinct from s.playlist
"""

_RULE_ROWS = ", ".join(f"({n}, '{sub}', '{g}', '{mode}')"
                       for n, subs, g, mode in gn.PLAYLIST_RULES for sub in subs)

PLAYLIST_RULES_SQL = f"""
with {SONG_PLAYLIST_GENRE},
rules(rule, sub, genre, mode) as (values {_RULE_ROWS}),
matched as (select s.track_id, r.rule, r.genre, r.mode from song_pl s join rules r on contains(s.playlist, r.sub)),
forced as (select track_id, arg_max(genre, rule) as g from matched where mode = 'force' group by track_id),
filled as (select track_id, arg_min(genre, rule) as g from matched where mode = 'fill' group by track_id)
select s.track_id,
       coalesce(fo.g, case when s.genre <> 'Unknown' then s.genre end, fi.g, 'Unknown') as genre
from song_pl s left join forced fo using (track_id) left join filled fi using (track_id)
"""
