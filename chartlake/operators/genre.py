"""Genre analytics: tag counts, co-occurrence, similarity, PageRank, taxonomy and votes.

Songs are tracks (one row each); a song's tags are the genre lists of its listed artists.
Pairwise work is bounded by a song's own tags (co-occurrence) or by the tag vocabulary
(similarity, ranking). Substring matching against the taxonomy is turned into equi-joins:
tag tokens and playlist-name substrings are exploded and joined to the sub-genre table, so no
join compares every playlist with every sub-genre.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from chartlake.functions.columns import clean_playlist_name
from chartlake.operators.catalog import earliest_playlist_names, earliest_profiles, first_item_per_track
from chartlake.operators.frequent_keys import join_by_key
from chartlake.session import checkpoint_root, cut_lineage, stored

UNKNOWN = "Unknown"

# Parent genres of the overview page, in tie-break order, with the half-open ranges of list
# item positions that belong to each.
TAXONOMY_RANGES = (
    ("African", 81, 127), ("Asian", 128, 132), ("East Asian", 133, 145),
    ("South & southeast Asian", 146, 164), ("Avant-garde", 165, 169), ("Blues", 170, 196),
    ("Caribbean", 197, 233), ("Comedy", 234, 237), ("Country", 238, 273),
    ("Easy listening", 274, 280), ("Electronic", 280, 504), ("Folk", 505, 524),
    ("Hip hop & Rap", 525, 571), ("Jazz", 572, 623), ("Latin", 624, 687), ("Pop", 688, 755),
    ("R&B & Soul", 756, 774), ("Rock", 775, 919),
)
# Manual corrections of the page's lists: sub-genres added to and removed from parents.
TAXONOMY_ADDITIONS = (("Electronic", "edm"), ("Electronic", "house"),
                      ("African", "afrobeats"), ("African", "afropop"))
TAXONOMY_REMOVALS = (("Latin", "folk"),)

# Ordered playlist-name rules: (rule number, substrings, genre, mode). 'fill' sets songs whose
# genre is unknown; 'force' sets every song of a matching playlist.
PLAYLIST_RULES = (
    (1, ("Africa",), "African", "fill"),
    (2, ("Hip Hop", "Mellow Bars", "Rap UK"), "Hip hop & Rap", "fill"),
    (3, ("Acid Jazz",), "Hip hop & Rap", "force"),
    (4, ("Latino Caliente", "Latino Vibes", "Love Reggaeton & Latino", "Msica Latina", "Baila Reggaeton"), "Latin", "force"),
    (5, ("Avant-garde", "Avant-Garde", "Lofi"), "Avant-garde", "fill"),
    (6, ("Blues", "BLUES", "Nu-Blue"), "Blues", "fill"),
    (7, ("CARIBBEAN", "Caribbean"), "Caribbean", "fill"),
    (8, ("Country", "New Boots", "Texas", "Nashville"), "Country", "fill"),
    (9, ("Easy Listening",), "Easy listening", "fill"),
    (10, ("Ambient Chill",), "Easy listening", "force"),
    (11, ("Drum & Bass", "mint", "Electronic", "Electrnica", "Dance", "Verano Ibiza", "Main Stage", "Electro Sur"), "Electronic", "fill"),
    (12, ("Folk",), "Folk", "fill"),
    (13, ("Funky, Heavy, Bluesy",), "Rock", "force"),
    (14, ("A Cappella",), "Pop", "fill"),
    (15, ("Club Acoustic",), "Pop", "force"),
    (16, ("Easy Listeining",), "Pop", "force"),
    (17, ("R&B",), "R&B & Soul", "fill"),
    (18, ("contemporary r&b",), "R&B & Soul", "force"),
    (19, ("Acid Jazz & Funk & Soulful House",), "R&B & Soul", "force"),
    (20, ("Punk",), "Rock", "fill"),
    (21, ("Jazz", "De Manhattan", "Butter"), "Jazz", "fill"),
)

# Names given to cluster ids 1 to 9; other ids get ''.
CLUSTER_NAMES = {1: "Electronic", 2: "Alternative Rock", 3: "Alternative Pop", 4: "Hip-Hop",
                 5: "Latin", 6: "Indie", 7: "Electronic", 8: "Pop", 9: "Country"}


# --- songs and tags ---------------------------------------------------------------------------

def song_tags(items: DataFrame, artists: DataFrame) -> DataFrame:
    """``track_id, genre``: one row per tag occurrence of each song (repeats kept), from the
    genre lists of its listed artists' earliest profiles; empty tags dropped."""
    first = first_item_per_track(items, artist_ids=F.col("track.artists.id"))
    listed = first.select("track_id", F.explode("artist_ids").alias("artist_id"))
    profiles = earliest_profiles(artists, ("genres",)).select("artist_id", "genres")
    return (join_by_key(listed, profiles, "artist_id", "inner", ["track_id"])
            .select("track_id", F.explode("genres").alias("genre"))
            .where(F.col("genre").isNotNull() & (F.col("genre") != "")))


def genre_vocabulary(tags: DataFrame, threshold: int = 0) -> DataFrame:
    """Tags with their total occurrences, kept when strictly above ``threshold``."""
    return tags.groupBy("genre").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > threshold)


def bag_of_words(tags: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """``track_id, genre, n``: tag counts per song, restricted to ``vocabulary`` if given."""
    if vocabulary is not None:
        tags = tags.join(vocabulary.select("genre"), "genre", "left_semi")
    return tags.groupBy("track_id", "genre").agg(F.count(F.lit(1)).alias("n"))


def cooccurrence(bow: DataFrame) -> DataFrame:
    """Gram matrix of the song-by-tag counts: ``genre_a, genre_b, c`` with c > 0, diagonal
    included. A song's tags are brought together once and paired there."""
    songs = bow.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.collect_list(F.struct("genre", "n")).alias("tags"))
    pairs = songs.select(F.explode("tags").alias("a"), "tags").select("a", F.explode("tags").alias("b"))
    return (pairs.groupBy(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b"))
            .agg(F.sum(F.col("a.n") * F.col("b.n")).cast("bigint").alias("c")))


def cosine_similarity(co: DataFrame) -> DataFrame:
    """``genre_a, genre_b, cosine = c(a,b) / sqrt(c(a,a) c(b,b))`` for every stored pair.

    The counts, a table bounded by the vocabulary, are worked out once and stored."""
    co = stored(co, "cooccurrence")
    diag = co.where(F.col("genre_a") == F.col("genre_b")).select(F.col("genre_a").alias("g"),
                                                                  F.col("c").alias("d"))
    da = diag.select(F.col("g").alias("genre_a"), F.col("d").alias("da"))
    db = diag.select(F.col("g").alias("genre_b"), F.col("d").alias("db"))
    return (co.join(da, "genre_a").join(db, "genre_b")
            .select("genre_a", "genre_b",
                    (F.col("c") / F.sqrt(F.col("da").cast("double") * F.col("db"))).alias("cosine")))


# --- ranking -------------------------------------------------------------------------------------

def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, max_iter: int = 100,
             tol: float = 1e-6) -> DataFrame:
    """Weighted PageRank: ``nodes(node)``, directed ``edges(src, dst, w)``.

    Each round joins ranks to the row-normalised edges and sums per destination; nodes without
    out-weight spread evenly. Stops when the L1 change is below ``N * tol``. Each round's rank
    table (one row per node) is checkpointed to the shared checkpoint folder, which keeps the
    plan the same size every round and survives lost executors."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    strength = edges.groupBy("src").agg(F.sum("w").alias("s"))
    trans = (edges.join(strength, "src").select("src", "dst", (F.col("w") / F.col("s")).alias("p"))
             .where(F.col("s") > 0).cache())
    has_out = strength.where(F.col("s") > 0).select(F.col("src").alias("node"), F.lit(True).alias("_out"))
    base = nodes.join(has_out, "node", "left").select("node", F.col("_out").isNotNull().alias("_out")).cache()
    ranks = cut_lineage(base.withColumn("score", F.lit(1.0 / n)))
    for i in range(max_iter):
        dangling = ranks.where(~F.col("_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("dm"))
        contrib = (ranks.join(trans, ranks["node"] == trans["src"])
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("p")).alias("c")))
        new = (base.join(contrib, "node", "left").join(F.broadcast(dangling), how="inner", on=F.lit(True))
               .select("node", "_out",
                       (F.lit((1 - damping) / n)
                        + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.col("dm") / F.lit(n))).alias("score")))
        new = cut_lineage(new)
        err = (new.join(ranks.select("node", F.col("score").alias("old")), "node")
               .agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0])
        ranks = new
        if err < n * tol:
            break
    return ranks.select("node", "score")


# --- taxonomy and votes -----------------------------------------------------------------------

def taxonomy(items: DataFrame, ranges: Sequence[tuple[str, int, int]] = TAXONOMY_RANGES,
             additions: Sequence[tuple[str, str]] = TAXONOMY_ADDITIONS,
             removals: Sequence[tuple[str, str]] = TAXONOMY_REMOVALS) -> DataFrame:
    """``parent_rank, parent, subgenre`` from the overview page's list items.

    Each item belongs to the parent whose half-open position range holds it; its text splits
    on newlines into sub-genres, lower-cased with '-' read as ' ' (empty parts skipped)."""
    parent = None
    rank = None
    for r, (name, lo, hi) in enumerate(ranges, start=1):
        cond = (F.col("pos") >= lo) & (F.col("pos") < hi)
        parent = F.when(cond, F.lit(name)) if parent is None else parent.when(cond, F.lit(name))
        rank = F.when(cond, F.lit(r)) if rank is None else rank.when(cond, F.lit(r))
    parts = (items.select(rank.alias("parent_rank"), parent.alias("parent"),
                          F.explode(F.split("text", "\n")).alias("part"))
             .where(F.col("parent").isNotNull())
             .select("parent_rank", "parent",
                     F.replace(F.lower("part"), F.lit("-"), F.lit(" ")).alias("subgenre"))
             .where(F.col("subgenre") != ""))
    spark = items.sparkSession
    ranks = {name: r for r, (name, _, _) in enumerate(ranges, start=1)}
    extra = spark.createDataFrame([(ranks[p], p, s) for p, s in additions],
                                  "parent_rank int, parent string, subgenre string")
    removed = spark.createDataFrame([(ranks[p], p, s) for p, s in removals],
                                    "parent_rank int, parent string, subgenre string")
    return parts.unionByName(extra).distinct().join(removed, ["parent", "subgenre"], "left_anti") \
        .select("parent_rank", "parent", "subgenre")


def _substrings(df: DataFrame, text: str, min_len: int, max_len: int, out: str = "part") -> DataFrame:
    """All substrings of ``text`` with length in [min_len, max_len], one row each."""
    return (df.select("*", F.explode(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))).alias("_i"))
            .select("*", F.explode(F.sequence(F.lit(min_len), F.lit(max_len))).alias("_l"))
            .where(F.col("_i") + F.col("_l") - 1 <= F.length(text))
            .withColumn(out, F.substring(F.col(text), F.col("_i"), F.col("_l")))
            .drop("_i", "_l"))


def tag_parent_scores(tags: DataFrame, tax: DataFrame) -> DataFrame:
    """``tag, parent, score``: the first two vote tiers for each distinct tag and parent.

    Tier 1: the tag (hyphens as spaces) is a sub-genre: 1. Tier 2: its tokens of 3+ characters
    ('hip hop' kept whole) that are sub-genres score 1 each, and the first scoring token scores
    1 even when it is only a substring of the lower-cased parent name."""
    spark = tags.sparkSession
    distinct = tags.select(F.col("genre").alias("tag")).distinct() \
        .withColumn("t", F.replace(F.col("tag"), F.lit("-"), F.lit(" ")))
    sub = tax.select("parent", F.col("subgenre"))
    tier1 = distinct.join(sub, distinct["t"] == sub["subgenre"]).select("tag", "parent", F.lit(1).alias("score1"))
    protected = F.replace(F.col("t"), F.lit("hip hop"), F.lit("hip\u0000hop"))
    toks = (distinct.select("tag", F.posexplode(F.split(protected, " ")).alias("tpos", "token"))
            .withColumn("token", F.replace(F.col("token"), F.lit("\u0000"), F.lit(" ")))
            .where(F.length("token") > 2))
    parents = tax.select("parent").distinct()
    longest = max(len(p) for p, _, _ in TAXONOMY_RANGES)
    name_parts = _substrings(parents.withColumn("lname", F.lower("parent")), "lname", 3, longest) \
        .select("parent", F.col("part").alias("token")).distinct()
    by_sub = toks.join(sub.withColumnRenamed("subgenre", "token"), "token") \
        .select("tag", "tpos", "parent", F.lit(True).alias("is_sub"), F.lit(False).alias("is_name"))
    by_name = toks.join(name_parts, "token") \
        .select("tag", "tpos", "parent", F.lit(False).alias("is_sub"), F.lit(True).alias("is_name"))
    flags = (by_sub.unionByName(by_name).groupBy("tag", "parent", "tpos")
             .agg(F.max("is_sub").alias("is_sub"), F.max("is_name").alias("is_name")))
    tier2 = flags.groupBy("tag", "parent").agg(
        (F.count_if("is_sub") + F.when(~F.min_by("is_sub", "tpos"), 1).otherwise(0)).alias("score2"))
    both = tier1.join(tier2, ["tag", "parent"], "full")
    return both.select("tag", "parent", F.coalesce("score1", "score2").cast("bigint").alias("score")) \
        .where(F.col("score") > 0)


def playlist_votes(playlists: DataFrame, tax: DataFrame, name_col: str = "playlist") -> DataFrame:
    """``playlist, parent, t3``: how many of each parent's sub-genres occur inside the
    lower-cased playlist name (the third vote tier)."""
    lens = tax.agg(F.min(F.length("subgenre")), F.max(F.length("subgenre"))).first()
    if lens[0] is None:
        return playlists.sparkSession.createDataFrame([], "playlist string, parent string, t3 bigint")
    names = playlists.select(name_col).where(F.col(name_col).isNotNull()).distinct() \
        .withColumn("_lname", F.lower(name_col))
    parts = _substrings(names, "_lname", lens[0], lens[1], "subgenre")
    return (parts.join(tax.select("parent", "subgenre"), "subgenre")
            .groupBy(F.col(name_col).alias("playlist"), "parent")
            .agg(F.countDistinct("subgenre").alias("t3")))


def vote_parent_genre(songs: DataFrame, tags: DataFrame, tax: DataFrame) -> DataFrame:
    """``track_id, general_genre`` by the three-tier vote.

    ``songs(track_id, playlist)`` holds every song; ``tags(track_id, genre)`` its tag
    occurrences. Per parent, each tag contributes its tier-1 or tier-2 score, or, when both
    are 0, the parent's playlist-name votes; songs without tags get the playlist votes once.
    The most votes win, ties to the earlier parent; no vote gives 'Unknown'."""
    scores = tag_parent_scores(tags, tax)
    occ = tags.groupBy("track_id", "genre").agg(F.count(F.lit(1)).alias("k"))
    n_tags = occ.groupBy("track_id").agg(F.sum("k").alias("T"))
    s12 = (occ.join(scores, occ["genre"] == scores["tag"])
           .groupBy("track_id", "parent")
           .agg(F.sum(F.col("k") * F.col("score")).alias("s12"), F.sum("k").alias("m")))
    pv = playlist_votes(songs, tax)
    song_pv = songs.join(pv, "playlist", "inner").select("track_id", "parent", "t3")
    parents = tax.select("parent", "parent_rank").distinct()
    votes = (s12.join(song_pv, ["track_id", "parent"], "full")
             .join(n_tags, "track_id", "left")
             .select("track_id", "parent",
                     (F.coalesce("s12", F.lit(0))
                      + (F.coalesce("T", F.lit(1)) - F.coalesce("m", F.lit(0))) * F.coalesce("t3", F.lit(0)))
                     .alias("votes"))
             .where(F.col("votes") > 0)
             .join(F.broadcast(parents), "parent"))
    best = votes.groupBy("track_id").agg(
        F.max_by("parent", F.struct("votes", -F.col("parent_rank"))).alias("general_genre"))
    return songs.join(best, "track_id", "left").select(
        "track_id", F.coalesce("general_genre", F.lit(UNKNOWN)).alias("general_genre"))


# --- playlist fills and rules ------------------------------------------------------------------

def song_playlists(items: DataFrame, playlists: DataFrame) -> DataFrame:
    """``track_id, playlist``: the cleaned name of each song's first-item playlist (null when
    the playlist has no stored header)."""
    first = first_item_per_track(items, playlist_id=F.col("playlist_id"))
    names = earliest_playlist_names(playlists)
    return join_by_key(first, names, "playlist_id", "left", ["track_id"]).select(
        "track_id", clean_playlist_name("playlist_name").alias("playlist"))


def first_artist_genre(items: DataFrame, artists: DataFrame) -> DataFrame:
    """``track_id, genre``: first tag of the first listed artist's profile, else 'Unknown'."""
    first = first_item_per_track(items, artist_id=F.get(F.col("track.artists"), 0)["id"])
    profiles = earliest_profiles(artists, ("genres",)).select("artist_id", "genres")
    return join_by_key(first, profiles, "artist_id", "left", ["track_id"]).select(
        "track_id", F.coalesce(F.get(F.col("genres"), 0), F.lit(UNKNOWN)).alias("genre"))


def fill_by_playlist(songs: DataFrame, genre: str = "genre", playlist: str = "playlist",
                     max_unknown_share: float = 0.5) -> DataFrame:
    """Where at most ``max_unknown_share`` of a playlist's songs are 'Unknown' and some genre
    is known, unknown songs take the playlist's most frequent known genre (ties to the lowest
    name). Counts are aggregated per (playlist, genre) first, so a large playlist costs one row
    per genre in the shuffle."""
    counts = songs.groupBy(playlist, genre).agg(F.count(F.lit(1)).alias("_c"))
    is_unknown = F.col(genre) == UNKNOWN
    stats = counts.groupBy(playlist).agg(
        (F.sum(F.when(is_unknown, F.col("_c")).otherwise(0)) / F.sum("_c")).alias("_share"),
        F.min_by(F.when(~is_unknown, F.col(genre)),
                 F.struct(F.when(is_unknown, 1).otherwise(0), -F.col("_c"), F.col(genre))).alias("_mode"))
    joined = join_by_key(songs, stats, playlist, "left", songs.columns, nulls_match=True)
    filled = F.when(is_unknown & (F.col("_share") <= max_unknown_share) & F.col("_mode").isNotNull(),
                    F.col("_mode")).otherwise(F.col(genre))
    return joined.withColumn(genre, filled).drop("_share", "_mode")


def apply_playlist_rules(genre: Column, playlist: Column, rules=PLAYLIST_RULES) -> Column:
    """Genre after the ordered playlist-name rules: the highest-numbered matching force rule,
    else the known genre, else the lowest-numbered matching fill rule, else 'Unknown'."""
    def matches(subs: Sequence[str]) -> Column:
        cond = None
        for s in subs:
            c = playlist.contains(s)
            cond = c if cond is None else (cond | c)
        return F.coalesce(cond, F.lit(False))

    force = None
    for _, subs, g, mode in sorted(rules, key=lambda r: -r[0]):
        if mode == "force":
            force = F.when(matches(subs), F.lit(g)) if force is None else force.when(matches(subs), F.lit(g))
    fill = None
    for _, subs, g, mode in sorted(rules, key=lambda r: r[0]):
        if mode == "fill":
            fill = F.when(matches(subs), F.lit(g)) if fill is None else fill.when(matches(subs), F.lit(g))
    known = F.when(genre != UNKNOWN, genre)
    return F.coalesce(force, known, fill, F.lit(UNKNOWN))


def name_clusters(cluster: Column, names=CLUSTER_NAMES) -> Column:
    """Fixed names for cluster ids 1 to 9; '' for any other id."""
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, cluster.cast("int")), F.lit(""))


# --- hierarchical clustering ---------------------------------------------------------------------

def row_cosine_distance(sim: DataFrame) -> DataFrame:
    """``a, b, d``: cosine distance between the rows of a sparse similarity matrix
    ``sim(genre_a, genre_b, cosine)``, for a != b sharing a non-zero column. Pairs that share
    none are at distance 1 and are not stored."""
    x = sim.select(F.col("genre_a").alias("a"), F.col("genre_b").alias("k"), F.col("cosine").alias("xa"))
    y = sim.select(F.col("genre_a").alias("b"), F.col("genre_b").alias("k"), F.col("cosine").alias("xb"))
    norms = sim.groupBy(F.col("genre_a").alias("g")).agg(F.sqrt(F.sum(F.col("cosine") ** 2)).alias("nrm"))
    dots = x.join(y, "k").where(F.col("a") != F.col("b")).groupBy("a", "b").agg(
        F.sum(F.col("xa") * F.col("xb")).alias("dot"))
    na = norms.select(F.col("g").alias("a"), F.col("nrm").alias("na"))
    nb = norms.select(F.col("g").alias("b"), F.col("nrm").alias("nb"))
    cos = F.col("dot") / (F.col("na") * F.col("nb"))
    return (dots.join(na, "a").join(nb, "b")
            .select("a", "b", F.greatest(F.lit(0.0), F.lit(1.0) - cos).alias("d"))
            .where(F.col("d") < 1.0))


def _number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a 0-based ``_idx`` in ``order``. Only for tables bounded by the tag vocabulary (tags,
    their merges and clusters), which fit one task."""
    return df.withColumn("_idx", F.row_number().over(Window.orderBy(*order)) - 1)


def complete_linkage(nodes: DataFrame, dist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete-linkage merge tree.

    ``nodes(node)`` are the leaves; ``dist(a, b, d)`` holds distances below 1 (both orders or
    one, a != b); a missing pair is at distance 1. Returns ``(leaves, merges)``: leaves as
    ``node, id`` (ids 0..N-1 in node order) and merges as ``id, left, right, distance, size``
    with new cluster ids from N upwards, in the layout of a SciPy linkage matrix.

    Each round every cluster finds its nearest neighbour (ties to the lower id) and all mutual
    nearest pairs merge at once. Complete linkage is reducible, so this gives the same tree as
    merging one closest pair at a time. The merged cluster keeps an edge to another cluster
    only when every pair between their parts had one, at the largest of their distances.
    Clusters left without edges merge last, in id order, at distance 1. A round writes its merges and
    the remaining pairs, which carry the sizes of both clusters, to the shared checkpoint folder, so the
    plan stays small, a round is two short jobs, and lost executors cost no more than one."""
    spark = nodes.sparkSession
    leaves = stored(_number(nodes.select("node").distinct(), ["node"])
                    .select("node", F.col("_idx").cast("bigint").alias("id")), "linkage-leaves")
    n = leaves.count()
    ids_a = leaves.select(F.col("node").alias("a"), F.col("id").alias("ia"))
    ids_b = leaves.select(F.col("node").alias("b"), F.col("id").alias("ib"))
    known = dist.join(ids_a, "a").join(ids_b, "b").where(F.col("ia") != F.col("ib"))
    both = known.select(F.inline(F.array(F.struct(F.col("ia").alias("a"), F.col("ib").alias("b"), "d"),
                                         F.struct(F.col("ib").alias("a"), F.col("ia").alias("b"), "d"))))
    one = F.lit(1).cast("bigint")
    pairs = stored(both.groupBy("a", "b").agg(F.min("d").alias("d"))
                   .select("a", "b", "d", one.alias("size_a"), one.alias("size_b")), "linkage-pairs")
    rounds = []
    next_id = n
    while True:
        nearest = pairs.groupBy("a").agg(F.min(F.struct("d", "b", "size_a", "size_b")).alias("nn"))
        # A pair that both of its clusters name is there twice.
        mutual = (nearest.groupBy(F.least("a", "nn.b").alias("left"), F.greatest("a", "nn.b").alias("right"))
                  .agg(F.count(F.lit(1)).alias("_named"), F.min("nn.d").alias("distance"),
                       F.min(F.col("nn.size_a") + F.col("nn.size_b")).alias("size"))
                  .where(F.col("_named") == 2))
        new = stored(_number(mutual, ["distance", "left"])
                     .select((F.lit(next_id) + F.col("_idx")).cast("bigint").alias("id"), "left", "right", "distance", "size"),
                     "linkage-merges")
        m = new.count()
        if not m:
            break
        rounds.append(new)
        next_id += m
        into = new.select(F.explode(F.array("left", "right")).alias("old"), "id", "size")
        into_a = into.select(F.col("old").alias("a"), F.col("id").alias("ra"), F.col("size").alias("sa"))
        into_b = into.select(F.col("old").alias("b"), F.col("id").alias("rb"), F.col("size").alias("sb"))
        parts = F.when(F.col("ra").isNotNull(), 2).otherwise(1) * F.when(F.col("rb").isNotNull(), 2).otherwise(1)
        pairs = stored(
            pairs.join(into_a, "a", "left").join(into_b, "b", "left")
            .select(F.coalesce("ra", "a").alias("a"), F.coalesce("rb", "b").alias("b"), "d",
                    F.coalesce("sa", "size_a").alias("size_a"), F.coalesce("sb", "size_b").alias("size_b"), parts.alias("_parts"))
            .where(F.col("a") != F.col("b"))
            .groupBy("a", "b").agg(F.max("d").alias("d"), F.first("size_a").alias("size_a"), F.first("size_b").alias("size_b"),
                                   F.first("_parts").alias("_parts"), F.count(F.lit(1)).alias("_c"))
            .where(F.col("_c") == F.col("_parts")).drop("_parts", "_c"), "linkage-pairs")
    merges = spark.createDataFrame([], "id bigint, left bigint, right bigint, distance double, size bigint")
    if rounds:
        merges = spark.read.schema(merges.schema).parquet(*[path for r in rounds for path in r.inputFiles()])
    # Clusters still apart are at distance 1 from each other: chain them in id order.
    used = merges.select(F.explode(F.array("left", "right")).alias("id"))
    roots = leaves.select("id", one.alias("size")).unionByName(merges.select("id", "size")).join(used, "id", "left_anti")
    # One row per remaining cluster: at most the number of leaves, which the vocabulary bounds.
    by_id = Window.orderBy("id")
    chain = (roots.withColumn("_j", F.row_number().over(by_id) - 1)
             .withColumn("_size", F.sum("size").over(by_id))
             .withColumn("_prev", F.lag("id").over(by_id)))
    tail = chain.where(F.col("_j") > 0).select(
        (F.lit(next_id) + F.col("_j") - 1).cast("bigint").alias("id"),
        F.when(F.col("_j") == 1, F.col("_prev")).otherwise(F.lit(next_id) + F.col("_j") - 2).alias("left"),
        F.col("id").alias("right"), F.lit(1.0).alias("distance"), F.col("_size").alias("size"))
    return leaves, stored(merges.unionByName(tail), "linkage-tree")


def flat_clusters(leaves: DataFrame, merges: DataFrame, k: int) -> DataFrame:
    """``node, cluster``: cut a complete-linkage tree into ``k`` clusters by undoing its
    ``k - 1`` highest merges (ties broken by merge id). Labels run from 1 in order of each
    cluster's first leaf id. Roots are found by pointer jumping, so the number of rounds grows
    with the log of the tree depth."""
    n = leaves.count()
    ranked = _number(merges, ["distance", "id"])
    kept = ranked.where(F.col("_idx") < F.lit(n - k))
    parent = (kept.select(F.col("left").alias("child"), F.col("id").alias("parent"))
              .unionByName(kept.select(F.col("right").alias("child"), F.col("id").alias("parent"))))
    anc = stored(parent.select("child", F.col("parent").alias("anc")), "cluster-roots")
    while True:
        hop = anc.select(F.col("child").alias("anc"), F.col("anc").alias("_up"))
        step = stored(anc.select("child", "anc").join(hop, "anc", "left")
                      .select("child", F.coalesce("_up", "anc").alias("anc"), F.col("_up").isNotNull().alias("_moved")), "cluster-roots")
        anc = step.drop("_moved")
        if step.where("_moved").isEmpty():
            break
    up = stored(leaves.join(anc, leaves["id"] == anc["child"], "left")
                .select("node", F.col("id").alias("leaf"), F.coalesce("anc", "id").alias("root")), "cluster-leaves")
    firsts = up.groupBy("root").agg(F.min("leaf").alias("_first"))
    labels = _number(firsts, ["_first"]).select("root", (F.col("_idx") + 1).cast("int").alias("cluster"))
    return up.join(labels, "root").select("node", "cluster")
