"""Lyrics queries: page extraction, search matching and the per-page text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.functions import columns as fn
from chartlake.operators import catalog as cat
from chartlake.operators import lyrics as ly
from chartlake.operators import text as tx
from chartlake.operators.language import fit_language_model
from chartlake.session import new_work_dir
from chartlake.sources.keyed_table import KeyedTable
from chartlake.sources.tables import Tables


def _page_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tx.text_statistics(ly.page_lyrics(t.lyric_pages), "url", "lyrics", t.stop_words)


def extract_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Lyrics text of every stored page (null without a lyrics container)."""
    return ly.page_lyrics(Tables(spark, root).lyric_pages)


def clean_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Tag-stripped page text with section headers removed and doubled newlines collapsed."""
    pages = Tables(spark, root).lyric_pages
    return pages.select("url", ly.clean_lyrics(ly.strip_tags("html")).alias("cleaned"))


def usable_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's lyrics can be analysed."""
    return extract_lyrics(spark, root).select("url", ly.usable_lyrics("lyrics").alias("usable"))


def split_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lyrics lines per page and their number."""
    lyr = extract_lyrics(spark, root)
    return lyr.select("url", tx.lines("lyrics").alias("lines")).withColumn(
        "n_sentences", F.size("lines"))


def content_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, stop-word language and kept words per page."""
    return _page_stats(spark, root).select("url", "lang", "n_words", "kept")


def language_name(spark: SparkSession, root: str) -> DataFrame:
    """English name of each page's stop-word language, or 'NOT VALID'."""
    return _page_stats(spark, root).select("url", "lang", fn.language_name("lang").alias("name"))


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each kept word in each page (case-sensitive)."""
    s = _page_stats(spark, root)
    return (s.select("url", F.explode(tx.word_counts(F.col("kept"))).alias("w"))
            .select("url", F.col("w.word").alias("word"), F.col("w.n").alias("n")))


def mean_words_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Kept words per lyrics line, to two decimals."""
    s = _page_stats(spark, root)
    return s.select("url", tx.mean_words_per_line(F.col("n_kept"), F.col("n_sentences"))
                    .alias("mean_words_sentence"))


def vocabulary_wealth(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct kept words covering 80% of all kept words."""
    s = _page_stats(spark, root)
    return s.select("url", tx.vocabulary_wealth(tx.word_counts(F.col("kept"))).alias("vocabulary_wealth"))


def line_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Share of similar line pairs per page (TF-IDF cosine >= 0.40)."""
    lyr = extract_lyrics(spark, root)
    return lyr.select("url", tx.line_similarity(tx.line_terms(tx.lines("lyrics")))
                      .alias("sentence_similarity"))


def mean_syllables(spark: SparkSession, root: str) -> DataFrame:
    """Mean syllables per kept word, estimated from vowel runs."""
    s = _page_stats(spark, root)
    return s.select("url", "lang", tx.mean_syllables(F.col("kept")).alias("mean_syllables_word"))


def page_text_features(spark: SparkSession, root: str, urls: DataFrame | None = None) -> DataFrame:
    """The six text features of every lyric page, or of those in ``urls`` (unstored)."""
    t = Tables(spark, root)
    pages = t.lyric_pages if urls is None else t.lyric_pages.join(urls.select("url").distinct(), "url", "left_semi")
    return tx.text_features(ly.page_lyrics(pages), "url", "lyrics", t.stop_words)


def text_features(spark: SparkSession, root: str) -> DataFrame:
    """Whole text job: six statistics per page, written to a table keyed by url. A rerun
    upserts the same rows, replacing them by key."""
    table = KeyedTable(spark, f"{new_work_dir(spark, 'text_features')}/pages", ["url"])
    table.upsert(page_text_features(spark, root))
    return table.read()


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Language per page's lyrics from a character-trigram model learned on labelled
    documents; pages without lyrics text get a null language."""
    t = Tables(spark, root)
    model = fit_language_model(t.documents, "text", "lang")
    lyr = ly.page_lyrics(t.lyric_pages)
    scored = model.score(lyr.where(F.col("lyrics").isNotNull() & (F.col("lyrics") != "")),
                         "url", "lyrics")
    return lyr.select("url").join(scored, "url", "left").select("url", "lang", "log_prob")


def lyrics_search_key(spark: SparkSession, root: str) -> DataFrame:
    """Lyrics search text per track: cleaned title and title-cased first artist."""
    return ly.search_keys(Tables(spark, root).playlist_tracks).select("track_id", "key")


def match_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Chosen lyrics page per track from the stored search hits."""
    t = Tables(spark, root)
    return ly.match_hits(ly.search_keys(t.playlist_tracks), t.lyric_search_hits)


def attach_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Whole lyrics job: lyrics (or '-99') for every catalogue track with a descriptor.

    Writes the per-track lyrics table and a count of tracks per outcome (ineligible, no hit,
    no page, found) beside it; a page without lyrics counts as none. Returns the stored lyrics table.
    """
    t = Tables(spark, root)
    desc = cat.first_in_file_order(t.track_features, "id", "instrumentalness")
    tracks = (cat.first_item_per_track(t.playlist_tracks, name=F.col("track.name"))
              .join(desc, F.col("track_id") == F.col("id"), "inner")
              .select("track_id", (F.col("instrumentalness") <= 0.6).alias("eligible")))
    eligible = tracks.where(F.col("eligible"))
    keys = ly.search_keys(t.playlist_tracks).join(eligible.select("track_id"), "track_id", "left_semi")
    chosen = ly.match_hits(keys, t.lyric_search_hits)
    pages = ly.page_lyrics(t.lyric_pages)
    # Tracks without a hit stay out of the join, where they would all share one null key.
    found = chosen.where(F.col("url").isNotNull()).join(pages, "url", "left")
    outcome = (tracks.join(found, "track_id", "left")
               .select("track_id",
                       F.when(~F.coalesce("eligible", F.lit(False)), F.lit("ineligible"))
                       .when(F.col("url").isNull(), F.lit("no hit"))
                       .when(~F.coalesce("has_div", F.lit(False)), F.lit("no page"))
                       .otherwise(F.lit("found")).alias("outcome"),
                       F.coalesce("lyrics", F.lit(ly.NO_LYRICS)).alias("lyrics")))
    work = new_work_dir(spark, "attach_lyrics")
    outcome.write.parquet(f"{work}/outcomes")
    stored = spark.read.parquet(f"{work}/outcomes")
    stored.groupBy("outcome").count().write.parquet(f"{work}/outcome_counts")
    return stored.select("track_id", "lyrics")


# Reference SQL over the stored tables (registered as views under their table names), used by
# the tests to check the lyrics queries above.
PAGE_LYRICS = r"""
pages as (
  select url, regexp_matches(html, '(?s)<div\s+class\s*=\s*"lyrics"\s*>(.*?)</div\s*>') as has_div,
         regexp_extract(html, '(?s)<div\s+class\s*=\s*"lyrics"\s*>(.*?)</div\s*>', 1) as inner_html
  from lyric_pages),
decoded as (
  select url, has_div,
         replace(replace(replace(replace(replace(regexp_replace(inner_html, '<[^>]*>', '', 'g'),
           '&#x27;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') as t
  from pages),
lyrics as (
  select url, has_div,
         case when has_div then replace(regexp_replace(t, '\[[^\]\n]*\]', '', 'g'), chr(10) || chr(10), chr(10)) end
           as lyrics
  from decoded)"""

EXTRACT_LYRICS_SQL = f"""
with {PAGE_LYRICS}
select url, lyrics, has_div from lyrics
"""

CLEAN_LYRICS_SQL = r"""
select url, replace(regexp_replace(regexp_replace(html, '<[^>]*>', '', 'g'), '\[[^\]\n]*\]', '', 'g'),
                    chr(10) || chr(10), chr(10)) as cleaned
from lyric_pages
"""

USABLE_LYRICS_SQL = f"""
with {PAGE_LYRICS}
select url, coalesce(lyrics is not null and lyrics <> ''
                     and not contains(lyrics, 'we are not licensed to display the full lyrics for this song at the moment'),
                     false) as usable
from lyrics
"""

SPLIT_LINES_SQL = f"""
with {PAGE_LYRICS}
select url, coalesce(list_filter(string_split(lyrics, chr(10)), lambda x: x <> ''), []) as lines,
       cast(coalesce(len(list_filter(string_split(lyrics, chr(10)), lambda x: x <> '')), 0) as int) as n_sentences
from lyrics
"""

SEARCH_KEY = r"""
first_items as (
  select * from (select *, row_number() over (partition by track.id order by fetched_at, playlist_id, position) as rn
                 from playlist_tracks where track.id is not null) where rn = 1),
titled as (
  select track.id as track_id,
         replace(replace(lower(track.name), '''', ''), '&', ' and ') as t,
         replace(track.artists[1].name, '&', ' and ') as artist
  from first_items where len(track.artists) > 0),
keyed as (
  select track_id, artist,
         case when strpos(t, '(feat') > 0 then left(t, strpos(t, '(feat') - 2) else t end as title,
         array_to_string(list_transform(regexp_extract_all(artist, '(\p{L}+|\P{L}+)', 1),
           lambda r: case when regexp_matches(r, '^\p{L}') then upper(left(r, 1)) || lower(substr(r, 2)) else r end), '')
           as cased
  from titled)"""

SEARCH_KEY_SQL = f"""
with {SEARCH_KEY}
select track_id, title || ' ' || cased as key from keyed
"""

MATCH_LYRICS_SQL = f"""
with {SEARCH_KEY},
chosen as (
  select k.track_id, arg_min(h.result.url, (h.hit_rank, h.result.url)) as url
  from keyed k join lyric_search_hits h on h.q = k.title || ' ' || k.cased
  where contains(lower(h.result.primary_artist.name), lower(k.artist))
  group by k.track_id)
select k.track_id, c.url from keyed k left join chosen c using (track_id)
"""
