"""Lyrics: search keys, hit matching and text extraction from stored lyric pages.

Pages are stored as whole HTML documents. Extraction is a chain of JVM regular expressions,
so it runs inside generated code with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chartlake.functions.columns import col, search_artist, search_key
from chartlake.operators.catalog import first_item_per_track

NO_LYRICS = "-99"
# Notice shown instead of lyrics on pages the site may not display.
NOT_LICENSED = "we are not licensed to display the full lyrics for this song at the moment"

_TAG = r"<[^>]*>"
# Entities decoded in page text, '&amp;' last so that '&amp;lt;' becomes '&lt;' and no more.
_ENTITIES = (("&#x27;", "'"), ("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"))


def strip_tags(html: Column | str) -> Column:
    return F.regexp_replace(col(html), _TAG, "")


def decode_entities(text: Column | str) -> Column:
    t = col(text)
    for entity, char in _ENTITIES:
        t = F.replace(t, F.lit(entity), F.lit(char))
    return t


def clean_lyrics(text: Column | str) -> Column:
    """Remove '[...]' section headers within a line, then collapse each '\\n\\n' to '\\n' in one
    left-to-right pass (three newlines become two)."""
    t = F.regexp_replace(col(text), r"\[[^\]\n]*\]", "")
    return F.replace(t, F.lit("\n\n"), F.lit("\n"))


def container_pattern(tag: str = "div", css_class: str = "lyrics") -> str:
    """Regex capturing the inner HTML of the first ``<tag class="css_class">`` up to the first
    closing tag. The container must not nest its own tag."""
    return rf'(?s)<{tag}\s+class\s*=\s*"{css_class}"\s*>(.*?)</{tag}\s*>'


def has_container(html: Column | str, tag: str = "div", css_class: str = "lyrics") -> Column:
    return col(html).rlike(container_pattern(tag, css_class))


def extract_lyrics(html: Column | str, tag: str = "div", css_class: str = "lyrics") -> Column:
    """Lyrics text of a page: the container's content without tags, entities decoded, section
    headers removed and doubled newlines collapsed; null when the page has no container."""
    pattern = container_pattern(tag, css_class)
    inner = F.regexp_extract(col(html), pattern, 1)
    text = clean_lyrics(decode_entities(strip_tags(inner)))
    return F.when(has_container(html, tag, css_class), text)


def usable_lyrics(text: Column | str, notice: str = NOT_LICENSED) -> Column:
    """False for missing or empty text and for text holding the licensing notice."""
    t = col(text)
    return F.coalesce(t.isNotNull() & (t != "") & ~t.contains(notice), F.lit(False))


def page_lyrics(pages: DataFrame) -> DataFrame:
    """``url, lyrics, has_div`` for every stored page."""
    return pages.select("url", extract_lyrics("html").alias("lyrics"),
                        has_container("html").alias("has_div"))


def search_keys(items: DataFrame) -> DataFrame:
    """Per track with a non-empty artist list: the lyrics search text and the wanted artist
    (lower case) that a hit's primary artist must contain."""
    first = first_item_per_track(items, name=F.col("track.name"),
                                 artist=F.get(F.col("track.artists"), 0)["name"],
                                 n_artists=F.size(F.col("track.artists")))
    return (first.where(F.col("n_artists") > 0)
            .select("track_id", search_key("name", "artist").alias("key"),
                    F.lower(search_artist("artist")).alias("wanted_artist")))


def match_hits(keys: DataFrame, hits: DataFrame) -> DataFrame:
    """Per track of ``keys``: url of the lowest-ranked hit for its key whose primary artist
    contains the wanted artist, ignoring case; null when none does.

    Matching runs once per distinct (key, artist) and is joined back to tracks, because many
    tracks share a title and artist.
    """
    wanted = keys.select("key", "wanted_artist").distinct()
    h = hits.select(F.col("q").alias("key"), "hit_rank", F.col("result.url").alias("url"),
                    F.lower(F.col("result.primary_artist.name")).alias("hit_artist"))
    chosen = (wanted.join(h, "key", "inner")
              .where(F.col("hit_artist").contains(F.col("wanted_artist")))
              .groupBy("key", "wanted_artist")
              .agg(F.min_by("url", F.struct("hit_rank", "url")).alias("url")))
    return keys.join(chosen, ["key", "wanted_artist"], "left").select("track_id", "url")
