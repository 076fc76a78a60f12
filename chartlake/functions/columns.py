"""String, list and numeric column functions used across the catalogue jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

# Word characters: Unicode letters, digits and '_' (Python's \w), not Java's ASCII-only \w.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with ties to even (0.125 -> 0.12)."""
    return F.bround(col(c), digits)


def popularity_class(popularity: Column | str, low: int = 25, high: int = 65) -> Column:
    """0 below ``low`` (Low), 1 below ``high`` (Medium), else 2 (High); -1 when unknown."""
    p = col(popularity)
    return (F.when(p.isNull() | F.isnan(p.cast("double")), F.lit(-1))
            .when(p < low, F.lit(0)).when(p < high, F.lit(1)).otherwise(F.lit(2)))


def market_count(markets: Column | str) -> Column:
    """Number of listed markets, repeats counted; 0 for an empty or missing list."""
    return F.coalesce(F.size(col(markets)), F.lit(0)).cast("int")


def clean_title(title: Column | str) -> Column:
    """Title for matching: drop '(...)' and '[...]' spans (each opener with the next closer,
    left to right; unmatched brackets stay), the words 'remix' and 'Remix', then everything
    from the first ' - '. No trimming."""
    t = F.regexp_replace(col(title), r"\([^)]*\)", "")
    t = F.regexp_replace(t, r"\[[^\]]*\]", "")
    t = F.replace(t, F.lit("remix"), F.lit(""))
    t = F.replace(t, F.lit("Remix"), F.lit(""))
    return F.substring_index(t, " - ", 1)


def clean_playlist_name(name: Column | str) -> Column:
    """Printable ASCII (plus ASCII whitespace controls) without quotes, '|' or '/', with each
    pair of spaces collapsed once, left to right."""
    t = F.regexp_replace(col(name), r"[^\x09-\x0D\x20-\x7E]", "")
    t = F.translate(t, "\"'|/", "")
    return F.replace(t, F.lit("  "), F.lit(" "))


def title_case(text: Column | str) -> Column:
    """Python-style title case: a letter is upper case when it starts the text or follows a
    non-letter, otherwise lower case. (``initcap`` only capitalises after spaces.)"""
    runs = F.regexp_extract_all(col(text), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"),
        F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(col(text).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def search_title(name: Column | str) -> Column:
    """Lyrics-search title: lower case, no apostrophes, '&' spelled ' and ', and cut before
    the character preceding the first '(feat'."""
    t = F.lower(col(name))
    t = F.replace(t, F.lit("'"), F.lit(""))
    t = F.replace(t, F.lit("&"), F.lit(" and "))
    pos = F.instr(t, "(feat")
    return F.when(pos > 0, F.substring(t, F.lit(1), pos - 2)).otherwise(t)


def search_artist(name: Column | str) -> Column:
    """Artist as searched, before title casing: '&' spelled ' and '."""
    return F.replace(col(name), F.lit("&"), F.lit(" and "))


def search_key(title: Column | str, artist: Column | str) -> Column:
    """The stored search text: cleaned title, a space, the title-cased artist."""
    return F.concat(search_title(title), F.lit(" "), title_case(search_artist(artist)))


def parse_list_text(text: Column | str) -> Column:
    """Parse a list stored as Python-literal text (``['a', "b's"]``) into an array of strings.

    Items may be single- or double-quoted; apostrophes inside double-quoted items are kept."""
    return F.from_json(col(text), "array<string>",
                       {"allowSingleQuotes": "true",
                        "allowBackslashEscapingAnyCharacter": "true"})


def format_list_text(items: Column | str) -> Column:
    """Inverse of :func:`parse_list_text`: ``['a', 'b']``, double quotes for items holding an
    apostrophe, ``[]`` for an empty list."""
    quoted = F.transform(col(items), lambda s: F.when(
        F.instr(s, "'") > 0, F.concat(F.lit('"'), s, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), s, F.lit("'"))))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


# ISO 639-1 codes of the languages the text features know, with their English names.
LANGUAGE_NAMES = {
    "en": "english", "ar": "arabic", "az": "azerbaijani", "da": "danish", "nl": "dutch",
    "fr": "french", "de": "german", "el": "greek", "hu": "hungarian", "id": "indonesian",
    "it": "italian", "kk": "kazakh", "ne": "nepali", "no": "norwegian", "pt": "portuguese",
    "ro": "romanian", "ru": "russian", "es": "spanish", "sv": "swedish", "tr": "turkish",
}


def language_name(code: Column | str, names: Mapping[str, str] = LANGUAGE_NAMES,
                  invalid: str = "NOT VALID") -> Column:
    """Lower-case English name of a language code; ``invalid`` for unknown or missing codes."""
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col(code)), F.lit(invalid))


def is_finite(x: Column) -> Column:
    return ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def replace_non_finite(values: Column | str, fill: float = 99.0) -> Column:
    """Replace NaN, Infinity and -Infinity in an array of doubles by ``fill``."""
    return F.transform(col(values), lambda x: F.when(x.isNotNull() & ~is_finite(x), F.lit(fill))
                       .otherwise(x))
