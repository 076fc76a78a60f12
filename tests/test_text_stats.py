"""Lyric statistics against a brute-force Python reading of their definitions, over the pages
of the stored tables (lyrics text as extracted by Spark, which the reference SQL checks)."""

import math
from fractions import Fraction
import unicodedata

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from chartlake.plans import text

WORD = regex.compile(r"[\p{L}\p{N}_]+")
TERM = regex.compile(r"[\p{L}\p{N}_]{2,}")
NAMES = {"en": "english", "ar": "arabic", "az": "azerbaijani", "da": "danish", "nl": "dutch", "fr": "french",
         "de": "german", "el": "greek", "hu": "hungarian", "id": "indonesian", "it": "italian", "kk": "kazakh",
         "ne": "nepali", "no": "norwegian", "pt": "portuguese", "ro": "romanian", "ru": "russian",
         "es": "spanish", "sv": "swedish", "tr": "turkish"}


def round2(num, den):
    """num / den rounded to 2 decimals, half to even, on the exact rational value."""
    return float(round(Fraction(num, den), 2))


def is_vowel(ch):
    base = unicodedata.normalize("NFD", ch)[0].lower()
    return base in "aeiouy" or ch.lower() in "øæœ"


def syllables(word):
    runs, prev = 0, False
    for ch in word:
        v = is_vowel(ch)
        runs += v and not prev
        prev = v
    return max(1, runs)


def similarity_share(lines):
    n = len(lines)
    terms = [TERM.findall(l.lower()) for l in lines]
    vocab = sorted({t for ts in terms for t in ts})
    if n < 2 or not vocab:
        return 0.0
    idx = {t: i for i, t in enumerate(vocab)}
    tf = np.zeros((n, len(vocab)))
    for i, ts in enumerate(terms):
        for t in ts:
            tf[i, idx[t]] += 1
    df = (tf > 0).sum(axis=0)
    w = tf * (np.log((1 + n) / (1 + df)) + 1)
    norm = np.linalg.norm(w, axis=1)
    w = np.divide(w, norm[:, None], out=np.zeros_like(w), where=norm[:, None] > 0)
    sims = np.round(w @ w.T, 9)
    iu = np.triu_indices(n, 1)
    return float((sims[iu] >= 0.40).sum() / (n * (n - 1) / 2))


def page_stats(lyrics, stops):
    lines = [l for l in (lyrics or "").split("\n") if l != ""]
    toks = WORD.findall(lyrics or "")
    hits = {lang: sum(t in words for t in toks) for lang, words in stops.items()}
    best = max(hits.values()) if hits else 0
    lang = min(l for l, h in hits.items() if h == best) if best > 0 else None
    kept = [t for t in toks if lang is None or t not in stops[lang]]
    counts = {}
    for w in kept:
        counts[w] = counts.get(w, 0) + 1
    if kept:
        desc = sorted(counts.values(), reverse=True)
        thr = math.floor(0.8 * len(kept))
        run, pos = 0, 0
        for i, c in enumerate(desc):
            run += c
            if run >= thr:
                pos = i
                break
        wealth = round2(pos, len(desc))
        syl = round2(sum(syllables(w) for w in kept), len(kept))
    else:
        wealth, syl = 0.0, 0.0
    return {"lines": lines, "n_words": len(toks), "lang": lang, "kept": kept, "counts": counts,
            "mwl": round2(len(kept), len(lines)) if lines else 0.0, "wealth": wealth, "syl": syl,
            "sim": similarity_share(lines)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pages(request, spark, data_root):
    sf_dir = f"{data_root}/{request.param}"
    stops = {}
    for r in pq.read_table(f"{sf_dir}/stop_words.parquet").to_pylist():
        stops.setdefault(r["lang"], set()).add(r["word"])
    lyr = {r["url"]: r["lyrics"] for r in text.extract_lyrics(spark, sf_dir).collect()}
    return sf_dir, {u: (l, page_stats(l, stops)) for u, l in lyr.items()}


def test_content_words_and_language(spark, pages):
    sf_dir, exp = pages
    for r in text.content_words(spark, sf_dir).collect():
        s = exp[r["url"]][1]
        assert (r["lang"], r["n_words"], list(r["kept"])) == (s["lang"], s["n_words"], s["kept"])
    for r in text.language_name(spark, sf_dir).collect():
        assert r["name"] == NAMES.get(exp[r["url"]][1]["lang"], "NOT VALID")


def test_word_frequencies(spark, pages):
    sf_dir, exp = pages
    got = {(r["url"], r["word"]): r["n"] for r in text.word_frequencies(spark, sf_dir).collect()}
    want = {(u, w): n for u, (_, s) in exp.items() for w, n in s["counts"].items()}
    assert got == want


def test_text_features(spark, pages):
    sf_dir, exp = pages
    rows = text.text_features(spark, sf_dir).collect()
    assert len(rows) == len(exp)
    for r in rows:
        lyrics, s = exp[r["url"]]
        if lyrics in (None, "", "-99") or s["lang"] is None:
            want = (-1, -1.0, -1, -1.0, -1.0, -1.0)
        else:
            want = (len(s["lines"]), s["mwl"], s["n_words"], s["syl"], s["sim"], s["wealth"])
        got = (r["n_sentences"], r["mean_words_sentence"], r["n_words"], r["mean_syllables_word"],
               r["sentence_similarity"], r["vocabulary_wealth"])
        assert got[0] == want[0] and got[2] == want[2], r["url"]
        assert got[1] == pytest.approx(want[1]) and got[5] == pytest.approx(want[5]), r["url"]
        assert got[3] == pytest.approx(want[3]), r["url"]
        assert got[4] == pytest.approx(want[4], abs=1e-12), r["url"]
