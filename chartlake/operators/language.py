"""Language detection learned from labelled text: a character n-gram naive Bayes model.

Fitting is a word-count style job (explode n-grams, ``groupBy(lang, gram).count()``). The model
has one row per (language, n-gram); its size is bounded by the alphabet, not by the corpus. It is
counted after fitting: up to ``MAX_BROADCAST_ROWS`` rows it is broadcast and scoring joins it
map-side; beyond that scoring falls back to a shuffle join on the n-gram, where adaptive
execution splits hot n-grams. Log-probabilities are summed per (text, language) with partial
aggregation, so only one row per text and language is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from chartlake.functions.columns import col

MAX_BROADCAST_ROWS = 2_000_000


def char_ngrams(text: Column | str, n: int = 3) -> Column:
    """Overlapping character n-grams of the lower-cased text, whitespace runs collapsed to one
    space and one space of padding on each side. A zero-width lookahead match at every
    position yields all n-grams in one regex pass."""
    t = F.concat(F.lit(" "), F.lower(F.regexp_replace(col(text), r"\s+", " ")), F.lit(" "))
    return F.coalesce(F.regexp_extract_all(t, F.lit(f"(?s)(?=(.{{{n}}}))"), 1),
                      F.array().cast("array<string>"))


@dataclass
class LanguageModel:
    """Fitted model: ``grams`` (lang, gram, delta) and ``langs`` (lang, prior, unseen)."""

    grams: DataFrame
    langs: DataFrame
    n: int = 3
    broadcast_grams: bool = True

    def score(self, texts: DataFrame, key: str, text_col: str) -> DataFrame:
        """``key, lang, log_prob`` of the most likely language per text; texts without
        n-grams get no row."""
        exploded = texts.select(key, F.explode(char_ngrams(text_col, self.n)).alias("gram"))
        total = exploded.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        grams = F.broadcast(self.grams) if self.broadcast_grams else self.grams
        matched = (exploded.join(grams, "gram", "inner")
                   .groupBy(key, "lang").agg(F.sum("delta").alias("_delta")))
        # A language's score: every n-gram at the unseen rate, plus the gain of seen ones.
        # Only languages sharing at least one n-gram with the text are scored.
        scored = (matched.join(total, key, "inner").join(F.broadcast(self.langs), "lang", "inner")
                  .select(key, "lang",
                          (F.col("prior") + F.col("_n") * F.col("unseen") + F.col("_delta"))
                          .alias("log_prob")))
        best = scored.groupBy(key).agg(
            F.max_by(F.struct("lang", "log_prob"), F.struct("log_prob", F.col("lang"))).alias("_b"))
        return best.select(key, F.col("_b.lang").alias("lang"), F.col("_b.log_prob").alias("log_prob"))


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       n: int = 3, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> LanguageModel:
    """Fit add-one smoothed n-gram probabilities per language from labelled texts."""
    docs = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = (docs.select(F.col(lang_col).alias("lang"), F.explode(char_ngrams(text_col, n)).alias("gram"))
              .groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("c")))
    counts = counts.cache()
    n_rows = counts.count()
    vocab = counts.select("gram").distinct().count()
    totals = counts.groupBy("lang").agg(F.sum("c").alias("t"))
    n_docs = docs.groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("d"))
    all_docs = F.sum("d").over(Window.partitionBy())
    langs = (totals.join(n_docs, "lang")
             .select("lang", F.log(F.col("d") / all_docs).alias("prior"),
                     (-F.log(F.col("t") + F.lit(vocab))).alias("unseen"), "t"))
    grams = (counts.join(langs.select("lang", "t", "unseen"), "lang")
             .select("lang", "gram", (F.log(F.col("c") + 1) - F.log(F.col("t") + F.lit(vocab))
                                      - F.col("unseen")).alias("delta")))
    return LanguageModel(grams=grams.cache(), langs=langs.select("lang", "prior", "unseen").cache(), n=n,
                         broadcast_grams=n_rows <= max_broadcast_rows)
