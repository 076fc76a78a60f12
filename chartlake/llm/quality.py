"""Quality rules whose limits adapt to each language and source.

Fixed rules reject texts that are very short or mostly repetition. All other limits come from the
corpus: quantile sketches of four measures are built per language and source and merged upwards, and a
text is rejected when it lies far outside the middle half of its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chartlake.llm.rows import map_texts
from chartlake.llm.tables import documents, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

#: Measures with the distance that a limit keeps from the quartiles even where a group hardly varies.
MEASURES = {"word_length": 1.5, "symbols_per_word": 0.15, "duplicate_lines": 0.5, "repeated_words": 0.1}
#: Limits lie this many interquartile ranges outside the quartiles.
FENCE = 3.0
#: Groups of fewer texts use the limits of their language, and rare languages those of the corpus.
MIN_GROUP = 100
SKETCH_SIZE = 400

_FIELDS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def count_repeated_words(words: Sequence[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that are found twice or more, the first time included."""
    grams = list(zip(*(words[i:] for i in range(window))))
    if len(set(grams)) == len(grams):
        return 0
    seen, repeated = set(), set()
    for g in grams:
        (repeated if g in seen else seen).add(g)
    covered = end = 0
    for i, g in enumerate(grams):
        if g in repeated:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def measure_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``_FIELDS``; a null text has no words."""
    text = text or ""
    words = text.encode().split()  # splits on the ASCII white space that separates words here
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), count_repeated_words(words))


def measure(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``row`` (the columns ``keep``), the counts of each text, ``base_failed`` and the four measures."""
    df = map_texts(docs, lambda texts: [measure_text(t) for t in texts], _FIELDS, keep)
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return df.withColumns({
        "base_failed": failed, "word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines") / lines, "repeated_words": F.col("n_repeat_words") / words})


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Lower and upper limits of each measure per language and source (lang, source, limits).

    Texts that fail the fixed rules don't count. Only sketches are shuffled, one per task and group."""
    passed = measured.where(~F.col("base_failed")).select(F.col("row.lang").alias("lang"), F.col("row.source").alias("source"), *MEASURES)
    groups = passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES))
    groups = stored(groups, "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES)]

    def limits(of: str) -> Column:
        sketches = []
        for m, least in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(F.col(f"{of}.{m}"), F.lit(q)) for q in (0.25, 0.75))
            margin = FENCE * (high - low) + least
            sketches.append(F.struct((low - margin).alias("low"), (high + margin).alias("high")).alias(m))
        return F.struct(*sketches)

    languages = groups.groupBy("lang").agg(*merged).alias("language")
    corpus = groups.agg(*merged).alias("corpus")
    own = groups.alias("own").join(languages, F.col("own.lang").eqNullSafe(F.col("language.lang")), "left").crossJoin(F.broadcast(corpus))
    chosen = (F.when(F.col("own.n") >= MIN_GROUP, limits("own")).when(F.col("language.n") >= MIN_GROUP, limits("language"))
              .otherwise(limits("corpus")))
    return own.select("own.lang", "own.source", chosen.alias("limits"))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: neither failed by the fixed rules nor outside a limit of its group."""
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high"))
    same = F.col("row.lang").eqNullSafe(F.col("lang")) & F.col("row.source").eqNullSafe(F.col("source"))
    return measured.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns (text, lang and source are needed).

    A null language or source is a group like any other. Repeated rows are judged alike; an empty
    table stays empty. Texts are measured twice rather than shuffled."""
    limits = stored(adaptive_limits(measure(docs, ["lang", "source"])), "quality-limits")
    return judge(measure(docs, docs.columns), limits).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for all stored documents."""
    measured = stored(measure(documents(spark, root), ["doc_id", "lang", "source"]), "quality-measures")
    limits = stored(adaptive_limits(measured), "quality-limits")
    return judge(measured, limits).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)
