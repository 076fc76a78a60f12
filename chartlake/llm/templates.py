"""Benchmark questions found in documents, also where their numbers, names or units were changed.

Texts are compared in two forms: as plain words, which finds exact copies, and as templates, in which
numbers, names and units are typed placeholders. Documents are cut into short blocks, which are joined by
hash with all places of the benchmark; around each hit, whole windows are compared. Any shared window holds
a block, so none is missed. Items shorter than a window are looked up as a whole. Templates count only if
the replaced values correspond one to one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chartlake.llm.rows import wrapped
from chartlake.llm.tables import documents, stored
from chartlake.sources.tables import read_table

BLOCK = 5
WINDOW = 2 * BLOCK  # the shortest window that holds a whole block wherever it begins
#: Of a template's words, at least so many must be literal; placeholders alone say little.
MIN_LITERAL = 5
#: Items of fewer words must be a whole line or sentence.
MIN_INSIDE = 3
SENTENCE_ENDS = r"[.!?]+(?=\s|$)|\n+"
#: Places of the benchmark that are broadcast at once, each with 15 words; a larger one is searched in parts.
PART_PLACES = 100_000

UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months years "
         "km/h mph percent dollars euros cents usd eur meters metres miles feet inches grams kilograms pounds litres liters")

NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
#: A number with its decimal and thousands marks.
NUMBERS = r"\p{N}[\p{L}\p{N}]*(?:[.,'\u2019\u00a0\u2009\u202f]\p{N}[\p{L}\p{N}]*)*+"
#: A run of words with a capital letter after a word or comma, where no sentence begins. It includes the space before it.
NAMES = r"(?<=[\p{Ll}\p{N},;:]) +\p{Lu}\p{Ll}[\p{L}\p{N}]*(?:(?: +|-)\p{Lu}\p{Ll}[\p{L}\p{N}]*)*+"


def _words(text: Column) -> Column:
    """Words of a text in lower case, without punctuation. A number is one word, and so is a run of names,
    which begins with a space."""
    found = F.regexp_extract_all(text, F.lit(f"{NAMES}|{NUMBERS}|[\\p{{L}}\\p{{N}}]+"), F.lit(0))
    return F.transform(found, lambda w: F.when(w.startswith(" "), F.regexp_replace(F.lower(w), "[ -]+", " ")).otherwise(F.lower(w)))


def _plain(words: Column) -> Column:
    """The same words with names cut into single ones."""
    return F.split(F.ltrim(F.replace(F.array_join(words, "\n"), F.lit(" "), F.lit("\n"))), "\n+")


def _template(words: Column) -> Column:
    """Placeholders for names, numbers, and units after a number."""
    units = F.array(*(F.lit(u) for u in sorted({u for u in UNITS.split() if u.isalpha()})))
    kind = lambda w: F.when(w.startswith(" "), F.lit(NAME)).when(w < ":", F.when(w.rlike(r"^\p{N}"), F.lit(NUMBER)).otherwise(w))
    # Words that sort before ":" begin with a space or a digit of the common kind; few others need a look.
    unit = lambda w, i: (i > 0) & (F.get(words, i - 1) < ":") & F.get(words, i - 1).rlike(r"^\p{N}") & F.array_contains(units, w)
    return F.transform(words, lambda w, i: F.coalesce(kind(w), F.when(unit(w, i), F.lit(UNIT)).otherwise(w)))


def _templates(df: DataFrame, key: str) -> DataFrame:
    """key, form, words and template of each text that has words: form 0 is the template, form 1 has the
    plain words in both columns."""
    # Exploding an array of one keeps Spark from computing the value anew wherever it is used.
    df = df.select(F.col(key).alias("key"), F.explode(F.array(_words(F.col("text")))).alias("words")).where(F.size("words") > 0)
    df = df.select("key", "words", F.explode(F.array(_plain(F.col("words")))).alias("plain"))
    forms = F.array(F.struct(F.lit(0).alias("form"), "words", _template(F.col("words")).alias("template")),
                    F.struct(F.lit(1).alias("form"), F.col("plain").alias("words"), F.col("plain").alias("template")))
    return df.select("key", F.inline(forms))


def _hashes(length: int, step: int, whole: bool = False) -> Column:
    """at and hash of the stretches of ``length`` words that begin at every ``step``-th word. Hashes of
    ``whole`` items differ from those of blocks."""
    places = F.when(F.size("template") >= length, F.sequence(F.lit(0), F.size("template") - length, F.lit(step)))
    hashed = lambda i: F.struct(i.alias("at"), F.xxhash64("form", F.lit(whole), F.slice("template", i + 1, length)).alias("hash"))
    return F.coalesce(F.transform(places, hashed), F.array().cast("array<struct<at:int,hash:bigint>>"))


def _agrees(shift: Column) -> Column:
    """Whether the window that begins ``shift`` words before the block is the same in both texts: its
    templates are equal and either have no placeholders or enough literal words, and the replaced values
    correspond one to one."""
    begin, own, length = F.col("at") - shift, F.col("item_at") - shift, F.col("length")
    mine, theirs = F.slice("template", begin + 1, length), F.slice("item_template", own + 1, length)
    is_slot = lambda t: t.isin(NAME, NUMBER, UNIT)
    values = F.filter(F.arrays_zip(mine.alias("t"), F.slice("words", begin + 1, length).alias("a"), F.slice("item_words", own + 1, length).alias("b")),
                      lambda x: is_slot(x["t"]))
    pairs = F.size(F.array_distinct(F.transform(values, lambda x: F.struct(x["a"], x["b"]))))
    one_to_one = (pairs == F.size(F.array_distinct(values["a"]))) & (pairs == F.size(F.array_distinct(values["b"])))
    inside = (begin >= 0) & (own >= 0) & (begin + length <= F.size("template")) & (own + length <= F.size("item_template"))
    literal = (F.size(values) == 0) | (length - F.size(values) >= MIN_LITERAL)
    return F.when(inside, F.when(mine == theirs, literal & one_to_one))


def find_benchmark_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents (doc_id, text) hold windows of which benchmark items (item_id, text).

    Returns doc_id, item_id and n_windows, the number of pairs of places where a window of the document
    agrees with one of the item, as plain words or as templates, whichever are more. An item of fewer than
    ``WINDOW`` words is one window. One of fewer than ``MIN_INSIDE`` words must be a whole line or sentence. Null and
    empty texts never match, so an empty table on either side gives no rows. Rows with equal ids count together. Other
    columns are ignored."""
    n_words = F.size(F.filter(_plain(_words(F.col("text"))), lambda w: w != ""))
    brief = benchmark.where((n_words > 0) & (n_words < MIN_INSIDE)).select("item_id", _plain(_words(F.col("text"))).alias("words"))
    benchmark = benchmark.where(n_words >= MIN_INSIDE)
    items = stored(_templates(benchmark.select("item_id", "text"), "item_id").withColumn("length", F.least(F.size("template"), F.lit(WINDOW))), "benchmark-items")
    short = F.col("length") < WINDOW
    lengths = sorted(r["length"] for r in items.where(short).select("length").distinct().collect())  # fewer than WINDOW
    whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64("form", F.lit(True), "template").alias("hash")))
    places = items.select(F.col("key").alias("item_id"), "words", "template", "length", F.inline(F.when(short, whole).otherwise(_hashes(BLOCK, 1))).alias("place", "hash"))
    # Each place keeps the words that windows around its block can reach.
    begin = F.greatest(F.col("place") - BLOCK + 1, F.lit(0))
    context = lambda c: F.slice(c, begin + 1, 3 * BLOCK - 1 - (BLOCK - 1 - (F.col("place") - begin))).alias(f"item_{c}")
    places = stored(places.select("item_id", "hash", "length", (F.col("place") - begin).alias("item_at"), context("words"), context("template"),
                                  F.xxhash64("item_id", "place").alias("spread")), "benchmark-places")
    n_parts = max(1, -(-places.count() // PART_PLACES))
    stretches = F.concat(_hashes(BLOCK, BLOCK), *(_hashes(n, 1, whole=True) for n in lengths))
    blocks = _templates(docs.select("doc_id", "text"), "doc_id").select("key", "form", "words", "template", F.inline(stretches))
    found = []
    for i in range(n_parts):
        part = places.where(F.pmod("spread", F.lit(n_parts)) == i).drop("spread")  # about PART_PLACES rows, however large the benchmark
        hits = blocks.join(F.broadcast(part), "hash")
        # A window belongs to the first block inside it, which begins at most BLOCK - 1 words later.
        agreeing = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda shift: F.coalesce(_agrees(shift), F.lit(False)))
        found.append(hits.select(F.col("key").alias("doc_id"), "item_id", "form", F.size(agreeing).alias("n")))
    if not brief.isEmpty():
        sentences = docs.select("doc_id", F.explode(F.split("text", SENTENCE_ENDS)).alias("text")).select("doc_id", _plain(_words(F.col("text"))).alias("words"))
        found.append(sentences.where(F.size("words") < MIN_INSIDE).join(brief, "words").select("doc_id", "item_id", F.lit(1).alias("form"), F.lit(1).alias("n")))
    counted = reduce(DataFrame.unionByName, found).where("n > 0").groupBy("doc_id", "item_id")
    in_form = lambda form: F.sum(F.when(F.col("form") == form, F.col("n")).otherwise(0))
    return counted.agg(F.greatest(in_form(0), in_form(1)).alias("n_windows"))


def drop_benchmark_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any window of the benchmark, with all their columns."""
    found = stored(find_benchmark_windows(docs, benchmark).select("doc_id").distinct(), "benchmark-documents")
    return wrapped(docs, own="doc_id").join(found, F.col("own").eqNullSafe(F.col("doc_id")), "left_anti").select("document.*")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents that hold windows of stored benchmark items."""
    return find_benchmark_windows(documents(spark, root), read_table(spark, root, "benchmark"))
