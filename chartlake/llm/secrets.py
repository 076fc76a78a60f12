"""Credentials in texts, with a random forest that removes false positives.

Long words with a digit are candidates, and so is whatever is assigned to a keyword. What tells a credential from a card number, a checksum or a file
name is learnt from labelled findings: length, character transitions, coverage by dictionary words, paths
and neighbouring words. All steps are DataFrame operations and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chartlake.llm.rows import wrapped
from chartlake.llm.tables import documents, stored

MIN_LENGTH = 16
CANDIDATE = r"[A-Za-z0-9+/_=.\-]{16,}"
#: A run of letters counts as a dictionary word if the corpus has it so often as a word of its own.
MIN_WORD_COUNT = 5
MAX_LABELLED = 20_000
MIN_PROBABILITY = 0.5
MASK = "[credential]"

KEYWORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|bearer|auth)"
#: Published forms of credentials, and forms that are never one: these label findings where people have not.
KNOWN = r"(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9\-]{10,}|AIza[0-9A-Za-z_\-]{35})"
KNOWN_FORMS = f"^{KNOWN}$"
HARMLESS_FORMS = r"^([0-9.\-/+=_]+|.*\.(com|org|net|html?|png|jpe?g|pdf|txt|js|css)([/.].*)?|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
#: A keyword with the rest of its name, and the sign that assigns a value to it.
ASSIGNMENT = KEYWORDS + r"""[\w.\-]*+["'`\]]*+\s{0,9}(?:=>|:=|[=:])\s{0,9}"""
#: What is assigned: all between two quotes, or else up to the next space, without closing punctuation.
ASSIGNED = r"""("(?:[^"\\\n]|\\.)++"|'(?:[^'\\\n]|\\.)++'|`[^`\n]++`|\S+?(?=[.,;)}\]]*+(?:\s|$)))"""
BEGIN, END = "\u0001", "\u0002"

FEATURES = ("length", "transitions", "digit_share", "upper_share", "distinct_share", "dictionary_coverage", "in_path", "keyword_before", "assigned", "quoted")


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id, at (number of the word in which the value begins), value, word, and the two words before and one after."""
    # Marks around assigned values lead from each value to the word where it begins.
    marked = F.regexp_replace(F.translate("text", BEGIN + END, "  "), f"({ASSIGNMENT}){ASSIGNED}", f"$1{BEGIN}$3{END}")
    docs = docs.select("doc_id", F.explode(F.array(marked)).alias("marked"))
    values = F.regexp_extract_all("marked", F.lit(f"{BEGIN}([^{END}]*){END}"), F.lit(1))
    split = lambda text: F.split(text, r"[ \t\n\x0B\f\r]+")
    words = docs.select("doc_id", F.explode(F.array(split(F.translate("marked", BEGIN + END, "")))).alias("words"),
                        F.when(F.contains("marked", F.lit(BEGIN)), F.struct(values.alias("values"), split(F.col("marked")).alias("words"))).alias("marked"))
    begins = F.flatten(F.transform("marked.words", lambda w, i: F.array_repeat(i, F.length(w) - F.length(F.translate(w, BEGIN, "")))))
    unquoted = lambda v: F.regexp_replace(v, r"""(?s)^(["'`])(.+)\1$""", "$2")
    assigned = F.transform(F.arrays_zip(begins.alias("at"), F.col("marked.values").alias("value")), lambda x: F.struct(x["at"].alias("at"), unquoted(x["value"]).alias("value")))
    assigned = F.coalesce(F.filter(assigned, lambda x: x["value"].rlike(r"""[^\s"'`]""")), F.array().cast("array<struct<at:int,value:string>>"))
    words = words.select("doc_id", "words", F.explode(F.array(assigned)).alias("assigned"))

    long = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: (F.length(x["word"]) >= MIN_LENGTH - 1) & (x["word"].rlike("[0-9]") & x["word"].rlike(CANDIDATE) | x["word"].rlike(KNOWN)))
    all_of = lambda word, pattern: F.regexp_extract_all(word, F.lit(pattern), F.lit(0))
    runs = lambda word: F.array_union(F.filter(all_of(word, CANDIDATE), lambda v: v.rlike("[0-9]")), all_of(word, KNOWN))
    runs = F.flatten(F.transform(long, lambda x: F.transform(runs(x["word"]), lambda v: F.struct(x["at"].alias("at"), v.alias("value")))))
    # A run that is part of an assigned value, or holds the keyword as well, gives way to that value.
    same = lambda x, y: (x["at"] == y["at"]) & (F.contains(y["value"], x["value"]) | x["value"].rlike(KEYWORDS + r"[\w.\-]*="))
    runs = F.filter(runs, lambda x: x["value"].rlike(KNOWN_FORMS) | ~F.exists("assigned", lambda y: same(x, y)))
    near = lambda k: F.coalesce(F.get("words", F.col("at") + k), F.lit(""))
    found = words.select("doc_id", "words", F.inline(F.array_union("assigned", runs)))
    return found.select("doc_id", "at", near(0).alias("word"), F.concat_ws(" ", near(-2), near(-1)).alias("before"), near(1).alias("after"), "value")


def describe_candidates(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` of each candidate; the dictionary is the words of ``docs``."""
    runs = found.select("value", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0)))).alias("run")).distinct()
    runs = stored(runs, "secrets-runs")
    wanted = stored(runs.select("run").distinct(), "secrets-wanted")
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("run")).where(F.length("run") >= 4)
    dictionary = words.join(wanted, "run").groupBy("run").count().where(F.col("count") >= MIN_WORD_COUNT).select("run")
    covered = runs.join(dictionary, "run").groupBy("value").agg(F.sum(F.length("run")).alias("covered"))
    value, length = F.col("value"), F.length("value")
    without = lambda pattern: (length - F.length(F.regexp_replace(value, pattern, ""))) / length
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    features = {
        "length": length, "transitions": F.length(kinds) / length, "digit_share": without("[0-9]"), "upper_share": without("[A-Z]"),
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / length,
        "dictionary_coverage": F.least(F.coalesce(F.col("covered"), F.lit(0)) / length, F.lit(1.0)),
        "in_path": F.col("word").rlike(r"(://|^[./~]|/.*/|\\)"), "keyword_before": F.concat_ws(" ", "before", "word").rlike(KEYWORDS),
        "assigned": F.concat_ws(" ", "before", "word").rlike(r"[=:] *[\"']?" + "[^ ]*$"), "quoted": F.col("word").rlike("[\"'`]")}
    return found.join(covered, "value", "left").withColumns({k: v.cast("double") for k, v in features.items()}).drop("covered")


def label_findings(described: DataFrame) -> DataFrame:
    """Label findings whose form or place is beyond doubt (label 1 or 0), and leave out the others."""
    named = (F.col("keyword_before") == 1) & (F.col("assigned") == 1) & (F.col("quoted") == 1)
    harmless = F.col("value").rlike(HARMLESS_FORMS) | (F.col("keyword_before") == 0) & (F.col("dictionary_coverage") > 0.5)
    # "Author: Smith" and the like: one plain word after a colon.
    plain = F.col("before").rlike(":$") & (F.col("quoted") == 0) & ((F.col("dictionary_coverage") > 0.9) | F.col("value").rlike("^[A-Za-z]{1,3}$"))
    label = F.when(F.col("value").rlike(KNOWN_FORMS), 1).when(named & ~harmless, 1).when((harmless | plain) & ~named, 0)
    return described.withColumn("label", label.cast("double")).where(F.col("label").isNotNull())


def fit_forest(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """A forest on findings with ``FEATURES`` and label; None if they don't show both labels. Of each
    label, up to about half of ``max_labelled`` distinct findings are drawn by a hash of their values."""
    labelled = stored(labelled.select("value", *FEATURES, "label").dropDuplicates(["value", "label"]), "secrets-labelled")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    below = {label: int(2**62 * min(1.0, max_labelled / 2 / n)) for label, n in counts.items()}
    sample = labelled.where(F.pmod(F.xxhash64("value"), F.lit(2**62)) < F.when(F.col("label") == 1, below[1.0]).otherwise(below[0.0]))
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, featureSubsetStrategy="sqrt", seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Credentials in ``docs`` (doc_id, text): doc_id, at, value and probability.

    ``labelled`` are findings with FEATURES and label; without them, findings of undoubted form are used.
    Where only one label is known, every candidate that follows a keyword is returned. Values of a published
    form always are. Null and empty
    texts have no findings; repeated rows repeat theirs. Other columns are ignored."""
    docs = docs.select("doc_id", "text")
    described = stored(describe_candidates(stored(find_candidates(docs), "secrets-candidates"), docs), "secrets-described")
    model = fit_forest(label_findings(described) if labelled is None else labelled)
    if model is None:
        scored = described.withColumn("secret_probability", F.col("keyword_before"))
    else:
        scored = model.transform(described).withColumn("secret_probability", vector_to_array("probability")[1])
    scored = scored.withColumn("probability", F.when(F.col("value").rlike(KNOWN_FORMS), 1.0).otherwise(F.col("secret_probability")))
    return scored.where(F.col("probability") >= MIN_PROBABILITY).select("doc_id", "at", "value", "probability")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each found credential replaced by ``MASK`` in its text; other columns stay. Long ones with a
    digit are replaced wherever they stand, others where they are assigned, as they may be common words."""
    found = stored(find_secrets(docs).groupBy("doc_id").agg(F.collect_set("value").alias("values")), "secrets-found")
    # Longer values go first, so that none is cut by a shorter one inside it.
    longest_first = F.array_sort("values", lambda a, b: F.length(b) - F.length(a))
    everywhere = lambda value: (F.length(value) >= MIN_LENGTH) & value.rlike("[0-9]") | value.rlike(KNOWN_FORMS)
    literal = lambda value: F.concat(F.lit(f"({ASSIGNMENT}[\"'`]?)\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E(?![A-Za-z0-9])"))
    masked = F.aggregate(longest_first, F.col("document.text"), lambda text, value: F.when(everywhere(value), F.replace(text, value, F.lit(MASK))).otherwise(
        F.regexp_replace(text, literal(value), F.lit(f"$1{MASK}"))))
    joined = wrapped(docs, own="doc_id").join(found, F.col("own").eqNullSafe(F.col("doc_id")), "left")
    return joined.select(F.col("document").withField("text", F.coalesce(masked, "document.text")).alias("document")).select("document.*")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all stored documents."""
    return find_secrets(documents(spark, root))
