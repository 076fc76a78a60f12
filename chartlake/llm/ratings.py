"""Expected grades of documents, from ordinal regression on rated ones.

A cumulative-link model has one weight per hashed word and ordered thresholds between the grades, so
all grades share what is learnt about words. It gives each text an expected grade and the probability
of the top grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.llm.rows import map_texts
from chartlake.llm.tables import documents, stored
from chartlake.sources.tables import read_table

BUCKETS = 1 << 17
MAX_RATED = 10_000
N_GRADES = 3
ROUNDS = 300
MIN_TOP_PROBABILITY = 0.5

_TOKEN = re.compile(r"\w+|[^\w\s]")


def text_features(text: str | None) -> list[int]:
    """Buckets of the distinct words and signs of a text, and of how repetitive it is."""
    tokens = _TOKEN.findall((text or "").lower())
    distinct = set(tokens)
    found = {zlib.crc32(t.encode()) % BUCKETS for t in distinct}
    found.add(zlib.crc32(b" repetition %d" % (10 - 10 * len(distinct) // max(len(tokens), 1))) % BUCKETS)
    return sorted(found)


def _scores(weights: np.ndarray, features: Sequence[Sequence[int]]) -> np.ndarray:
    """Mean-free sum of weights per text; every text has at least one feature."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    flat = np.fromiter((x for f in features for x in f), np.int64, lengths.sum())
    return np.add.reduceat(weights[flat], np.cumsum(lengths) - lengths) if len(features) else np.zeros(0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(features: Sequence[Sequence[int]], grades: Sequence[int], n_grades: int = N_GRADES,
                rounds: int = ROUNDS, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights per bucket and ascending thresholds of P(grade <= k) = sigmoid(threshold[k] - score)."""
    y = np.asarray(grades)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    flat = np.concatenate([np.asarray(f, np.int64) for f in features])
    rows, starts = np.repeat(np.arange(len(y)), lengths), np.cumsum(lengths) - lengths
    # Thresholds are the first one plus positive steps, which keeps them in order.
    free = np.zeros(n_grades - 1)
    weights = np.zeros(BUCKETS)
    slope, square = [np.zeros(BUCKETS), np.zeros(n_grades - 1)], [np.zeros(BUCKETS), np.zeros(n_grades - 1)]
    for step in range(1, rounds + 1):
        cuts = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        score = np.add.reduceat(weights[flat], starts)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        high, low = _sigmoid(edges[y + 1] - score), _sigmoid(edges[y] - score)
        share = np.maximum(high - low, 1e-9)
        d_high, d_low = high * (1 - high) / share, low * (1 - low) / share
        by_cut = np.array([d_low[y == k + 1].sum() - d_high[y == k].sum() for k in range(n_grades - 1)]) / len(y)
        d_free = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1.0], np.exp(free[1:])])
        d_weights = np.bincount(flat, (d_high - d_low)[rows], BUCKETS) / len(y) + penalty * weights
        for i, (value, d) in enumerate(((weights, d_weights), (free, d_free))):
            slope[i] = 0.9 * slope[i] + 0.1 * d
            square[i] = 0.99 * square[i] + 0.01 * d * d
            value -= 0.05 * (slope[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-6)
    return weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def fit_ratings(rated: DataFrame, max_rated: int = MAX_RATED) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``rated`` (doc_id, text, grade from 0). Of more than ``max_rated`` rows, about that many are
    drawn by a hash of their ids. Rows without a grade don't count; without any row all scores are 0."""
    rated = rated.where(F.col("grade").isNotNull())
    n = rated.count()
    if n > max_rated:
        rated = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_rated / n))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, grades = [], []
        for batch in batches:
            features += batch.column("features").to_pylist()
            grades += batch.column("grade").to_pylist()
        weights, cuts = fit_ordinal(features, grades) if grades else (np.zeros(BUCKETS), np.arange(N_GRADES - 1.0))
        yield pa.RecordBatch.from_arrays([pa.array([x.astype("<f8").tobytes()]) for x in (weights, cuts)], ["weights", "cuts"])

    sample = map_texts(rated, lambda texts: [(text_features(t),) for t in texts], "features array<int>", ["grade"])
    model = sample.select("features", F.col("row.grade").cast("int").alias("grade")).repartition(1).mapInArrow(fit, "weights binary, cuts binary").first()
    return np.frombuffer(model["weights"]), np.frombuffer(model["cuts"])


def grade_documents(docs: DataFrame, weights: np.ndarray, cuts: np.ndarray, keep: Sequence[str]) -> DataFrame:
    """``row`` (the columns ``keep``) with expected_grade, top_probability and kept.

    Null and empty texts are graded by what they lack, like any other; repeated rows get equal grades."""
    small = weights.astype(np.float32)

    def grade(texts: Sequence[str | None]) -> list[tuple]:
        above = 1 - _sigmoid(cuts[:, None] - _scores(small, [text_features(t) for t in texts]))
        top = above[-1]
        return list(zip(above.sum(axis=0).tolist(), top.tolist(), (top >= MIN_TOP_PROBABILITY).tolist()))

    return map_texts(docs, grade, "expected_grade double, top_probability double, kept boolean", keep)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grade all stored documents. Labels make three grades: toxic, poor, and good."""
    labels = read_table(spark, root, "labels")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    rated = documents(spark, root, "doc_id", "text").join(labels.select("doc_id", grade.alias("grade")), "doc_id")
    weights, cuts = fit_ratings(rated)
    return grade_documents(documents(spark, root), weights, cuts, ["doc_id"]).select("row.doc_id", "expected_grade", "top_probability", "kept")
