"""Model input preparation: the training table, scaling, splits, folds and class weights.

Randomness is a seeded hash of the track id, so a split never depends on row order,
partitioning or retries (a re-run task draws the same numbers).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from chartlake.operators.ranking import index_within_groups

_UNIT = 1 << 30


def unit_hash(key: Column | str, seed: int) -> Column:
    """A value in [0, 1) determined by ``(seed, key)``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(_UNIT)) / F.lit(float(_UNIT))


def holdout_flag(key: Column | str, share: float = 0.10, seed: int = 42) -> Column:
    """True for about ``share`` of keys: the holdout side of a seeded split."""
    return unit_hash(key, seed) < share


def kfold(key: Column | str, k: int = 5, seed: int = 42) -> Column:
    """Fold 0..k-1 from a seeded hash of the key (a shuffled k-fold)."""
    kk = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed + 1), kk), F.lit(k)).cast("int")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5) -> DataFrame:
    """Unshuffled stratified folds: within each label, rows ordered by ``key``; the i-th of m
    gets fold ``floor(i * k / m)``. The index comes from range partitioning, not from a
    window over each label, so a large class is spread over many tasks."""
    idx = index_within_groups(df, [label], [key])
    return idx.withColumn("fold", F.floor(F.col("_idx") * k / F.col("_n")).cast("int")).drop("_idx", "_n")


def class_weights(df: DataFrame, label: str = "class", n_classes: int = 3) -> DataFrame:
    """Adds ``weight = n / (K * n_c)`` (K = classes present) and a one-hot ``onehot`` label.

    The per-class counts are one row per class, so joining them by broadcast is bounded."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    totals = counts.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    # Both sides are one row per class: the join of counts with their totals is bounded.
    weights = (counts.join(F.broadcast(totals), how="inner", on=F.lit(True))
               .select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight")))
    onehot = F.array(*[F.when(F.col(label) == c, F.lit(1.0)).otherwise(F.lit(0.0))
                       for c in range(n_classes)])
    return df.join(F.broadcast(weights), label, "inner").withColumn("onehot", onehot)


@dataclass
class MinMaxModel:
    """Fitted minima and maxima per column."""

    mins: dict[str, float | None]
    maxs: dict[str, float | None]

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Scale each column to [0, 1]; a constant column gives 0 and nulls stay null."""
        out = df
        for c in columns or list(self.mins):
            lo, hi = self.mins[c], self.maxs[c]
            if lo is None or hi is None:
                out = out.withColumn(c, F.col(c).cast("double"))
            elif hi == lo:
                out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.lit(0.0)))
            else:
                out = out.withColumn(c, (F.col(c) - F.lit(lo)) / F.lit(hi - lo))
        return out

    def inverse(self, c: Column, name: str) -> Column:
        lo, hi = self.mins[name], self.maxs[name]
        return c * F.lit(hi - lo) + F.lit(lo)


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> MinMaxModel:
    """One aggregate over all columns; only the 2 x columns statistics reach the driver."""
    row = df.agg(*[F.min(c).alias(f"min_{i}") for i, c in enumerate(columns)],
                 *[F.max(c).alias(f"max_{i}") for i, c in enumerate(columns)]).first()
    return MinMaxModel({c: row[f"min_{i}"] for i, c in enumerate(columns)},
                       {c: row[f"max_{i}"] for i, c in enumerate(columns)})


# Column groups the popularity models choose from.
METADATA_FEATURES = ("acousticness", "danceability", "duration_ms", "energy", "instrumentalness",
                     "key", "liveness", "loudness", "mode", "speechiness", "tempo", "valence")
DERIVED_FEATURES = ("n_markets", "artist_followers", "artist_popularity")
TEXT_FEATURES = ("n_sentences", "mean_words_sentence", "n_words", "mean_syllables_word",
                 "sentence_similarity", "vocabulary_wealth")
AUDIO_FAMILIES = {
    "scalars": ("ZCR", "spectral_centroid", "spectral_rollOff_min", "spectral_rollOff_max",
                "spectral_bandwith", "entropy_energy"),
    "mfcc": tuple(f"MFCC_{i}" for i in range(1, 49)),
    "chroma": tuple(f"Chroma_{i}" for i in range(1, 13)),
    "mel": tuple(f"MEL_{i}" for i in range(1, 129)),
    "tonnetz": tuple(f"Tonnetz_{i}" for i in range(1, 7)),
    "contrast": tuple(f"Spectral_contrast_{i}" for i in range(1, 8)),
}


def feature_columns(text: bool = True, metadata: bool = True, audio: bool = True,
                    families: Sequence[str] = tuple(AUDIO_FAMILIES)) -> list[str]:
    """Model input columns for a mix of modalities; choosing none is an error."""
    if not (text or metadata or audio):
        raise ValueError("choose at least one of text, metadata and audio features")
    cols: list[str] = []
    if metadata:
        cols += list(METADATA_FEATURES) + list(DERIVED_FEATURES)
    if audio:
        for f in families:
            cols += list(AUDIO_FAMILIES[f])
    if text:
        cols += list(TEXT_FEATURES)
    return cols


def select_feature_groups(df: DataFrame, key: str = "track_id", **choice) -> DataFrame:
    """The key plus the chosen feature columns that ``df`` holds."""
    wanted = feature_columns(**choice)
    return df.select(key, *[c for c in wanted if c in df.columns])
