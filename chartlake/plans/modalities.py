"""Later popularity from metadata, sound and lyrics together: what each of them, and each level of compression, is worth."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.operators import features as feat
from chartlake.operators.audio import SCALAR_FEATURES
from chartlake.operators.clips import ALL_FAMILIES
from chartlake.operators.fold_sums import SUM_FIELDS, RidgeModel, add_up, feature_matrix, small_batches, sum_folds
from chartlake.operators.networks import Autoencoder, Fit, fit_autoencoders
from chartlake.plans.training import joined_modalities
from chartlake.session import new_work_dir, stored
from chartlake.sources.tables import Tables

FOLDS = 5
METADATA = [*feat.METADATA_FEATURES, *feat.DERIVED_FEATURES]
N_AUDIO = sum(len(columns) for columns in feat.AUDIO_FAMILIES.values())
#: Places of each feature group among the joined features.
GROUPS = {"semantic": range(len(METADATA) + N_AUDIO, len(METADATA) + N_AUDIO + len(feat.TEXT_FEATURES)),
          "metadata": range(len(METADATA)), "audio": range(len(METADATA), len(METADATA) + N_AUDIO)}
WIDTH = sum(map(len, GROUPS.values()))
MIXES = [("metadata",), ("audio",), ("semantic",), ("metadata", "audio"), ("semantic", "metadata"), ("semantic", "audio"), ("semantic", "metadata", "audio")]


#: Numbers in a code per level: a quarter, a fifth and a seventh of the features.
LEVELS = {"small": WIDTH // 4, "auto": WIDTH // 5, "high": WIDTH // 7}
HIDDEN = 100


def rated_features(spark: SparkSession, root: str) -> DataFrame:
    """track_id, popularity (the later reading), fold, label and features (metadata, audio and lyrics in one array) of
    all tracks that have everything."""
    joined = joined_modalities(spark, root, "preview_excerpts").drop("popularity")
    readings = Tables(spark, root).popularity_readings.select(F.col("id").alias("track_id"), "popularity")
    numbers = lambda columns: F.array(*[F.col(c).cast("double") for c in columns])
    features = F.concat(numbers(METADATA), numbers(SCALAR_FEATURES), *ALL_FAMILIES, numbers(feat.TEXT_FEATURES))
    rows = joined.join(readings, "track_id").select(
        "track_id", F.col("popularity").cast("int").alias("popularity"), feat.kfold("track_id", FOLDS).alias("fold"),
        F.col("popularity").cast("double").alias("label"), features.alias("features"))
    return stored(rows, "rated-features")


def save_models(spark: SparkSession, models: list[tuple[str, int, RidgeModel]], path: str) -> None:
    """One folder per named model below ``path``, with a row per fold left out (-1: fitted on all)."""
    rows = [(name, fold, m.columns.tolist(), m.fill.tolist(), m.weights.tolist(), m.intercept) for name, fold, m in models]
    schema = "model string, fold int, columns array<int>, fill array<double>, weights array<double>, intercept double"
    spark.createDataFrame(rows, schema).write.partitionBy("model").parquet(path)


def load_models(spark: SparkSession, path: str) -> dict[tuple[str, int], RidgeModel]:
    """Saved models by name and fold."""
    return {(r["model"], r["fold"]): RidgeModel(np.array(r["columns"]), np.array(r["fill"]), np.array(r["weights"]), r["intercept"])
            for r in spark.read.parquet(path).collect()}


def compare_modalities(spark: SparkSession, root: str) -> DataFrame:
    """Whole training job: popularity predicted from each of seven mixes of metadata, audio and lyrics.

    Returns mix, track_id, n_features, popularity and prediction (0 to 100), each track scored by a model that has not
    seen its fold. Models, and the error of each epoch per mix and fold, are written to the job's folder."""
    rows = rated_features(spark, root)
    sums = sum_folds(rows, WIDTH, FOLDS)
    models, history = [], []
    for groups in MIXES:
        mix = "_".join(groups) + "_models"
        columns = [i for group in groups for i in GROUPS[group]]
        for fold in (*range(FOLDS), -1):
            model, errors = sums.fit([f for f in range(FOLDS) if f != fold], columns, held_out=[fold] if fold >= 0 else [])
            models.append((mix, fold, model))
            history += [(mix, fold, epoch, name, value) for epoch, pair in enumerate(errors) for name, value in zip(("loss", "val_loss"), pair) if value is not None]
    work = new_work_dir(spark, "compare_modalities")
    save_models(spark, models, f"{work}/models")
    spark.createDataFrame(history, "run string, fold int, epoch int, metric string, value double").write.parquet(f"{work}/history")
    saved = load_models(spark, f"{work}/models")
    mixes = list(dict.fromkeys(name for name, _ in saved))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x, folds = feature_matrix(batch["features"], WIDTH), batch["fold"].to_numpy()
            for mix in mixes:
                predicted = np.zeros(len(x))
                for fold in np.unique(folds):
                    predicted[folds == fold] = saved[mix, fold].predict(x[folds == fold])
                n = len(saved[mix, -1].columns)
                yield pa.RecordBatch.from_arrays([pa.array([mix] * len(x), pa.string()), batch["track_id"], pa.array([n] * len(x), pa.int32()), batch["popularity"], pa.array(np.clip(predicted, 0, 100))],
                                                 ["mix", "track_id", "n_features", "popularity", "prediction"])

    return rows.mapInArrow(score, "mix string, track_id string, n_features int, popularity int, prediction double")


def _scales(rows: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Smallest and largest values, and means scaled to [0, 1], of all features without each fold in turn."""
    values = rows.select("fold", F.posexplode("features").alias("i", "x")).where(F.abs("x") < float("inf"))
    found = values.groupBy("fold", "i").agg(F.min("x"), F.max("x"), F.sum("x"), F.count("x")).toPandas().to_numpy(dtype=float)
    out = {}
    for left_out in range(FOLDS):
        low, high, total, n = np.full(WIDTH, np.inf), np.full(WIDTH, -np.inf), np.zeros(WIDTH), np.zeros(WIDTH)
        own = found[found[:, 0] != left_out]
        i = own[:, 1].astype(int)
        np.minimum.at(low, i, own[:, 2])
        np.maximum.at(high, i, own[:, 3])
        np.add.at(total, i, own[:, 4])
        np.add.at(n, i, own[:, 5])
        low, high = np.where(n > 0, low, 0), np.where(n > 0, high, 0)
        span = np.where(high > low, high - low, 1)
        out[left_out] = low, high, np.where(n > 0, (total / np.maximum(1, n) - low) / span, 0)
    return out


def _save_networks(spark: SparkSession, networks: dict[str, Autoencoder], path: str) -> dict[str, Autoencoder]:
    """Write networks, one row each, and return them as read back."""
    rows = [(name, list(map(int, n.sizes)), n.low.tolist(), n.high.tolist(), n.mean.tolist(), n.flat().tolist()) for name, n in networks.items()]
    spark.createDataFrame(rows, "name string, sizes array<int>, low array<double>, high array<double>, mean array<double>, weights array<double>").write.parquet(path)
    return {r["name"]: Autoencoder(np.array(r["low"]), np.array(r["high"]), np.array(r["mean"]), r["sizes"]).with_flat(np.array(r["weights"])) for r in spark.read.parquet(path).collect()}


def compare_compressions(spark: SparkSession, root: str) -> DataFrame:
    """Whole compression job: all features squeezed into codes at three levels, and popularity predicted from the codes.

    For each of five folds, scaling, compression and regressor are fitted on the others; the next fold only decides when
    the compression's training stops. Returns level, n_codes, n_tracks, the error of the rebuilt features and of predicted
    popularity, and the same errors when means stand for both. Models, the error of each epoch, and the codes are written to the job's folder."""
    rows = rated_features(spark, root)
    scales = _scales(rows)
    fits = {}
    for level, n_codes in LEVELS.items():
        for fold in range(FOLDS):
            validate = (fold + 1) % FOLDS
            network = Autoencoder(*scales[fold], sizes=[WIDTH, HIDDEN, n_codes, HIDDEN, WIDTH]).start(seed=fold)
            fits[f"{level} {fold}"] = Fit(network, [f for f in range(FOLDS) if f not in (fold, validate)], validate)
    work = new_work_dir(spark, "compare_compressions")
    networks = _save_networks(spark, fit_autoencoders(rows, fits), f"{work}/compression")
    history = [(*name.split(), epoch, metric, value) for name, f in fits.items() for epoch, pair in enumerate(f.history) for metric, value in zip(("loss", "val_loss"), pair)]
    spark.createDataFrame([(run, int(fold), *rest) for run, fold, *rest in history], "run string, fold int, epoch int, metric string, value double").write.parquet(f"{work}/history")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x = feature_matrix(batch["features"], WIDTH)
            for name, network in networks.items():
                level, left_out = name.split()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([level] * len(x), pa.string()), pa.array([int(left_out)] * len(x), pa.int32()), batch["track_id"], batch["fold"], batch["label"], pa.array(list(network.codes(x)), pa.list_(pa.float64()))],
                    ["level", "left_out", "track_id", "fold", "label", "features"])

    coded = rows.mapInArrow(encode, "level string, left_out int, track_id string, fold int, label double, features array<double>")
    coded.write.partitionBy("level", "left_out").parquet(f"{work}/codes")
    codes, models = spark.read.parquet(f"{work}/codes"), []
    for level, n_codes in LEVELS.items():
        for fold in range(FOLDS):
            sums = sum_folds(codes.where((F.col("level") == level) & (F.col("left_out") == fold)), n_codes, FOLDS)
            models.append((f"{level} {fold}", fold, sums.fit([f for f in range(FOLDS) if f != fold], range(n_codes))[0]))
    save_models(spark, models, f"{work}/regressors")
    regressors = load_models(spark, f"{work}/regressors")
    mean = rows.agg(F.avg("label")).first()[0]

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(LEVELS), 5))
        for batch in small_batches(batches):
            folds, label, x = batch["fold"].to_numpy(), batch["label"].to_numpy(), feature_matrix(batch["features"], WIDTH)
            for i, level in enumerate(LEVELS):
                for fold in np.unique(folds):
                    network, own, y = networks[f"{level} {fold}"], x[folds == fold], label[folds == fold]
                    scaled = network.scaled(own)
                    predicted = np.clip(regressors[f"{level} {fold}", fold].predict(network.codes(own)), 0, 100)
                    sums[i] += [len(own), ((network.rebuild(own) - scaled)**2).sum(), ((network.mean - scaled)**2).sum(), np.abs(predicted - y).sum(), np.abs(mean - y).sum()]
        yield pa.RecordBatch.from_arrays([pa.array([0] * len(sums), pa.int32()), pa.array(range(len(sums)), pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], ["fold", "i", "v"])

    total = F.col("v")
    names = F.array(*map(F.lit, LEVELS))
    return add_up(rows.mapInArrow(errors, SUM_FIELDS)).where(total[0] > 0).select(
        F.get(names, F.col("i")).alias("level"), F.get(F.array(*map(F.lit, LEVELS.values())), F.col("i")).alias("n_codes"), total[0].cast("long").alias("n_tracks"),
        (total[1] / total[0] / WIDTH).alias("rebuild_mse"), (total[2] / total[0] / WIDTH).alias("mean_mse"), (total[3] / total[0]).alias("mae"), (total[4] / total[0]).alias("mean_mae"))
