"""Training and scoring jobs: the modelling table, cross-validated popularity models, saved
pipelines, batch scoring and compression."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.functions import columns as fn
from chartlake.operators import clips
from chartlake.operators import features as feat
from chartlake.operators import models as mdl
from chartlake.operators.catalog import track_catalog
from chartlake.operators.lyrics import NO_LYRICS
from chartlake.plans import text as text_plans
from chartlake.plans.catalog import track_details as track_details_query
from chartlake.plans.modeling import descriptors, modelling_table
from chartlake.session import new_work_dir, stored
from chartlake.sources.audio_files import load_waveforms, scan_audio_files
from chartlake.sources.tables import Tables, table_path
from chartlake.streaming.predictions import run_predictions

#: The numeric columns of the training table.
FEATURES = [*feat.DERIVED_FEATURES, "danceability", "energy", "instrumentalness", "tempo"]
CLASS_NAMES = ("Low", "Medium", "High")


def _run_folder(spark: SparkSession, task: str, preset: int, compress: str = "none") -> str:
    prefix = "class_feature_compressed" if task == "classification" else "feature_compressed"
    return f"{new_work_dir(spark, 'models')}/{prefix}_{compress}/model_{preset}"


def rated_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table with each track's later popularity reading and its class; tracks without one are left out."""
    readings = Tables(spark, root).popularity_readings.select(F.col("id").alias("track_id"), "popularity")
    rows = modelling_table(spark, root).drop("popularity", "class").join(readings, "track_id")
    return mdl.with_double_features(rows.withColumn("class", fn.popularity_class("popularity")), FEATURES)


def regression_rows(spark: SparkSession, root: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(train, holdout)`` with ``label`` = popularity scaled by the training rows' range and
    ``fold`` (5 shuffled folds) on training rows."""
    rows = rated_tracks(spark, root)
    rows = rows.withColumn("test", feat.holdout_flag("track_id", 0.10, seed)).cache()
    train = rows.where(~F.col("test"))
    scale = feat.fit_min_max(train, ["popularity"])
    lo, hi = scale.mins["popularity"], scale.maxs["popularity"]
    span = float(hi - lo) if hi is not None and hi != lo else 1.0
    label = ((F.col("popularity") - F.lit(lo or 0)) / F.lit(span)).cast("double")
    rows = rows.withColumn("label", label).withColumn("fold", feat.kfold("track_id", 5, seed))
    return rows.where(~F.col("test")), rows.where(F.col("test"))


def classification_rows(spark: SparkSession, root: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(train, holdout)`` with ``label`` = popularity class, balanced class ``weight`` and
    stratified ``fold`` on training rows."""
    rows = rated_tracks(spark, root)
    rows = rows.withColumn("test", feat.holdout_flag("track_id", 0.10, seed)).withColumn(
        "label", F.col("class").cast("double")).cache()
    train = feat.class_weights(rows.where(~F.col("test")), "class", 3).drop("onehot")
    train = feat.stratified_folds(train, "class", "track_id", 5)
    return train, rows.where(F.col("test"))


def run_preset(spark: SparkSession, root: str, preset: int, seed: int = 42) -> tuple[mdl.TrainingRun, PipelineModel]:
    """Cross-validate a preset, save the run (model, history, summary) and reload the model."""
    p = mdl.PRESETS[preset]
    train, holdout = (regression_rows if p.task == "regression" else classification_rows)(spark, root, seed)
    run = mdl.cross_validate(train, holdout, FEATURES, p, seed=seed)
    reloaded = mdl.save_run(run, _run_folder(spark, p.task, preset))
    return run, reloaded


def train_popularity_regressor(spark: SparkSession, root: str, preset: int = 3) -> DataFrame:
    """Whole regression job; holdout predictions of the saved and reloaded pipeline."""
    p = mdl.PRESETS[preset]
    train, holdout = regression_rows(spark, root)
    run = mdl.cross_validate(train, holdout, FEATURES, p)
    model = mdl.save_run(run, _run_folder(spark, p.task, preset))
    return mdl.scored(model, holdout, "regression", ["track_id"])


def train_popularity_classifier(spark: SparkSession, root: str, preset: int = 5) -> DataFrame:
    """Whole classification job; holdout classes and probabilities of the reloaded pipeline."""
    p = mdl.PRESETS[preset]
    train, holdout = classification_rows(spark, root)
    run = mdl.cross_validate(train, holdout, FEATURES, p)
    model = mdl.save_run(run, _run_folder(spark, p.task, preset))
    return mdl.scored(model, holdout, "classification", ["track_id"]).withColumnRenamed("p", "probability")


def cross_validate(spark: SparkSession, root: str, preset: int = 1) -> DataFrame:
    """One preset over five folds: per-fold validation metrics, then the holdout scores and
    the cross-validation time as fold -1."""
    run, _ = run_preset(spark, root, preset)
    extra = [(-1, 0, k, float(v)) for k, v in run.summary.items()
             if isinstance(v, (int, float)) and k not in ("preset", "folds")]
    summary = spark.createDataFrame(extra, "fold int, epoch int, metric string, value double")
    return (run.history.unionByName(summary)
            .select(F.lit(preset).alias("preset"), F.lit(run.summary["task"]).alias("task"), "*"))


def batch_predict(spark: SparkSession, root: str, preset: int = 1) -> DataFrame:
    """Every descriptor track scored by a saved regression pipeline: predicted popularity on
    the scaled target and in points."""
    train, _ = regression_rows(spark, root)
    p = mdl.PRESETS[preset]
    model = mdl.pipeline(FEATURES, p).fit(train)
    folder = _run_folder(spark, p.task, preset)
    model.write().save(f"{folder}/model")
    loaded = PipelineModel.load(f"{folder}/model")
    t = Tables(spark, root)
    rows = modelling_table(spark, root).select("track_id", *feat.DERIVED_FEATURES)
    tracks = descriptors(t).withColumnRenamed("id", "track_id").join(rows, "track_id", "left")
    out = loaded.transform(mdl.with_double_features(tracks, FEATURES))
    scale = feat.fit_min_max(train, ["popularity"])
    lo, hi = scale.mins["popularity"], scale.maxs["popularity"]
    y = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("prediction")))
    return out.select("track_id", y.alias("y_pred"), (y * F.lit(float(hi - lo)) + F.lit(float(lo))).alias("popularity_pred"))


def predict_popularity(spark: SparkSession, root: str, track_ids: list[str] | None = None,
                       preset: int = 5) -> DataFrame:
    """For the given track ids (all catalogue tracks by default): predicted level, class
    probabilities and display details, from the saved and reloaded classifier (fitted on the
    training rows; cross-validation is the training job's concern). A given id that is not in
    the catalogue has level '-1', zeros, and the details of an unknown track."""
    p = mdl.PRESETS[preset]
    train, _ = classification_rows(spark, root)
    folder = _run_folder(spark, p.task, preset)
    mdl.pipeline(FEATURES, p).fit(train).write().save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    rows = mdl.with_double_features(modelling_table(spark, root), FEATURES)
    if track_ids is not None:
        wanted = spark.createDataFrame([(i,) for i in track_ids], "track_id string").distinct()
        rows = rows.join(wanted, "track_id", "left_semi")
    scored = model.transform(rows).select("track_id", F.col("prediction").cast("int").alias("class"),
                                          vector_to_array("probability").alias("p"))
    if track_ids is not None:
        scored = wanted.join(scored, "track_id", "left")
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    details = track_details_query(spark, root)
    return scored.join(details, "track_id", "left").select(
        "track_id", F.when(F.col("class").isNull(), "-1").otherwise(F.element_at(names, F.col("class") + 1)).alias("level"),
        *[F.coalesce(F.col("p")[i], F.lit(0.0)).alias(f"p_{n.lower()}") for i, n in enumerate(CLASS_NAMES)],
        F.coalesce("name", F.lit("Unknown")).alias("name"), F.coalesce("artist_names", F.array(F.lit("Unknown"))).alias("artist_names"),
        F.coalesce("preview_url", F.lit("")).alias("preview_url"))


def level_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """track_id, level and probabilities (of Low, Medium and High, to three decimals). Of levels that are equal to four
    decimals, the first counts."""
    scored = model.transform(rows).select("track_id", vector_to_array("probability").alias("p"))
    rounded = F.transform("p", lambda x: F.round(x, 4))
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return scored.select("track_id", F.element_at(names, F.array_position(rounded, F.array_max(rounded)).cast("int")).alias("level"),
                         F.transform("p", lambda x: F.round(x, 3)).alias("probabilities"))


def stream_predictions(spark: SparkSession, root: str, preset: int = 5, files_per_batch: int | None = None) -> DataFrame:
    """Level, class probabilities and display details of every track, answered as its playlist items arrive.

    The classifier is fitted and saved before the stream starts, and loaded from its folder; the tracks' features are stored
    then too. Tracks that it cannot score have level '-1' and zeros."""
    t = Tables(spark, root)
    train, _ = classification_rows(spark, root)
    work = new_work_dir(spark, "stream_predictions")
    mdl.pipeline(FEATURES, mdl.PRESETS[preset]).fit(train).write().save(f"{work}/model")
    model = PipelineModel.load(f"{work}/model")
    features = stored(mdl.with_double_features(modelling_table(spark, root), FEATURES).select("track_id", *FEATURES), "stored-features")
    folder, name = table_path(root, "playlist_tracks").rsplit("/", 1)
    table = run_predictions(spark, folder, f"{work}/table", f"{work}/checkpoint", lambda ids: level_scores(model, features.join(ids, "track_id", "left_semi")),
                            t.artist_profiles, glob=name, files_per_batch=files_per_batch)
    return table.select("track_id", "level", "probabilities", "name", "artist_names", "preview_url")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit a pipeline on the descriptors (valence from the other descriptors), save it under a
    run folder, reload it and score every track with both: the two predictions must agree."""
    cols = [c for c in feat.METADATA_FEATURES if c != "valence"]
    rows = mdl.with_double_features(descriptors(Tables(spark, root)), list(feat.METADATA_FEATURES)) \
        .withColumnRenamed("id", "track_id").withColumn("label", F.col("valence")) \
        .where(F.col("label").isNotNull())
    preset = mdl.Preset(0, "regression", "gbt", {"maxDepth": 4, "maxIter": 20})
    model = mdl.pipeline(cols, preset).fit(rows)
    folder = f"{new_work_dir(spark, 'models')}/feature_compressed_none/model_roundtrip"
    model.write().save(f"{folder}/model")
    loaded = PipelineModel.load(f"{folder}/model")
    a = model.transform(rows).select("track_id", F.col("prediction").alias("fitted"))
    b = loaded.transform(rows).select("track_id", F.col("prediction").alias("reloaded"))
    return a.join(b, "track_id").withColumn("same", F.col("fitted") == F.col("reloaded"))


def autoencoder_compress(spark: SparkSession, root: str, epochs: int = 20, seed: int = 42) -> DataFrame:
    """Scaled modelling features compressed by a dense autoencoder to a fifth of their width
    (one code column per unit), trained across partitions."""
    columns = [*feat.METADATA_FEATURES, *feat.DERIVED_FEATURES]
    rows = mdl.with_double_features(modelling_table(spark, root), columns).fillna(0.0, subset=columns)
    scaled = feat.fit_min_max(rows, columns).transform(rows, columns)
    vec = VectorAssembler(inputCols=columns, outputCol="_v").transform(scaled) \
        .select("track_id", vector_to_array("_v").alias("x"))
    n_code = max(1, len(columns) // 5)
    model, _ = mdl.fit_autoencoder(vec, "x", len(columns), n_code, epochs=epochs, seed=seed)
    return mdl.encode(vec, model, "track_id", "x")


def joined_modalities(spark: SparkSession, root: str, clips_table: str) -> DataFrame:
    """Metadata, audio descriptors and lyric statistics of the tracks that have all three. Clips and pages of other
    tracks are left out before they are described; of several readable clips, the first by path counts."""
    meta = modelling_table(spark, root)
    matched = text_plans.match_lyrics(spark, root).where(F.col("url").isNotNull())
    files = getattr(Tables(spark, root), clips_table)
    clip_ids = scan_audio_files(files).select("track_id").distinct()
    tracks = stored(matched.join(clip_ids, "track_id", "left_semi").join(meta, "track_id"), "joined-tracks")
    wanted = scan_audio_files(files).join(tracks, "track_id", "left_semi").select("path")
    described = clips.describe_clips(files.join(wanted, "path", "left_semi")).drop("sample_rate")
    first = described.groupBy("track_id").agg(F.min_by(F.struct(*[c for c in described.columns if c not in ("path", "track_id")]), "path").alias("clip"))
    pages = text_plans.page_text_features(spark, root, tracks)
    return tracks.join(first.select("track_id", "clip.*"), "track_id").join(pages, "url").drop("url")


def join_modalities(spark: SparkSession, root: str) -> DataFrame:
    """Track metadata, audio descriptors and lyric statistics inner-joined on track id."""
    return joined_modalities(spark, root, "clip_files")


def modality_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue tracks per country, and how many of them have lyrics, a readable clip, a later
    popularity reading, or all three: what a model of all of these could be trained on."""
    t = Tables(spark, root)
    tracks = track_catalog(t.category_playlists, t.playlists, t.playlist_tracks, t.track_features).select("id", "country")
    lyrics = text_plans.attach_lyrics(spark, root).where(~F.col("lyrics").isin("", NO_LYRICS)).select(F.col("track_id").alias("id"))
    files = t.clip_files.select("path", "length", "content").unionByName(t.preview_excerpts.select("path", "length", "content"))
    clip_ids = load_waveforms(files, with_samples=False).where(F.col("error").isNull()).select(F.col("track_id").alias("id"))
    for name, ids in (("lyrics", lyrics), ("clips", clip_ids), ("readings", t.popularity_readings.select("id"))):
        tracks = tracks.join(ids.distinct().withColumn(name, F.lit(True)), "id", "left")
    return tracks.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        *[F.count(name).alias(f"n_{name}") for name in ("lyrics", "clips", "readings")],
        F.count_if(F.col("lyrics") & F.col("clips") & F.col("readings")).alias("n_complete"))
