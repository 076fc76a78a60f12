"""Model preparation queries: the training table, scaling, splits, folds and class weights."""

from __future__ import annotations

from pyspark.ml.feature import PCA, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.functions import columns as fn
from chartlake.operators import catalog as cat
from chartlake.operators import enrich
from chartlake.operators import features as feat
from chartlake.plans.catalog import track_classes
from chartlake.session import new_work_dir
from chartlake.sources.tables import Tables


def descriptors(t: Tables, columns=feat.METADATA_FEATURES) -> DataFrame:
    """One descriptor row per track id: the first stored row among repeats."""
    return cat.first_in_file_order(t.track_features, "id", *columns)


def modelling_table(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue tracks with their class, market count, artist roll-ups and all twelve audio
    descriptors: the input of the popularity models."""
    t = Tables(spark, root)
    catalog = cat.track_catalog(t.category_playlists, t.playlists, t.playlist_tracks, t.track_features)
    first = cat.first_item_per_track(t.playlist_tracks, markets=F.col("track.available_markets"))
    markets = first.select("track_id", fn.market_count("markets").alias("n_markets"))
    rollup = enrich.artist_rollup(t.playlist_tracks, t.artist_profiles)
    desc = descriptors(t).withColumnRenamed("id", "track_id")
    return (catalog.select(F.col("id").alias("track_id"), "popularity")
            .withColumn("class", fn.popularity_class("popularity"))
            .join(markets, "track_id", "left").join(rollup, "track_id", "left")
            .join(desc, "track_id", "inner"))


def training_table(spark: SparkSession, root: str, snapshot: str | None = None,
                   reuse: bool = False) -> DataFrame:
    """The modelling table's listed columns, written as a Parquet snapshot. With ``reuse``
    and an existing ``snapshot`` folder, the stored snapshot is read instead."""
    if reuse and snapshot:
        return spark.read.parquet(snapshot)
    table = modelling_table(spark, root).select(
        "track_id", "popularity", "class", "n_markets", "artist_popularity", "artist_followers",
        "danceability", "energy", "instrumentalness", "tempo")
    path = snapshot or f"{new_work_dir(spark, 'training_table')}/snapshot"
    table.write.parquet(path)
    return spark.read.parquet(path)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Four descriptors scaled to [0, 1] (constant columns give 0)."""
    cols = ["danceability", "energy", "loudness", "tempo"]
    rows = descriptors(Tables(spark, root), cols)
    return feat.fit_min_max(rows, cols).transform(rows)


def holdout_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded 90/10 split of descriptor track ids."""
    ids = Tables(spark, root).track_features.select("id").distinct()
    return ids.select("id", feat.holdout_flag("id", 0.10, seed).alias("test"))


def kfold_assign(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Five shuffled folds over descriptor track ids."""
    ids = Tables(spark, root).track_features.select("id").distinct()
    return ids.select("id", feat.kfold("id", 5, seed).alias("fold"))


def _labelled_tracks(spark: SparkSession, root: str) -> DataFrame:
    return track_classes(Tables(spark, root).playlist_tracks).where(F.col("class") >= 0)


def stratified_kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Five unshuffled folds per popularity class, ordered by track id."""
    tracks = _labelled_tracks(spark, root).select("track_id", "class")
    return feat.stratified_folds(tracks, "class", "track_id", 5).select("track_id", "class", "fold")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weight and one-hot label per track."""
    tracks = _labelled_tracks(spark, root).select("track_id", "class")
    return feat.class_weights(tracks, "class", 3).select("track_id", "class", "weight", "onehot")


def select_feature_groups(spark: SparkSession, root: str) -> DataFrame:
    """Metadata feature group of every descriptor track (no text or audio columns)."""
    rows = descriptors(Tables(spark, root)).withColumnRenamed("id", "track_id")
    return feat.select_feature_groups(rows, "track_id", text=False, metadata=True, audio=False)


def linear_compress(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Scaled descriptors reduced to one fifth as many principal components; a missing
    descriptor counts as the mean of the others."""
    cols = list(feat.METADATA_FEATURES)
    rows = descriptors(Tables(spark, root)).select("id", *[F.col(c).cast("double").alias(c) for c in cols])
    rows = Imputer(inputCols=cols, outputCols=cols).fit(rows).transform(rows)
    scaled = feat.fit_min_max(rows, cols).transform(rows)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(scaled)
    k = max(1, len(cols) // 5)
    model = PCA(k=k, inputCol="features", outputCol="pca").fit(vec)
    out = model.transform(vec).select("id", vector_to_array("pca").alias("_p"))
    return out.select(F.col("id").alias("track_id"),
                      *[F.col("_p")[i].alias(f"pca_{i + 1}") for i in range(k)])
