"""Access to the project's stored tables.

Each table is a Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of files). Reads
are lazy; callers select the columns they need so that Parquet pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.schemas import RAW_SCHEMAS

MUSIC_TABLES = (
    "category_playlists", "playlists", "playlist_tracks", "track_features", "artist_profiles",
    "lyric_search_hits", "lyric_pages", "clip_files", "fit_histories", "genre_taxonomy_items",
    "stop_words",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored under ``root``, with its declared schema if known."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def with_file_order(df: DataFrame, name: str = "_file_order") -> DataFrame:
    """Add a struct that sorts rows in stored order: file path, then row index in the file.

    Used where "the first row in file order" decides between repeated keys. It reads Parquet's
    hidden row-index metadata, so it costs no extra pass and does not depend on partitioning.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


class Tables:
    """Named access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
