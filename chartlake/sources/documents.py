"""Exported document collections: JSON lines of ``{"_id": ..., "_source": {...}}``.

A keyed document store exports each record with its key and the stored fields nested under
``_source``. Scanning unwraps ``_source`` with a declared schema, so no field types are guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Timestamps keep microseconds in the export.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def export_documents(df: DataFrame, key: str, path: str) -> None:
    """Write ``df`` as JSON lines of ``{_id, _source}`` documents keyed by ``key``."""
    df.select(F.col(key).cast("string").alias("_id"),
              F.struct(*[F.col(c) for c in df.columns]).alias("_source")) \
        .write.option("timestampNTZFormat", TIMESTAMP_FORMAT) \
        .option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def scan_documents(spark: SparkSession, path: str, source_schema: StructType) -> DataFrame:
    """Read a whole export and return the ``_source`` fields of every document, plus ``_id``."""
    schema = StructType([StructField("_id", StringType()), StructField("_source", source_schema)])
    return (spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT).json(path).select("_id", "_source.*"))
