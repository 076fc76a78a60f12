"""Stored inputs and intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chartlake.session import new_work_dir
from chartlake.sources.tables import read_table

#: Columns of the ``documents`` table, in order.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The stored documents, reduced to ``columns`` if any are named."""
    df = read_table(spark, root, "documents")
    return df.select(*columns) if columns else df


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the plan without tying it to any executor, and fixes values that depend on how rows were
    dealt out, such as task numbers, so that later readers agree on them."""
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_offsets(df: DataFrame, key: str, out: str = "position") -> DataFrame:
    """Gapless numbers from 0 within ``key`` over the whole table.

    ``df`` has ``part`` (number of the task that made the row) and ``seq`` (its number from 0 within
    that task and ``key``). Only one count per task and key is put in order, never the rows."""
    counts = df.groupBy("part", key).agg(F.count(F.lit(1)).alias("_n"))
    before = (F.sum("_n").over(Window.partitionBy(key).orderBy("part")) - F.col("_n")).alias("_before")
    return (df.join(counts.select("part", key, before), ["part", key])
            .withColumn(out, F.col("_before") + F.col("seq")).drop("_before", "part", "seq"))
