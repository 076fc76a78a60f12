"""Session helpers: a tuned session for command-line runs and a shared work folder.

Jobs that must cut lineage or persist intermediate tables write below the folder the cluster
names in ``spark.checkpoint.dir``. That folder is shared by all executors, so a lost executor
never takes a needed file with it. Only in local mode, where nothing is shared anyway, do we
create a private folder when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def create_session(app_name: str = "chartlake", master: str | None = None,
                   shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution, skew-join splitting and small Arrow batches.

    Audio clips are a few hundred kilobytes each, so Arrow batches are capped by rows to keep
    Python workers within memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context). When neither is
    set, a private folder is created only for a local master; a cluster must configure one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/chartlake/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back, so that later steps neither
    compute it again nor depend on an executor."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_for_cpu(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores) before
    CPU-heavy row-local work. A few small files give a few scan tasks however much work each
    row carries; when the scan already yields enough partitions nothing is added, so large
    inputs keep their scan partitioning and pay no extra shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` to the shared checkpoint folder, computing it once.

    A checkpoint writes its files in a second pass over the data; caching first lets that pass
    read the cached blocks instead of recomputing the plan. The cache is dropped once the files
    are written."""
    checkpoint_root(df.sparkSession)
    cached = df.cache()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
