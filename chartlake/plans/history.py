"""Training-history queries over the stored per-fold history files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.functions.columns import is_finite, replace_non_finite as fill_non_finite
from chartlake.operators import evaluation as ev
from chartlake.session import new_work_dir
from chartlake.sources import histories
from chartlake.sources.tables import Tables


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Long table of (run, fold, metric, epoch, value); unparseable files are counted and
    written beside the imported table."""
    files = Tables(spark, root).fit_histories
    work = new_work_dir(spark, "training_history")
    histories.unparseable_files(files).agg(F.count(F.lit(1)).alias("n_unparseable")) \
        .write.parquet(f"{work}/unparseable")
    return histories.history_rows(files)


def replace_non_finite(spark: SparkSession, root: str) -> DataFrame:
    """Stored history series with NaN and infinities replaced by 99."""
    maps = histories.history_maps(Tables(spark, root).fit_histories)
    per = maps.select("path", F.explode("history").alias("metric", "raw"))
    return per.select("path", "metric", fill_non_finite("raw").alias("values"),
                      F.size(F.filter("raw", lambda x: x.isNotNull() & ~is_finite(x)))
                      .cast("int").alias("n_replaced"))


def early_stop_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Best validation-loss epoch and patience stop epoch per run and fold."""
    return ev.early_stop_epochs(histories.history_rows(Tables(spark, root).fit_histories))


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean last-epoch value per run and metric across folds."""
    return ev.cv_summary(histories.history_rows(Tables(spark, root).fit_histories))


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    """Mean training and validation loss per run and epoch."""
    return ev.learning_curves(histories.history_rows(Tables(spark, root).fit_histories))
