"""Per-fold training histories stored as JSON files: ``{metric: [value per epoch]}``.

The import turns them into one long table ``(run, fold, metric, epoch, value)``; NaN and
infinities (JSON literals ``NaN``, ``Infinity``, ``-Infinity``) are read as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

HISTORY_TYPE = "map<string,array<double>>"
# Copies of metrics that later folds log under a numeric suffix, such as 'f1_m_1'.
SUFFIXED_METRIC = r"_[0-9]+$"


def parse_history(content: str = "content"):
    return F.from_json(F.col(content), HISTORY_TYPE, {"allowNonNumericNumbers": "true"})


def history_maps(files: DataFrame) -> DataFrame:
    """``path, run, fold, history`` per stored file; ``history`` is null when unparseable."""
    return files.select(
        "path",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("run"),
        F.expr(r"try_cast(regexp_extract(path, 'model_history_([0-9]+)\\.json$', 1) as int)").alias("fold"),
        parse_history().alias("history"))


def history_rows(files: DataFrame, drop_suffixed: bool = True) -> DataFrame:
    """Long history table: one row per (run, fold, metric, epoch), epochs numbered from 1."""
    maps = history_maps(files)
    per_metric = maps.select("run", "fold", F.explode("history").alias("metric", "values"))
    if drop_suffixed:
        per_metric = per_metric.where(~F.col("metric").rlike(SUFFIXED_METRIC))
    return per_metric.select("run", "fold", "metric",
                             F.posexplode("values").alias("pos", "value")).select(
        "run", "fold", "metric", (F.col("pos") + 1).cast("int").alias("epoch"), "value")


def unparseable_files(files: DataFrame) -> DataFrame:
    """Stored files whose content is not a metric-to-values JSON object."""
    return history_maps(files).where(F.col("history").isNull()).select("path")
