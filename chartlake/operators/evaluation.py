"""Model evaluation: regression and classification metrics, early stopping and curves.

All metrics are single aggregates (partial per task, merged once) or window scans over one
training run's epochs, so none of them gathers rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from chartlake.functions.columns import is_finite

EPS = 1e-7


def regression_metrics(pred: DataFrame, y_true: str = "y_true", y_pred: str = "y_pred") -> DataFrame:
    """One row: ``n, mae, mse``."""
    e = F.col(y_true) - F.col(y_pred)
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))


def argmax(p: Column) -> Column:
    """0-based index of the first largest probability."""
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def classification_report(pred: DataFrame, label: str = "label", prob: str = "p",
                          n_classes: int = 3) -> DataFrame:
    """Per-class precision, recall, F1 and support from argmax predictions, then micro, macro
    and support-weighted averages; a zero denominator gives 0."""
    cm = (pred.select(F.col(label).cast("int").alias("y"), argmax(F.col(prob)).alias("yhat"))
          .groupBy("y", "yhat").agg(F.count(F.lit(1)).alias("c")))
    classes = pred.sparkSession.range(n_classes).select(F.col("id").cast("int").alias("cls"))
    per = (classes.join(cm, (cm["y"] == classes["cls"]) | (cm["yhat"] == classes["cls"]), "left")
           .groupBy("cls")
           .agg(F.coalesce(F.sum(F.when((F.col("y") == F.col("cls")) & (F.col("yhat") == F.col("cls")), F.col("c"))), F.lit(0)).alias("tp"),
                F.coalesce(F.sum(F.when(F.col("yhat") == F.col("cls"), F.col("c"))), F.lit(0)).alias("pp"),
                F.coalesce(F.sum(F.when(F.col("y") == F.col("cls"), F.col("c"))), F.lit(0)).alias("support")))

    def safe(num: Column, den: Column) -> Column:
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    per = (per.withColumn("precision", safe(F.col("tp"), F.col("pp")))
           .withColumn("recall", safe(F.col("tp"), F.col("support")))
           .withColumn("f1", safe(2 * F.col("precision") * F.col("recall"),
                                  F.col("precision") + F.col("recall"))))
    rows = per.select(F.col("cls").cast("string").alias("label"), "precision", "recall", "f1",
                      F.col("support").cast("bigint").alias("support"), F.col("cls").alias("_order"))
    tot = per.agg(F.sum("tp").alias("tp"), F.sum("pp").alias("pp"), F.sum("support").alias("n"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
                  (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
                  (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    micro_p = safe(F.col("tp"), F.col("pp"))
    micro_r = safe(F.col("tp"), F.col("n"))
    def avg_row(name: str, p: Column, r: Column, f1: Column, order: int) -> Column:
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f1.alias("f1"), F.col("n").cast("bigint").alias("support"),
                        F.lit(order).alias("_order"))

    avgs = tot.select(F.explode(F.array(
        avg_row("micro avg", micro_p, micro_r, safe(2 * micro_p * micro_r, micro_p + micro_r), n_classes),
        avg_row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), n_classes + 1),
        avg_row("weighted avg", F.coalesce("wp", F.lit(0.0)), F.coalesce("wr", F.lit(0.0)),
                F.coalesce("wf", F.lit(0.0)), n_classes + 2),
    )).alias("r")).select("r.*")
    return rows.unionByName(avgs).orderBy("_order").drop("_order")


def thresholded_prf(pred: DataFrame, label: str = "label", prob: str = "p",
                    threshold: float = 0.5, eps: float = EPS) -> DataFrame:
    """Micro precision, recall and F1 where a class is predicted when its probability exceeds
    ``threshold``; denominators carry ``eps``."""
    p = F.col(prob)
    agg = pred.agg(
        F.count_if(F.element_at(p, F.col(label).cast("int") + 1) > threshold).alias("tp"),
        F.sum(F.size(F.filter(p, lambda x: x > threshold))).alias("pp"),
        F.count(F.lit(1)).alias("n"))
    precision = F.col("tp") / (F.col("pp") + eps)
    recall = F.col("tp") / (F.col("n") + eps)
    return agg.select(precision.alias("precision"), recall.alias("recall")).select(
        "precision", "recall",
        (2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + eps)).alias("f1"))


def classifier_metrics(pred: DataFrame, label: str = "label", prob: str = "p",
                       threshold: float = 0.5, eps: float = EPS) -> DataFrame:
    """One row: cross-entropy, accuracy and thresholded precision, recall, F1."""
    p = F.col(prob)
    y = F.col(label).cast("int")
    agg = pred.agg(
        F.avg(-F.log(F.greatest(F.element_at(p, y + 1), F.lit(eps)))).alias("loss"),
        F.avg((argmax(p) == y).cast("double")).alias("accuracy"),
        F.count_if(F.element_at(p, y + 1) > threshold).alias("tp"),
        F.sum(F.size(F.filter(p, lambda x: x > threshold))).alias("pp"),
        F.count(F.lit(1)).alias("n"))
    precision = F.col("tp") / (F.col("pp") + eps)
    recall = F.col("tp") / (F.col("n") + eps)
    return agg.select("loss", "accuracy", precision.alias("precision"), recall.alias("recall")).select(
        "loss", "accuracy", "precision", "recall",
        (2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + eps)).alias("f1"))


def best_worst(pred: DataFrame, key: str = "track_id", y_true: str = "y_true", y_pred: str = "y_pred",
               k: int = 3) -> DataFrame:
    """The ``k`` smallest and ``k`` largest absolute errors (ties by key), as top-k scans."""
    e = pred.select(key, F.abs(F.col(y_true) - F.col(y_pred)).alias("error"))
    best = e.orderBy(F.col("error").asc(), F.col(key).asc()).limit(k).withColumn("kind", F.lit("best"))
    worst = e.orderBy(F.col("error").desc(), F.col(key).asc()).limit(k).withColumn("kind", F.lit("worst"))
    return best.unionByName(worst).select("kind", key, "error")


def early_stop_epochs(history: DataFrame, monitor: str = "val_loss", patience_share: float = 0.05) -> DataFrame:
    """Per (run, fold): first epoch with the lowest monitored value (NaN ignored), and the first
    epoch that ends ``patience`` consecutive epochs without improvement, where an epoch improves
    when it is below every earlier value and ``patience = max(1, round_half_even(share * E))``."""
    h = history.where(F.col("metric") == monitor)
    w = Window.partitionBy("run", "fold").orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    h = (h.withColumn("_prev_min", F.min("value").over(before))
         .withColumn("_improves", F.col("_prev_min").isNull() | (F.col("value") < F.col("_prev_min")))
         .withColumn("_last_imp", F.max(F.when(F.col("_improves"), F.col("epoch"))).over(
             w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_run", F.col("epoch") - F.col("_last_imp")))
    h = h.withColumn("_E", F.count(F.lit(1)).over(Window.partitionBy("run", "fold")))
    patience = F.greatest(F.lit(1), F.bround(F.col("_E") * F.lit(patience_share), 0).cast("int"))
    best = F.min_by("epoch", F.struct(F.isnan("value"), F.col("value"), F.col("epoch")))
    return h.groupBy("run", "fold").agg(
        best.cast("int").alias("best_epoch"),
        F.min(F.when(F.col("_run") >= patience, F.col("epoch"))).cast("int").alias("stop_epoch")
    ).select("run", F.col("fold").cast("int").alias("fold"), "best_epoch", "stop_epoch")


def cv_summary(history: DataFrame) -> DataFrame:
    """Per (run, metric): mean over folds of each fold's last-epoch value (NaN propagates)."""
    last = history.groupBy("run", "fold", "metric").agg(F.max_by("value", "epoch").alias("last"))
    return last.groupBy("run", "metric").agg(F.avg("last").alias("mean_last"),
                                             F.count(F.lit(1)).alias("n_folds"))


def learning_curves(history: DataFrame, fill: float = 99.0,
                    metrics: tuple[str, str] = ("loss", "val_loss")) -> DataFrame:
    """Per (run, epoch): mean training and validation metric over the folds reaching it, with
    non-finite values replaced by ``fill`` first."""
    train, val = metrics
    h = (history.where(F.col("metric").isin(train, val))
         .withColumn("value", F.when(F.col("value").isNotNull() & ~is_finite(F.col("value")), F.lit(fill))
                     .otherwise(F.col("value"))))
    return h.groupBy("run", "epoch").agg(
        F.avg(F.when(F.col("metric") == train, F.col("value"))).alias(train),
        F.avg(F.when(F.col("metric") == val, F.col("value"))).alias(val),
        F.countDistinct("fold").alias("n_folds"))
