"""Evaluation metrics as aggregations: ROC area and curve, losses, accuracy, class weights.

All metrics are computed from per-score or per-class counts, so the data is
reduced map-side before any shuffle and no score list reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodeforge.operators.ordering import running_total


def score_counts(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (partial aggregation map-side)."""
    return scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve; a tied positive-negative pair counts one half.

    Returns ``(*by, n_pos, n_neg, auc)``; auc is null when a class is empty.
    """
    counts = score_counts(scored, score, label, by)
    below = running_total(counts, [score], "neg", "neg_below", partition_by=by, inclusive=False)
    agg = below.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("_num"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.cast("double").alias("auc"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points ``(threshold, fpr, tpr)``: a first (null, 0, 0) row, then one per distinct score.

    tpr at threshold s is the share of positives scoring >= s.  Only the first
    row is returned unless both classes are present.
    """
    counts = score_counts(scored, score, label)
    desc = counts.withColumn("_neg_key", -F.col(score))
    cum = running_total(desc, ["_neg_key"], "pos", "tp", inclusive=True)
    cum = running_total(cum, ["_neg_key"], "neg", "fp", inclusive=True)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    spark = scored.sparkSession
    first = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    n_pos, n_neg = (totals["P"] or 0), (totals["N"] or 0)
    if n_pos == 0 or n_neg == 0:
        return first
    points = cum.select(
        F.col(score).cast("double").alias("threshold"),
        (F.col("fp") / F.lit(float(n_neg))).alias("fpr"),
        (F.col("tp") / F.lit(float(n_pos))).alias("tpr"),
    )
    return first.unionByName(points)


def accuracy_by(preds: DataFrame, pred: str, label: str, by: Sequence[str]) -> DataFrame:
    """Correct over total per group; ``(*by, n, correct, accuracy)``, accuracy 0.0 when n is 0."""
    agg = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(pred).eqNullSafe(F.col(label)) & F.col(pred).isNotNull()).alias("correct"),
    )
    return agg.withColumn(
        "accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).otherwise(F.lit(0.0))
    )


def bce_with_logits(logit: Column, target: Column) -> Column:
    """Per-row binary cross-entropy with logits, numerically stable."""
    return F.greatest(logit, F.lit(0.0)) - logit * target + F.log1p(F.exp(-F.abs(logit)))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Inverse-frequency weights ``(1/n_c) / sum_k(1/n_k)`` per present class.

    The per-class table is tiny (one row per class), so its total is taken
    with an unpartitioned window over that table only.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum(F.lit(1.0) / F.col("n")).over(Window.partitionBy())
    return counts.withColumn("weight", (F.lit(1.0) / F.col("n")) / total)


def threshold_counts(prob: Column, label: Column, t: float = 0.5) -> list[Column]:
    """tp, fp, tn, fn of predicting 1 when ``prob > t`` (strict)."""
    pred = prob > F.lit(t)
    return [
        F.count_if(pred & (label == 1)).alias("tp"),
        F.count_if(pred & (label == 0)).alias("fp"),
        F.count_if(~pred & (label == 0)).alias("tn"),
        F.count_if(~pred & (label == 1)).alias("fn"),
    ]


def hard_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and hard-prediction AUC ``(TPR + TNR) / 2`` from tp/fp/tn/fn."""
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    return counts.select(
        "tp", "fp", "tn", "fn",
        F.when(n > 0, (F.col("tp") + F.col("tn")) / n).otherwise(F.lit(0.0)).alias("accuracy"),
        F.when((pos > 0) & (neg > 0), (F.col("tp") / pos + F.col("tn") / neg) / F.lit(2.0)).alias("hard_auc"),
    )


def epoch_loss(batches: DataFrame, by: Sequence[str] = ("run_id", "epoch")) -> DataFrame:
    """Mean batch loss per epoch weighted by items per batch: ``sum(loss*n) / sum(n)`` (0.0 if empty)."""
    agg = batches.groupBy(*by).agg(
        F.sum(F.col("loss") * F.col("n")).alias("_num"), F.sum("n").alias("n_items"), F.count(F.lit(1)).alias("n_batches")
    )
    return agg.select(
        *by, "n_batches", "n_items",
        F.when(F.col("n_items") > 0, F.col("_num") / F.col("n_items")).otherwise(F.lit(0.0)).alias("loss"),
    )


def best_epoch(history: DataFrame, metric: str = "val_accuracy", by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Earliest epoch with the best value of ``metric`` per run; the first epoch if all are equal.

    Also flags each epoch that strictly improves on all earlier ones.
    """
    w_prev = Window.partitionBy(*by).orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    flagged = history.withColumn("_prev_best", F.max(metric).over(w_prev)).withColumn(
        "improved", F.col("_prev_best").isNull() | (F.col(metric) > F.col("_prev_best"))
    )
    best = flagged.groupBy(*by).agg(
        F.min(F.struct((-F.col(metric)).alias("neg"), F.col("epoch").alias("epoch"))).alias("_b")
    )
    return best.select(*by, F.col("_b.epoch").alias("best_epoch"), (-F.col("_b.neg")).alias(f"best_{metric}"))
