"""Evaluation of scored rows: confusion counts, binary metrics, exact ROC AUC, fold recall.

Inputs are scored rows with a group key (for example run and model), a 0/1
``actual`` and a probability ``score``.  Everything is an aggregation keyed by
the group, so a group holding a third of all rows is still combined
map-side; ROC AUC additionally ranks scores inside ranges of scores so that no
task sees a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import family_rank, round_half_even


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(scored: DataFrame, keys: Sequence[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """(keys..., tn, fp, fn, tp) in one aggregation."""
    a, p = F.col(actual), F.col(predicted)
    return scored.groupBy(*keys).agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )


def matrix(tn="tn", fp="fp", fn="fn", tp="tp") -> Column:
    """[[TN, FP], [FN, TP]]; rows are the actual class."""
    return F.array(F.array(F.col(tn), F.col(fp)), F.array(F.col(fn), F.col(tp)))


def unrounded_metrics(tn="tn", fp="fp", fn="fn", tp="tp") -> dict[str, Column]:
    """Accuracy, and recall, precision and F1 of class 1; zero denominators give 0."""
    tn, fp, fn, tp = (F.col(x) for x in (tn, fp, fn, tp))
    recall = safe_div(tp, tp + fn)
    precision = safe_div(tp, tp + fp)
    return {
        "accuracy": safe_div(tp + tn, tp + tn + fp + fn),
        "recall": recall,
        "precision": precision,
        "f1_score": safe_div(F.lit(2.0) * precision * recall, precision + recall),
    }


def binary_metrics(counts: DataFrame, keys: Sequence[str], digits: int = 4) -> DataFrame:
    m = unrounded_metrics()
    return counts.select(*keys, *[round_half_even(v, digits).alias(k) for k, v in m.items()])


def roc_auc(scored: DataFrame, keys: Sequence[str], actual: str = "actual", score: str = "score",
            buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Rows are first combined into one row per (group, distinct score).  These
    are cut into ranges of nearly equal row counts (``buckets`` of them, by
    default as many as shuffle partitions), however close together the scores
    lie.  Pairs inside a range come from a running sum over its scores, pairs
    across ranges from a running sum over the ranges' totals, so no task holds
    a whole group.  Pairs are counted as doubles, which do not overflow.  0.0
    when a class is absent.
    """
    def below(value: str, *within: str, order: str) -> Column:
        w = Window.partitionBy(*keys, *within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(w), F.lit(0)).cast("double")

    per_score = scored.where(F.col(score).isNotNull()).groupBy(*keys, score).agg(
        F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) != 1).alias("neg"))
    cuts = [*keys, score] if buckets is None else [buckets, *keys, score]
    ranged = per_score.repartitionByRange(*cuts).withColumn("bucket", F.spark_partition_id())
    per_bucket = ranged.withColumn("neg_below", below("neg", "bucket", order=score)).groupBy(*keys, "bucket").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("inner_pairs"),
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    totals = per_bucket.withColumn("neg_below", below("neg", order="bucket")).groupBy(*keys).agg(
        F.sum(F.col("inner_pairs") + F.col("pos") * F.col("neg_below")).alias("pairs"),
        F.sum("pos").cast("double").alias("pos"), F.sum("neg").cast("double").alias("neg"))
    return totals.select(*keys, safe_div(F.col("pairs"), F.col("pos") * F.col("neg")).alias("roc_auc"))


def classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy; macro and weighted means."""
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    # Class 1 ('Yes') and class 0 ('No', the negatives read as positives).
    p1, r1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    f1_1 = safe_div(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = safe_div(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = safe_div(tp + tn, n)

    def w(a, b):
        return safe_div(a * s0 + b * s1, n)

    def row(pos, entry, precision, recall, f1, support):
        return F.struct(F.lit(pos).alias("pos"), F.lit(entry).alias("entry"),
                        precision.cast("double").alias("precision"), recall.cast("double").alias("recall"),
                        f1.cast("double").alias("f1"), support.cast("bigint").alias("support"))

    rows = F.array(
        row(0, "No", p0, r0, f1_0, s0),
        row(1, "Yes", p1, r1, f1_1, s1),
        row(2, "accuracy", F.lit(None), F.lit(None), acc, n),
        row(3, "macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row(4, "weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n),
    )
    return counts.select(*keys, F.explode(rows).alias("r")).select(*keys, "r.*").orderBy(*keys, "pos").drop("pos")


def fold_summary(folds: Column, recall: Column, digits: int = 4) -> list[Column]:
    """Aggregates over one row per fold: recalls in fold order, their mean and population sd; null folds are left out."""
    own = F.when(folds.isNotNull(), recall)
    in_order = F.sort_array(F.collect_list(F.when(folds.isNotNull(), F.struct(folds.alias("fold"), recall.alias("r")))))
    return [
        F.transform(in_order, lambda s: s["r"]).alias("fold_recalls"),
        round_half_even(F.avg(own), digits).alias("cv_recall_mean"),
        round_half_even(F.stddev_pop(own), digits).alias("cv_recall_std"),
    ]


def fold_recall(scored: DataFrame, keys: Sequence[str], fold: str = "fold", digits: int = 4) -> DataFrame:
    """Recall per fold (folds in order, empty folds left out), with mean and population sd."""
    per_fold = confusion_counts(scored, [*keys, fold])
    return per_fold.groupBy(*keys).agg(*fold_summary(F.col(fold), unrounded_metrics()["recall"], digits))


def pick_best(df: DataFrame, group: Sequence[str], metric: str = "recall", family: str = "model",
              order: Sequence[str] = presets.FAMILY_ORDER) -> DataFrame:
    """Adds ``is_best``: highest ``metric`` per group, ties to the earlier family (then name)."""
    key = F.struct((-F.col(metric)).alias("m"), family_rank(family, order).alias("f"), F.col(family).alias("n"))
    best = df.groupBy(*group).agg(F.min_by(family, key).alias("_best"))
    return df.join(best, list(group)).withColumn("is_best", F.col(family) == F.col("_best")).drop("_best")
