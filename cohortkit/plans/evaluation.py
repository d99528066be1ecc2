"""Jobs over logged model scores and stored evaluation reports.

``holdout_scores`` holds one probability per run, model and record: rows with
a fold are out-of-fold training scores, rows without one are holdout scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import binary_label, percentage, prediction_label, risk_level, round_half_even
from cohortkit.operators import metrics as M
from cohortkit.operators import reports as R
from cohortkit.session import output_path, read_table, table_path
from cohortkit.sources.reports import write_json_report

KEYS = ["run_id", "model"]


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores with a 0/1 ``actual`` (exactly 'Yes') and ``predicted`` (score > 0.5)."""
    df = read_table(spark, data_dir, "holdout_scores")
    return df.withColumn("actual", binary_label("label")).withColumn(
        "predicted", (F.col("score") > F.lit(0.5)).cast("int"))


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(spark, data_dir).where(F.col("fold").isNull())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN, TP of holdout predictions per run and model, and the 2x2 matrix."""
    counts = M.confusion_counts(holdout_rows(spark, data_dir), KEYS)
    return counts.select(*KEYS, "tn", "fp", "fn", "tp", M.matrix().alias("matrix"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, recall, precision and F1 of class 1 per run and model, 4 places."""
    return M.binary_metrics(M.confusion_counts(holdout_rows(spark, data_dir), KEYS), KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact holdout ROC AUC per run and model, ties counting half."""
    return M.roc_auc(holdout_rows(spark, data_dir), KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means."""
    return M.classification_report(M.confusion_counts(holdout_rows(spark, data_dir), KEYS), KEYS)


def cross_val_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall per fold from out-of-fold scores, with mean and population sd."""
    folds = scored_rows(spark, data_dir).where(F.col("fold").isNotNull())
    return M.fold_recall(folds, KEYS)


def evaluation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and model: holdout metrics, fold statistics, matrix, sizes and the winner.

    One aggregation per run, model and fold gives everything but the AUC,
    which needs the holdout scores themselves.
    """
    rows = scored_rows(spark, data_dir)
    cells = ["tn", "fp", "fn", "tp"]
    per_fold = M.confusion_counts(rows, [*KEYS, "fold"])
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    held = F.col("fold").isNull()
    counts = per_fold.groupBy(*KEYS).agg(
        *M.fold_summary(F.col("fold"), M.unrounded_metrics()["recall"]),
        *[F.sum(F.when(held, F.col(c))).alias(c) for c in cells],
        F.sum(F.when(held, n).otherwise(0)).alias("test_size"), F.sum(F.when(held, 0).otherwise(n)).alias("train_size"),
    )
    unrounded = M.unrounded_metrics()
    metrics = counts.select(
        *KEYS, "cv_recall_mean", "cv_recall_std", "train_size", "test_size",
        F.coalesce(unrounded["recall"], F.lit(0.0)).alias("_recall"),
        *[round_half_even(v, 4).alias(k) for k, v in unrounded.items()],
        F.when(F.col("tn").isNotNull(), M.matrix()).alias("confusion_matrix"),
    )
    auc = M.roc_auc(rows.where(held), KEYS).select(*KEYS, round_half_even("roc_auc", 4).alias("roc_auc"))
    best = M.pick_best(metrics.join(auc, KEYS, "left"), ["run_id"], metric="_recall")
    return best.select(
        *KEYS, "accuracy", "recall", "precision", "f1_score", "roc_auc", "cv_recall_mean", "cv_recall_std",
        "confusion_matrix", "train_size", "test_size", "is_best",
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation records, also written as a JSON report; returns the written report."""
    report = evaluation_records(spark, data_dir)
    path = output_path(spark, "reports", "evaluation_report", table_path(data_dir, "holdout_scores"))
    return write_json_report(report, path)


def risk_level_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tier and Yes/No prediction of every logged score from the unrounded percentage."""
    df = read_table(spark, data_dir, "holdout_scores")
    pct = F.col("score") * F.lit(100.0)
    return df.select(
        "run_id", "model", "record_id",
        percentage(F.col("score")).alias("probability_percentage"),
        prediction_label(pct).alias("prediction"),
        risk_level(pct).alias("risk_level"),
    )


def attach_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged score with its run's winning model and headline metrics × 100."""
    scores = read_table(spark, data_dir, "holdout_scores")
    evaluations = read_table(spark, data_dir, "model_evaluations")
    stats = model_stats_by_run(evaluations)
    return (
        scores.join(stats, "run_id", "left")
        .select("run_id", "model", "record_id", "score",
                F.coalesce("model_stats", unknown_stats()).alias("model_stats"))
    )


def unknown_stats():
    zero = F.lit(0.0)
    return F.struct(F.lit("Unknown").alias("name"), zero.alias("accuracy"), zero.alias("recall"),
                    zero.alias("precision"), zero.alias("roc_auc"))


def model_stats_by_run(evaluations: DataFrame) -> DataFrame:
    """(run_id, model_stats) of each run's winner; metrics × 100, NULL -> 0."""
    win = R.winners(evaluations).select("run_id", F.col("best_model").alias("model"))
    rows = evaluations.join(win, ["run_id", "model"], "left_semi")

    def pct(c):
        return F.coalesce(F.col(c) * F.lit(100.0), F.lit(0.0))

    return rows.select("run_id", F.struct(
        F.col("model").alias("name"), pct("accuracy").alias("accuracy"), pct("recall").alias("recall"),
        pct("precision").alias("precision"), pct("roc_auc").alias("roc_auc")).alias("model_stats"))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's winning family by holdout recall, ties to the earlier family."""
    return R.winners(read_table(spark, data_dir, "model_evaluations"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's families on five holdout metrics as percentages."""
    return R.model_comparison(read_table(spark, data_dir, "model_evaluations"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest winner's ten most important features as percentages."""
    return R.top_features(read_table(spark, data_dir, "model_evaluations"),
                          read_table(spark, data_dir, "feature_weights"), 10)


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record: latest winner, all families' metrics, dataset size, top 20 importances."""
    return R.model_info(read_table(spark, data_dir, "model_evaluations"),
                        read_table(spark, data_dir, "feature_weights"), 20)


def model_recall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's recall across runs with the change from its previous run."""
    return R.recall_trend(read_table(spark, data_dir, "model_evaluations"))


def fold_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of logged holdout scores: per run, model and score decile, mean score vs observed rate.

    Decile d holds scores in [d/10, (d+1)/10), with 1.0 in decile 9.  A
    well-calibrated model has mean_score close to observed_rate in every
    decile; rows is the number of holdout rows there.
    """
    hold = holdout_rows(spark, data_dir)
    decile = F.least(F.floor(F.col("score") * F.lit(10)), F.lit(9)).cast("int")
    return (
        hold.where(F.col("score").isNotNull()).withColumn("decile", decile)
        .groupBy("run_id", "model", "decile")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
             F.avg(F.col("actual").cast("double")).alias("observed_rate"))
        .select("run_id", "model", "decile", "rows", "mean_score", "observed_rate")
        .orderBy("run_id", "model", "decile")
    )
