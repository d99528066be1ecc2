"""Versions become visible only when complete, and every reader gets the parts of one version."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from cohortkit.plans import training
from cohortkit.session import read_table
from cohortkit.sources.landing import land_once


def writer(spark, value, stop=False):
    def write(folder):
        spark.createDataFrame([(value,)], "v int").write.parquet(f"{folder}/a")
        if stop:
            raise RuntimeError("stopped between two parts")
        spark.createDataFrame([(value,)], "v int").write.parquet(f"{folder}/b")
    return write


def test_landing_after_an_interrupted_one(spark, tmp_path):
    path = tmp_path / "landed"
    # What a job that died in the middle leaves: a folder with unfinished output.
    (path / "data" / "unfinished" / "table" / "_temporary").mkdir(parents=True)
    rows = spark.range(5).withColumn("v", F.lit("x"))
    assert land_once(rows, str(path), count_by="v").count() == 5
    assert land_once(rows.limit(1), str(path), count_by="v").count() == 5


def test_published_models_equal_their_reports(spark, small_dir):
    rows = training.publish_model_versions(spark, small_dir).collect()
    assert [(r.version, r.family, r.is_current) for r in rows] == [
        (1, "Logistic Regression", False), (2, "Random Forest", False), (3, "Gradient Boosting", False),
        (4, "Regularized Boosting", True)]
    assert all(r.reported_recall == r.measured_recall and r.reported_roc_auc == r.measured_roc_auc > 0.5 for r in rows)


def test_cohort_scores_and_resampled_fit(spark, small_dir):
    cohort = read_table(spark, small_dir, "patient_cohort")
    scores = training.score_cohort(spark, small_dir)
    assert scores.count() == cohort.count()
    assert scores.where((F.col("probability_percentage") > 50.01) & (F.col("prediction") != "Yes")).count() == 0
    mix = training.scored_risk_mix_by_cancer_type(spark, small_dir).collect()
    assert sum(r["count"] for r in mix) == cohort.where("Cancer_Type is not null").count()
    assert all(abs(r.high_pct + r.medium_pct + r.low_pct - 100) < 0.3 for r in mix)
    real = training.resampled_fit(spark, small_dir, "Logistic Regression")
    test = training.prepared(spark, small_dir)[0].where("split = 'test'")
    assert sorted(r.record_id for r in real.collect()) == sorted(r.record_id for r in test.collect())
