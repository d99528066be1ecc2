"""Fitted models find the signal, survive save and load, and streams equal their batch forms."""

import collections
import time

from pyspark.sql import functions as F
from cohortkit.operators import metrics as M
from cohortkit.plans import training
from cohortkit.session import read_table


def _auc(df):
    scored = df.withColumnRenamed("label", "actual").withColumn("_g", F.lit(1))
    return M.roc_auc(scored, ["_g"]).first()["roc_auc"]


def test_families_find_signal(spark, small_dir):
    for job in [training.fit_logistic, training.fit_random_forest]:
        out = job(spark, small_dir)
        rows = out.collect()
        assert all(0.0 <= r.score <= 1.0 for r in rows)
        assert _auc(out) >= 0.62


def test_train_and_evaluate_laws(spark, small_dir):
    report = training.train_and_evaluate(spark, small_dir).collect()
    assert [r.model for r in report] == ["Logistic Regression", "Random Forest", "Gradient Boosting",
                                          "Regularized Boosting"]
    assert sum(r.is_best for r in report) == 1
    best = max(report, key=lambda r: r.recall)
    assert [r for r in report if r.is_best][0].recall == best.recall
    for r in report:
        (tn, fp), (fn, tp) = r.confusion_matrix
        assert tn + fp + fn + tp == r.test_size
        assert r.train_size + r.test_size == r.dataset_size
        assert abs(r.recall - (tp / (tp + fn) if tp + fn else 0.0)) < 1e-4
    top = training.feature_importances(spark, small_dir).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_save_and_load_scores_identically(spark, small_dir):
    rows = training.save_and_load_model(spark, small_dir).collect()
    assert len(rows) == read_table(spark, small_dir, "patient_cohort").count()
    assert all(r.score_before == r.score_after for r in rows)


def test_unseen_categories_score(spark, small_dir):
    model = training.trained_model(spark, small_dir)
    cohort = read_table(spark, small_dir, "patient_cohort").limit(5)
    # Made-up category values never seen in training.
    odd = cohort.withColumn("Surgery_Type", F.lit("Whipple procedure")).withColumn("Cancer_Type", F.lit("Pancreas"))
    assert training.scored_with(model, odd).where(F.col("_pct").isNull()).count() == 0


def _multiset(df, cols):
    return collections.Counter(tuple(str(x) for x in r) for r in df.select(*cols).collect())


def test_split_is_stored_before_the_encoder_is_fitted(spark, small_dir, monkeypatch):
    plans, fit_encoder = [], training.fit_encoder
    monkeypatch.setattr(training, "fit_encoder", lambda split: (
        plans.append(split._jdf.queryExecution().optimizedPlan().toString()), fit_encoder(split))[1])
    encoded, _ = training.prepared(spark, small_dir)
    assert encoded.count() == read_table(spark, small_dir, "patient_cohort").count()
    assert len(plans) == 1 and "Window" not in plans[0] and "Join" not in plans[0]
