"""Metric operators against known matrices and brute force."""

import itertools
import random

from pyspark.sql import functions as F

from cohortkit.operators import metrics as M

# Published holdout matrices of four model families and their published metrics
# (accuracy, recall, precision, F1), one line per family.
GOLDEN = [
    ("Logistic Regression", 214, 118, 78, 114, (0.6260, 0.5938, 0.4914, 0.5377)),
    ("Random Forest", 242, 90, 81, 111, (0.6737, 0.5781, 0.5522, 0.5649)),
    ("Gradient Boosting", 210, 122, 70, 122, (0.6336, 0.6354, 0.5000, 0.5596)),
    ("XGBoost", 236, 96, 84, 108, (0.6565, 0.5625, 0.5294, 0.5455)),
]


def test_published_matrices_give_published_metrics(spark):
    rows = []
    for model, tn, fp, fn, tp, _ in GOLDEN:
        for actual, predicted, n in [(0, 0, tn), (0, 1, fp), (1, 0, fn), (1, 1, tp)]:
            rows += [(model, actual, predicted)] * n
    scored = spark.createDataFrame(rows, "model string, actual int, predicted int")
    out = {r.model: r for r in M.binary_metrics(M.confusion_counts(scored, ["model"]), ["model"]).collect()}
    for model, *_, expected in GOLDEN:
        r = out[model]
        assert (r.accuracy, r.recall, r.precision, r.f1_score) == expected


def test_roc_auc_matches_pair_count(spark):
    rng = random.Random(7)
    # Made-up scores with many ties, in two groups.
    rows = [(g, rng.randint(0, 1), round(rng.random() * 10) / 10) for g in ("a", "b") for _ in range(300)]
    rows += [("c", 1, 0.5), ("c", 1, 0.7)]
    df = spark.createDataFrame(rows, "g string, actual int, score double")
    got = {r.g: r.roc_auc for r in M.roc_auc(df, ["g"], buckets=4).collect()}
    for g in ("a", "b"):
        pos = [s for gg, a, s in rows if gg == g and a == 1]
        neg = [s for gg, a, s in rows if gg == g and a == 0]
        pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert abs(got[g] - pairs / (len(pos) * len(neg))) < 1e-12
    assert got["c"] == 0.0


def test_classification_report_zero_denominators(spark):
    df = spark.createDataFrame([("m", 0, 0), ("m", 0, 0)], "model string, actual int, predicted int")
    rows = {r.entry: r for r in M.classification_report(M.confusion_counts(df, ["model"]), ["model"]).collect()}
    assert rows["Yes"].precision == 0.0 and rows["Yes"].support == 0
    assert rows["accuracy"].f1 == 1.0 and rows["accuracy"].precision is None
    assert rows["weighted avg"].recall == 1.0


def test_pick_best_ties_to_earlier_family(spark):
    df = spark.createDataFrame([(1, "XGBoost", 0.6), (1, "Random Forest", 0.6), (1, "Logistic Regression", 0.5)],
                               "run_id long, model string, recall double")
    best = {r.model: r.is_best for r in M.pick_best(df, ["run_id"]).collect()}
    assert best == {"XGBoost": False, "Random Forest": True, "Logistic Regression": False}


def test_roc_auc_of_scores_packed_together(spark):
    rng = random.Random(11)
    # Made-up scores that all lie within a thousandth of each other.
    rows = [("a", rng.randint(0, 1), 0.5 + rng.randint(0, 400) / 1e6) for _ in range(2000)]
    got = M.roc_auc(spark.createDataFrame(rows, "g string, actual int, score double"), ["g"], buckets=16).first().roc_auc
    pos, neg = ([s for _, a, s in rows if a == k] for k in (1, 0))
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert abs(got - pairs / (len(pos) * len(neg))) < 1e-12
