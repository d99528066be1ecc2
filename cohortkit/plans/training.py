"""Training jobs: fit the four classifier families, search, evaluate, persist and score.

``train_and_evaluate`` is the full job: exact stratified split, encoder fitted
on training rows, SMOTE inside each training fold, cross-validated search per
family, refit on all (oversampled) training rows, holdout evaluation, and one
persisted ``PipelineModel`` (encoder + winning classifier) published with its
report and importances as one version.  Versions live in the workspace, keyed by
the cohort's location, and the scoring jobs load the newest (training first when
there is none), so a model is never read with the figures of another.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from types import MappingProxyType

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit import presets
from cohortkit.functions import prediction_label, risk_level, round_half_even
from cohortkit.operators import metrics as M
from cohortkit.operators import models as MD
from cohortkit.operators.sampling import stratified_folds
from cohortkit.operators.scoring import model_stats
from cohortkit.operators.smote import fold_neighbour_lists, smote
from cohortkit.plans.features import fit_encoder, labelled_cohort, split_cohort
from cohortkit.session import cut_lineage, output_path, read_table, table_path
from cohortkit.sources.reports import read_json_report, write_json_report
from cohortkit.sources.versions import current, publish, versions

# Settings per family besides the number of trees: the family's default point plus draws from its grid.  Logistic fits
# are quick; every further setting of a tree family costs five fits of at least a hundred trees.
SEARCH_CANDIDATES = {"Logistic Regression": 4, "Random Forest": 1, "Gradient Boosting": 1, "Regularized Boosting": 1}
# Tree counts tried with each setting; one fit of the largest serves all of them.
TREE_COUNTS = (100, 200)
FOLDS = 5
# Fits of one family submitted concurrently from driver threads: all folds of a setting.
FIT_THREADS = FOLDS
# Families whose fits take longest: the boosted ones, which run side by side to the end.
LONG_FAMILIES = 2

PARAMS_TYPE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                        T.StructField("value", T.StringType())]))
RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ["accuracy", "recall", "precision", "f1_score", "roc_auc", "cv_recall_mean", "cv_recall_std"]],
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("best_params", PARAMS_TYPE),
    T.StructField("is_best", T.BooleanType()),
    T.StructField("dataset_size", T.LongType()),
    T.StructField("train_size", T.LongType()),
    T.StructField("test_size", T.LongType()),
])
IMPORTANCE_SCHEMA = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("feature", T.StringType()),
                                  T.StructField("importance", T.DoubleType())])


def _artifact(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, "models", name, table_path(data_dir, "patient_cohort"))


def prepared(spark: SparkSession, data_dir: str, seed: int = presets.SEED):
    """(encoded rows with split, fitted encoder): features as arrays, materialised once.

    The split is stored first, because fitting the encoder reads it several times.
    """
    split = cut_lineage(split_cohort(spark, data_dir, seed))
    encoder = fit_encoder(split)
    encoded = split.select("record_id", "label", "split", encoder.feature_array().alias("features"))
    return cut_lineage(encoded), encoder


def _train_rows(encoded: DataFrame) -> DataFrame:
    return encoded.where(F.col("split") == "train").select("record_id", "label", "features")


def _test_rows(encoded: DataFrame) -> DataFrame:
    return encoded.where(F.col("split") == "test").select("record_id", "label", "features")


def _fit_and_score(spark: SparkSession, data_dir: str, family: str, params=None, resample: bool = False) -> DataFrame:
    encoded, encoder = prepared(spark, data_dir)
    params = dict(presets.DEFAULT_PARAMS[family], **(params or {}))
    n_features = len(encoder.feature_names())
    train = _train_rows(encoded)
    if resample:
        model = MD.fit_resampled(family, params, train, n_features)
    else:
        model = MD.fit(family, params, train, n_features)
    return MD.score(model, _test_rows(encoded)).select("record_id", "label", "score", "prediction")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 logistic regression (C 0.1) fitted on training rows; holdout scores."""
    return _fit_and_score(spark, data_dir, "Logistic Regression")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 5, log2 features) on training rows; holdout scores."""
    return _fit_and_score(spark, data_dir, "Random Forest")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, depth 3, rate 0.01, subsample 0.8); holdout scores."""
    return _fit_and_score(spark, data_dir, "Gradient Boosting")


def fit_regularized_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with column sampling, minimum child weight and split gain; holdout scores."""
    return _fit_and_score(spark, data_dir, "Regularized Boosting")


def resampled_fit(spark: SparkSession, data_dir: str, family: str = "Gradient Boosting") -> DataFrame:
    """A family fitted on SMOTE-oversampled training rows; holdout rows stay real."""
    return _fit_and_score(spark, data_dir, family, resample=True)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded training rows plus exact-neighbour SMOTE rows until the classes are equal."""
    encoded, _ = prepared(spark, data_dir)
    return smote(_train_rows(encoded), exact=True)


def smote_bucketed_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``smote_oversample`` with neighbours searched in nearby slabs only (bounded work)."""
    encoded, _ = prepared(spark, data_dir)
    return smote(_train_rows(encoded), exact=False)


def candidates(family: str, n_iter: int, seed: int = presets.SEED, trees: Sequence[int] = TREE_COUNTS) -> list[dict]:
    """The family's default point and distinct draws from its grid, ``n_iter`` in all, each with every count in ``trees``."""
    default = dict(presets.DEFAULT_PARAMS[family])
    space = {k: v if k != "n_estimators" else [default[k]] for k, v in presets.SEARCH_SPACES[family].items()}
    drawn = [c for c in MD.sample_candidates(space, max(n_iter, 1) + 1, seed) if c != default]
    points = ([default] + drawn)[:max(n_iter, 1)]
    if "n_estimators" not in default:
        return points
    return [dict(p, n_estimators=n) for p in points for n in trees]


def _resampled_folds(folds: DataFrame, seed: int) -> dict[int | None, DataFrame]:
    """SMOTE applied once to each fold's training part, and under None to all rows.

    Neighbours are searched once, before any thread starts: the first linear
    algebra of a process must not run in several threads.  The oversamplings
    are then independent jobs, submitted from driver threads.
    """
    lists = fold_neighbour_lists(folds, FOLDS, seed=seed)

    def run(f):
        rows = folds if f is None else folds.where(F.col("fold") != f)
        return f, MD.oversampled(rows, seed, lists=lists[f])

    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        return dict(pool.map(run, [None, *range(FOLDS)]))


def random_search(spark: SparkSession, data_dir: str, n_iter: int = 30, seed: int = presets.SEED,
                  families=tuple(presets.TRAINED_FAMILIES)) -> DataFrame:
    """Per family and candidate: fold recalls, their mean and sd, and rank by mean recall.

    The best candidate of each family is refitted on all oversampled training
    rows; the refitted models are saved next to the trials.
    """
    encoded, encoder = prepared(spark, data_dir, seed)
    n_features = len(encoder.feature_names())
    train = _train_rows(encoded)
    folds = cut_lineage(stratified_folds(train, "label", "record_id", FOLDS, seed))
    resampled = _resampled_folds(folds, seed)
    full = resampled[None]
    trials, scratch = [], _artifact(spark, data_dir, "ensembles")
    for family in families:
        cands = MD.sample_candidates(presets.SEARCH_SPACES[family], n_iter, seed)
        results = MD.cross_validate(family, cands, folds, resampled, n_features, scratch, FOLDS, seed, threads=FIT_THREADS)
        best = next(r for r in results if r["rank"] == 1)
        model = MD.fit(family, best["params"], full, n_features, seed)
        model.write().overwrite().save(_artifact(spark, data_dir, f"search-{family.replace(' ', '_')}"))
        trials += results
    rows = [(r["family"], r["candidate"], MD.params_struct(r["params"]), r["fold_recalls"], r["cv_recall_mean"],
             r["cv_recall_std"], r["rank"]) for r in trials]
    schema = T.StructType([
        T.StructField("family", T.StringType()), T.StructField("candidate", T.IntegerType()),
        T.StructField("params", PARAMS_TYPE), T.StructField("fold_recalls", T.ArrayType(T.DoubleType())),
        T.StructField("cv_recall_mean", T.DoubleType()), T.StructField("cv_recall_std", T.DoubleType()),
        T.StructField("rank", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def _holdout_metrics(scored: DataFrame) -> dict:
    counts = M.confusion_counts(scored.withColumnRenamed("label", "actual").withColumnRenamed(
        "prediction", "predicted").withColumn("_g", F.lit(1)), ["_g"])
    m = M.unrounded_metrics()
    row = counts.select("tn", "fp", "fn", "tp", *[v.alias(k) for k, v in m.items()]).first()
    auc = M.roc_auc(scored.withColumnRenamed("label", "actual").withColumn("_g", F.lit(1)), ["_g"]).first()
    return {**row.asDict(), "roc_auc": auc["roc_auc"] if auc else 0.0}


def train_and_evaluate(spark: SparkSession, data_dir: str,
                       n_iter: Mapping[str, int] = MappingProxyType(SEARCH_CANDIDATES),
                       seed: int = presets.SEED, families=tuple(presets.TRAINED_FAMILIES)) -> DataFrame:
    """Split, encode, tune each family by cross-validated recall, evaluate on the holdout, keep the best.

    Writes the winning ``PipelineModel`` (encoder + classifier), the
    evaluation report (JSON) and the winner's top 20 importances (JSON).
    """
    encoded, encoder = prepared(spark, data_dir, seed)
    names = encoder.feature_names()
    train, test = _train_rows(encoded), _test_rows(encoded)
    sizes = encoded.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).first()
    folds = cut_lineage(stratified_folds(train, "label", "record_id", FOLDS, seed))
    resampled = _resampled_folds(folds, seed)
    full = resampled[None]

    def tune(family: str):
        trials = MD.cross_validate(family, candidates(family, n_iter[family], seed), folds, resampled, len(names),
                                   _artifact(spark, data_dir, "ensembles"), FOLDS, seed, threads=FIT_THREADS,
                                   together=LONG_FAMILIES * FIT_THREADS)
        best = next(r for r in trials if r["rank"] == 1)
        model = MD.fit(family, best["params"], full, len(names), seed, together=LONG_FAMILIES)
        return family, best, model, _holdout_metrics(MD.score(model, test))

    with ThreadPoolExecutor(max_workers=len(families)) as pool:
        results = list(pool.map(tune, families))
    winner = max(range(len(results)), key=lambda i: (results[i][3]["recall"], -i))
    rows = []
    for i, (family, best, model, h) in enumerate(results):
        rows.append((
            family, *[_r4(h[k]) for k in ["accuracy", "recall", "precision", "f1_score", "roc_auc"]],
            _r4(best["cv_recall_mean"]), _r4(best["cv_recall_std"]),
            [[h["tn"], h["fp"]], [h["fn"], h["tp"]]], MD.params_struct(best["params"]), i == winner,
            sizes["n"], sizes["n"] - sizes["t"], sizes["t"],
        ))
    report = spark.createDataFrame(rows, RESULT_SCHEMA)
    family, _, model, _ = results[winner]
    publish_model(spark, _artifact(spark, data_dir, "relapse_model"), PipelineModel(stages=[encoder, model]), report)
    return report


def _r4(x: float | None) -> float | None:
    """Half-even rounding to 4 places of a driver-side float (a handful of summary values)."""
    if x is None:
        return None
    return round(x * 10_000) / 10_000


def publish_model(spark: SparkSession, store: str, model: PipelineModel, report: DataFrame, top: int = 20) -> int:
    """Publish a fitted encoder and classifier, its evaluation report and its ``top`` importances as one version."""
    encoder, classifier = model.stages
    ranked = sorted(MD.importances(classifier, encoder.feature_names()), key=lambda x: (-x[2], x[0]))[:top]
    importances = spark.createDataFrame([(i + 1, n, v) for i, (_, n, v) in enumerate(ranked)], IMPORTANCE_SCHEMA)

    def write(folder: str) -> None:
        model.write().save(f"{folder}/model")
        write_json_report(report, f"{folder}/evaluation_report")
        write_json_report(importances.withColumn("importance", round_half_even("importance", 4)),
                          f"{folder}/feature_importances")

    return publish(spark, store, write)


def trained_version(spark: SparkSession, data_dir: str) -> str:
    """Folder of the newest published model of the cohort, trained first when there is none."""
    store = _artifact(spark, data_dir, "relapse_model")
    if current(spark, store) is None:
        train_and_evaluate(spark, data_dir)
    return current(spark, store)


def trained_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved encoder + winner."""
    return PipelineModel.load(f"{trained_version(spark, data_dir)}/model")


def model_with_stats(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, Column]:
    """The saved encoder + winner and the figures that its own training reported."""
    folder = trained_version(spark, data_dir)
    report = read_json_report(spark, f"{folder}/evaluation_report", RESULT_SCHEMA)
    return PipelineModel.load(f"{folder}/model"), model_stats(report.where("is_best"))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner's 20 most important encoded features, rank 1 to 20."""
    folder = trained_version(spark, data_dir)
    return read_json_report(spark, f"{folder}/feature_importances", IMPORTANCE_SCHEMA).orderBy("rank")


def publish_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four families' default models to a new store and compare each version with its own report.

    Every version is read back from the store: its reported recall and ROC AUC
    beside those of the reloaded model on the same test rows, its most
    important feature, and whether readers get it by default.
    """
    encoded, encoder = prepared(spark, data_dir)
    train, test, n_features = _train_rows(encoded), _test_rows(encoded), len(encoder.feature_names())
    store = _artifact(spark, data_dir, f"published-{uuid.uuid4().hex}")

    def fit(family: str):
        model = MD.fit(family, presets.DEFAULT_PARAMS[family], train, n_features)
        return family, model, _holdout_metrics(MD.score(model, test))

    fields = "family string, recall double, roc_auc double"
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        for family, model, h in pool.map(fit, presets.TRAINED_FAMILIES):
            report = spark.createDataFrame([(family, h["recall"], h["roc_auc"])], fields)
            publish_model(spark, store, PipelineModel(stages=[encoder, model]), report)

    published = versions(spark, store)
    raw_test = cut_lineage(split_cohort(spark, data_dir).where(F.col("split") == "test"))

    def read_back(item: tuple[int, str]):
        number, folder = item
        report = read_json_report(spark, f"{folder}/evaluation_report", T.StructType.fromDDL(fields)).first()
        h = _holdout_metrics(MD.score(PipelineModel.load(f"{folder}/model"), raw_test))
        top = read_json_report(spark, f"{folder}/feature_importances", IMPORTANCE_SCHEMA).where("rank = 1").first()
        return (number, report.family, report.recall, h["recall"], report.roc_auc, h["roc_auc"], top.feature,
                number == max(published))

    return spark.createDataFrame([read_back(v) for v in published.items()], (
        "version int, family string, reported_recall double, measured_recall double, reported_roc_auc double, "
        "measured_roc_auc double, top_feature string, is_current boolean"))


def scored_with(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows with the pipeline: ``pct`` (unrounded), percentage and Yes/No prediction."""
    out = model.transform(df)
    pct = F.element_at(vector_to_array("probability"), 2) * F.lit(100.0)
    return out.withColumn("_pct", pct).withColumn(
        "probability_percentage", round_half_even(F.col("_pct"), 2)).withColumn(
        "prediction_label", prediction_label(F.col("_pct")))


def score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort record scored with the saved model: Yes/No and a percentage."""
    model = trained_model(spark, data_dir)
    scored = scored_with(model, read_table(spark, data_dir, "patient_cohort"))
    return scored.select("record_id", F.col("prediction_label").alias("prediction"), "probability_percentage")


def scored_risk_mix_by_cancer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cancer type: shares of scored records per risk tier, predicted Yes and observed rate."""
    model = trained_model(spark, data_dir)
    cohort = labelled_cohort(spark, data_dir).where(F.col("Cancer_Type").isNotNull())
    scored = scored_with(model, cohort).withColumn("tier", risk_level(F.col("_pct")))

    def share(cond):
        return round_half_even(F.avg(cond.cast("double")) * F.lit(100.0), 1)

    return scored.groupBy(F.col("Cancer_Type").alias("cancer_type")).agg(
        F.count(F.lit(1)).alias("count"),
        share(F.col("tier") == "High").alias("high_pct"),
        share(F.col("tier") == "Medium").alias("medium_pct"),
        share(F.col("tier") == "Low").alias("low_pct"),
        share(F.col("prediction_label") == "Yes").alias("predicted_yes_pct"),
        round_half_even(F.avg("label") * F.lit(100.0), 1).alias("observed_rate"),
    ).orderBy("cancer_type")


def save_and_load_model(spark: SparkSession, data_dir: str, family: str = "Logistic Regression") -> DataFrame:
    """Fit encoder + classifier, save as one artifact, reload in a new session, score with both."""
    encoded, encoder = prepared(spark, data_dir)
    model = MD.fit_resampled(family, presets.DEFAULT_PARAMS[family], _train_rows(encoded),
                             len(encoder.feature_names()))
    pipeline = PipelineModel(stages=[encoder, model])
    path = _artifact(spark, data_dir, "round_trip_model")
    pipeline.write().overwrite().save(path)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    cohort = read_table(fresh, data_dir, "patient_cohort")
    model_cols = ["features", "rawPrediction", "probability", "prediction", "_pct", "probability_percentage",
                  "prediction_label"]
    before = scored_with(pipeline, cohort).withColumn("score_before", F.col("_pct") / F.lit(100.0)).drop(*model_cols)
    after = scored_with(reloaded, before).withColumn("score_after", F.col("_pct") / F.lit(100.0))
    return after.select("record_id", "score_before", "score_after")
