"""Audits of logged model scores: thresholds, patient groups, and the records each run was scored on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import bucket_right_closed, nan_to_null
from cohortkit.operators.metrics import safe_div
from cohortkit.operators.reports import AGE_EDGES
from cohortkit.plans.evaluation import KEYS, evaluation_records, holdout_rows
from cohortkit.session import read_table

# The doubles nearest to 0.05, 0.10, ..., 0.95.
THRESHOLDS = [i / 20 for i in range(1, 20)]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision and share flagged Yes per run, model and probability threshold.

    A holdout row is flagged when its score is above the threshold.  Rows are
    counted by the number of thresholds below their score, so one aggregation
    serves all thresholds.
    """
    score = F.col("score")
    passed = F.when(F.isnan(score), F.lit(0)).otherwise(
        sum((score > F.lit(t)).cast("int") for t in THRESHOLDS))
    counts = holdout_rows(spark, data_dir).groupBy(*KEYS, passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("actual").alias("positives"))
    steps = F.posexplode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("step", "threshold")
    flagged = F.col("passed") > F.col("step")
    sweep = counts.select("*", steps).groupBy(*KEYS, "threshold").agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives"),
        F.sum(F.when(flagged, F.col("rows")).otherwise(0)).alias("flagged"),
        F.sum(F.when(flagged, F.col("positives")).otherwise(0)).alias("found"))
    return sweep.select(
        *KEYS, "threshold", safe_div(F.col("found"), F.col("positives")).alias("recall"),
        safe_div(F.col("found"), F.col("flagged")).alias("precision"),
        safe_div(F.col("flagged"), F.col("rows")).alias("flagged_share"),
    ).orderBy(*KEYS, "threshold")


def recall_by_patient_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout recall and false-alarm rate per run, model and patient group.

    Groups are the levels of sex, cancer type, age group and origin (real or
    generated record); ``recall_gap`` is the distance from the model's recall
    over all its holdout rows.  Rates without rows to divide by are null.
    """
    hold = holdout_rows(spark, data_dir).select(*KEYS, "record_id", "actual", "predicted")
    origin = F.when(F.col(presets.SOURCE_TAG).isin(presets.REAL_SOURCES), "real").otherwise("generated")
    groups = {"Sex": F.col("Sex"), "Cancer_Type": F.col("Cancer_Type"),
              "age_group": bucket_right_closed("Age", AGE_EDGES), "origin": origin}
    patients = read_table(spark, data_dir, "patient_cohort").select("record_id", F.array(*[
        F.struct(F.lit(name).alias("attribute"), level.alias("level")) for name, level in groups.items()
    ]).alias("groups")).dropDuplicates(["record_id"])

    def share_flagged(actual: int) -> Column:
        return F.avg(F.when(F.col("actual") == actual, F.col("predicted")))

    overall = hold.groupBy(*KEYS).agg(share_flagged(1).alias("overall"))
    levels = hold.join(patients, "record_id").select(*KEYS, "actual", "predicted", F.inline("groups"))
    return levels.where(F.col("level").isNotNull()).groupBy(*KEYS, "attribute", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("actual") == 1).alias("positives"),
        share_flagged(1).alias("recall"), share_flagged(0).alias("false_alarm_rate"),
    ).join(overall, KEYS).withColumn("recall_gap", F.col("recall") - F.col("overall")).drop("overall")


def cohort_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and category shares of the records each run scored, against the whole cohort.

    One row per run, feature and level: level 'mean' for numeric features, and
    each value the cohort holds for categorical ones.  A record counts once.
    """
    entries = [F.struct(F.lit(c).alias("feature"), F.lit("mean").alias("level"),
                        nan_to_null(F.col(c).cast("double")).alias("x")) for c in presets.NUMERIC_FEATURES]
    entries += [F.struct(F.lit(c).alias("feature"), F.col(c).alias("level"), F.lit(None).cast("double").alias("x"))
                for c in presets.CATEGORICAL_FEATURES]
    patients = read_table(spark, data_dir, "patient_cohort").select(
        "record_id", F.array(*entries).alias("entries")).dropDuplicates(["record_id"])
    scored = read_table(spark, data_dir, "holdout_scores").select("run_id", "record_id").distinct().join(
        patients, "record_id")

    def profile(records: DataFrame, keys: list[str], name: str) -> DataFrame:
        """The mean or share of every (feature, level); each record has one entry of each feature."""
        counts = records.select(*keys, F.inline("entries")).groupBy(*keys, "feature", "level").agg(
            F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"))
        sizes = counts.groupBy(*keys, "feature").agg(F.sum("n").alias("all"))
        counts = counts.where(F.col("level").isNotNull()).join(sizes, [*keys, "feature"])
        value = F.when(F.col("feature").isin(presets.NUMERIC_FEATURES), F.col("mean")).otherwise(
            F.col("n") / F.col("all"))
        return counts.select(*keys, "feature", "level", value.alias(name))

    whole = profile(patients, [], "cohort_value")
    of_run = profile(scored, ["run_id"], "run_value")
    features = F.explode(F.array(*[F.lit(c) for c in presets.NUMERIC_FEATURES + presets.CATEGORICAL_FEATURES]))
    runs = scored.select("run_id").distinct().select("run_id", features.alias("feature"))
    absent = F.when(~F.col("feature").isin(presets.NUMERIC_FEATURES), F.lit(0.0))
    return runs.join(whole, "feature").join(of_run, ["run_id", "feature", "level"], "left").select(
        "run_id", "feature", "level", F.coalesce("run_value", absent).alias("run_value"), "cohort_value",
    ).withColumn("shift", F.col("run_value") - F.col("cohort_value"))


def _even_split_odds(a: int, b: int) -> float:
    """Probability that ``a + b`` tosses of a fair coin split at least as unevenly as ``a`` and ``b``."""
    n, few = a + b, min(a, b)
    if a == b:
        return 1.0
    largest = math.exp(math.lgamma(n + 1) - math.lgamma(few + 1) - math.lgamma(n - few + 1) - n * math.log(2))
    term = total = 1.0
    for i in range(few, 0, -1):  # less even splits, until they add nothing
        term *= i / (n - i + 1)
        total += term
        if term < total * 1e-17:
            break
    return min(1.0, 2 * largest * total)


def winner_lead_by_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a run's winner finds more relapses than each other model, or may lead by chance.

    Both models are compared on the relapsed records that both scored; only
    records on which they disagree say which one is better.
    """
    rows = holdout_rows(spark, data_dir)
    best = evaluation_records(spark, data_dir).where("is_best").select("run_id", F.col("model").alias("winner"))
    models = rows.select("run_id", "model").distinct().join(best, "run_id").where(F.col("model") != F.col("winner"))
    found = rows.where("actual = 1").select("run_id", "model", "record_id", (F.col("predicted") == 1).alias("found")).distinct()
    won = found.join(F.broadcast(best), "run_id").where(F.col("model") == F.col("winner")).select(
        "run_id", "record_id", F.col("found").alias("won"))
    own, other = F.col("won") & ~F.col("found"), ~F.col("won") & F.col("found")
    counts = found.join(won, ["run_id", "record_id"]).groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(own).alias("only_winner"), F.count_if(other).alias("only_other"))
    odds = F.udf(lambda a, b: _even_split_odds(a, b), "double")  # a few rows per run
    return models.join(counts, ["run_id", "model"], "left").na.fill(0).select(
        "run_id", "winner", F.col("model").alias("other_model"), "compared", "only_winner", "only_other",
        odds("only_winner", "only_other").alias("p_value"))
