"""Cohort reports: counts, outcome rates by segment, crosstabs and model summaries.

Each report is one aggregation over a pruned scan: partial aggregates are
computed map-side, so the shuffle carries one row per group and partition,
never the raw rows.  Group keys are low-cardinality (cancer types, stages,
levels, buckets), so even a key holding a third of all rows costs one
partial row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit import presets
from cohortkit.functions import (
    binary_label,
    bucket_labels,
    bucket_right_closed,
    family_rank,
    ordered_position,
    risk_factor_hits,
    round_half_even,
)
from cohortkit.functions.risk import RISK_FACTOR_NAMES
from cohortkit.session import cut_lineage


def rate(label: Column | str = "label") -> Column:
    """mean(label) × 100 rounded half-even to one place."""
    c = F.col(label) if isinstance(label, str) else label
    return round_half_even(F.avg(c) * F.lit(100.0), 1)


def with_label(df: DataFrame, label: str = presets.LABEL, positive: str = "Yes") -> DataFrame:
    return df.withColumn("label", binary_label(label, positive))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequencies of several columns in one scan: (column_name, value, count).

    Sorted by column in the given order, then count descending, value ascending.
    """
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("kv")
    ).select("kv.*").where(F.col("value").isNotNull())
    counted = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy(ordered_position("column_name", cols), F.desc("count"), "value")


def label_column_of(columns: Sequence[str], patterns: Sequence[str] = ("recur", "relapse")) -> str | None:
    """First column whose name contains one of ``patterns``, ignoring case."""
    for c in columns:
        if any(p in c.lower() for p in patterns):
            return c
    return None


def profile_source(df: DataFrame, name: str) -> DataFrame:
    """Rows, columns, detected label column and its value counts (null as a value)."""
    label = label_column_of(df.columns)
    ncols = len(df.columns)
    count_type = T.ArrayType(T.StructType([
        T.StructField("value", T.StringType()), T.StructField("count", T.LongType())]))
    if label is None:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), "rows", F.lit(ncols).alias("columns"),
            F.lit(None).cast("string").alias("label_column"),
            F.array().cast(count_type).alias("label_counts"),
        )
    per_value = df.groupBy(F.col(label).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    ordered = F.sort_array(F.collect_list(
        F.struct((-F.col("count")).alias("k1"), F.col("value").isNull().alias("k2"),
                 F.col("value").alias("value"), F.col("count").alias("count"))))
    return per_value.agg(
        F.sum("count").alias("rows"),
        F.transform(ordered, lambda s: F.struct(s["value"].alias("value"), s["count"].alias("count")))
        .alias("label_counts"),
    ).select(
        F.lit(name).alias("source"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.lit(ncols).alias("columns"), F.lit(label).alias("label_column"),
        F.col("label_counts").cast(count_type).alias("label_counts"),
    )


def rate_by_category(df: DataFrame, col: str, out: str) -> DataFrame:
    """(out, relapse_rate, count) per non-null value, sorted by value."""
    return (
        with_label(df).where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(out))
        .agg(rate().alias("relapse_rate"), F.count(F.lit(1)).alias("count"))
        .orderBy(out)
    )


def rate_by_source(df: DataFrame, real_sources: Sequence[str] = presets.REAL_SOURCES) -> DataFrame:
    return rate_by_category(df, presets.SOURCE_TAG, "data_source").select(
        "data_source", F.col("data_source").isin(list(real_sources)).alias("is_real"), "relapse_rate", "count"
    ).orderBy("data_source")


AGE_EDGES = [20, 30, 40, 50, 60, 70, 80, 90]


def bucket_crosstab(df: DataFrame, col: str = "Age", edges: Sequence[int] = AGE_EDGES) -> DataFrame:
    """(age_group, no_relapse, relapse) for every bucket in order, empty ones as 0."""
    counts = (
        df.select(bucket_right_closed(col, edges).alias("age_group"), F.col(presets.LABEL).alias("r"))
        .where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count_if(F.col("r") == "No").alias("no_relapse"), F.count_if(F.col("r") == "Yes").alias("relapse"))
    )
    return _all_buckets(counts, edges)


def _all_buckets(counts: DataFrame, edges: Sequence[int]) -> DataFrame:
    """Counts for every bucket in order, empty ones as 0."""
    spark, labels = counts.sparkSession, bucket_labels(edges)
    buckets = spark.createDataFrame([(i, b) for i, b in enumerate(labels)], "pos int, age_group string")
    return (
        buckets.join(counts, "age_group", "left")
        .select("pos", "age_group",
                F.coalesce("no_relapse", F.lit(0)).cast("bigint").alias("no_relapse"),
                F.coalesce("relapse", F.lit(0)).cast("bigint").alias("relapse"))
        .orderBy("pos").drop("pos")
    )


def rate_by_stage(df: DataFrame) -> DataFrame:
    """('Stage N', relapse_rate) in ascending stage order."""
    return (
        with_label(df).where(F.col("Tumor_Stage").isNotNull())
        .groupBy(F.col("Tumor_Stage").alias("stage")).agg(rate().alias("relapse_rate")).transform(_named_stages)
    )


def _named_stages(rates: DataFrame) -> DataFrame:
    """Stage numbers in order, written as 'Stage N'."""
    return rates.orderBy("stage").withColumn("stage", F.concat(F.lit("Stage "), F.col("stage").cast("string")))


def treatment_impact(df: DataFrame, flags: Sequence[str] = presets.THERAPIES) -> DataFrame:
    """(treatment, with_treatment, without_treatment) for each flag, in one pass.

    An arm with no rows averages over nothing and gives NULL, never NaN.
    """
    labelled = with_label(df)
    aggs = []
    for f in flags:
        aggs.append(rate(F.when(F.col(f) == "Yes", F.col("label"))).alias(f"{f}__with"))
        aggs.append(rate(F.when(F.col(f) == "No", F.col("label"))).alias(f"{f}__without"))
    return _arms_as_rows(labelled.agg(*aggs), flags)


def _arms_as_rows(one: DataFrame, flags: Sequence[str]) -> DataFrame:
    """A row for each flag from one row with a column for each flag and arm."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.replace("_", " ")).alias("treatment"),
                 F.col(f"{f}__with").alias("with_treatment"), F.col(f"{f}__without").alias("without_treatment"))
        for i, f in enumerate(flags)
    ]))
    return one.select(rows.alias("t")).select("t.*").orderBy("pos").drop("pos")


def rate_by_ordered_level(df: DataFrame, col: str, order: Sequence[str], out: str = "level") -> DataFrame:
    """(level, relapse_rate) for listed levels that occur, in the listed order."""
    return (
        with_label(df).where(F.col(col).isin(list(order)))
        .groupBy(F.col(col).alias(out)).agg(rate().alias("relapse_rate"))
        .orderBy(ordered_position(out, order))
    )


def severity_bands(rates: DataFrame, chart: str, segment_col: str, cuts: tuple[float, float]) -> DataFrame:
    high, elevated = cuts
    r = F.col("relapse_rate")
    return rates.select(
        F.lit(chart).alias("chart"), F.col(segment_col).alias("segment"), "relapse_rate",
        F.when(r > high, "high").when(r > elevated, "elevated").otherwise("normal").alias("band"),
    )


def risk_factor_prevalence(df: DataFrame, by: str = "Cancer_Type", out: str = "cancer_type") -> DataFrame:
    """Per group (cancer type by default) and risk-factor rule: firing rows, share and relapse rate.

    One aggregation computes all rules at once; the result is unpivoted into
    rows afterwards, so the input is scanned and shuffled once.
    """
    hits = with_label(df).where(F.col(by).isNotNull()).select(
        F.col(by).alias("_group"), "label", risk_factor_hits().alias("hits"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in RISK_FACTOR_NAMES:
        fired = F.array_contains("hits", name)
        aggs.append(F.count_if(fired).alias(f"{name}__rows"))
        aggs.append(F.avg(F.when(fired, F.col("label"))).alias(f"{name}__rate"))
    per_type = hits.groupBy("_group").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("factor"),
                 F.col(f"{name}__rows").alias("rows"), F.col(f"{name}__rate").alias("avg_label"))
        for i, name in enumerate(RISK_FACTOR_NAMES)
    ]))
    return (
        per_type.select("_group", "n", rows.alias("f")).select("_group", "n", "f.*")
        .where(F.col("rows") > 0)
        .select(
            F.col("_group").alias(out), "factor", F.col("rows").cast("bigint").alias("rows"),
            round_half_even(F.col("rows") / F.col("n") * F.lit(100.0), 1).alias("share"),
            round_half_even(F.col("avg_label") * F.lit(100.0), 1).alias("relapse_rate"),
            "pos",
        )
        .orderBy(out, "pos").drop("pos")
    )


def dashboard_sections(df: DataFrame, evaluations: DataFrame) -> dict[str, DataFrame]:
    """All cohort reports of the dashboard from one scan and one aggregation.

    Every grouping the reports need is a grouping set of the same aggregation.
    Its result, a few dozen rows, is stored, and each report picks its rows.
    """
    by = {"cancer_type": F.col("Cancer_Type"), "age_group": bucket_right_closed("Age", AGE_EDGES),
          "stage": F.col("Tumor_Stage"), "level": F.col("Smoking_Alcohol_History")}
    arms = {f"{f}__{arm}": F.when(F.col(f) == value, F.col("label")) for f in presets.THERAPIES
            for arm, value in (("with", "Yes"), ("without", "No"))}
    rows = with_label(df).select(
        *[c.alias(n) for n, c in by.items()], *[c.alias(n) for n, c in arms.items()], "label", "Age",
        F.col(presets.LABEL).alias("outcome"), F.col(presets.SOURCE_TAG).isin(presets.REAL_SOURCES).cast("double").alias("real"))
    grouped = rows.groupingSets([*[[F.col(c)] for c in by], []], *by).agg(
        F.grouping_id().alias("set"), F.count(F.lit(1)).alias("count"), rate().alias("relapse_rate"),
        F.count_if(F.col("outcome") == "No").alias("no_relapse"), F.count_if(F.col("outcome") == "Yes").alias("relapse"),
        F.avg("real").alias("real"), F.avg("Age").alias("age"), *[rate(c).alias(c) for c in arms])
    grouped = cut_lineage(grouped.coalesce(1))

    def of(name: str) -> DataFrame:
        # The set's number has a bit for each column that is not grouped by, the first column's bit being the highest.
        absent = sum(1 << (len(by) - 1 - i) for i, c in enumerate(by) if c != name)
        return grouped.where(F.col("set") == absent)

    types = of("cancer_type").where(F.col("cancer_type").isNotNull())
    total = of("").crossJoin(types.agg(F.count(F.lit(1)).alias("cancer_types")))
    return {
        "relapse_by_cancer_type": types.select("cancer_type", "relapse_rate", "count").orderBy("cancer_type"),
        "age_group_crosstab": _all_buckets(of("age_group").select("age_group", "no_relapse", "relapse"), AGE_EDGES),
        "relapse_by_stage": _named_stages(of("stage").where(F.col("stage").isNotNull()).select("stage", "relapse_rate")),
        "treatment_impact": _arms_as_rows(of(""), presets.THERAPIES),
        "relapse_by_smoking": of("level").where(F.col("level").isin(presets.SMOKING_ORDER)).select("level", "relapse_rate")
        .orderBy(ordered_position("level", presets.SMOKING_ORDER)),
        "summary": _summary(total.select(F.col("count").alias("total_records"), F.col("relapse").alias("relapse_count"),
                                         "cancer_types", F.col("real").alias("_real"), F.col("age").alias("_age")), evaluations),
    }


# ---- model reports -------------------------------------------------------------------------

def winners(evaluations: DataFrame, metric: str = "recall", order: Sequence[str] = presets.FAMILY_ORDER) -> DataFrame:
    """(run_id, best_model, best_recall, family_count): highest metric, ties to the earlier family; a null is lowest."""
    key = F.struct(F.col(metric).isNull().alias("missing"), (-F.col(metric)).alias("m"), family_rank("model", order).alias("f"), F.col("model").alias("n"))
    return evaluations.groupBy("run_id").agg(
        F.min_by("model", key).alias("best_model"),
        F.min_by(metric, key).alias("best_recall"),
        F.count_distinct("model").alias("family_count"),
    )


def latest_run(evaluations: DataFrame) -> DataFrame:
    """Rows of the highest run_id."""
    top = evaluations.agg(F.max("run_id").alias("run_id"))
    return evaluations.join(top, "run_id", "left_semi")


def model_comparison(evaluations: DataFrame, order: Sequence[str] = presets.FAMILY_ORDER) -> DataFrame:
    """Latest run's families with five holdout metrics × 100 (NULL -> 0)."""
    def pct(c: str) -> Column:
        return F.coalesce(F.col(c) * F.lit(100.0), F.lit(0.0))

    return latest_run(evaluations).select(
        "model", pct("accuracy").alias("accuracy"), pct("recall").alias("recall"),
        pct("precision").alias("precision"), pct("f1_score").alias("f1"), pct("roc_auc").alias("roc_auc"),
        family_rank("model", order).alias("_rank"),
    ).orderBy("_rank", "model").drop("_rank")


def latest_winner(evaluations: DataFrame) -> DataFrame:
    """One row (run_id, best_model, best_recall) for the highest run, or no row."""
    return winners(latest_run(evaluations))


def ranked_importances(weights: DataFrame, winner: DataFrame, k: int) -> DataFrame:
    """The winner's top-k features of its run: importance desc, feature asc; ranks 1..k."""
    from pyspark.sql import Window

    rows = weights.join(
        winner.select("run_id", F.col("best_model").alias("model")), ["run_id", "model"], "left_semi")
    w = Window.partitionBy("run_id", "model").orderBy(F.desc("importance"), F.asc("feature"))
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_features(evaluations: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """(rank, feature, importance, percent, display_name) of the latest winner."""
    ranked = ranked_importances(weights, latest_winner(evaluations), k)
    name = F.col("feature")
    display = F.when(F.length(name) > 22, F.concat(F.substring(name, 1, 20), F.lit("…"))).otherwise(name)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "feature", "importance",
        round_half_even(F.col("importance") * F.lit(100.0), 1).alias("percent"),
        display.alias("display_name"),
    ).orderBy("rank")


METRIC_FIELDS = ["accuracy", "recall", "precision", "f1_score", "roc_auc", "cv_recall_mean", "cv_recall_std"]


def model_info(evaluations: DataFrame, weights: DataFrame, k: int = 20,
               order: Sequence[str] = presets.FAMILY_ORDER) -> DataFrame:
    """One record: winner, every family's stored metrics, dataset size, top-k importances."""
    latest = latest_run(evaluations)
    winner = winners(latest)
    metrics = latest.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct(
            family_rank("model", order).alias("_r"), F.col("model").alias("_n"),
            F.struct(F.col("model"), *[F.col(m) for m in METRIC_FIELDS]).alias("m"),
        ))).alias("ms"),
        F.max("dataset_size").alias("dataset_size"),
    ).select("run_id", F.transform("ms", lambda s: s["m"]).alias("metrics"), "dataset_size")
    top = ranked_importances(weights, winner, k).groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "feature", "importance"))).alias("fi"))
    return (
        winner.join(metrics, "run_id").join(top, "run_id", "left")
        .select(
            F.col("best_model").alias("model_name"), "metrics", F.col("dataset_size").cast("bigint"),
            F.coalesce(
                F.transform("fi", lambda s: F.struct(s["feature"].alias("feature"), s["importance"].alias("importance"))),
                F.array().cast("array<struct<feature:string,importance:double>>"),
            ).alias("feature_importances"),
        )
    )


def cohort_summary(cohort: DataFrame, evaluations: DataFrame,
                   real_sources: Sequence[str] = presets.REAL_SOURCES) -> DataFrame:
    """One row of headline figures; the best model comes from the latest run."""
    stats = cohort.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col(presets.LABEL) == "Yes").alias("relapse_count"),
        F.count_distinct("Cancer_Type").alias("cancer_types"),
        F.avg(F.col(presets.SOURCE_TAG).isin(list(real_sources)).cast("double")).alias("_real"),
        F.avg("Age").alias("_age"),
    )
    return _summary(stats, evaluations)


def _summary(stats: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Finish the cohort's figures and add the best model."""
    spark: SparkSession = stats.sparkSession
    best = latest_winner(evaluations).select("best_model")
    unknown = spark.createDataFrame([("Unknown",)], "best_model string")
    best_or_unknown = best.unionByName(unknown).agg(
        F.coalesce(F.max(F.when(F.col("best_model") != "Unknown", F.col("best_model"))), F.lit("Unknown"))
        .alias("best_model"))
    return stats.crossJoin(best_or_unknown).select(
        "total_records", "relapse_count",
        (F.col("total_records") - F.col("relapse_count")).alias("no_relapse_count"),
        "cancer_types",
        round_half_even(F.col("_real") * F.lit(100.0), 1).alias("real_data_pct"),
        round_half_even(F.col("_age"), 1).alias("avg_age"),
        "best_model",
    )


def recall_trend(evaluations: DataFrame, order: Sequence[str] = presets.FAMILY_ORDER) -> DataFrame:
    """Each family's recall per run with the change from its previous run and the run's winner."""
    from pyspark.sql import Window

    w = Window.partitionBy("model").orderBy("run_id")
    win = winners(evaluations).select("run_id", F.col("best_model").alias("model"), F.lit(True).alias("_w"))
    return (
        evaluations.select("model", "run_id", "trained_at", "recall")
        .withColumn("previous_recall", F.lag("recall").over(w))
        .withColumn("change", F.col("recall") - F.col("previous_recall"))
        .join(win, ["run_id", "model"], "left")
        .select("model", "run_id", "trained_at", "recall", "previous_recall", "change",
                F.coalesce("_w", F.lit(False)).alias("is_winner"),
                family_rank("model", order).alias("_r"))
        .orderBy("_r", "model", "run_id").drop("_r")
    )
