"""Dashboard jobs over the harmonised cohort and the stored model reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit import presets
from cohortkit.operators import reports as R
from cohortkit.session import read_table

def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_cohort")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cancer type, source tag and relapse value, largest first, in one scan."""
    return R.value_counts(cohort(spark, data_dir), ["Cancer_Type", presets.SOURCE_TAG, presets.LABEL])


def relapse_rate_by_cancer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relapse rate (%) and record count per cancer type."""
    return R.rate_by_category(cohort(spark, data_dir), "Cancer_Type", "cancer_type")


def relapse_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relapse rate (%) and record count per source tag, real sources marked."""
    return R.rate_by_source(cohort(spark, data_dir))


def age_group_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per ten-year age bucket and outcome, all seven buckets."""
    return R.bucket_crosstab(cohort(spark, data_dir))


def relapse_rate_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relapse rate (%) per tumour stage."""
    return R.rate_by_stage(cohort(spark, data_dir))


def treatment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relapse rates with and without each of the four therapies."""
    return R.treatment_impact(cohort(spark, data_dir))


def relapse_rate_by_smoking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relapse rate (%) per smoking and alcohol level, in level order."""
    return R.rate_by_ordered_level(cohort(spark, data_dir), "Smoking_Alcohol_History", presets.SMOKING_ORDER)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of cohort sizes, outcome counts, real-source share, mean age and best model."""
    return R.cohort_summary(cohort(spark, data_dir), read_table(spark, data_dir, "model_evaluations"))


def rate_severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and smoking relapse rates banded into normal, elevated and high."""
    df = cohort(spark, data_dir).select("Tumor_Stage", "Smoking_Alcohol_History", presets.LABEL)
    stage = R.severity_bands(R.rate_by_stage(df), "stage", "stage", presets.SEVERITY_CUTS["stage"])
    smoking = R.severity_bands(
        R.rate_by_ordered_level(df, "Smoking_Alcohol_History", presets.SMOKING_ORDER),
        "smoking", "level", presets.SEVERITY_CUTS["smoking"])
    return stage.union(smoking)


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based risk-factor messages of every cohort record."""
    from cohortkit.functions import risk_factor_messages

    return cohort(spark, data_dir).select("record_id", risk_factor_messages().alias("risk_factors"))


def risk_factor_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each risk-factor rule fires per cancer type and the relapse rate there."""
    return R.risk_factor_prevalence(cohort(spark, data_dir))


def risk_factor_prevalence_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each risk-factor rule fires per source tag, real and generated cohorts side by side."""
    return R.risk_factor_prevalence(cohort(spark, data_dir), presets.SOURCE_TAG, "data_source")


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard bundle as one table of (section, position, payload as JSON).

    Sections: rates by type, age crosstab, rates by stage, treatment impact,
    rates by smoking, model comparison, top features and the summary.  All
    sections on the cohort come from one scan of it.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import Window

    from cohortkit.plans import evaluation as E

    sections = R.dashboard_sections(cohort(spark, data_dir), read_table(spark, data_dir, "model_evaluations"))
    summary = sections.pop("summary")
    sections |= {"model_comparison": E.model_comparison(spark, data_dir), "top_features": E.top_features(spark, data_dir),
                 "summary": summary}
    out = None
    for i, (name, df) in enumerate(sections.items()):
        # Sections are small and already sorted; the position keeps that order.
        ordered = df.withColumn("_o", F.monotonically_increasing_id())
        part = ordered.select(
            F.lit(i).alias("section_order"), F.lit(name).alias("section"),
            F.row_number().over(Window.orderBy("_o")).alias("position"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("payload"),
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("section_order", "position").drop("section_order")
