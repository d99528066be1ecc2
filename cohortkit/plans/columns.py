"""Column-level jobs: each parses, flags, recodes or fills one feature over a whole table.

Every job is a single narrow projection over one scan, so Catalyst prunes
the Parquet read to the columns used and the work splits with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import (
    Draws,
    additive_probability,
    base_rate_by_type,
    binary_label,
    bucket_right_closed,
    clip,
    finish,
    range_lower_flag,
    range_midpoint_int,
    range_midpoint_scaled,
    threshold_band,
    token_flag,
)
from cohortkit.operators.harmonise import fill_missing_size, thyroid_flags, thyroid_radiotherapy, thyroid_stage_code
from cohortkit.session import read_table

AGE_EDGES = [20, 30, 40, 50, 60, 70, 80, 90]


def age_band_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer midpoint of banded ages ('40-49' -> 44); malformed or missing -> 50."""
    df = read_table(spark, data_dir, "breast_bands")
    return df.select("intake_id", "age", range_midpoint_int("age", 50).alias("age_midpoint"))


def size_band_midpoint_cm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centimetre midpoint of millimetre size bands ('30-34' -> 3.2); otherwise 2.5."""
    df = read_table(spark, data_dir, "breast_bands")
    return df.select("intake_id", "tumor_size", range_midpoint_scaled("tumor_size", 10, 2.5).alias("size_cm"))


def node_band_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Yes' when a node-count band's lower bound is above zero."""
    df = read_table(spark, data_dir, "breast_bands")
    return df.select("intake_id", "inv_nodes", range_lower_flag("inv_nodes").alias("nodes_flag"))


def clip_malignancy_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malignancy degree clamped to the grade range 1..3; missing stays missing."""
    df = read_table(spark, data_dir, "breast_bands")
    return df.select("intake_id", "deg_malig", clip(F.col("deg_malig"), 1, 3).cast("int").alias("grade"))


def thyroid_token_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex, metastasis, lymph-node, relapse and radiation flags from thyroid tokens."""
    df = read_table(spark, data_dir, "thyroid_records")
    flags = thyroid_flags(df)
    return df.select("intake_id", *[flags[k].alias(k) for k in
                                    ["sex", "metastasis", "lymph_nodes", "relapse", "radiation"]])


def thyroid_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roman-numeral thyroid stage recoded to an integer tumour stage."""
    df = read_table(spark, data_dir, "thyroid_records")
    return df.select("intake_id", "stage", thyroid_stage_code(df).cast("int").alias("stage_code"))


def radius_grade_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade from worst cell radius (>20 -> 3, >15 -> 2, else 1) and a node flag."""
    df = read_table(spark, data_dir, "cell_measures")
    return df.select(
        "id", "worst_radius", "lymph_node_status",
        threshold_band("worst_radius", [(20, 3), (15, 2)], 1).cast("int").alias("grade"),
        threshold_band("lymph_node_status", [(0, "Yes")], "No").alias("nodes_flag"),
    )


def resolve_radiotherapy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radiotherapy history under either header spelling, as a Yes/No flag."""
    df = read_table(spark, data_dir, "thyroid_records")
    raw = thyroid_radiotherapy(df)
    return df.select(
        "intake_id", raw.alias("radiotherapy_raw"),
        token_flag(raw, ["yes"], fold_case=True).alias("radiation"),
    )


def age_group_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed ten-year age buckets '20-29' .. '80-89'; other ages unbucketed."""
    df = read_table(spark, data_dir, "patient_cohort")
    return df.select("record_id", "Age", bucket_right_closed("Age", AGE_EDGES).alias("age_group"))


def relapse_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 features with a 0/1 training label; the source tag is dropped."""
    df = read_table(spark, data_dir, "patient_cohort")
    return df.select("record_id", *presets.FEATURES, binary_label(presets.LABEL).alias("label"))


def _cohort_draws(seed: int) -> Draws:
    return Draws(seed, F.col("record_id"))


def draw_categorical_fill(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """Smoking level drawn per record with the generated-cohort weights."""
    d = _cohort_draws(seed)
    df = read_table(spark, data_dir, "patient_cohort")
    return df.select(
        "record_id",
        d.categorical("Smoking_Alcohol_History", presets.SMOKING_ORDER, [0.35, 0.30, 0.20, 0.15])
        .alias("smoking_draw"),
    )


def draw_uniform_int(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """Months since treatment drawn uniformly from 3..95 per record."""
    d = _cohort_draws(seed)
    df = read_table(spark, data_dir, "patient_cohort")
    return df.select("record_id", d.integer("Time_Since_Treatment_Months", 3, 96).alias("months_draw"))


def draw_normal_fill(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """BMI drawn from normal(27.5, 5), clipped to 16..45, one decimal."""
    d = _cohort_draws(seed)
    df = read_table(spark, data_dir, "patient_cohort")
    return df.select("record_id", finish(d.normal("BMI", 27.5, 5), lo=16.0, hi=45.0, digits=1).alias("bmi_draw"))


def draw_gamma_fill(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """Tumour size drawn from gamma(2.5, 2), clipped to 0.5..15, one decimal."""
    d = _cohort_draws(seed)
    df = read_table(spark, data_dir, "patient_cohort")
    return df.select(
        "record_id", finish(d.gamma("Tumor_Size_cm", 2.5, 2), lo=0.5, hi=15.0, digits=1).alias("size_draw")
    )


def fill_missing_tumor_size(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """Measured tumour sizes kept (one decimal); missing ones drawn from gamma(2, 2)."""
    df = read_table(spark, data_dir, "cell_measures")
    from cohortkit.operators.harmonise import content_key

    d = Draws(seed, F.col("id"), content_key(df), prefix="WPBC:")
    return df.select("id", "tumor_size", fill_missing_size(F.col("tumor_size"), d).alias("size_filled"))


def additive_risk_label(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """Rule-weighted relapse probability per record and a Yes/No label drawn from it."""
    df = read_table(spark, data_dir, "patient_cohort")
    d = _cohort_draws(seed)
    p = additive_probability(base_rate_by_type())
    return df.select("record_id", p.alias("probability"),
                     d.bernoulli_col("Relapse", p).alias("drawn_label"))
