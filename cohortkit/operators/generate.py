"""Generated cohorts: labelled tables of dependent columns from keyed draws.

A generated cohort is ``spark.range(n)`` followed by layered selects, so it is
spread over as many partitions as asked for and every value depends only on
(seed, cohort, row id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import Draws, additive_probability, finish


def generate_cohort(
    spark: SparkSession,
    n: int,
    cancer_type: str,
    base_rate: float,
    surgeries: Sequence[str],
    *,
    sex: str | None = None,
    seed: int = presets.SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` harmonised rows of one cancer type with the additive relapse label."""
    tag = f"Clinical_Synthetic_{cancer_type}"
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    d = Draws(seed, F.col("id"), prefix=f"{tag}:")
    first = ids.select(
        F.col("id").alias("source_id"),
        finish(d.normal("Age", 62, 12), lo=25.0, hi=90.0, truncate=True).alias("Age"),
        (F.lit(sex) if sex else d.categorical("Sex", ["Male", "Female"])).alias("Sex"),
        d.categorical("Athleticity", ["Low", "Medium", "High"], [0.45, 0.35, 0.20]).alias("Athleticity"),
        finish(d.normal("BMI", 27.5, 5), lo=16.0, hi=45.0, digits=1).alias("BMI"),
        d.categorical("Smoking_Alcohol_History", presets.SMOKING_ORDER, [0.35, 0.30, 0.20, 0.15])
        .alias("Smoking_Alcohol_History"),
        F.lit(cancer_type).alias("Cancer_Type"),
        d.categorical("Tumor_Stage", [1, 2, 3, 4], [0.25, 0.35, 0.25, 0.15]).cast("int").alias("Tumor_Stage"),
        d.categorical("Tumor_Grade", [1, 2, 3], [0.30, 0.45, 0.25]).cast("int").alias("Tumor_Grade"),
        finish(d.gamma("Tumor_Size_cm", 2.5, 2), lo=0.5, hi=15.0, digits=1).alias("Tumor_Size_cm"),
        d.bernoulli("Lymph_Nodes_Involved", 0.35).alias("Lymph_Nodes_Involved"),
        d.categorical("Tumor_Type", ["Malignant", "Benign"], [0.95, 0.05]).alias("Tumor_Type"),
        F.lit("Not Applicable").alias("Hormone_Receptor"),
        d.categorical("Gene_Mutations", ["None", "TP53", "BRCA1/2", "Other"], [0.55, 0.30, 0.0, 0.15])
        .alias("Gene_Mutations"),
        d.categorical("Surgery_Type", list(surgeries)).alias("Surgery_Type"),
        d.bernoulli("Chemotherapy", 0.60).alias("Chemotherapy"),
        d.bernoulli("Radiation_Therapy", 0.45).alias("Radiation_Therapy"),
        d.bernoulli("Hormone_Therapy", 0.15).alias("Hormone_Therapy"),
        d.bernoulli("Immunotherapy", 0.25).alias("Immunotherapy"),
        d.integer("Time_Since_Treatment_Months", 3, 96).alias("Time_Since_Treatment_Months"),
        d.integer("Follow_Up_Visits#extra", 0, 5).alias("_extra_visits"),
        d.bernoulli("Previous_Reoccurrence", 0.12).alias("Previous_Reoccurrence"),
        d.u("Metastasis").alias("_u_met"),
        d.u("Relapse").alias("_u_relapse"),
    )
    second = first.withColumn(
        "Metastasis",
        F.when((F.col("Tumor_Stage") == 4) | (F.col("_u_met") < F.lit(0.08)), "Yes").otherwise("No"),
    ).withColumn(
        "Follow_Up_Visits",
        (F.floor(F.col("Time_Since_Treatment_Months") / F.lit(6)) + F.col("_extra_visits")).cast("int"),
    )
    p = additive_probability(F.lit(float(base_rate)))
    labelled = second.withColumn("Relapse", F.when(F.col("_u_relapse") < p, "Yes").otherwise("No"))
    return labelled.select(*presets.HARMONISED_COLUMNS)


def generate_presets(
    spark: SparkSession,
    rows_per_type: int,
    seed: int = presets.SEED,
) -> dict[str, DataFrame]:
    """The five generated cohorts of the clinical preset, keyed by source tag."""
    out = {}
    for cancer_type, base, surgery in presets.SYNTHETIC_COHORTS:
        sex = "Male" if cancer_type == "Prostate" else None
        out[f"Clinical_Synthetic_{cancer_type}"] = generate_cohort(
            spark, rows_per_type, cancer_type, base, ["None", surgery], sex=sex, seed=seed
        )
    return out


# Raw thyroid source generator: (column, values, weights) in the source's column order.
THYROID_COLUMNS = [
    ("gender", ["F", "M"], [0.78, 0.22]),
    ("smoking", ["Yes", "No"], [0.15, 0.85]),
    ("hx_smoking", ["Yes", "No"], [0.20, 0.80]),
    ("hx_radiothreapy", ["Yes", "No"], [0.10, 0.90]),
    ("thyroid_function", ["Euthyroid", "Clinical Hyperthyroidism", "Clinical Hypothyroidism",
                          "Subclinical Hyperthyroidism", "Subclinical Hypothyroidism"], [0.70, 0.05, 0.10, 0.05, 0.10]),
    ("physical_examination", ["Single nodular goiter-left", "Single nodular goiter-right", "Multinodular goiter",
                              "Normal", "Diffuse goiter"], [0.30, 0.25, 0.25, 0.10, 0.10]),
    ("adenopathy", ["No", "Right", "Left", "Bilateral", "Extensive"], [0.60, 0.15, 0.10, 0.10, 0.05]),
    ("pathology", ["Micropapillary", "Papillary", "Follicular", "Hurthle cell"], [0.35, 0.40, 0.15, 0.10]),
    ("focality", ["Uni-Focal", "Multi-Focal"], [0.55, 0.45]),
    ("risk", ["Low", "Intermediate", "High"], [0.45, 0.35, 0.20]),
    ("t_category", ["T1a", "T1b", "T2", "T3a", "T3b", "T4a", "T4b"], [0.20, 0.20, 0.25, 0.15, 0.10, 0.05, 0.05]),
    ("n_category", ["N0", "N1a", "N1b"], [0.60, 0.25, 0.15]),
    ("m_category", ["M0", "M1"], [0.95, 0.05]),
    ("stage", ["I", "II", "III", "IVA", "IVB"], [0.45, 0.25, 0.15, 0.10, 0.05]),
    ("response", ["Excellent", "Indeterminate", "Structural Incomplete", "Biochemical Incomplete"],
     [0.50, 0.20, 0.15, 0.15]),
]


def generate_thyroid_source(spark: SparkSession, n: int, seed: int = presets.SEED,
                            num_partitions: int | None = None) -> DataFrame:
    """``n`` raw thyroid records with the source's columns and its additive recurrence rule.

    Recurrence probability: .05 + .30 (risk High) + .10 (risk Intermediate)
    + .25 (M1) + .30 (Structural Incomplete) + .20 (Biochemical Incomplete)
    + .10 (node category other than N0), clipped to [0, .95].
    """
    from cohortkit.functions import clip

    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    d = Draws(seed, F.col("id"), prefix="thyroid_source:")
    cols = [F.col("id").alias("intake_id"),
            finish(d.normal("patient_age", 45, 15), truncate=True).alias("_age")]
    cols += [d.categorical(name, values, weights).alias(name) for name, values, weights in THYROID_COLUMNS]
    cols.append(d.u("recurred").alias("_u"))
    df = ids.select(*cols)

    def flag(cond, w):
        return F.when(cond, F.lit(w)).otherwise(F.lit(0.0))

    p = clip(F.lit(0.05) + flag(F.col("risk") == "High", 0.30) + flag(F.col("risk") == "Intermediate", 0.10)
             + flag(F.col("m_category") == "M1", 0.25) + flag(F.col("response") == "Structural Incomplete", 0.30)
             + flag(F.col("response") == "Biochemical Incomplete", 0.20) + flag(F.col("n_category") != "N0", 0.10),
             0.0, 0.95)
    return df.select(
        "intake_id", clip(F.col("_age"), 18, 85).cast("bigint").alias("patient_age"),
        *[name for name, _, _ in THYROID_COLUMNS],
        F.when(F.col("_u") < p, "Yes").otherwise("No").alias("recurred"),
    )
