"""Harmonisation: map each raw clinical source onto the cohort schema.

Each harmoniser is one ``select`` of column expressions: features derived from
the source, constants, and keyed draws for the columns the source lacks.  The
plan is narrow (no shuffle), so harmonising a source costs one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import (
    Draws,
    band_bounds,
    clip,
    finish,
    nan_to_null,
    range_midpoint_int,
    range_midpoint_scaled,
    recode,
    round_half_even,
    strip,
    threshold_band,
    token_flag,
)

BREAST_TAG, CELL_TAG, THYROID_TAG = presets.REAL_SOURCES


def resolve_column(df: DataFrame, names: Sequence[str], default=None) -> Column:
    """The first of ``names`` present in the schema, else a constant.

    Decided from the schema while planning, never from values: a NULL in the
    chosen column does not fall back to another spelling.
    """
    present = set(df.columns)
    for name in names:
        if name in present:
            return F.col(name)
    return F.lit(default)


def content_key(df: DataFrame) -> Column:
    """Hash of every column: a draw key for sources whose ids repeat with other values."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def _cohort_select(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    cols = [values["source_id"].cast("bigint").alias("source_id")]
    for name in presets.FEATURES + [presets.LABEL]:
        cols.append(values[name].cast(presets.feature_type(name)).alias(name))
    return df.select(*cols)


def _yes_if(cond: Column) -> Column:
    return F.when(cond, F.lit("Yes")).otherwise(F.lit("No"))


def nodes_from_band(c: str) -> Column:
    """'Yes' when the node band parses as two integers and its lower bound is above 0."""
    parsed, lo, _ = band_bounds(c)
    return F.when(parsed & (lo > 0), F.lit("Yes")).otherwise(F.lit("No"))


def harmonise_breast_bands(raw: DataFrame, seed: int = presets.SEED) -> DataFrame:
    """Banded breast-cancer records -> cohort rows (source_id = intake_id)."""
    d = Draws(seed, F.col("intake_id"), prefix=f"{BREAST_TAG}:")
    grade = F.coalesce(clip(F.col("deg_malig"), 1, 3), F.lit(2))
    return _cohort_select(raw, {
        "source_id": F.col("intake_id"),
        "Age": range_midpoint_int("age", 50),
        "Sex": F.lit("Female"),
        "Athleticity": d.categorical("Athleticity", ["Low", "Medium", "High"], [0.4, 0.4, 0.2]),
        "BMI": finish(d.normal("BMI", 27, 5), digits=1),
        "Smoking_Alcohol_History": d.categorical(
            "Smoking_Alcohol_History", presets.SMOKING_ORDER, [0.5, 0.3, 0.15, 0.05]),
        "Cancer_Type": F.lit("Breast"),
        "Tumor_Stage": d.categorical("Tumor_Stage", [1, 2, 3, 4], [0.35, 0.45, 0.15, 0.05]),
        "Tumor_Grade": grade,
        "Tumor_Size_cm": range_midpoint_scaled("tumor_size", 10, 2.5),
        "Lymph_Nodes_Involved": nodes_from_band("inv_nodes"),
        "Metastasis": F.lit("No"),
        "Tumor_Type": F.lit("Malignant"),
        "Hormone_Receptor": d.categorical("Hormone_Receptor", ["Positive", "Negative"], [0.7, 0.3]),
        "Gene_Mutations": d.categorical(
            "Gene_Mutations", ["None", "TP53", "BRCA1/2", "Other"], [0.6, 0.2, 0.1, 0.1]),
        "Surgery_Type": d.categorical("Surgery_Type", ["Lumpectomy", "Mastectomy", "None"], [0.4, 0.4, 0.2]),
        "Chemotherapy": d.bernoulli("Chemotherapy", 0.6),
        "Radiation_Therapy": token_flag("irradiat", ["yes"], fold_case=True),
        "Hormone_Therapy": d.bernoulli("Hormone_Therapy", 0.5),
        "Immunotherapy": d.bernoulli("Immunotherapy", 0.2),
        "Time_Since_Treatment_Months": d.integer("Time_Since_Treatment_Months", 6, 72),
        "Follow_Up_Visits": d.integer("Follow_Up_Visits", 2, 20),
        "Previous_Reoccurrence": F.lit("No"),
        "Relapse": _yes_if(strip("class") == F.lit("recurrence-events")),
    })


def fill_missing_size(size: Column, draws: Draws, shape: float = 2.0, scale: float = 2.0) -> Column:
    """Measured size to one place; NULL or NaN gets a gamma draw to one place."""
    measured = nan_to_null(size)
    drawn = finish(draws.gamma("Tumor_Size_cm", shape, scale), digits=1)
    return F.when(measured.isNotNull(), round_half_even(measured, 1)).otherwise(drawn)


def harmonise_cell_measures(raw: DataFrame, seed: int = presets.SEED) -> DataFrame:
    """Cell-measurement records -> cohort rows (source_id = id, repeated ids kept).

    Ids repeat with corrected values, so draws are keyed on the id and the
    row's content: copies agree, corrections draw afresh.
    """
    d = Draws(seed, F.col("id"), content_key(raw), prefix=f"{CELL_TAG}:")
    months = F.coalesce(resolve_column(raw, ["time"], 24), F.lit(24))
    outcome = resolve_column(raw, ["outcome"], "N")
    return _cohort_select(raw, {
        "source_id": F.col("id"),
        "Age": d.integer("Age", 30, 80),
        "Sex": F.lit("Female"),
        "Athleticity": d.categorical("Athleticity", ["Low", "Medium", "High"], [0.4, 0.4, 0.2]),
        "BMI": finish(d.normal("BMI", 27, 5), digits=1),
        "Smoking_Alcohol_History": d.categorical(
            "Smoking_Alcohol_History", presets.SMOKING_ORDER, [0.5, 0.3, 0.15, 0.05]),
        "Cancer_Type": F.lit("Breast"),
        "Tumor_Stage": d.categorical("Tumor_Stage", [1, 2, 3, 4], [0.25, 0.40, 0.25, 0.10]),
        "Tumor_Grade": threshold_band("worst_radius", [(20, 3), (15, 2)], 1),
        "Tumor_Size_cm": fill_missing_size(F.col("tumor_size"), d),
        "Lymph_Nodes_Involved": threshold_band("lymph_node_status", [(0, "Yes")], "No"),
        "Metastasis": F.lit("No"),
        "Tumor_Type": F.lit("Malignant"),
        "Hormone_Receptor": d.categorical("Hormone_Receptor", ["Positive", "Negative"], [0.7, 0.3]),
        "Gene_Mutations": d.categorical(
            "Gene_Mutations", ["None", "TP53", "BRCA1/2", "Other"], [0.6, 0.2, 0.1, 0.1]),
        "Surgery_Type": d.categorical("Surgery_Type", ["Lumpectomy", "Mastectomy"]),
        "Chemotherapy": d.bernoulli("Chemotherapy", 0.65),
        "Radiation_Therapy": d.bernoulli("Radiation_Therapy", 0.55),
        "Hormone_Therapy": d.bernoulli("Hormone_Therapy", 0.5),
        "Immunotherapy": d.bernoulli("Immunotherapy", 0.2),
        "Time_Since_Treatment_Months": months,
        "Follow_Up_Visits": d.integer("Follow_Up_Visits", 2, 20),
        "Previous_Reoccurrence": F.lit("No"),
        "Relapse": _yes_if(strip(outcome) == F.lit("R")),
    })


def thyroid_stage_code(df: DataFrame) -> Column:
    """Roman-numeral stage -> 1..4; other values 2; an absent column counts as stage I."""
    return recode(resolve_column(df, ["stage"], "I"), presets.THYROID_STAGES, 2)


def thyroid_radiotherapy(df: DataFrame) -> Column:
    """The radiotherapy history value under either header spelling (NULL if neither)."""
    return resolve_column(df, ["hx_radiotherapy", "hx_radiothreapy"], None).cast("string")


def thyroid_flags(df: DataFrame) -> dict[str, Column]:
    """Sex, metastasis, lymph-node, relapse and radiation flags of thyroid records."""
    return {
        "sex": token_flag(resolve_column(df, ["gender"], "F"), ["M", "Male"], yes="Male", no="Female"),
        "metastasis": token_flag(resolve_column(df, ["m_category"], "M0"), ["M1"]),
        "lymph_nodes": token_flag(resolve_column(df, ["n_category"], "N0"), ["N0"], yes="No", no="Yes"),
        "relapse": token_flag(resolve_column(df, ["recurred"], "No"), ["Yes"]),
        "radiation": token_flag(thyroid_radiotherapy(df), ["yes"], fold_case=True),
    }


def harmonise_thyroid_records(raw: DataFrame, seed: int = presets.SEED) -> DataFrame:
    """TNM-staged thyroid records -> cohort rows (source_id = intake_id)."""
    d = Draws(seed, F.col("intake_id"), prefix=f"{THYROID_TAG}:")
    flags = thyroid_flags(raw)
    smoker = strip(resolve_column(raw, ["smoking"], "No")) == F.lit("Yes")
    smoking = F.when(
        smoker,
        d.categorical("Smoking_Alcohol_History", ["Occasional", "Frequent", "Heavy"], [0.4, 0.4, 0.2]),
    ).otherwise(F.lit("None"))
    return _cohort_select(raw, {
        "source_id": F.col("intake_id"),
        "Age": F.coalesce(resolve_column(raw, ["patient_age"], 45), F.lit(45)),
        "Sex": flags["sex"],
        "Athleticity": d.categorical("Athleticity", ["Low", "Medium", "High"], [0.35, 0.40, 0.25]),
        "BMI": finish(d.normal("BMI", 26, 4), digits=1),
        "Smoking_Alcohol_History": smoking,
        "Cancer_Type": F.lit("Thyroid"),
        "Tumor_Stage": thyroid_stage_code(raw),
        "Tumor_Grade": d.categorical("Tumor_Grade", [1, 2, 3], [0.4, 0.4, 0.2]),
        "Tumor_Size_cm": finish(d.gamma("Tumor_Size_cm", 2, 1.5), digits=1),
        "Lymph_Nodes_Involved": flags["lymph_nodes"],
        "Metastasis": flags["metastasis"],
        "Tumor_Type": F.lit("Malignant"),
        "Hormone_Receptor": F.lit("Not Applicable"),
        "Gene_Mutations": d.categorical("Gene_Mutations", ["None", "TP53", "Other"], [0.6, 0.25, 0.15]),
        "Surgery_Type": F.lit("Excision"),
        "Chemotherapy": d.bernoulli("Chemotherapy", 0.3),
        "Radiation_Therapy": flags["radiation"],
        "Hormone_Therapy": F.lit("No"),
        "Immunotherapy": d.bernoulli("Immunotherapy", 0.15),
        "Time_Since_Treatment_Months": d.integer("Time_Since_Treatment_Months", 12, 96),
        "Follow_Up_Visits": d.integer("Follow_Up_Visits", 3, 25),
        "Previous_Reoccurrence": F.lit("No"),
        "Relapse": flags["relapse"],
    })


def union_sources(sources: Mapping[str, DataFrame], bmi_bounds=(15, 50)) -> DataFrame:
    """Tag each harmonised source, append by column name keeping duplicates, clip BMI.

    Output columns: source_id, the 22 features, Relapse, Data_Source.  One
    lazy plan of narrow unions: no shuffle, no count.
    """
    tagged = [
        df.select(*presets.HARMONISED_COLUMNS).withColumn(presets.SOURCE_TAG, F.lit(tag))
        for tag, df in sources.items()
    ]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    out = out.withColumn("BMI", clip(F.col("BMI"), float(bmi_bounds[0]), float(bmi_bounds[1])))
    return out.select(*presets.HARMONISED_COLUMNS, presets.SOURCE_TAG)
