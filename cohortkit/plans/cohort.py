"""Cohort jobs: harmonise each raw source, append generated cohorts, write the cohort table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import strip, threshold_band
from cohortkit.operators import harmonise as H
from cohortkit.operators import origins as O
from cohortkit.operators.followup import event_free_curve
from cohortkit.operators.generate import generate_presets
from cohortkit.session import output_path, read_table, table_path

# Generated rows per cohort for each real row in the clinical preset: 350 per cohort beside 867 real rows.
SYNTHETIC_PER_REAL = 350 / 867


def harmonise_breast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banded breast-cancer records mapped onto the cohort schema."""
    return H.harmonise_breast_bands(read_table(spark, data_dir, "breast_bands"))


def harmonise_cell_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-measurement records mapped onto the cohort schema."""
    return H.harmonise_cell_measures(read_table(spark, data_dir, "cell_measures"))


def harmonise_thyroid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """TNM-staged thyroid records mapped onto the cohort schema."""
    return H.harmonise_thyroid_records(read_table(spark, data_dir, "thyroid_records"))


def harmonised_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        H.BREAST_TAG: harmonise_breast_bands(spark, data_dir),
        H.CELL_TAG: harmonise_cell_measures(spark, data_dir),
        H.THYROID_TAG: harmonise_thyroid_records(spark, data_dir),
    }


def cohort_value_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of each cohort column every real source measures, and how many are filled in."""
    breast, cells, thyroid = (read_table(spark, data_dir, n) for n in ["breast_bands", "cell_measures", "thyroid_records"])
    return (O.breast_band_origins().count(breast, "breast_bands")
            .union(O.cell_measure_origins().count(cells, "cell_measures"))
            .union(O.thyroid_record_origins(thyroid).count(thyroid, "thyroid_records")))


def relapse_free_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of patients that stays relapse-free month by month, per tumour grade."""
    grade = threshold_band("worst_radius", [(20, 3), (15, 2)], 1).cast("int")
    rows = read_table(spark, data_dir, "cell_measures").select(grade.alias("grade"), F.col("time").alias("months"), "outcome")
    curve = event_free_curve(rows, "grade", "months", F.coalesce(strip("outcome") == "R", F.lit(False)))
    return curve.select("grade", "months", "at_risk", F.col("events").alias("relapsed"), F.col("event_free").alias("relapse_free"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three harmonised sources tagged and appended, BMI clipped; written as the cohort table."""
    cohort = H.union_sources(harmonised_sources(spark, data_dir))
    path = output_path(spark, "tables", "real_cohort", data_dir)
    cohort.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_cohort(spark: SparkSession, data_dir: str, rows_per_type: int | None = None,
                 seed: int = presets.SEED) -> DataFrame:
    """Harmonise the three sources, append the five generated cohorts and write the cohort.

    Generated cohorts keep the preset's proportion to the real rows unless
    ``rows_per_type`` is given.  Each output row gets a ``record_id`` hashed
    from its content and tag, so exact copies share an id.  The table is
    written (overwriting) and the written rows are returned.
    """
    real = harmonised_sources(spark, data_dir)
    if rows_per_type is None:
        real_rows = sum(read_table(spark, data_dir, n).count()
                        for n in ["breast_bands", "cell_measures", "thyroid_records"])
        rows_per_type = max(1, math.ceil(real_rows * SYNTHETIC_PER_REAL))
    sources = {**real, **generate_presets(spark, rows_per_type, seed)}
    cohort = H.union_sources(sources)
    record_id = F.xxhash64(*[F.col(c) for c in cohort.columns]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    out = cohort.select(record_id.alias("record_id"), *cohort.columns)
    path = output_path(spark, "tables", "patient_cohort", data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
