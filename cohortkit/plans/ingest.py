"""Ingest jobs: land the raw clinical sources, profile them, and round-trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit import presets
from cohortkit.operators.reports import profile_source
from cohortkit.session import output_path, read_table, table_path
from cohortkit.sources.landing import land_once
from cohortkit.sources.reports import read_json_report, write_json_report
from cohortkit.sources.tables import null_nan_doubles, null_token_strings, read_csv, read_optional, write_csv

SOURCES = ["breast_bands", "cell_measures", "thyroid_records"]

# Declared schema of the cell-measurement source: id, outcome, time, 30 measures, size, nodes.
MEASURES = ["radius", "texture", "perimeter", "area", "smoothness", "compactness", "concavity",
            "concave_points", "symmetry", "fractal_dim"]
CELL_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("outcome", T.StringType()),
     T.StructField("time", T.LongType())]
    + [T.StructField(f"{p}_{m}", T.DoubleType()) for p in ["mean", "se", "worst"] for m in MEASURES]
    + [T.StructField("tumor_size", T.DoubleType()), T.StructField("lymph_node_status", T.DoubleType())]
)

EVALUATION_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("model", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ["accuracy", "recall", "precision", "f1_score", "roc_auc", "cv_recall_mean", "cv_recall_std"]],
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("best_params", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("dataset_size", T.LongType()),
    T.StructField("train_size", T.LongType()),
    T.StructField("test_size", T.LongType()),
    T.StructField("smote_applied", T.BooleanType()),
])


def _land(spark: SparkSession, data_dir: str, name: str, df: DataFrame, count_by: str) -> DataFrame:
    path = output_path(spark, "landed", name, table_path(data_dir, name))
    return land_once(df, path, count_by=count_by)


def land_breast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the banded source once, with the '?' token turned into NULL."""
    raw = read_table(spark, data_dir, "breast_bands")
    return _land(spark, data_dir, "breast_bands", null_token_strings(raw, "?"), "class")


def land_cell_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the cell-measurement source once, with NaN turned into NULL."""
    raw = read_table(spark, data_dir, "cell_measures")
    return _land(spark, data_dir, "cell_measures", null_nan_doubles(raw), "outcome")


def land_thyroid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the thyroid source once under its own column names, values unchanged."""
    raw = read_table(spark, data_dir, "thyroid_records")
    return _land(spark, data_dir, "thyroid_records", raw, "recurred")


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, detected label column and label counts of each raw source."""
    out = None
    for name in SOURCES:
        prof = profile_source(read_table(spark, data_dir, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def read_optional_source(spark: SparkSession, data_dir: str, name: str = "cell_measures",
                         schema: T.StructType = CELL_SCHEMA) -> DataFrame:
    """A source that may be absent, read under its declared schema; absent -> zero rows."""
    return read_optional(spark, table_path(data_dir, name), schema)


def write_cohort_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort as headered text (overwriting) and read it back with the cohort schema."""
    cohort = read_table(spark, data_dir, "patient_cohort").select(*presets.COHORT_SCHEMA.fieldNames())
    path = output_path(spark, "text", "patient_cohort", table_path(data_dir, "patient_cohort"))
    write_csv(cohort, path)
    return read_csv(spark, path, presets.COHORT_SCHEMA)


def write_and_read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored evaluation reports as JSON (overwriting) and read them back."""
    evaluations = read_table(spark, data_dir, "model_evaluations").select(
        *[F.col(f.name).cast(f.dataType) for f in EVALUATION_SCHEMA.fields])
    path = output_path(spark, "reports", "model_evaluations", table_path(data_dir, "model_evaluations"))
    write_json_report(evaluations, path)
    return read_json_report(spark, path, EVALUATION_SCHEMA)
