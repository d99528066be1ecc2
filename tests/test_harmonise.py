"""Harmonised sources: derived columns follow the rules, drawn columns follow their weights."""

import os

from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.plans import cohort


def _shares(df, col):
    n = df.count()
    return {r[col]: r["count"] / n for r in df.groupBy(col).count().collect()}


def test_breast_bands_rules_and_shares(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    out = cohort.harmonise_breast_bands(spark, d)
    assert out.columns == presets.HARMONISED_COLUMNS
    assert out.where(~F.col("Tumor_Grade").between(1, 3)).count() == 0
    for col, weights in [("Athleticity", {"Low": .4, "Medium": .4, "High": .2}),
                         ("Surgery_Type", {"Lumpectomy": .4, "Mastectomy": .4, "None": .2}),
                         ("Tumor_Stage", {1: .35, 2: .45, 3: .15, 4: .05})]:
        shares = _shares(out, col)
        for value, w in weights.items():
            assert abs(shares.get(value, 0) - w) < 0.02, (col, value, shares)


def test_cell_measures_rules(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "cell_measures.parquet"))
    out = cohort.harmonise_cell_measures(spark, odd_dir)
    assert out.count() == raw.count()
    assert out.where(F.col("Tumor_Size_cm").isNull() | F.isnan("Tumor_Size_cm")).count() == 0
    assert out.where(~F.col("Age").between(30, 79)).count() == 0


def test_thyroid_rules(spark, odd_dir):
    out = cohort.harmonise_thyroid_records(spark, odd_dir)
    assert out.where(~F.col("Tumor_Stage").between(1, 4)).count() == 0
    assert out.where((F.col("Smoking_Alcohol_History") == "None") &
                     (F.col("source_id").isNull())).count() == 0
    assert set(r[0] for r in out.select("Hormone_Receptor").distinct().collect()) == {"Not Applicable"}


def test_union_clips_bmi_and_tags(spark, odd_dir):
    out = cohort.union_sources(spark, odd_dir)
    row = out.agg(F.min("BMI"), F.max("BMI")).first()
    assert row[0] >= 15 and row[1] <= 50
    assert set(r[0] for r in out.select("Data_Source").distinct().collect()) == set(presets.REAL_SOURCES)
