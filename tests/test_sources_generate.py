"""Text sources (headerless, null-token sets, zipped) and the generated sources."""

import io
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.generate import generate_cohort, generate_thyroid_source
from cohortkit.operators.harmonise import harmonise_thyroid_records
from cohortkit.sources.text import DEFAULT_NA_TOKENS, read_csv, read_headerless_csv, read_zipped_csv

BANDS = T.StructType([T.StructField("class", T.StringType()), T.StructField("age", T.StringType()),
                      T.StructField("deg_malig", T.IntegerType())])


def test_headerless_with_token(spark, tmp_path):
    # Made-up rows in the headerless layout, '?' for missing.
    (tmp_path / "bands.csv").write_text("recurrence-events,40-49,3\nno-recurrence-events,?,?\n")
    rows = read_headerless_csv(spark, str(tmp_path / "bands.csv"), BANDS).collect()
    assert [tuple(r) for r in rows] == [("recurrence-events", "40-49", 3), ("no-recurrence-events", None, None)]


def test_null_token_sets(spark, tmp_path):
    (tmp_path / "c.csv").write_text("Gene,Age\nNone,45\nNA,x\nTP53,\n")
    schema = T.StructType([T.StructField("Gene", T.StringType()), T.StructField("Age", T.IntegerType())])
    kept = [tuple(r) for r in read_csv(spark, str(tmp_path / "c.csv"), schema).collect()]
    assert kept == [("None", 45), ("NA", None), ("TP53", None)]
    dropped = [tuple(r) for r in read_csv(spark, str(tmp_path / "c.csv"), schema, DEFAULT_NA_TOKENS).collect()]
    assert dropped == [(None, 45), (None, None), ("TP53", None)]


def test_zipped_sources(spark, tmp_path):
    def archive(name, members):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            for member, text in members.items():
                z.writestr(member, text)
        (tmp_path / name).write_bytes(buf.getvalue())

    # Made-up archives: one with a CSV member, one without.
    archive("a.zip", {"readme.txt": "x", "data.csv": "Age,Gender\n30,F\n41,M\n"})
    archive("b.zip", {"notes.txt": "nothing"})
    schema = T.StructType([T.StructField("Age", T.IntegerType()), T.StructField("Gender", T.StringType())])
    rows = sorted(tuple(r) for r in read_zipped_csv(spark, str(tmp_path), schema).collect())
    assert rows == [(30, "F"), (41, "M")]


def test_generated_thyroid_source_harmonises(spark):
    raw = generate_thyroid_source(spark, 20_000)
    stats = raw.agg(F.min("patient_age"), F.max("patient_age"), F.avg((F.col("gender") == "F").cast("double")),
                    F.avg((F.col("recurred") == "Yes").cast("double"))).first()
    assert stats[0] >= 18 and stats[1] <= 85
    assert abs(stats[2] - 0.78) < 0.02
    assert 0.2 < stats[3] < 0.5
    cohort = harmonise_thyroid_records(raw)
    assert cohort.count() == 20_000


def test_generated_cohort_rules(spark):
    df = generate_cohort(spark, 20_000, "Liver", 0.55, ["None", "Excision"])
    row = df.agg(
        F.count_if((F.col("Tumor_Stage") == 4) & (F.col("Metastasis") != "Yes")).alias("bad_met"),
        F.min("Age").alias("lo"), F.max("Age").alias("hi"), F.min("BMI").alias("bmi_lo"),
        F.max("Tumor_Size_cm").alias("size_hi"), F.avg((F.col("Relapse") == "Yes").cast("double")).alias("rate"),
    ).first()
    assert row["bad_met"] == 0 and row["lo"] >= 25 and row["hi"] <= 90 and row["bmi_lo"] >= 16
    assert row["size_hi"] <= 15
    assert 0.4 < row["rate"] < 0.8
