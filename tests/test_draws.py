"""Keyed draws: reproducible under any partitioning, with the right distributions."""

import math

from pyspark.sql import functions as F

from cohortkit.functions import Draws, finish
from cohortkit.plans import columns
from cohortkit.session import read_table


def _collect(df, key="record_id"):
    return sorted(tuple(r) for r in df.collect())


def test_draws_ignore_partitioning_and_order(spark, small_dir):
    a = columns.draw_normal_fill(spark, small_dir)
    b = columns.draw_normal_fill(spark, small_dir)
    shuffled = b.repartition(7).orderBy(F.rand(3))
    assert _collect(a) == _collect(shuffled)


def test_repeated_rows_get_equal_draws(spark, odd_dir):
    df = columns.draw_categorical_fill(spark, odd_dir)
    per_id = df.groupBy("record_id").agg(F.count_distinct("smoking_draw").alias("k"))
    assert per_id.where("k > 1").count() == 0


def test_categorical_shares(spark):
    n = 200_000
    d = Draws(29, F.col("id"))
    df = spark.range(n).select(d.categorical("x", ["a", "b", "c", "d"], [0.35, 0.30, 0.20, 0.15]).alias("v"))
    shares = {r["v"]: r["count"] / n for r in df.groupBy("v").count().collect()}
    for v, w in zip("abcd", [0.35, 0.30, 0.20, 0.15]):
        assert abs(shares[v] - w) <= 0.005 + 4 * math.sqrt(w * (1 - w) / n)


def test_uniform_integer_range_and_mean(spark):
    n = 100_000
    d = Draws(29, F.col("id"))
    row = spark.range(n).select(d.integer("m", 3, 96).alias("v")).agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.avg("v").alias("mean")).first()
    assert row["lo"] == 3 and row["hi"] == 95
    assert abs(row["mean"] - 49) < 0.5


def test_normal_and_gamma_moments(spark):
    n = 200_000
    d = Draws(29, F.col("id"))
    row = spark.range(n).select(
        d.normal("z", 0, 1).alias("z"), d.gamma("g2", 2, 2).alias("g2"), d.gamma("g25", 2.5, 2).alias("g25"),
    ).agg(F.avg("z").alias("mz"), F.stddev_pop("z").alias("sz"), F.avg("g2").alias("m2"),
          F.variance("g2").alias("v2"), F.avg("g25").alias("m25"), F.variance("g25").alias("v25")).first()
    assert abs(row["mz"]) < 0.01 and abs(row["sz"] - 1) < 0.01
    assert abs(row["m2"] - 4) < 0.05 and abs(row["v2"] - 8) < 0.3
    assert abs(row["m25"] - 5) < 0.05 and abs(row["v25"] - 10) < 0.4


def test_clipped_rounded_gamma_mean(spark, small_dir):
    df = columns.draw_gamma_fill(spark, small_dir)
    row = df.agg(F.min("size_draw").alias("lo"), F.max("size_draw").alias("hi")).first()
    assert row["lo"] >= 0.5 and row["hi"] <= 15.0
    n = 200_000
    d = Draws(29, F.col("id"))
    mean = spark.range(n).select(finish(d.gamma("s", 2.5, 2), lo=0.5, hi=15.0, digits=1).alias("v")).agg(
        F.avg("v")).first()[0]
    assert abs(mean - 4.98) < 0.1


def test_months_are_even_over_the_cohort(spark, small_dir):
    drawn = columns.draw_uniform_int(spark, small_dir).groupBy("months_draw").count().collect()
    n = sum(r["count"] for r in drawn)
    assert all(3 <= r.months_draw <= 95 for r in drawn)
    assert all(abs(r["count"] / n - 1 / 93) <= 0.003 + 4 * math.sqrt(1 / 93 / n) for r in drawn)


def test_only_missing_sizes_are_drawn(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = columns.fill_missing_tumor_size(spark, folder).collect()
        assert len(rows) == read_table(spark, folder, "cell_measures").count()
        for r in rows:
            known = r.tumor_size is not None and not math.isnan(r.tumor_size)
            assert abs(r.size_filled - r.tumor_size) <= 0.05 + 1e-9 if known else r.size_filled >= 0


def test_risk_labels_follow_their_rule(spark, small_dir):
    cohort = {r.record_id: r for r in read_table(spark, small_dir, "patient_cohort").collect()}
    drawn = columns.additive_risk_label(spark, small_dir).collect()
    base = {"Lung": 0.38, "Colon": 0.30, "Prostate": 0.25, "Liver": 0.55, "Mouth": 0.40}
    labels = {}
    for r in drawn:
        c = cohort[r.record_id]
        p = base.get(c.Cancer_Type, 0.20) + 0.08 * (c.Tumor_Stage - 2) + 0.05 * (c.Tumor_Grade - 2)
        p += 0.10 * (c.Lymph_Nodes_Involved == "Yes") + 0.20 * (c.Metastasis == "Yes")
        p += 0.05 * (c.Smoking_Alcohol_History in ("Frequent", "Heavy"))
        p -= 0.08 * (c.Chemotherapy == "Yes") + 0.05 * (c.Radiation_Therapy == "Yes")
        assert abs(r.probability - min(max(p, 0.03), 0.95)) < 1e-9
        labels.setdefault(round(r.probability, 9), []).append(r.drawn_label == "Yes")
    for p, own in labels.items():
        assert abs(sum(own) / len(own) - p) <= 4 * math.sqrt(p * (1 - p) / len(own)) + 0.01
