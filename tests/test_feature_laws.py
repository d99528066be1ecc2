"""Laws of the encoding jobs and the sketch-based jobs."""

import os
import statistics

import numpy as np
from pyspark.sql import functions as F

from cohortkit.operators.features import levels, medians
from cohortkit import presets
from cohortkit.plans import features, requests


def test_encoded_numeric_positions_are_standardised(spark, odd_dir):
    rows = features.encode_features(spark, odd_dir).collect()
    names = rows[0].names
    assert all(len(r.features) == len(names) for r in rows)
    train = np.array([r.features for r in rows if r.split == "train"])
    for i in range(len(presets.NUMERIC_FEATURES)):
        assert abs(train[:, i].mean()) < 1e-9
        assert abs(train[:, i].std() - 1) < 1e-9 or train[:, i].std() < 1e-12
    assert names[:7] == presets.NUMERIC_FEATURES


def test_one_hot_levels_sorted_and_binary_columns_drop_first(spark, small_dir):
    out = features.one_hot_encode(spark, small_dir).first()
    names = out.names
    assert "Sex_Male" in names and "Sex_Female" not in names
    smoking = [n for n in names if n.startswith("Smoking_Alcohol_History_")]
    assert smoking == sorted(smoking)
    assert set(out.indicators) <= {0.0, 1.0}


def test_approx_medians_within_rank_bound(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = {r.feature: (r.median_estimate, r.n) for r in features.approx_feature_medians(spark, d).collect()}
    cohort = spark.read.parquet(os.path.join(d, "patient_cohort.parquet"))
    for c in presets.NUMERIC_FEATURES:
        values = np.sort(np.array([r[0] for r in cohort.select(c).where(F.col(c).isNotNull()).collect()], float))
        m, n = est[c]
        assert n == len(values) and m in set(values)
        lo, hi = np.searchsorted(values, m, "left"), np.searchsorted(values, m, "right")
        assert lo - 0.001 * n <= n / 2 <= hi + 0.001 * n


def test_latency_percentiles_close_to_exact(spark, small_dir):
    out = requests.request_latency_by_channel(spark, small_dir).collect()
    raw = spark.read.parquet(os.path.join(small_dir, "risk_requests.parquet")).select(
        "channel", F.to_date(F.col("received_at")).alias("day"),
        (F.unix_micros("received_at") - F.unix_micros("submitted_at")).alias("us")).collect()
    groups = {}
    for r in raw:
        groups.setdefault((r.channel, r.day), []).append(r.us / 1e6)
    assert sum(r.rows for r in out) == len(raw)
    for r in out:
        values = np.sort(np.array(groups[(r.channel, r.day)]))
        assert r.rows == len(values)
        assert r.median_seconds in set(values)
        assert r.late_rows == int((values > 3600).sum())


def test_levels_are_distinct_values_in_byte_order(spark):
    # Made-up values, one column without any.
    df = spark.createDataFrame([("b", None), ("a", None), ("é", None), (None, None), ("b", None), ("B", None)],
                               "x string, y string")
    assert levels(df, ["x", "y"]) == {"x": ["B", "a", "b", "é"], "y": []}


def test_exact_medians_of_odd_columns(spark):
    # Made-up columns: ties, an even count, one value, NaN and null, nothing at all.
    rows = [(float(i % 7), float(i * i), None if i else 3.0, float("nan") if i % 2 else -float(i), None) for i in range(1000)]
    df = spark.createDataFrame(rows, "ties double, even double, one double, holes double, none double")
    expected = {c: statistics.median(v) if (v := [x for x in col if x is not None and x == x]) else None
                for c, col in zip(df.columns, zip(*rows))}
    assert medians(df.repartition(5), df.columns) == expected
