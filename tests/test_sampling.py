"""Exact stratified split and folds, and SMOTE checked against brute-force neighbours."""

import collections
import math
import os

import numpy as np
from pyspark.sql import functions as F

from cohortkit.operators.sampling import largest_remainder_quotas, stratified_folds, stratified_split
from cohortkit.plans import features


def test_largest_remainder():
    q = largest_remainder_quotas({0: 6532, 1: 3739}, 2055, 29)
    assert q == {0: 1307, 1: 748}
    assert sum(largest_remainder_quotas({0: 1, 1: 1}, 1, 29).values()) == 1


def test_split_is_exact_and_stable(spark, odd_dir):
    split = features.stratified_split(spark, odd_dir)
    rows = split.collect()
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    by_class = collections.Counter(r.label for r in rows)
    test_by_class = collections.Counter(r.label for r in test)
    for c, k in by_class.items():
        share = len(test) * k / n
        assert math.floor(share) <= test_by_class[c] <= math.floor(share) + 1
    again = features.stratified_split(spark, odd_dir)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))


def test_split_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("record_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    a = stratified_split(df).collect()
    b = stratified_split(df.repartition(13)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_folds_balanced(spark, odd_dir):
    folds = features.stratified_folds(spark, odd_dir).collect()
    per = collections.Counter((r.label, r.fold) for r in folds)
    for label in {r.label for r in folds}:
        sizes = [per[(label, f)] for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    totals = collections.Counter(r.fold for r in folds)
    assert max(totals.values()) - min(totals.values()) <= 2


def test_folds_with_small_buckets(spark):
    df = spark.range(3000).select(F.col("id").alias("record_id"), (F.col("id") % 4 == 0).cast("int").alias("label"))
    from cohortkit.operators import sampling

    out = sampling.rank_within(df, "label", F.rand(1), ["record_id"], 3000, rows_per_bucket=50)
    ranks = collections.defaultdict(list)
    for r in out.collect():
        ranks[r.label].append(r._rank)
    for label, rs in ranks.items():
        assert sorted(rs) == list(range(len(rs)))
    assert stratified_folds(df).count() == 3000


def _check_smote(rows, k=5):
    real = [r for r in rows if not r.synthetic]
    counts = collections.Counter(r.label for r in real)
    minority = min(counts, key=lambda c: (counts[c], c))
    out_counts = collections.Counter(r.label for r in rows)
    assert len(set(out_counts.values())) == 1
    mins = [r for r in real if r.label == minority]
    x_all = np.array([r.features for r in mins])
    ids = np.array([r.record_id for r in mins])
    first_index = {}
    for i, r in enumerate(mins):
        first_index.setdefault(r.record_id, i)
    for s in (r for r in rows if r.synthetic):
        assert s.label == minority
        xi = first_index[s.source_id]
        x = x_all[xi]
        d = np.sqrt(((x_all - x) ** 2).sum(1))
        order = [j for j in sorted(range(len(mins)), key=lambda j: (d[j], ids[j])) if j != xi][:k]
        sv = np.array(s.features)
        ok = False
        for j in order:
            dy = x_all[j] - x
            if np.allclose(dy, 0):
                ok = ok or np.allclose(sv, x)
                continue
            u = np.dot(sv - x, dy) / np.dot(dy, dy)
            ok = ok or (-1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * dy, sv, atol=1e-9))
        assert ok
