"""Exact stratified sampling: holdout split and cross-validation folds.

Both need each row's exact rank inside its class in a seeded random order.
A window partitioned by the class alone would put a whole class (possibly
most of the table) into one task.  Instead rows are cut into buckets by the
leading bits of their keyed uniform; per-(class, bucket) counts give each
bucket's offset, and rows are ranked inside their bucket only.  Bucket counts
grow with the table, so each bucket stays a bounded size.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import keyed_uniform

ROWS_PER_BUCKET = 200_000


def bucket_count(n: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return max(1, min(1 << 20, math.ceil(n / rows_per_bucket)))


def rank_within(df: DataFrame, by: str, u: Column, tiebreak: list[str], n: int,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``_rank``: 0-based position of each row inside its ``by`` group, ordered by ``u``.

    ``n`` is the total row count (it sizes the buckets).  Ties in ``u`` are
    broken by ``tiebreak``; rows equal in both are copies and interchangeable.
    """
    buckets = bucket_count(n, rows_per_bucket)
    ranked = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * F.lit(buckets)).cast("int"))
    counts = ranked.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_off = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w_off), F.lit(0))).drop("_c")
    # At most (classes × buckets) rows, a bound fixed by construction: broadcast it.
    ranked = ranked.join(F.broadcast(offsets), [by, "_b"])
    w_in = Window.partitionBy(by, "_b").orderBy("_u", *tiebreak)
    return ranked.withColumn("_rank", F.col("_off") + F.row_number().over(w_in) - F.lit(1)).drop("_u", "_b", "_off")


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class (one small aggregate; the number of classes is tiny)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def largest_remainder_quotas(counts: dict, total: int, seed: int) -> dict:
    """Share ``total`` among classes in proportion to ``counts``, by largest remainder.

    Exact integer arithmetic; ties in the remainder are broken by a seeded hash
    of the class value.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    rest = total - sum(base.values())

    def tie(c):
        import hashlib

        return hashlib.sha256(f"{seed}:{c}".encode()).hexdigest()

    order = sorted(counts, key=lambda c: (-((total * counts[c]) % n), tie(c)))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = "label", key: str = "record_id", test_share: float = 0.2,
                     seed: int = presets.SEED) -> DataFrame:
    """Adds ``split`` ('train'/'test'): exactly ceil(share·n) test rows, class shares kept."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    share = Fraction(str(test_share))
    total = math.ceil(share * n)
    quotas = largest_remainder_quotas(counts, total, seed)
    quota = None
    for c, q in quotas.items():
        cond = F.col(label) == F.lit(c)
        quota = F.when(cond, F.lit(q)) if quota is None else quota.when(cond, F.lit(q))
    u = keyed_uniform(seed, "split", F.col(key))
    ranked = rank_within(df, label, u, [key], n)
    return ranked.withColumn("split", F.when(F.col("_rank") < quota, "test").otherwise("train")).drop("_rank")


def stratified_folds(df: DataFrame, label: str = "label", key: str = "record_id", k: int = 5,
                     seed: int = presets.SEED) -> DataFrame:
    """Adds ``fold`` in 0..k-1: per class, fold sizes differ by at most one."""
    n = sum(class_counts(df, label).values())
    u = keyed_uniform(seed, "fold", F.col(key))
    ranked = rank_within(df, label, u, [key], n)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")
