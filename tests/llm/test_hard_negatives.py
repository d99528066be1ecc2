"""Mined negatives equal a full comparison, with clustered, repeated and odd vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm import hard_negatives

SCHEMA = "id bigint, label int, vector array<double>, score string, rank string"


def table(spark, rows):
    """Rows with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def compared(rows, every):
    """All scores of each anchor, sorted."""
    least = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            least[i] = min(least.get(i, (label, v)), (label, v))
    width = max((len(v) for _, v in least.values()), default=0)
    full = {i: (label, v + [0.0] * (width - len(v))) for i, (label, v) in least.items()}
    out = []
    for i, (label, v) in full.items():
        if i % every == 0:
            ranked = sorted((-int(np.dot(v, w)), j, other) for j, (other, w) in full.items() if j != i)
            for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fit = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
                out += [(i, positive, k, j, -p, -s) for k, (s, j, _) in enumerate(fit, 1)]
    return sorted(out)


def vectors(seed, n, centres, spread, dimensions=6):
    """Whole-number vectors around a few centres; a third of all rows are one vector."""
    rng = random.Random(seed)
    middle = [[rng.randint(-200, 200) for _ in range(dimensions)] for _ in range(centres)]
    return [(i, rng.randrange(3), [float(x + rng.randint(-spread, spread)) for x in middle[0 if i % 3 == 0 else rng.randrange(centres)]]
             if i % 3 else [float(x) for x in middle[0]]) for i in range(n)]


def test_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 500)
    monkeypatch.setattr(hard_negatives, "PACK", 20)
    for rows in (vectors(1, 1500, 12, 9), vectors(2, 700, 1, 300)):
        # Made-up odd rows: nulls, infinities, a short vector, a zero vector, repeated rows and an id with two vectors.
        rows += [(None, 1, [1.0] * 6), (9000, None, [1.0] * 6), (9001, 1, None), (9002, 1, [None] * 6), (9003, 1, [math.inf] * 6),
                 (9004, 1, [math.nan] * 6), (9050, 2, [50.0, 3.0]), (9100, 0, [0.0] * 6), rows[0], rows[50], (100, 2, [7.0] * 6), (9150, 1, [])]
        got = hard_negatives.hard_negatives(table(spark, rows), F.col("id") % 50 == 0)
        assert sorted(map(tuple, got.collect())) == compared(rows, 50)


def test_tree_covers_its_points_and_finds_the_best():
    rows = vectors(3, 3000, 40, 4)
    ids, labels, points = (np.array([r[i] for r in rows]) for i in range(3))
    tree = hard_negatives.CoverTree.build(ids, labels, points.astype(float))
    assert sorted(tree.ids) == list(ids)
    for i in range(0, 3000, 100):
        wanted = np.ones(3000, bool)
        (found,) = tree.search(points[i], wanted, [(-math.inf, math.inf)], 10)
        assert found == sorted(zip((-(tree.vectors @ points[i])).tolist(), tree.ids.tolist()))[:10]
    assert len(tree.child) > 40
    assert all(tree.radius[tree.child[n]:tree.last_child[n]].max() <= tree.radius[n] for n in np.flatnonzero(tree.child))


def test_without_anchors_or_negatives(spark):
    empty = hard_negatives.hard_negatives(table(spark, []), F.col("id") == 0)
    one = hard_negatives.hard_negatives(table(spark, [(1, 1, [1.0]), (2, 1, [1.0])]), F.lit(True))
    none = hard_negatives.hard_negatives(table(spark, [(1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [0.5])]), F.lit(False))
    assert [df.count() for df in (empty, one, none)] == [0, 0, 0]
