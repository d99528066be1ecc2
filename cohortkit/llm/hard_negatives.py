"""Hard negatives for contrastive training, found with cover trees over blocks of the vectors.

Candidates get one more component that brings all of them to the same length, so that the largest inner product is
the nearest point and the covering radius of a tree node bounds the products of everything below it.
"""

from __future__ import annotations

import heapq
import math
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import store
from cohortkit.session import read_table

#: Vectors in a tree, and anchors that search it in one task.
BLOCK, PACK = 4096, 2048
#: Fewer vectors than this are compared one by one.
LEAF = 32
POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these hundredths of the positive's score.
LOWEST, HIGHEST = 30, 90

TREE_SCHEMA = "block int, ids binary, labels binary, vectors binary, nodes binary"
FOUND_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def cover(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Arrange points in a tree whose nodes cover all points below them within half the radius of their parent.

    Returns the points' order in the leaves, and a row for each node: centre, radius, first and last child, first and
    last point.  Groups of fewer than LEAF points share one leaf of their parent.
    """
    def reach(members: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((points[members] - points[centre]) ** 2).sum(axis=1))

    everything = np.arange(len(points))
    nodes, order, size = [[0, reach(everything, 0).max(), 0, 0, 0, 0]], [], 0
    queue = deque([(0, everything, True)])
    while queue:
        at, members, divisible = queue.popleft()
        centre, radius = nodes[at][:2]
        if not divisible or len(members) < LEAF or radius == 0:
            nodes[at][4:] = size, size + len(members)
            order.append(members)
            size += len(members)
            continue
        nodes[at][2], loose = len(nodes), []
        while len(members):
            far = reach(members, members[0])
            near = far <= radius / 2
            group = members[near]
            if len(group) < LEAF:
                loose.append(group)
            else:
                queue.append((len(nodes), group, True))
                nodes.append([group[0], far[near].max(), 0, 0, 0, 0])
            members = members[~near]
        if loose:
            group = np.concatenate(loose)
            queue.append((len(nodes), group, False))
            nodes.append([centre, reach(group, centre).max(), 0, 0, 0, 0])
        nodes[at][3] = len(nodes)
    return np.concatenate(order), np.array(nodes, float)


class CoverTree:
    """Vectors of a block with their ids and labels, searched by inner product."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, nodes: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.radius, (self.child, self.last_child, self.point, self.last_point) = nodes[:, 1], nodes[:, 2:].T.astype(int)
        self.centres = vectors[nodes[:, 0].astype(int)]
        self.length = (vectors ** 2).sum(axis=1).max()

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors ** 2).sum(axis=1)
        order, nodes = cover(np.column_stack([vectors, np.sqrt(squares.max() - squares)]))
        nodes[:, 0] = np.argsort(order)[nodes[:, 0].astype(int)]
        tree = cls(ids[order], labels[order], vectors[order], nodes)
        tree.nodes = nodes
        return tree

    def search(self, vector: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], k: int):
        """For each window, the ``k`` wanted rows with the highest scores in it, as (-score, id) in order.

        Nodes are visited from the highest bound on; one whose bounds lie outside the window is skipped, and the
        search ends where no bound reaches the worst row found.
        """
        far = vector @ vector + self.length
        distance = np.sqrt(np.maximum(far - 2 * (self.centres @ vector), 0))
        slack = 1e-9 * far  # for rounding in the bounds; scores themselves are exact
        upper = (far - np.maximum(distance - self.radius, 0) ** 2) / 2 + slack
        lower = (far - (distance + self.radius) ** 2) / 2 - slack
        seen: dict[int, np.ndarray] = {}
        for low, high in windows:
            found: list[tuple[float, int]] = []
            heap = [(-upper[0], 0)]
            while heap:
                bound, at = heapq.heappop(heap)
                if len(found) == k and -bound < -found[-1][0]:
                    break
                if self.child[at]:
                    children = np.arange(self.child[at], self.last_child[at])
                    children = children[(upper[children] >= low) & (lower[children] <= high)]
                    for child in children.tolist():
                        heapq.heappush(heap, (-min(upper[child], high), child))
                    continue
                rows = slice(self.point[at], self.last_point[at])
                if at not in seen:
                    seen[at] = np.where(wanted[rows], self.vectors[rows] @ vector, np.nan)
                scores = seen[at]
                fit = np.flatnonzero((scores >= low) & (scores <= high))
                if len(fit) > 4 * k:  # only rows that score at least as high as the k-th can be returned
                    fit = fit[scores[fit] >= np.partition(scores[fit], -k)[-k]]
                found = sorted([*found, *zip((-scores[fit]).tolist(), self.ids[rows][fit].tolist())])[:k]
            yield found


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of numbers; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v.values.to_numpy()
    return out


def _trees(rows: DataFrame, blocks: int, width: int) -> DataFrame:
    """Store a cover tree for each block of rows."""
    def build(key, rows):
        tree = CoverTree.build(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width))
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32())} | {c: [getattr(tree, c).tobytes()] for c in ("ids", "labels", "vectors", "nodes")})

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    return store(rows.withColumn("block", block).groupBy("block").applyInArrow(build, TREE_SCHEMA), "cover-trees")


def _search(trees: DataFrame, anchors: DataFrame, blocks: int, packs: int, width: int, k: int, same: bool) -> DataFrame:
    """Search every tree for every anchor; each task has one tree and one pack of anchors.

    ``same`` searches rows of the anchor's label, otherwise rows of other labels in the windows of its positives.
    """
    def run(_, tree, anchors):
        out: list[tuple] = []
        if len(tree) and len(anchors):
            data = {c: tree[c][0].as_py() for c in ("ids", "labels", "vectors", "nodes")}
            tree = CoverTree(np.frombuffer(data["ids"], np.int64), np.frombuffer(data["labels"], np.int64),
                             np.frombuffer(data["vectors"]).reshape(-1, width), np.frombuffer(data["nodes"]).reshape(-1, 6))
            vectors = _matrix(anchors["vector"], width)
            for i, (own, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")))):
                if same:
                    wanted, positives, windows = (tree.labels == label) & (tree.ids != own), [(None, None)], [(-math.inf, math.inf)]
                else:
                    wanted, positives = tree.labels != label, [(p["id"], p["score"]) for p in positives]
                    windows = [(math.ceil(LOWEST * s / 100), math.floor(HIGHEST * s / 100)) for _, s in positives]
                for p, found in zip(positives, tree.search(vectors[i], wanted, windows, k)):
                    out += [(own, *p, j, -int(score)) for score, j in found]
        names = [c.split()[0] for c in FOUND_SCHEMA.split(", ")]
        return pa.table({c: pa.array([r[i] for r in out], pa.int64()) for i, c in enumerate(names)})

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    anchors = anchors.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int")).withColumn("at", every(blocks))
    trees = trees.withColumn("part", every(packs))
    found = trees.groupBy("block", "part").cogroup(anchors.groupBy("at", "pack")).applyInArrow(run, FOUND_SCHEMA)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels below it.

    ``vectors`` has ``id``, ``label`` and ``vector`` (numbers); ``is_anchor`` is a condition on ``id``.  Scores are
    inner products, exact for whole numbers up to 2**53 in total; ties go to the smaller id.  An anchor has up to
    POSITIVES positives, each with up to NEGATIVES negatives that score LOWEST to HIGHEST hundredths of it.  Rows with a
    null id, label, vector or component, or one that isn't finite, take no part.  Of rows that share an id, the one
    with the smallest label and vector counts.  Shorter vectors are filled with zeros.  Without anchors, or without
    rows of two labels, the result is empty.  Other columns are ignored.

    Every anchor is compared with every tree, a tree and a pack of anchors at a time.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                          F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = store(rows, "vectors")
    n, width, asked = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if(is_anchor)).first()
    blocks, packs, width = max(1, math.ceil(n / BLOCK)), max(1, math.ceil(asked / PACK)), max(1, width or 0)
    trees, anchors = _trees(rows, blocks, width), rows.where(is_anchor)
    positive = F.struct(F.col("rank").alias("place"), "id", "score")
    near = _search(trees, anchors.withColumn("positives", F.lit(None).cast("array<struct<id:bigint,score:bigint>>")),
                   blocks, packs, width, POSITIVES, same=True)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(positive)).alias("positives"))
    found = _search(trees, store(anchors.join(near, "id"), "anchors"), blocks, packs, width, NEGATIVES, same=False)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, scored in whole numbers; every seventh label is taken as wrong."""
    wrong = F.col("vec_id") % 7 == 0
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.when(wrong, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
