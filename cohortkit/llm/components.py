"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import store


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours under the least node around each node.

    ``larger`` moves the neighbours above a node, otherwise the node and those below it move.  The least
    neighbour comes from an aggregation that combines before it shuffles and is joined back, so a node
    with very many links is never gathered in one place.
    """
    pairs = edges.union(edges.select("dst", "src")) if larger else edges
    least = pairs.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    moved = pairs.join(least, "src")
    if larger:
        moved = moved.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = moved.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            least.select("src", F.col("low").alias("dst"))
        )
    return moved.where("src > dst").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that has a link to another node.

    ``edges`` has bigint columns ``src`` and ``dst`` in any direction; self links, repeats and nulls are
    ignored.  ``component`` is the least node reachable.  Alternates two star contractions until every
    node hangs directly under its component; the number of passes grows with the logarithm of the longest
    chain.  Each pass is stored, so a lost executor costs one pass at most.
    """
    edges = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = store(edges.where("src > dst").distinct(), "links")
    total = F.struct(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")))
    seen = edges.agg(total).first()[0]
    while seen[0]:
        edges = store(_star(_star(edges, larger=True), larger=False), "links")
        now = edges.agg(total).first()[0]
        if now == seen:
            break
        seen = now
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        edges.select("dst", "dst").distinct()
    )
