"""Balanced shards by vector bin packing over bytes, tokens and rows.

Equal texts form a group that stays together.  Groups are gathered into a bounded number of units, so the
packing itself handles a few thousand vectors however large the corpus is: a unit is a hash range of small
groups or a piece of a group too large to place whole.  Each unit, largest first, goes to the shard where
the dot product of its vector with the shard's residual capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import store
from cohortkit.session import read_table

SHARDS = 8
#: Hash ranges of small groups; with the pieces of large groups this bounds what the packing sees.
RANGES = 4096
#: A group larger than this part of a shard, in any measure, is cut into pieces of about that size.
PIECE = 1 / 16
MEASURES = ["size", "tokens", "rows"]


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each vector; measures count in units of one shard's even share."""
    even = np.maximum(vectors.sum(axis=0) / shards, 1)
    vectors = vectors / even
    residual = np.ones((shards, vectors.shape[1]))
    out = np.zeros(len(vectors), dtype=np.int64)
    for i in np.argsort(-vectors.max(axis=1), kind="stable"):
        out[i] = np.argmax(residual @ vectors[i])
        residual[out[i]] -= vectors[i]
    return out


def _measured(docs: DataFrame, kept: list[str]) -> DataFrame:
    """Measures of each row of ``docs (doc_id, text)``, and its ``kept`` columns as ``doc``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.struct(*[docs[c] for c in kept]).alias("doc"),
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_group"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("tokens"),
        F.lit(1).cast("bigint").alias("rows"),
    )


def _place(docs: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """Measured ``docs`` with ``shard`` and ``slot``; ``sizes`` are the stored measures of the same rows."""
    spark = docs.sparkSession
    totals = sizes.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]).first()
    sums = sizes.groupBy("text_group").agg(*[F.sum(m).alias(m) for m in MEASURES])
    share = F.greatest(*[F.col(m) * (shards / max(totals[m], 1)) for m in MEASURES])
    # At most len(MEASURES) * shards / PIECE groups can be this large, so their list is safe to broadcast.
    large = sums.where(share > PIECE).select("text_group", F.ceil(share / PIECE).cast("int").alias("pieces"))
    large = F.broadcast(store(large, "large-groups"))
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    part = F.when(F.col("pieces").isNull(), F.pmod("text_group", F.lit(RANGES))).otherwise(F.col("text_group"))

    def divided(rows: DataFrame) -> DataFrame:
        rows = rows.join(large, "text_group", "left")
        return rows.withColumns({"part": part, "piece": F.coalesce(piece, F.lit(-1)).cast("int")}).drop("text_group", "pieces")

    units = divided(sizes).groupBy("part", "piece").agg(*[F.sum(m).alias(m) for m in MEASURES]).toPandas()
    units = units.sort_values(["part", "piece"], ignore_index=True)
    units["shard"] = pack(units[MEASURES].to_numpy(float), shards).astype("int32")
    units["first_slot"] = units.groupby("shard")["rows"].cumsum() - units["rows"]
    placed = spark.createDataFrame(
        units[["part", "piece", "shard", "first_slot"]], "part bigint, piece int, shard int, first_slot bigint"
    )
    order = Window.partitionBy("part", "piece").orderBy("doc_id", "text_crc32", "size")
    slot = F.col("first_slot") + F.row_number().over(order) - 1
    return divided(docs).join(F.broadcast(placed), ["part", "piece"]).withColumn("slot", slot)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Return every row of ``docs (doc_id, text)`` with all its columns, its ``shard`` and its ``slot`` there.

    The shards' total sizes are nearly equal, where a text's size is its UTF-8 bytes plus one.  ``slot``
    counts from 0 without gaps in each shard.  Equal texts share a shard unless their group is larger than a
    sixteenth of one, and then it is split by doc_id.  A null text counts as an empty one.  Repeated rows
    each get a slot of their own; null doc_ids are allowed.  Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = _measured(docs, [c for c in docs.columns if c not in ("shard", "slot")])
    return _place(rows, store(rows.drop("doc"), "sizes"), shards).select("doc.*", "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards 0 to 7 of the whole ``documents`` table, of nearly equal size in bytes, with digests for the texts."""
    sizes = store(_measured(read_table(spark, data_dir, "documents"), ["doc_id"]).drop("doc"), "sizes")
    return _place(sizes, sizes, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens",
    )
