"""What a stream has gathered, kept as parts that are merged as they grow in number.

Every micro-batch adds one part.  As soon as FAN parts of a level exist, they become one part of the next level, so
after n batches a reader opens fewer than FAN parts for each of about log(n) levels, and a row is rewritten once a
level.  Parts are never changed.  A record, the head, names those that count; it is written after them, to the one of
two places that doesn't hold the head before it.  So a batch that stops anywhere leaves that earlier head whole, and a
replayed batch starts from it again and counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from cohortkit.sources.tables import empty_like, read_optional

#: Parts of a level that are merged into one of the next.
FAN = 8

HEAD = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("parts", T.ArrayType(T.StructType([T.StructField("folder", T.StringType()), T.StructField("level", T.IntegerType())]))),
    T.StructField("place", T.IntegerType()),
])


def place_part(levels: Sequence[int]) -> tuple[int, int]:
    """Where a new part goes: how many of the parts with these levels stay, and the level of the one that takes in the rest."""
    stay, level = len(levels), 0
    while stay >= FAN - 1 and all(own == level for own in levels[stay - FAN + 1:stay]):
        stay, level = stay - FAN + 1, level + 1
    return stay, level


def _head(spark: SparkSession, store: str, before: float = float("inf")) -> Row | None:
    """The newest head of a batch below ``before``."""
    # A writer may replace the older head while both are read.
    heads = read_optional(spark, f"{store}/heads", HEAD, "json", ignoreMissingFiles="true").collect()
    return max((h for h in heads if h.batch < before), key=lambda h: h.batch, default=None)


def _read(spark: SparkSession, store: str, parts: Sequence[Row], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{store}/parts/{p.folder}" for p in parts])


def add_batch(rows: DataFrame, store: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add the rows of a micro-batch to ``store``, which belongs to one streaming query.

    ``merge`` combines rows of the same key and keeps the columns; it must not matter in which order and in how many
    steps rows are combined.
    """
    spark = rows.sparkSession
    head = _head(spark, store, before=batch_id)
    parts = head.parts if head else []
    stay, level = place_part([p.level for p in parts])
    if stay < len(parts):
        rows = merge(rows.unionByName(_read(spark, store, parts[stay:], rows.schema)))
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{store}/parts/{folder}")
    place = 1 - head.place if head else 0
    record = spark.createDataFrame([(batch_id, [*parts[:stay], (folder, level)], place)], HEAD)
    record.drop("place").coalesce(1).write.mode("overwrite").json(f"{store}/heads/place={place}")


def read_merged(spark: SparkSession, store: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Everything added so far, one row for each key; a store without batches gives an empty table."""
    head = _head(spark, store)
    if not head:
        return empty_like(spark, schema)
    rows = _read(spark, store, head.parts, schema)
    return merge(rows) if len(head.parts) > 1 else rows  # a part holds each key once
