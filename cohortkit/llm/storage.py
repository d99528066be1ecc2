"""Intermediate tables in the shared workspace."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import workspace


#: Rows of stored tables may be megabytes long.  By default, files are cut into pages and row groups only after a hundred
#: rows, and a task that writes or reads such rows holds all of them at once.
SHORT_GROUPS = {"parquet.block.size": 32 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def row_key() -> Column:
    """Identifies a row of ``(doc_id, text)``, whether its id is null, repeated or neither."""
    return F.xxhash64("doc_id", "text")


def whole(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, named ``doc``, so that no column a job adds meets one of the same name."""
    return F.struct(*[docs[c] for c in docs.columns]).alias("doc")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared workspace and return a plan that starts from the files.

    Every call writes a new folder, so a rerun never reads half-written or older rows.  The table
    survives the loss of executors, and its known size lets Spark decide on broadcasts.  The folders
    stay until whoever owns the workspace expires them, because returned plans still read them.
    """
    spark = df.sparkSession
    path = f"{workspace(spark)}/cohortkit/llm/{name}-{uuid.uuid4().hex}"
    df.write.options(**SHORT_GROUPS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
