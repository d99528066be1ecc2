"""Idempotent landing of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortkit.sources.tables import report_counts
from cohortkit.sources.versions import publish_once


def land_once(df: DataFrame, path: str, count_by: str | None = None) -> DataFrame:
    """Land ``df`` as Parquet under ``path`` unless a complete landed table is already there.

    Returns the landed rows.  A table that is there is neither rewritten nor
    converted again, so a rerun is idempotent; what an interrupted landing
    left behind is not taken for one.  The row count and the counts per
    ``count_by`` value are logged and written next to the table as a small
    JSON report.
    """
    spark = df.sparkSession

    def write(folder: str) -> None:
        df.write.parquet(f"{folder}/table")
        if count_by is not None:
            report_counts(spark.read.parquet(f"{folder}/table"), f"{folder}/table", count_by)

    return spark.read.schema(df.schema).parquet(f"{publish_once(spark, path, write)}/table")
