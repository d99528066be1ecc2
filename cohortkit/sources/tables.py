"""Table sources and sinks: optional sources and delimited text."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Zero rows with exactly ``schema``."""
    return spark.createDataFrame([], schema)


def _missing(err: AnalysisException) -> bool:
    cls = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return cls == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, resolved by the data source's own file listing."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as err:
        if _missing(err):
            return False
        raise


def read_optional(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  **options) -> DataFrame:
    """Rows at ``path`` read with ``schema``; an absent source is an empty table, not an error."""
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException as err:
        if _missing(err):
            return empty_like(spark, schema)
        raise


def null_token_strings(df: DataFrame, token: str = "?") -> DataFrame:
    """String columns: a value exactly equal to ``token`` becomes NULL; others unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c != F.lit(token), c).otherwise(F.when(c.isNull(), c))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def null_nan_doubles(df: DataFrame) -> DataFrame:
    """Floating columns: NaN becomes NULL; others unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def report_counts(table: DataFrame, path: str, count_by: str) -> None:
    """Log the row count and the counts per ``count_by`` value of the table at ``path``, and write them beside it."""
    counts = table.groupBy(F.col(count_by).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    target = path.rstrip("/") + "_report"
    counts.write.mode("overwrite").json(target)
    totals = table.sparkSession.read.schema("value string, rows long").json(target).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("values"), F.max_by("value", "rows").alias("largest")).first()
    log.info("%s: %s rows, %s values of %s, most often %s", path, totals["rows"] or 0, totals["values"], count_by,
             totals["largest"])


# NULL is written as the conventional marker \N; the empty string is written as "".
# Text that starts with a backslash gets another one, so no text can equal the marker.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headered delimited text without an index column, overwriting earlier output.

    NULL is written as ``\\N`` and the empty string as ``""``, so the two stay
    distinct; quotes are doubled, and every value, padding, the texts 'None'
    and ``\\N`` included, is read back as written.
    """
    df = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered delimited text written by :func:`write_csv` under a declared schema."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false").csv(path)
    return _texts(df, lambda c: F.when(c.startswith("\\\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Apply ``change`` to every string column."""
    return df.withColumns({c: change(F.col(c)) for c, kind in df.dtypes if kind == "string"})
