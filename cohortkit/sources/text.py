"""Delimited-text sources as the clinical files ship them.

* Headerless files with positional columns and a missing-value token.
* Headered files whose missing values are written with any of several tokens.
* Archives that hold one such file each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.tables import report_counts
from cohortkit.sources.versions import publish_once

# Tokens read as missing by common CSV readers (the empty field and the usual spellings of NaN / NA / null).
DEFAULT_NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                     "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


# Text as it stands: quoted fields may hold commas, quotes and line breaks, and padding is kept.
VERBATIM = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "maxCharsPerColumn": "-1"}
# White space that may stand around a number.
ASCII_SPACE = " \t\n\x0b\f\r"
# Types a column can have, each able to hold the values of those before it.
TYPES = ["bigint", "double", "string"]


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType, na: str = "?") -> DataFrame:
    """Positional columns named by ``schema``; the ``na`` token is read as NULL."""
    return spark.read.schema(schema).options(**VERBATIM).option("header", "false").option("nullValue", na).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, na_tokens: Sequence[str] = ("",)) -> DataFrame:
    """Headered text read as strings, every token in ``na_tokens`` made NULL, then cast to ``schema``.

    Spark's reader takes a single null token, so the set is applied as an
    expression.  Casts use ``try_cast``: an unparseable value becomes NULL.
    Pass ``DEFAULT_NA_TOKENS`` to mimic readers that treat the text 'None' as
    missing; the default keeps 'None' as a value.
    """
    raw = _raw_text(spark, path)
    tokens = list(na_tokens)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`") if field.name in raw.columns else F.lit(None)
        c = F.when(~c.isin(tokens), c)
        if not isinstance(field.dataType, T.StringType):
            c = F.btrim(c, F.lit(ASCII_SPACE)).try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def _raw_text(spark: SparkSession, path: str) -> DataFrame:
    """Headered text with every field as it stands."""
    return (spark.read.options(**VERBATIM).option("header", "true").option("inferSchema", "false")
            .option("nullValue", "\u0000").csv(path))


def read_zipped_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the first ``.csv`` member of every ``.zip`` archive under ``path``.

    Archives are listed and read as binary files, one archive per row; each
    is opened inside a task (``mapInPandas``).  An archive without a ``.csv``
    member contributes no rows.  Values are read as text and cast to
    ``schema`` (unparseable values become NULL).
    """
    names = schema.fieldNames()
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])

    def unzip(batches):
        import io
        import zipfile

        import pandas as pd

        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    members = [m for m in archive.namelist() if m.lower().endswith(".csv")]
                    if not members:
                        continue
                    with archive.open(members[0]) as handle:
                        frame = pd.read_csv(handle, dtype=str, keep_default_na=False)
                frame = frame.reindex(columns=names)
                yield frame.where(frame.notna(), None)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option(
        "recursiveFileLookup", "true").load(path).select("content")
    rows = files.mapInPandas(unzip, text_schema)
    return rows.select(*[
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def write_headered_csv(rows: DataFrame, path: str) -> None:
    """Headered text with every field quoted; NULL is written as '?'."""
    rows.write.options(**VERBATIM).options(header="true", quoteAll="true", nullValue="?").csv(path)


def convert_headerless(spark: SparkSession, delivery: str, target: str, schema: T.StructType, count_by: str,
                       na_tokens: Sequence[str] = ("?", *DEFAULT_NA_TOKENS)) -> DataFrame:
    """Turn delivered text without a header into headered text under ``target``, once, and read that as a typed table.

    The delivery's columns are in the order of ``schema``.  A later run finds
    the headered text and neither converts nor rewrites it, unless the run
    that wrote it was interrupted.  The row count and the counts per
    ``count_by`` value are logged and stored beside it.
    """
    names = T.StructType([T.StructField(name, T.StringType()) for name in schema.fieldNames()])

    def write(folder: str) -> None:
        rows = read_headerless_csv(spark, delivery, names, na="?")
        write_headered_csv(rows, f"{folder}/text")
        report_counts(read_csv(spark, f"{folder}/text", schema, na_tokens), f"{folder}/text", count_by)

    return read_csv(spark, f"{publish_once(spark, target, write)}/text", schema, na_tokens)


def _wideness(c: Column) -> Column:
    """Place in TYPES of the narrowest type that holds a text."""
    bare = F.btrim(c, F.lit(ASCII_SPACE))
    whole = bare.rlike(r"^[+-]?[0-9]+\z") & bare.try_cast("bigint").isNotNull()
    number = bare.rlike(r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)\z")
    return F.when(whole, 0).when(number, 1).otherwise(2)


def infer_types(spark: SparkSession, path: str, na_tokens: Sequence[str] = ("?", *DEFAULT_NA_TOKENS)) -> DataFrame:
    """The type of every column of headered text: (position, column_name, type, missing, present).

    Fields equal to a token in ``na_tokens`` are missing and say nothing about
    the type.  A column gets the narrowest type that holds all its other
    fields, or 'string' if it has none.  All columns are found in one pass;
    the widest type wins, in whatever order rows are read.
    """
    raw = _raw_text(spark, path)
    found = []
    for i, name in enumerate(raw.columns, 1):
        c = F.col(f"`{name}`")
        present = c.isNotNull() & ~c.isin(list(na_tokens))
        found.append(F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"),
                              F.max(F.when(present, _wideness(c))).alias("widest"),
                              (F.count(F.lit(1)) - F.count_if(present)).alias("missing"), F.count_if(present).alias("present")))
    rows = raw.agg(F.array(*found).alias("found")).select(F.explode("found").alias("c")).select("c.*")
    kind = F.element_at(F.array(*map(F.lit, TYPES)), F.coalesce("widest", F.lit(2)) + 1)
    return rows.select("position", "column_name", kind.alias("type"), "missing", "present")


def read_inferred(spark: SparkSession, path: str, types: DataFrame,
                  na_tokens: Sequence[str] = ("?", *DEFAULT_NA_TOKENS)) -> DataFrame:
    """Headered text read with the types that :func:`infer_types` found."""
    fields = types.orderBy("position").collect()  # one row for each column
    schema = T.StructType([T.StructField(r.column_name, T._parse_datatype_string(r.type)) for r in fields])
    return read_csv(spark, path, schema, na_tokens)
