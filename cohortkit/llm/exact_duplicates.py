"""Exact duplicates through recipes of content-defined chunks.

A text is cut where its content says so, after sentence ends, so a passage shared by two texts gives the
same chunks in both.  Chunks are deduplicated once to verify that no two different chunks share an
identifier.  From then on a document is its recipe, the ordered list of its chunk identifiers, and only
recipes are shuffled and compared, a hundredth of the text's length.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import store
from cohortkit.session import read_table

#: A chunk ends after the first sentence end beyond 512 characters, or at 4,096 characters.
CHUNK = r"(?s).{512,4095}?[.!?] |.{1,4096}"


def normalised(text: Column) -> Column:
    """Every run of whitespace (space, and tab to carriage return) as one space; null as empty."""
    # Single spaces already are what they become, so only other runs are touched.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _identifier(chunk: Column, seed: int) -> Column:
    """Two 64-bit hashes of a chunk."""
    return F.array(F.xxhash64(F.lit(2 * seed), chunk), F.xxhash64(F.lit(2 * seed + 1), chunk))


def _verified_seed(chunks: DataFrame) -> int:
    """The first seed under which all different chunks have different identifiers.

    Each different chunk is moved once; repeats are combined before the shuffle.
    """
    for seed in count():
        named = chunks.select(_identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if named.groupBy("id").count().where("count > 1").isEmpty():
            return seed


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs (doc_id, text)``.

    Texts are equal when they are identical after every run of whitespace becomes one space; a null text
    counts as empty.  The row with the smallest doc_id of equal texts is kept.  Rows that repeat that doc_id
    are copies of one document and all carry ``kept``; ``group_size`` counts every row.  A null doc_id is
    kept only where no equal text has one.  Other columns of ``docs`` are ignored.
    """
    text = normalised(F.col("text"))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    seed = _verified_seed(docs.select(F.explode(chunks).alias("chunk")))
    recipe = F.flatten(F.transform(chunks, lambda c: _identifier(c, seed)))
    recipes = store(docs.select("doc_id", recipe.alias("recipe"), F.sha2(text, 256).alias("text_sha256")), "recipes")
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
