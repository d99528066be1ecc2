"""Token counts of texts without tokenizing them in full.

Most words consist of strings that the vocabulary holds as whole tokens.  Which strings encode alone as one token
is proved before any text is read; pre-tokens among them count as one, and only the rest is merged.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.vocabularies import LONGEST, WORD, ByteVocabulary, tokenizer_file
from cohortkit.session import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Tokens that a training window of the target model holds.
WINDOW = 512
#: Words whose counts a Python worker remembers.
REMEMBERED = 800_000


class _Counts(dict):
    """Tokens of each word, found when first asked for."""

    def __init__(self, definition: bytes):
        super().__init__()
        self.vocabulary = ByteVocabulary(definition)

    def __missing__(self, word: str) -> int:
        n = self.vocabulary.count(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n
        return n


@functools.lru_cache(maxsize=2)
def _counts(definition: bytes) -> _Counts:
    """One memory of word counts for all tasks of a Python worker."""
    return _Counts(definition)


def token_counter(spark: SparkSession, definition: bytes) -> Callable[[Column], Column]:
    """A column function that counts the tokens of texts for a byte-level vocabulary in JSON format.

    Counts equal those of the ``tokenizers`` library without begin, end or padding tokens; a special token's
    string inside a text is one token.  Null and empty texts have 0 tokens.
    """
    ByteVocabulary(definition)  # an unsuitable vocabulary is refused here, not in a task
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf(T.LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _counts(shared.value)
        for texts in batches:
            yield pd.Series([sum(map(counts.__getitem__, WORD.findall(t))) if t else 0 for t in texts], dtype="int64")

    return count


def document_token_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    count = token_counter(spark, tokenizer_file(VOCABULARY, folder))
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > WINDOW)
