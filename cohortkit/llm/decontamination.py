"""Benchmark passages in documents, found with a positional inverted index.

The index holds a posting (document, word, position) for every occurrence of a word that the benchmark
uses.  For each window of consecutive item words, the postings of its two rarest words are intersected after
shifting them by their offsets in the item.  The few alignments that remain are checked against the postings
of all item words, which gives the exact stretches that document and item share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import row_key, store, whole
from cohortkit.session import read_table

#: Consecutive words of an item that count as its reuse; a shorter item counts as a whole.
WINDOW = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than digits and letters separate words.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _pieces(text: Column) -> Column:
    """Words in order; the first and last piece may be empty.  Only A-Z are lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _GAP)


def _items(benchmark: DataFrame) -> DataFrame:
    """One row per word of each item: ``item, item_id, n, place, word``; repeated items count once."""
    words = F.filter(_pieces(F.col("text")), lambda w: w != "")
    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), words.alias("words")).distinct()
    return items.select("item", "item_id", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Store the postings ``(doc, word, position)`` of every ``word`` of ``vocabulary`` in ``docs (doc_id, text)``.

    ``doc`` is a hash of doc_id and text, so rows that share a doc_id but not a text stay apart.
    """
    vocabulary = store(vocabulary.select("word").distinct(), "vocabulary")
    words = docs.select(row_key().alias("doc"), F.posexplode(_pieces(F.col("text"))).alias("position", "word"))
    return store(words.join(vocabulary, "word"), "postings")


def phrase_matches(postings: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``(doc, item_id, first, last)``: stretches of a document that hold whole windows of an item."""
    counts = postings.groupBy("word").agg(F.count("*").alias("n_postings"))
    items = items.withColumn("span", F.least("n", F.lit(window)))
    placed = items.join(counts, "word")  # a window with a word that no document has cannot occur
    ahead = Window.partitionBy("item").orderBy("place").rangeBetween(0, window - 1)
    rarest = F.sort_array(F.collect_list(F.struct("n_postings", "place", "word")).over(ahead))
    pairs = placed.withColumn("rarest", rarest).where(F.size("rarest") == F.col("span")).select(
        "item",
        F.col("rarest")[0]["word"].alias("word"), F.col("rarest")[0]["place"].alias("place"),
        F.get("rarest", F.lit(1))["word"].alias("next_word"), F.get("rarest", F.lit(1))["place"].alias("next_place"),
    )
    pairs = store(pairs.distinct(), "anchors")
    start = F.col("position") - F.col("place")
    first = postings.join(pairs, "word").select("doc", "item", start.alias("start"), "next_word", "next_place")
    second = postings.join(pairs.select(F.col("next_word").alias("word")).distinct(), "word").select(
        "doc", F.col("word").alias("next_word"), "position"
    )
    both = first.join(second.withColumnRenamed("doc", "at"), (F.col("at") == F.col("doc"))
                      & (F.col("position") == F.col("start") + F.col("next_place"))
                      & (first["next_word"] == second["next_word"]))
    alone = first.where("next_word is null")  # items of one word
    aligned = store(both.select("doc", "item", "start").union(alone.select("doc", "item", "start")).distinct(), "alignments")

    near = postings.join(store(aligned.select("doc").distinct(), "aligned-documents"), "doc")
    wanted = aligned.join(items, "item").withColumn("position", F.col("start") + F.col("place"))
    found = near.join(wanted, ["doc", "position", "word"])
    found = found.select("doc", "item", "item_id", "start", "span", "place").distinct()
    order = Window.partitionBy("doc", "item", "start").orderBy("place")
    runs = found.withColumn("run", F.col("place") - F.row_number().over(order))
    runs = runs.groupBy("doc", "item", "item_id", "start", "span", "run").agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    return runs.where("high - low + 1 >= span").select(
        "doc", "item_id", (F.col("start") + F.col("low")).alias("first"), (F.col("start") + F.col("high")).alias("last")
    )


def proximity_matches(postings: DataFrame, pairs: DataFrame, within: int) -> DataFrame:
    """Return distinct ``(doc, word, other)`` of ``pairs (word, other)`` that occur at most ``within`` words apart.

    Positions are compared only inside neighbouring stretches of ``within`` words.
    """
    stretch = F.floor(F.col("position") / within)
    left = postings.join(pairs, "word").select("doc", "word", "other", "position", F.explode(
        F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    right = postings.select("doc", F.col("word").alias("other"), F.col("position").alias("at"), stretch.alias("stretch"))
    near = left.join(right, ["doc", "other", "stretch"]).where(F.abs(F.col("at") - F.col("position")) <= within)
    return near.select("doc", "word", "other").distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` per row of ``docs (doc_id, text)``.

    A word is hit when it lies in an occurrence of WINDOW consecutive words of an item of ``benchmark
    (item_id, text)``, or of a whole shorter item.  ``n_items`` counts the items found and ``items_sha256``
    digests their sorted ids.  Null texts have no words, and items without words are never found.  Repeated
    rows get equal results.  Other columns are ignored.
    """
    items = store(_items(benchmark), "items")
    matches = store(phrase_matches(build_index(docs, items), items), "matches")
    before = Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("first"), F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
    hits = matches.select("doc", "first", "last").distinct().select(
        "doc", F.greatest(F.col("last") - fresh + 1, F.lit(0)).alias("new")
    )
    hits = hits.groupBy("doc").agg(F.sum("new").alias("n_hit"))
    names = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    found = hits.join(matches.groupBy("doc").agg(names.alias("items")), "doc")
    rows = docs.select(
        "doc_id", row_key().alias("doc"), F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(store(found, "contaminated"), "doc", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark reuse in the whole ``documents`` table."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, with all their columns."""
    items = store(_items(benchmark), "items")
    found = store(phrase_matches(build_index(docs, items), items).select(F.col("doc").alias("row")).distinct(), "contaminated-rows")
    return docs.select(whole(docs), row_key().alias("row")).join(found, "row", "left_anti").select("doc.*")
