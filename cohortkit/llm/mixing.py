"""Mix sources to target weights with hash thresholds.

Every document has a fixed pseudo-random draw.  A source that is to give part of its words keeps the
documents whose draw lies below a threshold.  The threshold comes from histograms of words by source and
draw: the first level finds the bucket in which the budget ends, each further level refines only that
bucket.  No rows are sorted, and a larger budget always keeps what a smaller one kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import store, whole
from cohortkit.session import read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix per word of the input, and how often a document may appear in it.
GROWTH, REPEATS = 1.5, 2
#: Draws have LEVELS * LEVEL_BITS bits; each histogram has 2 ** LEVEL_BITS buckets per source.
LEVELS, LEVEL_BITS = 4, 10


def _ranked(sources: DataFrame) -> DataFrame:
    """Add ``place``, the position of each source in code point order from 0, null last.

    Ranges of names are counted apart, so no task holds all sources.
    """
    by_name = F.col("source").asc_nulls_last()
    spread = sources.repartitionByRange(by_name).withColumn("range", F.spark_partition_id())
    spread = store(spread, "sources")
    counts = spread.groupBy("range").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = counts.select("range", before.alias("first"))
    place = F.col("first") + F.row_number().over(Window.partitionBy("range").orderBy(by_name)) - 1
    return spread.join(first, "range").withColumn("place", place).drop("range", "first")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: GROWTH of all words, shared by weight.

    A target stops at REPEATS times its source's size; what lies above is shared again among the others by
    weight until no target is above its limit.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    weighed = store(_ranked(sources).withColumn("weight", weight).drop("place"), "weights")
    limit = F.col("source_size") * REPEATS
    wanted = (weighed.agg(F.sum("source_size")).first()[0] or 0) * GROWTH
    level, full = 0.0, -1
    while True:
        above = limit <= F.col("weight") * level
        got = weighed.agg(
            F.count(F.when(above, 1)).alias("full"), F.sum(F.when(above, limit)).alias("limits"),
            F.sum(F.when(~above, F.col("weight"))).alias("weights"),
        ).first()
        if got.full == full or not got.weights:
            break
        full, level = got.full, (wanted - (got.limits or 0)) / got.weights
    return weighed.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(float(level)))).drop("weight")


def _draws(docs: DataFrame) -> DataFrame:
    """Add each row's words and its draw."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({
        "mix_size": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"),
        "mix_draw": F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - LEVELS * LEVEL_BITS),
    })


def source_thresholds(rows: DataFrame) -> DataFrame:
    """How often the mix takes each source whole (``passes``), and the draw (``cut``) below which once more.

    ``rows`` has ``source, mix_size, mix_draw``.  Returns ``mix_source, source_size, target, passes, cut``.
    """
    sources = source_targets(rows.groupBy("source").agg(F.sum("mix_size").alias("source_size")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    edge = sources.withColumnRenamed("source", "mix_source").withColumn("passes", passes).withColumn("rest", rest)
    edge = store(edge.withColumn("cut", F.lit(0).cast("bigint")), "edges")
    same = F.col("mix_source").eqNullSafe(F.col("source"))
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        known = edge.select("mix_source", "cut")
        inside = rows.join(known, same & (F.shiftright("mix_draw", shift + LEVEL_BITS) == F.col("cut")))
        sums = inside.groupBy("source", F.shiftright("mix_draw", shift).alias("bucket")).agg(F.sum("mix_size").alias("words"))
        through = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        ends_here = (F.col("through") > F.col("rest")) & (F.col("through") - F.col("words") <= F.col("rest"))
        found = edge.join(sums.withColumn("through", through).where("words > 0"), same & ends_here, "left")
        rest = F.coalesce(F.col("rest") - F.col("through") + F.col("words"), F.lit(0.0))
        cut = F.coalesce("bucket", F.shiftleft("cut", LEVEL_BITS))
        if level == LEVELS - 1:
            cut = cut + F.when(2 * rest > F.col("words"), 1).otherwise(0)
        edge = found.select("mix_source", "source_size", "target", "passes", cut.alias("cut"), rest.alias("rest"))
        edge = store(edge, "edges")
    return edge.drop("rest")


def _with_copies(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    more = F.when(F.col("mix_draw") < F.col("cut"), 1).otherwise(0)
    rows = rows.join(thresholds, F.col("source").eqNullSafe(F.col("mix_source")))
    return rows.withColumn("mix_copies", (F.col("passes") + more).cast("int"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, source, copies)`` per row of ``docs (doc_id, text, source)``.

    ``size`` counts the words of a text and ``copies`` says how often the mix takes the document.  The words
    taken from a source differ from its target by at most half of the document at the threshold (or of the
    rows that repeat it).  Reruns agree.  A null text has no words; a null source is a source of its own.
    Other columns of ``docs`` are ignored.
    """
    rows = store(_draws(docs.select("doc_id", "text", "source")).drop("text"), "draws")
    return _with_copies(rows, source_thresholds(rows)).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target",
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"), "source", F.col("mix_copies").alias("copies"),
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as the mix takes it."""
    thresholds = source_thresholds(store(_draws(docs.select("doc_id", "text", "source")).drop("text"), "draws"))
    rows = _with_copies(_draws(docs.select(whole(docs), "doc_id", "text", "source")), thresholds).where("mix_copies > 0")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "mix_copies"))).select("doc.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table, at 150% of its words."""
    return mix_sources(read_table(spark, data_dir, "documents"))
