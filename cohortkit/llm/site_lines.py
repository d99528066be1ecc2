"""Remove lines that a site repeats across its pages, such as menus and notices.

For every host, a line's ratio is the share of the host's pages that contain it.  Lines above the ratio are
boilerplate.  A host has at most (lines per page) / ratio such lines, so each page can be joined with the
whole list of its host and cleaned in place, without taking pages apart and putting them together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import store
from cohortkit.session import read_table

#: Lines on more than this share of a host's pages go, if they are on at least MIN_PAGES pages.
MAX_RATIO, MIN_PAGES = 0.3, 3

_HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
_BREAK = r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|tr|td|th|table|nav|article|section|header|footer|aside|main|form|pre|blockquote)\b[^>]*>|[\r\n]+"


def page_lines(html: Column) -> Column:
    """Visible lines of a page: text between block elements, trimmed, without markup or empty lines."""
    shown = F.regexp_replace(F.regexp_replace(html, _HIDDEN, " "), _BREAK, "\n")
    text = F.regexp_replace(F.regexp_replace(shown, r"<[^>]*>", ""), r"[ \t\x0B\f]+", " ")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def remove_site_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return ``(page_id, host, n_lines, n_dropped, text)`` per row of ``pages (page_id, url, html)``.

    ``text`` holds the lines that stay, in order.  A page whose url has no host keeps all its lines, and a
    null page has none.  Repeated rows count as pages of their own.  Other columns are ignored.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    lines = F.coalesce(page_lines(F.col("html")), F.array().cast("array<string>"))
    rows = store(pages.select("page_id", host.alias("host"), lines.alias("lines")), "page-lines")
    sited = rows.where("host is not null")
    totals = sited.groupBy("host").agg(F.count("*").alias("n_pages"))
    found = sited.select("host", F.explode(F.array_distinct("lines")).alias("line"))
    found = found.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    common = found.join(totals, "host").where(F.col("n") > max_ratio * F.col("n_pages"))
    common = store(common.groupBy("host").agg(F.collect_set("line").alias("common")), "site-lines")
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("common", line))
    )
    return rows.join(common, "host", "left").withColumn("kept", kept).select(
        "page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``pages`` table without the lines its sites repeat."""
    return remove_site_lines(read_table(spark, data_dir, "pages"))
