"""Request coercion, validation, surgery warnings and defaults on hand-made rows."""

from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.session import OPEN_FILES_CONF, store_by_validity


def _request(**over):
    base = {c: presets.FORM_DEFAULTS[c] for c in presets.FEATURES}
    base.update(over)
    return tuple(base[c] for c in presets.FEATURES)


def test_checked_rows_are_written_without_sorting_them(spark, monkeypatch):
    # Spark sorts each task's rows by the flag unless a task may keep a file open for either.
    seen, before, write = [], spark.conf.get(OPEN_FILES_CONF), type(spark.range(1).write).parquet

    def parquet(self, *args, **kwargs):
        seen.append(int(spark.conf.get(OPEN_FILES_CONF)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", parquet)
    rows = spark.range(100).select("id", (F.col("id") % 3 == 0).alias("valid"))
    stored = store_by_validity(rows, "made-up", "/made-up")
    assert sorted(stored.collect()) == sorted(rows.collect())
    assert seen == [2] and spark.conf.get(OPEN_FILES_CONF) == before
