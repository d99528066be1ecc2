"""Stream state stays exact and cheap to read, whatever stops between its writes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.streaming import merged

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("n", T.LongType())])


def _sum(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_parts_stay_few_over_many_batches():
    levels, most = [], 0
    for _ in range(10_000):
        stay, level = merged.place_part(levels)
        levels = [*levels[:stay], level]
        most = max(most, len(levels))
    assert sum(merged.FAN ** level for level in levels) == 10_000
    assert most <= (merged.FAN - 1) * 5


def test_stopped_and_replayed_batches_count_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "FAN", 3)
    store = str(tmp_path / "state")
    assert merged.read_merged(spark, store, SCHEMA, _sum).count() == 0

    def add(batch, merge=_sum):
        rows = spark.createDataFrame([(batch % 2, 1), (None, 10)], SCHEMA).coalesce(1)
        merged.add_batch(rows, store, batch, merge)

    def state():
        return {r.key: r.n for r in merged.read_merged(spark, store, SCHEMA, _sum).collect()}

    def stopped(rows):
        raise InterruptedError

    for batch in range(10):
        if batch in (2, 8):  # these merge earlier parts, and stop while they do
            before = state()
            with pytest.raises(InterruptedError):
                add(batch, stopped)
            assert state() == before
        add(batch)
        if batch % 4 == 0:  # stopped after its writes but before the stream noted it: the batch comes again
            add(batch)
    assert state() == {0: 5, 1: 5, None: 100}
    # A head that was being replaced when its writer stopped: the one before it still counts.
    newest = merged._head(spark, store)
    for file in (tmp_path / "state" / "heads" / f"place={newest.place}").iterdir():
        file.unlink()
    assert state() == {0: 5, 1: 4, None: 90}
    add(9)
    assert state() == {0: 5, 1: 5, None: 100}
