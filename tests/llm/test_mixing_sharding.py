from collections import defaultdict

import pytest

from cohortkit.llm.mixing import mix_sources, mixed
from cohortkit.llm.sharding import assign_shards
from tests.llm.rows import ODD, documents, prose


def targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, open_ = {}, set(names)
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(out.values())
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in open_}
        out |= {s: 2.0 * sizes[s] for s in full}
        open_ -= full


def test_mix_meets_targets(spark):
    sources = ["hot", "hot", "hot", "b", "é", None, "Z"]
    texts = [(i, prose(i, 5 + i % 60)) for i in range(1000)] + ODD[:5]
    docs = documents(spark, texts, lambda i: sources[i % len(sources)])
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    expected = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 33 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert sum(r.copies for r in rows) == mixed(docs).count()
    assert mixed(docs).columns == docs.columns


def test_shards_are_even_and_slots_have_no_gaps(spark):
    """A third of all rows are copies of one text, so their group has to be split."""
    texts = [(i, "the same text again" if i % 3 == 0 else prose(i, 5 + i % 80)) for i in range(3000)]
    docs = documents(spark, texts + ODD[:6])
    placed = assign_shards(docs)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert placed.select(docs.columns).exceptAll(docs).count() == 0
    rows = placed.collect()
    assert len(rows) == len(texts) + 6
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert mix_sources(docs).collect() == [] and assign_shards(docs).collect() == []
