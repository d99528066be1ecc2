"""Each stage keeps the columns of its input, and the last gives every row of the mix a place."""

import os

import corpus_pipeline
from cohortkit.session import read_table


def test_stages(spark, data_root):
    data = os.path.join(data_root, "odd")
    docs = read_table(spark, data, "documents")
    columns, counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, data), "stage")
        counts.append(docs.count())
        assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > 600 and counts[3] > counts[2]
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert placed.select("shard", "slot").distinct().count() == counts[3]
    assert placed.select(columns).exceptAll(docs).count() == 0 and placed.count() == counts[3]
