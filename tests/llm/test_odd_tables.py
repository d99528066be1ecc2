"""Pipeline stages with null and repeated ids, and with columns named like those that the stages add themselves."""

from cohortkit.llm import decontamination, language_id, mixing, near_duplicates, sharding, toxicity
from tests.llm.rows import edited, prose

CLASHING = ["target", "cut", "passes", "source_size", "mix_size", "mix_draw", "mix_copies", "shard", "slot", "toxicity", "row", "doc",
            "node", "word", "size"]


def clashing(spark, texts):
    rows = [(i, t, "a", *[f"{c}-{n}" for c in CLASHING]) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING))


def test_stages_keep_clashing_columns(spark):
    docs = clashing(spark, [(i, prose(i, 80)) for i in range(40)])
    before = {tuple(r) for r in docs.collect()}
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id bigint, toxic int")
    items = spark.createDataFrame([(1, prose(3, 80))], "item_id bigint, text string")
    for out in (toxicity.without_toxic(docs, labels), near_duplicates.without_near_duplicates(docs),
                decontamination.without_contamination(docs, items), mixing.mixed(docs)):
        assert out.columns == docs.columns and {tuple(r) for r in out.collect()} <= before
    placed = sharding.assign_shards(docs)
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    assert placed.columns == [*kept, "shard", "slot"]
    assert sorted(map(tuple, placed.select(kept).collect())) == sorted(map(tuple, docs.select(kept).collect()))


def test_rows_are_told_apart_by_id_and_text(spark):
    text, other, passage = prose(1, 200), prose(2, 200), prose(3, 60)
    # Two texts share id 5, and the near copies' partners have no id of their own or a shared one.
    texts = [(None, text), (7, edited(text, 1, 3)), (5, other), (5, prose(4, 200)), (9, edited(other, 2, 3)), (None, passage), (5, passage)]
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(clashing(spark, texts)).collect()}
    assert (None, 7) in found and (9, 5) in found
    kept = [r.text for r in near_duplicates.without_near_duplicates(clashing(spark, texts)).collect()]
    assert edited(text, 1, 3) in kept and text not in kept and other in kept and prose(4, 200) in kept
    items = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    clean = [r.text for r in decontamination.without_contamination(clashing(spark, texts), items).collect()]
    assert sorted(clean) == sorted(t for _, t in texts if t != passage)


def test_signs_are_no_letters(spark):
    # Made-up texts without letters, and one with a single letter.
    texts = [(1, "½ ² ①"), (2, "12 _ !"), (3, "3 é")]
    learned = clashing(spark, [(10 + i, prose(i, 30)) for i in range(20)]).selectExpr("doc_id", "text", "'en' as lang")
    rows = language_id.identify_languages(learned.union(clashing(spark, texts).selectExpr("doc_id", "text", "null"))).collect()
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id < 10} == {1: "und", 2: "und", 3: "en"}
