import hashlib
import re

from cohortkit.llm.decontamination import build_index, find_contamination, proximity_matches, without_contamination
from tests.llm.rows import ODD, documents, lowered, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def test_matches_plain_window_search(spark):
    item, other = prose(1, 30, 50), prose(2, 12, 50)
    items = [(1, item), (2, other), (10, "Élan vital"), (3, None), (4, "..."), (2, other), (5, "w1")]
    texts = [
        (1, prose(3, 40) + " " + item.upper() + ", " + prose(4, 10)),
        (2, " ".join(item.split()[5:17]) + " " + " ".join(item.split()[10:21])),
        (3, " ".join(item.split()[:9])), (4, "an Élan-vital"), (5, "an élan vital"), (6, other + ". " + other),
        (7, prose(5, 400, 50)), *ODD,
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = []
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for item_id, t in items:
            w = words(t)
            n = min(10, len(w))
            for s in range(len(w) - n + 1 if w else 0):
                for k in range(len(own) - n + 1):
                    if own[k : k + n] == w[s : s + n]:
                        hit.update(range(k, k + n))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    got = [tuple(r) for r in find_contamination(documents(spark, texts), benchmark).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_clean_documents_stay_and_empty_tables_work(spark):
    benchmark = spark.createDataFrame([(1, prose(1, 12))], "item_id bigint, text string")
    docs = documents(spark, [(1, prose(1, 12)), (2, prose(2, 12)), (None, "x")])
    assert {r.doc_id for r in without_contamination(docs, benchmark).collect()} == {2, None}
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert not any(r.contaminated for r in find_contamination(docs, benchmark.limit(0)).collect())


def test_proximity(spark):
    docs = documents(spark, [(1, "sun a b moon"), (2, "moon a b c d e sun"), (3, "moon sun"), (4, "sun")])
    pairs = spark.createDataFrame([("sun", "moon")], "word string, other string")
    index = build_index(docs, spark.createDataFrame([("sun",), ("moon",)], "word string"))
    assert proximity_matches(index, pairs, 3).count() == 2
    assert proximity_matches(index, pairs, 6).count() == 3
