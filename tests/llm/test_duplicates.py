import hashlib
import re
from collections import defaultdict

import pytest

from cohortkit.llm.components import components
from cohortkit.llm.exact_duplicates import exact_duplicates
from cohortkit.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.rows import ODD, documents, edited, lowered, prose


def test_exact_groups_match_plain_comparison(spark):
    long = prose(1, 3000) + ". " + prose(2, 3000)
    texts = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (7, long), (6, long.replace(" ", "\n")), (8, long + "x"), *ODD]
    got = exact_duplicates(documents(spark, texts)).collect()
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered(text)) if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_groups_match_all_pairs(spark):
    """A base with many edited copies, whose copies may differ too much among themselves, and a shared passage."""
    base, passage = prose(3, 300), prose(4, 120)
    texts = [(i, edited(base, i, 6)) for i in range(10, 60)] + [(60, base), (61, base.upper())]
    texts += [(i, passage + " " + prose(i, 60)) for i in range(100, 130)] + ODD
    sets = [shingles(t) for _, t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                label = [label[b] if x == label[a] else x for x in label]
    least = {c: min((i for (i, _), x in zip(texts, label) if x == c and i is not None), default=None) for c in label}
    expected = [(i, len(s), least[c], i == least[c]) for (i, _), s, c in zip(texts, sets, label)]
    got = [tuple(r) for r in near_duplicates(documents(spark, texts)).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_near_duplicates_keep_columns_and_one_of_each_group(spark):
    base = prose(5, 200)
    docs = documents(spark, [(2, edited(base, 1, 2)), (1, base), (3, prose(6, 200))])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1), (None, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "src bigint, dst bigint")).collect()))
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
