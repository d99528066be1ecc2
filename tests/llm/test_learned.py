"""Operators that learn: held-out accuracy on small made-up corpora, and odd rows."""

import os
import random

import numpy as np
import pyarrow as pa

from cohortkit.llm import language_id, pseudo_likelihood, toxicity
from cohortkit.session import read_table
from tests.llm.rows import ODD, documents, prose


def test_toxicity_held_out(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    labels = read_table(spark, data, "labels").dropna().dropDuplicates(["doc_id"])
    rows = toxicity.document_toxicity(spark, data).join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert np.mean(toxic) > 0.7 and np.mean(clean) < 0.05


def test_neighbours_votes_and_scores_equal_full_comparison():
    rng = random.Random(2)
    idf = {b"t%d" % i: rng.uniform(0.5, 3) * rng.choice((1, 1, 1, 50)) for i in range(30)}
    counts = [{t: rng.randint(1, 4) for t in rng.sample(list(idf), rng.randint(1, 5))} for _ in range(2500)]
    counts += counts[:40]  # equal examples tie
    toxic = np.array([b"t1" in c or rng.random() < 0.1 for c in counts])
    index = toxicity.ExampleIndex(idf, list(range(len(counts))), toxic, counts)
    assert len(index.top) > 2
    full = np.zeros((len(counts), 30))
    for i, c in enumerate(counts):
        full[i, [int(t[1:]) for t in c]] = [(1 + np.log(n)) * idf[t] for t, n in c.items()]
    full /= np.linalg.norm(full, axis=1, keepdims=True)

    def vote(i, k, but=None):
        near = (full @ full[i]).round(12)
        best = [j for j in np.lexsort((np.arange(len(near)), -near))[:k] if near[j] > 0 and j != but]
        return best, np.average(toxic[best], weights=near[best])

    own = np.array([vote(i, toxicity.NEIGHBOURS + 1, but=i)[1] for i in range(len(counts))]).round(2)
    for i in range(0, len(counts), 41):
        best, expected = vote(i, toxicity.NEIGHBOURS)
        found, near = index.nearest(*index._vector(counts[i]))
        assert found.tolist() == best and np.isclose(np.average(toxic[found], weights=near), expected)
        # The calibrated share at a vote is the highest mean of a run of votes that ends there, over all later ends.
        level = np.searchsorted(np.unique(own), expected.round(2))
        sums = [np.array([toxic[own == v].sum(), (own == v).sum()]) for v in np.unique(own)]
        level = min(level, len(sums) - 1)
        share = max(min(np.divide(*sum(sums[a:b + 1])) for b in range(level, len(sums))) for a in range(level + 1))
        highs, shares = index.levels
        assert abs(shares[min(np.searchsorted(highs, expected.round(2)), len(shares) - 1)] - share) < 0.1


def test_every_text_that_shares_a_word_has_evidence(spark):
    # Made-up words; none is frequent enough to tell toxic texts apart.
    docs = documents(spark, [(i, f"common{'abcdefgh'[i % 8]} single{'abcdefgh'[i // 8]}") for i in range(64)]
                     + [(100, "singlea elsewhere"), (101, "nothing known"), (102, None)])
    labels = spark.createDataFrame([(i, int(i < 8)) for i in range(64)], "doc_id bigint, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(rows[i].evidence for i in [*range(64), 100]) and not rows[101].evidence and not rows[102].evidence
    assert rows[100].score > max(rows[101].score, rows[63].score)


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark, ODD)
    for labels in ([], [(93, 1), (91, None), (93, 0)]):
        rows = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)


def test_language_held_out_and_odd_rows(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(10**6, None, "en"), (10**6 + 1, "12 34 !", None), (10**6 + 2, "", "de")], docs.schema)
    network = language_id.fit(docs.where(~language_id._held_out()))
    rows = language_id.with_language(docs.where(language_id._held_out()).union(odd), network).collect()
    assert np.mean([r.language.name == r.lang for r in rows if r.doc_id < 10**6]) > 0.95
    assert [r.language.name for r in rows if r.doc_id >= 10**6] == ["und"] * 3
    nothing = language_id.identify_languages(documents(spark, ODD).selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_likelihood_prefers_text_in_order(spark):
    rng = random.Random(3)
    start = [f"v{i}" for i in range(40)]
    def chain(n):
        at, out = rng.randrange(40), []
        for _ in range(n):
            out.append(start[at])
            at = (at + rng.choice((1, 2))) % 40
        return out
    texts = [(i, " ".join(chain(200))) for i in range(200)]
    held = [chain(200) for _ in range(20)]
    more = [(1000 + i, " ".join(c)) for i, c in enumerate(held)]
    more += [(2000 + i, " ".join(rng.sample(c, len(c)))) for i, c in enumerate(held)]
    model = pseudo_likelihood.fit(documents(spark, texts))
    got = {r.doc_id: r for r in pseudo_likelihood.score_likelihood(documents(spark, more + ODD), model).collect()}
    assert all(got[1000 + i].per_word > got[2000 + i].per_word + 0.5 for i in range(20))
    assert got[91].log_likelihood == 0 and got[91].per_word is None and got[94].n_words == 60_000
    assert pseudo_likelihood.score_likelihood(documents(spark, []), pseudo_likelihood.fit(documents(spark, []))).count() == 0


def test_likelihood_counts_each_word_exactly(spark):
    """Of 300,000 made-up words seen once, none gets the frequency of one of the 20 words seen 500 times."""
    known = [f"known{i}" for i in range(20)]
    texts = [(i, " ".join(["common0"] + [f"r{i * 3000 + j}" for j in range(3000)] + known * 5 + ["common0"])) for i in range(100)]
    texts += [(1000 + i, f"common{i} " * 1000) for i in range(pseudo_likelihood.FREQUENT)]
    model = pseudo_likelihood.fit(documents(spark, texts))
    asked = documents(spark, [(i, f"r{i}") for i in range(300_000)] + [(10**6 + i, w) for i, w in enumerate(known)])
    rows = pseudo_likelihood.score_likelihood(asked, model).select("doc_id", "per_word").collect()
    assert max(r.per_word for r in rows if r.doc_id < 10**6) < min(r.per_word for r in rows if r.doc_id >= 10**6) - 2


def test_likelihood_knows_the_place_of_less_frequent_words(spark):
    """Each of 4,000 made-up words is followed by one of two others; shuffled texts have the same words."""
    rng = random.Random(4)
    def chain(n):
        at, out = rng.randrange(4000), []
        for _ in range(n):
            out.append(f"u{at}")
            at = (at * 7 + rng.choice((1, 2))) % 4000
        return out
    model = pseudo_likelihood.fit(documents(spark, [(i, " ".join(chain(400))) for i in range(200)]))
    held = [chain(100) for _ in range(20)]
    asked = [(i, " ".join(c)) for i, c in enumerate(held)] + [(100 + i, " ".join(rng.sample(c, 100))) for i, c in enumerate(held)]
    got = {r.doc_id: r.per_word for r in pseudo_likelihood.score_likelihood(documents(spark, asked), model).collect()}
    assert all(got[i] > got[100 + i] + 3 for i in range(20))


def test_likelihood_network_learns_from_every_position(spark):
    text = "red green blue " * 3
    model = pseudo_likelihood.fit(documents(spark, [(1, text)]))
    own, around = model.contexts(*pseudo_likelihood._words([text]))
    logits = model._forward(*model.layers(model.weights), around)[1]
    assert list(logits.argmax(axis=1)) == list(own)


def test_likelihood_network_steps_down_the_gradient_of_a_whole_batch():
    """Classes repeat in the batch; the change is compared with differences of the mean loss."""
    model = pseudo_likelihood.ContextModel(None, {}, {})
    rng = np.random.default_rng(3)
    own, around = rng.integers(0, 6, 400).astype(np.int16), rng.integers(0, 6, (400, 4)).astype(np.int16)

    def loss(weights):
        logits = model._forward(*model.layers(weights), around)[1].astype(float)
        return (np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(own)), own]).mean()

    after = model.weights.copy()
    model.train(after, own, around, 1, seed=1)
    change = after - model.weights
    for at in np.argsort(-abs(change))[[0, 20, 60]].tolist() + [30, 24 * 129 + 50]:
        up, down = model.weights.copy(), model.weights.copy()
        up[at] += 0.01
        down[at] -= 0.01
        slope = (loss(up) - loss(down)) / (float(up[at]) - float(down[at]))
        assert abs(change[at] + pseudo_likelihood.RATE * slope) < 1e-4


def test_word_hashes_ignore_position_and_case():
    words, offsets = pseudo_likelihood._words(["Ab cd", "x " + prose(1, 3) + " AB\tcd", None])
    assert list(words[:2]) == list(words[-2:]) and list(offsets) == [0, 2, 8, 8]


def test_related_words_add_up():
    # Made-up words that share only their beginning.
    terms = toxicity._terms("Grumbold, grumbolix; grumboland grumbolet plain")
    assert terms[b"grumbo*"] == terms[b"grumbo* 2"] == terms[b"grumbo* 4"] == 4
    assert terms[b"plain"] == 1 and b"plain 2" not in terms and b"plain*" not in terms


def test_toxicity_counts_are_read_one_example_at_a_time(spark, monkeypatch):
    docs = documents(spark, [(i, f"{'vile ' if i % 2 else ''}word{i}") for i in range(20)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "ExampleIndex", lambda idf, ids, toxic, counts: (iter(counts) is counts, len(list(counts))))
    assert toxicity.fit(docs, labels) == (True, 20)


def test_every_text_is_learned_from_in_one_round_whatever_the_size():
    for n in (1, 7, 100):
        texts = [f"only{i}" for i in range(n)]
        packed = [r.column("docs")[0] for r in pseudo_likelihood._pack(iter([pa.record_batch({"text": texts})]))]
        slabs = pa.record_batch({"slab": list(range(len(packed))), "docs": pa.array([p.as_py() for p in packed], pa.binary())})
        rounds = [np.concatenate([w for _, w, _ in pseudo_likelihood._slab_words(iter([slabs]), step)])
                  for step in range(pseudo_likelihood.ROUNDS)]
        assert max(map(len, rounds)) - min(map(len, rounds)) <= len(packed)
        assert sorted(np.concatenate(rounds)) == sorted(pseudo_likelihood._words(texts)[0])
