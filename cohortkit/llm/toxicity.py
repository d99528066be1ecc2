"""Toxicity of texts from their nearest labelled examples.

Labelled documents become TF-IDF vectors over all their words; terms that set toxic examples apart weigh more.
A text is compared with them by exact cosine through an inverted index whose postings are kept in blocks with
their largest weight: blocks are scored from the highest possible similarity down, and the search ends when no
block left can reach the nearest examples found.  The neighbours vote by similarity, the votes are calibrated on
the examples themselves, each scored without itself, and the nearest examples are returned as evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import store, whole
from cohortkit.session import read_table

#: Labelled documents that the index is fitted on, at most (about: they are drawn by hash).
MAX_EXAMPLES = 4_000
#: A term is telling when most examples that have it are toxic, and when chance would gather so many toxic ones
#: with a probability of at most exp(-MIN_EVIDENCE).  It weighs TELLING times as much as its frequency alone gives.
MIN_EVIDENCE = 9.0
TELLING = 1000.0
NEIGHBOURS = 15
BLOCK = 1024
TOXIC_SCORE = 0.7
#: Words longer than these also count by so many first bytes, so related words support each other.
STEMS = (5, 6, 7)
#: A term found at least so often in a text counts as a further term: clean texts hold a telling word once by chance.
REPEATS = (2, 4)

#: ASCII letters in lower case; every other ASCII character separates words, all other bytes stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _terms(text: str | bytes | None) -> dict[bytes, int]:
    """Occurrences of each word and word beginning, also under the numbers of REPEATS that they reach."""
    words = Counter((text.encode() if isinstance(text, str) else text or b"").translate(_FOLD).split())
    counts = dict(words)
    for length in STEMS:
        for word, n in words.items():
            if len(word) > length:
                stem = word[:length] + b"*"
                counts[stem] = counts.get(stem, 0) + n
    repeated = [(term, n) for term, n in counts.items() if n >= REPEATS[0]]
    return counts | {b"%s %d" % (term, least): n for term, n in repeated for least in REPEATS if n >= least}


def _examples_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [list(_terms(t)) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(terms, pa.list_(pa.binary()))], names=["toxic", "terms"])


class ExampleIndex:
    """Labelled TF-IDF vectors in a block-max inverted index."""

    def __init__(self, idf: dict[bytes, float], ids: list, toxic: np.ndarray, counts: Iterable[dict[bytes, int]]):
        self.number = {t: i for i, t in enumerate(idf)}
        self.idf = np.array(list(idf.values()))
        vectors = [self._vector(c) for c in counts]
        known = [i for i, v in enumerate(vectors) if len(v[0])]
        self.ids, self.toxic = [ids[i] for i in known], toxic[known].astype(float)
        blank = np.delete(toxic, known)
        self.blank_score = float((blank.sum() + toxic.mean()) / (len(blank) + 1)) if len(toxic) else 0.0
        term = np.concatenate([np.zeros(0, int), *[vectors[i][0] for i in known]])
        weight = np.concatenate([np.zeros(0), *[vectors[i][1] for i in known]])
        example = np.repeat(np.arange(len(known)), [len(vectors[i][0]) for i in known])
        shape = len(known) // BLOCK + 1, len(idf)
        #: Largest weight of each term in each block, and where its postings start and end there.
        self.top = np.zeros(shape)
        np.maximum.at(self.top, (example // BLOCK, term), weight)
        order = np.lexsort((term, example // BLOCK))
        self.example, self.weight = example[order] % BLOCK, weight[order]
        self.n = np.bincount(example // BLOCK * shape[1] + term, minlength=shape[0] * shape[1])
        self.end = np.cumsum(self.n).reshape(shape)
        self.n = self.n.reshape(shape)
        self.levels = self._calibrate(vectors, known)

    def _vector(self, counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        found = {i: n for t, n in counts.items() if (i := self.number.get(t)) is not None}
        if not found:
            return np.zeros(0, int), np.zeros(0)
        terms = np.fromiter(found, int, len(found))
        weights = (1 + np.log(np.fromiter(found.values(), float, len(found)))) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine, ties by their order, and those cosines."""
        bound = self.top[:, terms] @ weights
        found, near = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            # Rounding may put a sum just above its bound; the margin keeps such ties.
            if not bound[block] or len(near) == k and bound[block] < near[-1] - 1e-9:
                break
            n, end = self.n[block, terms], self.end[block, terms]
            at = np.repeat(end - np.cumsum(n), n) + np.arange(n.sum())
            scores = np.bincount(self.example[at], np.repeat(weights, n) * self.weight[at], BLOCK)
            hit = np.flatnonzero(scores >= max(near[-1] - 1e-9 if len(near) == k else 0, 1e-12))
            if len(hit):
                found, near = np.append(found, hit + block * BLOCK), np.append(near, scores[hit])
                best = np.lexsort((found, -near.round(12)))[:k]
                found, near = found[best], near[best]
        return found, near

    def _calibrate(self, vectors: list, known: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Share of toxic examples by vote, smoothed so that it never falls as the vote rises."""
        votes = np.zeros(len(known))
        for i, at in enumerate(known):
            found, near = self.nearest(*vectors[at], k=NEIGHBOURS + 1)
            others = found != i
            votes[i] = np.average(self.toxic[found[others]], weights=near[others]) if others.any() else self.blank_score
        pools: list[list[float]] = []  # sum of labels, examples, highest vote
        for vote in np.unique(votes.round(2)):
            own = self.toxic[votes.round(2) == vote]
            pools.append([own.sum(), len(own), vote])
            while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
                a, n, high = pools.pop()
                pools[-1] = [pools[-1][0] + a, pools[-1][1] + n, high]
        sums, sizes, highs = np.array(pools).reshape(-1, 3).T
        return highs, (sums + 0.5 * self.blank_score) / (sizes + 0.5)

    def score(self, text: str | None) -> tuple[float, list]:
        """Calibrated probability that a text is toxic, and the ids of its nearest examples."""
        terms, weights = self._vector(_terms(text))
        if not len(terms) or not self.ids:
            return self.blank_score, []
        found, near = self.nearest(terms, weights)
        vote = np.average(self.toxic[found], weights=near)
        highs, shares = self.levels
        return float(shares[min(np.searchsorted(highs, round(vote, 2)), len(shares) - 1)]), [self.ids[i] for i in found[:3]]


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Fit an index on ``docs (doc_id, text)`` labelled by ``labels (doc_id, toxic)``.

    About ``max_examples`` labelled documents are used, chosen by a hash of their doc_id; the driver receives
    only their word counts.  Null labels are skipped; a doc_id with several labels is toxic if any says so.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("bigint").alias("toxic"))
    share = min(1.0, max_examples / max(labels.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    # The draw bounds the chosen labels, so they are safe to broadcast.
    examples = docs.select("doc_id", "text").join(F.broadcast(labels.where(drawn)), "doc_id")
    examples = store(examples.dropDuplicates(["doc_id"]), "examples")
    n = examples.agg(F.count("*").alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    terms = examples.select("toxic", "text").mapInArrow(_examples_terms, "toxic bigint, terms array<binary>")
    use = terms.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")
    )
    rate, share = n.toxic / max(n["all"], 1), F.col("n_toxic") / F.col("n")
    others = F.col("n") - F.col("n_toxic")
    # The Chernoff bound on finding n_toxic toxic ones among n examples.
    evidence = F.col("n_toxic") * F.ln(share / (rate or 1)) + F.when(others > 0, others * F.ln((1 - share) / (1 - rate or 1))).otherwise(0)
    telling = (2 * F.col("n_toxic") > F.col("n")) & (share > rate) & (evidence >= MIN_EVIDENCE)
    use = use.select("term", "n", F.coalesce(telling, F.lit(False)).alias("telling"))
    # Beginnings and repeats of words only count where they tell something.
    use = use.where(F.col("telling") | ~F.col("term").cast("string").rlike("[* ]")).orderBy("term").toArrow()
    rarity = np.log((1 + n["all"]) / use["n"].to_numpy()) + 1e-6
    idf = dict(zip(use["term"].to_pylist(), (rarity * np.where(use["telling"].to_numpy(), TELLING, 1)).tolist()))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [[(t, c) for t, c in _terms(x).items() if t in idf] for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(own, pa.map_(pa.binary(), pa.int64()))],
                names=["doc_id", "toxic", "counts"],
            )

    rows = examples.select("doc_id", "toxic", "text").mapInArrow(counts, "doc_id bigint, toxic bigint, counts map<binary,bigint>")
    rows = rows.toArrow().sort_by("doc_id")
    # One example's counts at a time become Python objects, which take many times the memory of the table.
    return ExampleIndex(idf, rows["doc_id"].to_pylist(), rows["toxic"].to_numpy(), (dict(c.as_py()) for c in rows["counts"]))


def with_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Add ``toxicity``, a struct of ``score`` and ``evidence`` (nearest labelled doc_ids), to ``docs (text)``.

    Whole texts are scored.  A null or empty text, or one that shares no word with any example, has no evidence and
    gets the share of toxic ones among such examples.  An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<bigint>")
    def toxicity(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.DataFrame([shared.value.score(t) for t in texts], columns=["score", "evidence"])

    return docs.withColumn("toxicity", toxicity("text"))


def _held_out() -> Column:
    """A third of the documents, by their doc_id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted, evidence)`` per row of ``docs (doc_id, text)``."""
    scored = with_toxicity(docs.select("doc_id", "text"), fit(docs, labels.where(~_held_out())))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxicity.evidence",
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""
    scored = with_toxicity(docs.select(whole(docs), "text"), fit(docs, labels.where(~_held_out())))
    return scored.where(F.col("toxicity.score") < TOXIC_SCORE).select("doc.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
