"""Masked pseudo-likelihood of documents: every word predicted from the words on both sides.

A network sees the classes of the two words before and after a position and gives probabilities for the
hidden word's class; frequent words are classes of their own and the others share classes by hash.  This
prediction is mixed with how often the corpus has the word right after its left neighbour and right before
its right one.  A document's score is the sum of these conditional log-probabilities.  Words and neighbours
are counted over the whole corpus, and the counts stay distributed.  The network learns from all positions of
every document: shards train it in parallel from the same start and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.shingles import mix, slabs, word_hashes
from cohortkit.llm.storage import store
from cohortkit.session import read_table

#: Classes: so many frequent words, then so many hashed groups of the others, then one for text edges.
FREQUENT, GROUPS = 96, 32
EDGE = FREQUENT + GROUPS
OFFSETS = (-2, -1, 1, 2)
HIDDEN = 24
#: A shard that the network learns from holds about so many positions.
SHARD_POSITIONS = 3_000_000
#: Weights are averaged after every round, and each round learns from its share of every slab's texts.
#: A shard learns in at least so many steps; one with fewer batches goes over them again.
ROUNDS, STEPS, BATCH, RATE = 3, 400, 512, 0.5
#: Stands before the first and after the last word of a text.
BORDER = np.uint64(0x5851F42D4C957F2D)
#: Words and pairs are counted in ranges of their hashes that hold about so many entries.
RANGE_ENTRIES = 2_000_000
#: The network's prediction weighs as much as so many occurrences of a neighbour.
PRIOR = 4.0


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin."""
    return word_hashes([(t or "").encode() for t in texts])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slab of texts, compressed."""
    for batch in batches:
        for start, end in slabs([t or "" for t in batch.column("text").to_pylist()]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch.slice(start, end - start))
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["docs"])


def _unpack(docs: bytes, part: slice = slice(None)) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A slab's rows, the words of those in ``part``, and where each text's words begin."""
    rows = pa.ipc.open_stream(docs).read_all()
    return rows, *_words(rows["text"].to_pylist()[part])


def packed(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` stored as slabs, each with a number of its own."""
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_pack, "docs binary")
    return store(rows.withColumn("slab", F.monotonically_increasing_id()), "texts")


def _slab_words(batches: Iterator[pa.RecordBatch], step: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of each slab, or of the texts in it that round ``step`` learns from; every text belongs to one round."""
    for batch in batches:
        for slab, docs in zip(batch.column("slab").to_pylist(), batch.column("docs")):
            part = slice(None) if step is None else slice((slab + step) % ROUNDS, None, ROUNDS)
            yield slab, *_unpack(docs.as_py(), part)[1:]


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second bytes and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _entries(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers of what is counted: the words in order, with BORDER before each text, and then each one's pair with the next."""
    row = np.append(np.insert(words, offsets[:-1], BORDER), BORDER)
    first = mix(row[:-1])
    # 56 bits tell apart the pairs of many terabytes of text but for a vanishing part.
    return np.concatenate([first, mix(first + row[1:])]) >> np.uint64(8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words, _ in _slab_words(batches):
        seen, n = np.unique(words, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(n)], names=["word", "n"])


class ContextModel:
    """Class of each word, the classes' sizes, the network's weights, and the corpus that words are counted in."""

    def __init__(self, corpus: DataFrame, frequent: dict[int, int], groups: dict[int, int], seed: int = 5):
        self.corpus = corpus
        top = np.array(list(frequent), np.int64).view(np.uint64)
        self.rank = np.argsort(top).astype(np.int16)
        self.top = top[self.rank]
        self.totals = np.zeros(EDGE)
        self.totals[: len(top)] = list(frequent.values())
        for group, n in groups.items():
            self.totals[FREQUENT + group] = n
        rng = np.random.default_rng(seed)
        self.shapes = [(len(OFFSETS), EDGE + 1, HIDDEN), (HIDDEN + 1, EDGE)]
        frequency = np.log((self.totals + 1) / (self.totals + 1).sum())
        inner = rng.normal(0, 0.1, (HIDDEN, EDGE))
        self.weights = np.concatenate([rng.normal(0, 0.3, self.shapes[0]).ravel(), inner.ravel(), frequency]).astype(np.float32)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"corpus": None}  # tasks get the table's rows from their plan

    def classes(self, words: np.ndarray) -> np.ndarray:
        out = (FREQUENT + (words & np.uint64(GROUPS - 1))).astype(np.int16)
        if len(self.top):
            at = np.minimum(np.searchsorted(self.top, words), len(self.top) - 1)
            out = np.where(self.top[at] == words, self.rank[at], out)
        return out

    def layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = int(np.prod(self.shapes[0]))
        return weights[:cut].reshape(self.shapes[0]), weights[cut:].reshape(self.shapes[1])

    def contexts(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of every word, and the classes around it, with EDGE beyond its text."""
        own = self.classes(words)
        reach = max(OFFSETS)
        padded = np.full(len(own) + 2 * reach, EDGE, np.int16)
        padded[reach : reach + len(own)] = own
        around = np.stack([padded[reach + o : reach + o + len(own)] for o in OFFSETS], axis=1)
        lengths = np.diff(offsets)
        place = np.arange(len(own)) - np.repeat(offsets[:-1], lengths)
        left = np.repeat(lengths, lengths) - 1 - place
        for column, offset in enumerate(OFFSETS):
            around[(place + offset < 0) | (left < offset), column] = EDGE
        return own, around

    def _forward(self, taps: np.ndarray, dense: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = taps[0].take(around[:, 0], axis=0)
        for column in range(1, len(OFFSETS)):
            hidden += taps[column].take(around[:, column], axis=0)
        np.tanh(hidden, out=hidden)
        logits = hidden @ dense[:-1]
        logits += dense[-1]
        return hidden, logits

    def train(self, weights: np.ndarray, own: np.ndarray, around: np.ndarray, steps: int, seed: int) -> None:
        """Change ``weights`` by stochastic gradient descent on all given positions, in at least ``steps`` steps."""
        taps, dense = self.layers(weights)
        rng = np.random.default_rng(seed)
        flat = taps.reshape(-1)
        places, starts = np.arange(taps.size).reshape(-1, HIDDEN), np.arange(len(OFFSETS)) * (EDGE + 1)
        for step in range(max(steps, -(-len(own) // BATCH))):
            at = step * BATCH % len(own)
            if at < BATCH:
                order = rng.permutation(len(own))
            pick = order[at : at + BATCH]
            near = around[pick]
            hidden, error = self._forward(taps, dense, near)
            error -= error.max(axis=1, keepdims=True)
            np.exp(error, out=error)
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(pick)), own[pick]] -= 1
            error *= RATE / len(pick)
            back = (error @ dense[:-1].T) * (1 - hidden**2)
            dense[:-1] -= hidden.T @ error
            dense[-1] -= error.sum(axis=0)
            # Single numbers are changed in place several times faster than rows.
            changed = places.take(near + starts, axis=0)
            np.subtract.at(flat, changed.ravel(), np.broadcast_to(back[:, None], changed.shape).ravel())

    def log_probabilities(self, words: np.ndarray, offsets: np.ndarray, counts: np.ndarray, own: int) -> np.ndarray:
        """Log-probability of every word given the words around it.

        ``counts`` are those of the occurrences in ``_entries``; ``own`` is 1 for texts of the corpus, whose
        occurrences are no evidence for themselves, and 0 for others.
        """
        kind, around = self.contexts(words, offsets)
        taps, dense = self.layers(self.weights)
        network = np.zeros(len(kind))
        for start in range(0, len(kind), 4096):
            part = slice(start, start + 4096)
            logits = self._forward(taps, dense, around[part])[1]
            chosen = logits[np.arange(len(logits)), kind[part]]
            # Weights stay small enough for exponentials in single precision.
            network[part] = chosen - np.log(np.exp(logits, out=logits).sum(axis=1))
        alone, pairs = counts.astype(float).reshape(2, -1)
        at = np.arange(len(words)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
        after = np.append(alone, alone[:1])[at + 1]  # the last text ends at a border like the one before the first
        # One place in each class is left for words that the corpus does not have.
        base = np.exp(network) * np.where(kind < FREQUENT, 1, np.maximum(alone[at], 1) / (self.totals[kind] + 1))
        left = (np.maximum(pairs[at - 1] - own, 0) + PRIOR * base) / (np.maximum(alone[at - 1] - own, 0) + PRIOR)
        right = (np.maximum(pairs[at] - own, 0) + PRIOR * base) / (np.maximum(after - own, 0) + PRIOR)
        return np.log((base + left + right) / 3)


def fit(docs: DataFrame) -> ContextModel:
    """Count all words of ``docs (doc_id, text)`` and train on all positions of all its documents."""
    corpus = packed(docs)
    counts = store(corpus.mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    frequent = {r.word: r.n for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()}
    others = counts.where(~F.col("word").isin(list(frequent))) if frequent else counts
    group = F.col("word").bitwiseAND(GROUPS - 1).alias("group")
    groups = {r.group: r.n for r in others.groupBy(group).agg(F.sum("n").alias("n")).collect()}
    model = ContextModel(corpus, frequent, groups)
    shards = max(1, int(model.totals.sum()) // SHARD_POSITIONS)
    for step in range(ROUNDS):

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, waiting, seen = model.weights.copy(), [], 0

            def learn() -> None:
                own, around = (np.concatenate(a) for a in zip(*waiting))
                model.train(weights, own, around, 0 if seen > len(own) else STEPS, seed=step)
                waiting.clear()

            for _, words, offsets in _slab_words(batches, step):
                if len(words):
                    waiting.append(model.contexts(words, offsets))
                    seen += len(words)
                if sum(len(own) for own, _ in waiting) >= STEPS * BATCH:
                    learn()
            if waiting:
                learn()
            if seen:
                columns = [pa.array(np.arange(len(weights))), pa.array(weights.astype(float)), pa.array(np.full(len(weights), seen))]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "weight", "n"])

        trained = corpus.coalesce(shards).mapInArrow(train, "place bigint, weight double, n bigint")
        mean = trained.groupBy("place").agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")).toArrow().sort_by("place")
        if mean.num_rows:
            model.weights = mean["weight"].to_numpy().astype(np.float32)
    return model


def _answers(key: tuple, rows: pa.Table) -> pa.Table:
    """How often the corpus has each entry that a slab asks for."""
    numbers = [np.cumsum(_from_planes(b, np.uint64), dtype=np.uint64) for b in rows["numbers"].to_pylist()]
    times = np.concatenate([_from_planes(b, np.uint32) for b in rows["times"].to_pylist()])
    counted = np.repeat(rows["counted"].to_numpy().astype(float), [len(n) for n in numbers])
    _, place = np.unique(np.concatenate(numbers), return_inverse=True)
    found = np.bincount(place, weights=times * counted)[place].astype(np.uint64)
    ends = np.cumsum([len(n) for n in numbers])
    asked = [(s, _planes(found[e - len(n) : e])) for s, e, n in zip(rows["slab"].to_pylist(), ends, numbers) if s is not None]
    columns = [pa.array([s for s, _ in asked], pa.int64()), pa.array([key[0].as_py()] * len(asked), pa.int32())]
    return pa.table([*columns, pa.array([a for _, a in asked], pa.binary())], names=["slab", "range", "found"])


def _score(texts: DataFrame, model: ContextModel) -> DataFrame:
    """Scores of packed texts; the corpus itself is sent to be counted once, as question and as evidence."""
    ranges = max(8, int(model.totals.sum()) // RANGE_ENTRIES)
    own = int(texts is model.corpus)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab, words, offsets in _slab_words(batches):
            numbers, times = np.unique(_entries(words, offsets), return_counts=True)
            place = (numbers >> np.uint64(24)) * np.uint64(ranges) >> np.uint64(32)
            cuts = np.searchsorted(place, np.arange(ranges + 1).astype(np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            parts = [slice(cuts[i], cuts[i + 1]) for i in full]
            steps = [_planes(np.diff(numbers[p], prepend=np.uint64(0))) for p in parts]
            times = [_planes(times[p].astype(np.uint32)) for p in parts]
            columns = [pa.array(np.full(len(full), slab)), pa.array(full.astype(np.int32)), pa.array(steps, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["slab", "range", "numbers", "times"])

    schema = "slab bigint, range int, numbers binary, times binary"
    rows = texts.mapInArrow(entries, schema).withColumn("counted", F.lit(bool(own)))
    if not own:
        corpus = model.corpus.mapInArrow(entries, schema).withColumn("slab", F.lit(None).cast("bigint"))
        rows = rows.union(corpus.withColumn("counted", F.lit(True)))
    answers = rows.groupBy("range").applyInArrow(_answers, "slab bigint, range int, found binary")

    def score(key: tuple, slab: pa.Table, found: pa.Table) -> pa.Table:
        docs, words, offsets = _unpack(slab["docs"][0].as_py())
        counts = np.concatenate([_from_planes(b, np.uint64) for b in found.sort_by("range")["found"].to_pylist()])
        place = np.unique(_entries(words, offsets), return_inverse=True)[1]
        each = model.log_probabilities(words, offsets, counts[place], own)
        sums = np.concatenate([[0.0], np.cumsum(each)])[offsets]
        columns = [docs["doc_id"], pa.array(np.diff(offsets)), pa.array(np.diff(sums))]
        return pa.table(columns, names=["doc_id", "n_words", "log_likelihood"])

    scored = texts.groupBy("slab").cogroup(answers.groupBy("slab"))
    scored = scored.applyInArrow(score, "doc_id bigint, n_words bigint, log_likelihood double")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def score_likelihood(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Return ``(doc_id, n_words, log_likelihood, per_word)`` per row of ``docs (doc_id, text)``.

    ``log_likelihood`` sums the conditional log-probabilities of all words and ``per_word`` is their mean; a
    text without words has 0 and null.  Repeated rows get equal results; other columns are ignored.
    """
    return _score(packed(docs), model)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of the whole ``documents`` table under a model of itself."""
    model = fit(read_table(spark, data_dir, "documents"))
    return _score(model.corpus, model)
