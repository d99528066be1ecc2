"""Alignment of two tokenizers over a corpus: which tokens of one cover the bytes of which tokens of the other.

Tasks read texts in slabs of bounded size, tokenize and align each distinct word of a slab once, and keep every
document as a list of words.  A slab sends each of its token pairs once to be counted over the corpus and gets the
counts back, so what is shuffled grows with distinct pairs per slab, not with tokens.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import store
from cohortkit.llm.vocabularies import WORD, byte_vocabulary, piece_vocabulary, tokenizer_file
from cohortkit.session import read_table

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of text after which a slab ends.
SLAB = 8 << 20
#: Words tokenized and aligned at once.
WORDS = 50_000

FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
SLAB_SCHEMA = ("slab string, doc_id array<bigint>, " + "".join(f"{c} array<bigint>, " for c in FIGURES) +
               "groups_sha256 array<string>, words binary, n_words array<int>, links binary, word_links binary, "
               "pairs array<bigint>, holders array<int>")
RESULT_SCHEMA = ("doc_id bigint, " + "".join(f"{c} bigint, " for c in FIGURES) +
                 "n_best bigint, count_sum bigint, groups_sha256 string")


def align(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two tokenizations of the same bytes, given by the byte length of each token.

    Returns the group of each A token, the group of each B token, and the A and the B token of every pair that
    shares a byte.  All tokens are sorted by start; a group ends where a token starts at or after the furthest end
    so far, and pairs are found within groups.
    """
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    a_starts, b_starts = a_ends - a_lengths, b_ends - b_lengths
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= furthest[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    first, last = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends, "left")
    return group[: len(a_ends)], group[len(a_ends):], np.repeat(np.arange(len(a_ends)), last - first), _ranges(first, last - first)


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers ``first[i], first[i] + 1, ...`` of each range i of length ``n[i]``, one range after the other."""
    ends = np.cumsum(n)
    return np.repeat(first - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)


def _sums(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` of lengths ``n``, empty ones included."""
    total, ends = np.concatenate([[0], np.cumsum(values, dtype=np.int64)]), np.cumsum(n)
    return total[ends] - total[ends - n]


class Aligner:
    """Tokenizes and aligns words with a byte-level (A) and a piece (B) vocabulary."""

    def __init__(self, definition: bytes, model: bytes):
        self.a, self.b = byte_vocabulary(definition), piece_vocabulary(model)
        self.bytes = [self.a.token_bytes(), self.b.token_bytes()]
        self.sizes = [np.array([len(t) for t in table]) for table in self.bytes]
        self.names = [[b"%d%s" % (i, mark) for mark in marks for i in range(len(table))]
                      for table, marks in zip(self.bytes, ((b",", b"|"), (b",", b";")))]

    def words(self, words: Sequence[str]) -> dict:
        """Tokens, groups and links of each word; ``exact`` is false where the tokens don't spell the word.

        Tokens never spell more bytes than the word has, so a text with such a word isn't spelt by its tokens.
        """
        tokens = [[self.a.ids(w) for w in words], self.b.ids(words)]
        spelt = [w.encode() for w in words]
        exact = np.ones(len(words), bool)
        for own, table in zip(tokens, self.bytes):
            exact &= np.fromiter((b"".join(map(table.__getitem__, ids)) == s for ids, s in zip(own, spelt)), bool, len(words))
        for own in tokens:
            for i in np.flatnonzero(~exact):
                own[i] = []
        n_a, n_b = (np.array([len(ids) for ids in own], np.int64) for own in tokens)
        a, b = (np.fromiter(itertools.chain.from_iterable(own), np.int64) for own in tokens)
        a_group, b_group, link_a, link_b = align(self.sizes[0][a], self.sizes[1][b])
        word_of_a = np.repeat(np.arange(len(words)), n_a)
        ends = [np.diff(g, append=-1) != 0 for g in (a_group, b_group)]
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        named = [map(names.__getitem__, (ids + end * len(table)).tolist())
                 for names, ids, end, table in zip(self.names, (a, b), ends, self.bytes)]
        named = np.fromiter(itertools.chain(*named), object, len(order))[order].tolist()
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        return {"exact": exact, "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(word_of_a[ends[0]], minlength=len(words)),
                "n_links": np.bincount(word_of_a[link_a], minlength=len(words)), "pair": a[link_a] << 32 | b[link_b],
                "groups": [b"".join(named[i:j]) for i, j in itertools.pairwise(cuts)]}


class _Slab:
    """Documents of a slab as lists of word numbers."""

    def __init__(self):
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.ids, self.words, self.size = [], [], 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        self.ids.append(doc_id)
        words = WORD.findall(" " + text) if text else []
        self.words.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        self.size += len(text or "")

    def row(self, aligner: Aligner) -> pa.RecordBatch:
        parts = [aligner.words(words) for words in itertools.batched(self.number, WORDS)] or [aligner.words(())]
        found = {c: np.concatenate([p[c] for p in parts]) for c in ("exact", "pair", *FIGURES)}
        groups = list(itertools.chain.from_iterable(p["groups"] for p in parts))
        del parts
        pairs, link_pair = np.unique(found["pair"], return_inverse=True)
        first, n_links = np.cumsum(found["n_links"]) - found["n_links"], found["n_links"]
        holders, seen = np.zeros(len(pairs), np.int32), np.empty(len(pairs), np.int64)
        digests = []
        for i, words in enumerate(self.words):
            if not len(words) or not found["exact"][words].all():
                self.words[i] = words[:0]
                digests.append("")
                continue
            digests.append(hashlib.sha256(b"".join([groups[w] for w in words.tolist()])[:-1]).hexdigest())
            own = link_pair[_ranges(first[words], n_links[words])]
            seen[own] = at = np.arange(len(own))
            holders[own[seen[own] == at]] += 1  # each pair of the document once
        n_words, words = np.array([len(w) for w in self.words], np.int32), np.concatenate(self.words)
        columns = {"slab": uuid.uuid4().hex, "doc_id": pa.array(self.ids, pa.int64()),
                   **{c: pa.array(_sums(found[c][words], n_words)) for c in FIGURES},
                   "groups_sha256": digests, "words": words.tobytes(), "n_words": pa.array(n_words),
                   "links": link_pair.astype(np.int32).tobytes(), "word_links": n_links.astype(np.int32).tobytes(),
                   "pairs": pa.array(pairs), "holders": pa.array(holders)}
        kinds = {"doc_id": pa.int64(), "groups_sha256": pa.string(), "n_words": pa.int32(), "pairs": pa.int64(),
                 "holders": pa.int32()} | dict.fromkeys(FIGURES, pa.int64())
        return pa.RecordBatch.from_pydict({
            c: pa.array([v], pa.list_(kinds[c]) if c in kinds else None) for c, v in columns.items()})


def slabs(docs: DataFrame, definition: bytes, model: bytes) -> DataFrame:
    """Tokenize and align the texts of ``docs``; one stored row for each slab of documents."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, slab = None, _Slab()
        for batch in batches:
            aligner = aligner or Aligner(*shared.value)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                slab.add(doc_id, text.as_py())
                if slab.size >= SLAB:
                    yield slab.row(aligner)
                    slab = _Slab()
        if slab.ids:
            yield slab.row(aligner)

    return store(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(build, SLAB_SCHEMA), "aligned")


def token_pairs(aligned: DataFrame) -> DataFrame:
    """For each linked pair of tokens, the ids ``a`` and ``b``, and in how many ``documents`` it is linked.

    ``best`` marks the pairs that are most frequent for their A token, ties included.
    """
    pair = F.explode(F.arrays_zip("pairs", "holders")).alias("p")
    counts = aligned.select(pair).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("documents"))
    counts = store(counts.withColumn("a", F.shiftright("pair", 32).cast("int")), "token-pairs")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # a row for each token of the A vocabulary at most
    return counts.join(F.broadcast(most), "a").select(
        "pair", "a", F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b"), "documents",
        (F.col("documents") == F.col("most")).alias("best"))


def _finish(_, slab: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each document's links."""
    row = {c: slab.column(c)[0] for c in slab.column_names}
    words, links, n_links = (np.frombuffer(row[c].as_py(), np.int32) for c in ("words", "links", "word_links"))
    n_words = row["n_words"].values.to_numpy()
    out = {c: row[c].values for c in ["doc_id", *FIGURES]}
    for name, column in (("n_best", "best"), ("count_sum", "documents")):
        of_pair = np.zeros(len(counts), np.int64)
        of_pair[counts.column("place").to_numpy()] = counts.column(column).to_numpy()
        out[name] = pa.array(_sums(_sums(of_pair[links], n_links)[words], n_words))
    return pa.table(out | {"groups_sha256": row["groups_sha256"].values})


def align_tokens(docs: DataFrame, definition: bytes, model: bytes) -> DataFrame:
    """Align the tokens that two vocabularies give each text of ``docs`` (``doc_id``, ``text``).

    ``definition`` is a byte-level vocabulary (A) in JSON format, ``model`` a piece vocabulary (B).  Returns a row for
    each row of ``docs``, repeated and null ids included: the numbers of tokens, groups and links, ``n_best`` links
    whose pair is the most frequent one for its A token, ``count_sum`` of the links' document counts, and a digest of
    the groups.  Texts that are null, empty or not spelt by their tokens have none: zeros and an empty digest.
    Other columns of ``docs`` are not read, and an empty table gives an empty one.
    """
    aligned = slabs(docs, definition, model)
    asked = aligned.select(F.col("slab").alias("asker"), F.posexplode("pairs").alias("place", "pair"))
    counts = asked.join(token_pairs(aligned).select("pair", "documents", "best"), "pair")
    counts = counts.select("asker", "place", "documents", F.col("best").cast("int").alias("best"))
    return aligned.drop("pairs", "holders").groupBy("slab").cogroup(counts.groupBy("asker")).applyInArrow(_finish, RESULT_SCHEMA)


def align_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over every document."""
    docs = read_table(spark, data_dir, "documents")
    return align_tokens(docs, tokenizer_file(BYTE_VOCABULARY, folder), tokenizer_file(PIECE_VOCABULARY, folder))
