"""Token counts and alignments equal those found by tokenizing every text in full."""

import collections
import hashlib
import os
import random

import pyarrow.parquet as pq
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm import token_alignment, token_counts
from cohortkit.llm.storage import store
from cohortkit.llm.vocabularies import WORD, ByteVocabulary, PieceVocabulary, tokenizer_file
from cohortkit.session import read_table
from tests.llm.rows import ODD, documents, prose

BYTE, PIECE = (tokenizer_file(f) for f in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY))

# Made-up mixtures of spaces, special strings, scripts of recent Unicode versions and signs that vocabularies use themselves.
SIGNS = [" ", "  ", "\n", "\t", "a", "Bc", "é", "1", "23", "!", "'s", "<|endoftext|>", "漢", "▁", "　", "\xa0", "՘",
         "᠎", "\x1c", "\x00", "<s>", "<0x0A>", "\U0001df90", "😀"]


def mixtures(n):
    rng = random.Random(5)
    return ["".join(rng.choices(SIGNS, k=rng.randrange(12))) for _ in range(n)]


def test_words_have_the_tokens_of_their_text():
    whole, plain = Tokenizer.from_buffer(BYTE), Tokenizer.from_buffer(BYTE)
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=PIECE)
    a, b = ByteVocabulary(BYTE), PieceVocabulary(PIECE)
    for text in mixtures(5000):
        assert sum(map(a.count, WORD.findall(text))) == len(whole.encode(text, add_special_tokens=False).ids)
        words = WORD.findall(" " + text) if text else []
        assert "".join(words) == (" " + text if text else "")
        assert [i for w in words for i in a.ids(w)] == (plain.encode(" " + text, add_special_tokens=False).ids if text else [])
        assert [i for ids in b.ids(words) for i in ids] == pieces.encode(text)


def test_counts(spark, data_root):
    count = token_counts.token_counter(spark, BYTE)
    texts = list(enumerate(mixtures(300), 1000)) + ODD + [(i, "the same text") for i in range(300)]
    library = Tokenizer.from_buffer(BYTE)
    rows = documents(spark, texts).select("*", count("text").alias("n")).collect()
    assert len(rows) == len(texts)
    assert all(r.n == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows)
    assert documents(spark, []).select(count("text")).count() == 0
    assert token_counts.document_token_counts(spark, os.path.join(data_root, "odd")).where("n_tokens > n_bytes").count() == 0


def byte_positions(ids, table):
    """The token that holds each byte."""
    return [k for k, i in enumerate(ids) for _ in table[i]]


def expected(texts):
    """Alignment byte by byte."""
    plain = Tokenizer.from_buffer(BYTE)
    plain.encode_special_tokens = True
    a, b = ByteVocabulary(BYTE).token_bytes(), PieceVocabulary(PIECE)
    pieces, found, documents_with = b.token_bytes(), [], collections.Counter()
    for doc_id, text in texts:
        own, other = (plain.encode(" " + text, add_special_tokens=False).ids, b.processor.encode(text)) if text else ([], [])
        if b"".join(a[i] for i in own) != b"".join(pieces[i] for i in other) or "▁" in (text or ""):
            own = other = []
        links = list(dict.fromkeys(zip(byte_positions(own, a), byte_positions(other, pieces))))
        groups = []
        for i, j in links:
            if not groups or not (i in groups[-1][0] or j in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][i] = own[i]
            groups[-1][1][j] = other[j]
        pairs = [(own[i], other[j]) for i, j in links]
        documents_with.update(set(pairs))
        digest = ";".join(",".join(map(str, x.values())) + "|" + ",".join(map(str, y.values())) for x, y in groups)
        found.append((doc_id, len(own), len(other), len(groups), pairs, hashlib.sha256(digest.encode()).hexdigest() if groups else ""))
    most = collections.Counter()
    for (i, _), n in documents_with.items():
        most[i] = max(most[i], n)
    return [(*head, len(pairs), sum(documents_with[p] == most[p[0]] for p in pairs), sum(documents_with[p] for p in pairs), digest)
            for *head, pairs, digest in found]


def test_alignment_equals_bytewise_version(spark, monkeypatch):
    texts = list(enumerate(mixtures(400), 1000)) + [(i, prose(i, 60)) for i in range(100)] + ODD + [(500 + i, "a frequent text") for i in range(300)]
    for size in (token_alignment.SLAB, 2000):
        monkeypatch.setattr(token_alignment, "SLAB", size)
        got = token_alignment.align_tokens(documents(spark, texts), BYTE, PIECE)
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(texts)))


def test_alignment_of_nothing(spark):
    assert token_alignment.align_tokens(documents(spark, []), BYTE, PIECE).count() == 0
    rows = token_alignment.align_tokens(documents(spark, [(1, None), (2, "")]), BYTE, PIECE).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_pairs_translate_between_vocabularies(spark):
    aligned = token_alignment.slabs(documents(spark, [(i, " the the" * (i % 3)) for i in range(9)]), BYTE, PIECE)
    a, b = ByteVocabulary(BYTE).token_bytes(), PieceVocabulary(PIECE).token_bytes()
    pairs = {(a[r.a], b[r.b]): (r.documents, r.best) for r in token_alignment.token_pairs(aligned).collect()}
    assert pairs[b" the", b" the"] == (6, True)


def test_tables_of_long_rows_are_stored_in_short_groups(spark):
    import pyarrow.parquet as pq

    # Made-up rows of 8 MB each that don't compress.
    rows = spark.range(0, 12, 1, 1).select("id", F.expr(
        "concat_ws('', transform(sequence(1, 125000), i -> sha2(cast(id * 1000000 + i as string), 256)))").alias("long"))
    stored = store(rows, "long-rows")
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in stored.inputFiles()]
    assert sum(g.num_rows for g in groups) == 12
    assert max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) <= 6
