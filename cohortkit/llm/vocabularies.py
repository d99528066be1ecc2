"""Public tokenizer vocabularies, applied to the distinct words of a batch instead of to every text.

Texts are cut into words at each single space between other characters.  A token of these vocabularies holds
spaces at its start only, so none reaches over a cut and the tokens of a text are those of its words.
"""

from __future__ import annotations

import functools
import os
import re

import regex
import sentencepiece
from tokenizers import Tokenizer

#: A word with the space before it; other white space stays inside, and so does a space after the sign that piece
#: vocabularies write for spaces.  Every character belongs to one word.
WORD = re.compile(r" *[^ ]+(?:(?: (?![^\s᠎])|(?<=▁) ) *[^ ]*)*| +\Z")
#: How byte-level vocabularies split words into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Below this character, all Unicode versions agree on letters, digits and white space.
SETTLED = "Ԁ"
#: Merged pre-tokens remembered by a worker, and the longest one remembered.
REMEMBERED, LONGEST = 150_000, 40


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


LETTERS = {b: letter for b, letter in enumerate(_byte_letters())}
BYTES = {ord(letter): b for b, letter in LETTERS.items()}


class ByteVocabulary:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    ``whole`` maps the strings that are one token when they stand alone to that token's id.  It is proved
    before any text is read, by merging each string of the vocabulary.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.model, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self.tokenizer.normalizer or "ByteLevel(add_prefix_space=False" not in repr(self.splitter) or " " in "".join(added):
            raise ValueError("not a byte-level vocabulary that leaves texts as they are")
        self.added = regex.compile("|".join(map(regex.escape, added)) or r"\b\B")
        self.strings = self.tokenizer.get_vocab(with_added_tokens=False)
        self.whole = self.prove()
        self._merged: dict[str, tuple[int, ...]] = {}

    def prove(self) -> dict[str, int]:
        """The strings of the vocabulary that merge into a single token."""
        return {s: i for s, i in self.strings.items() if [t.id for t in self.model.tokenize(s)] == [i]}

    def token_bytes(self) -> list[bytes]:
        """The bytes of each token by id."""
        out = [b""] * (max(self.strings.values(), default=-1) + 1)
        for s, i in self.strings.items():
            out[i] = bytes(map(BYTES.__getitem__, map(ord, s)))
        return out

    def pre_tokens(self, word: str) -> list[str]:
        """The pre-tokens of a word, one letter for each byte."""
        if max(word) < SETTLED:
            return [p.encode().decode("latin-1").translate(LETTERS) for p in PRE_TOKEN.findall(word)]
        return [p for p, _ in self.splitter.pre_tokenize_str(word)]

    def merged(self, pre_token: str) -> tuple[int, ...]:
        """Token ids of a pre-token that is no whole token."""
        ids = self._merged.get(pre_token)
        if ids is None:
            ids = tuple([t.id for t in self.model.tokenize(pre_token)])
            if len(self._merged) >= REMEMBERED:
                self._merged.clear()
            if len(pre_token) <= LONGEST:
                self._merged[pre_token] = ids
        return ids

    def ids(self, word: str) -> list[int]:
        """Token ids of a word; strings of special tokens in it are plain text."""
        out: list[int] = []
        for p in self.pre_tokens(word):
            i = self.whole.get(p)
            if i is None:
                out += self.merged(p)
            else:
                out.append(i)
        return out

    def count(self, word: str) -> int:
        """Number of tokens of a word; a special token's string in it is one token, as the library has it."""
        if self.added.search(word):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return sum([1 if p in self.whole else len(self.merged(p)) for p in self.pre_tokens(word)])


class PieceVocabulary:
    """A ``sentencepiece`` vocabulary; each text and word gets the space before it from the library."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in self.pieces):
            raise ValueError("not a vocabulary whose pieces hold spaces at their start only")

    def token_bytes(self) -> list[bytes]:
        """The bytes of each piece by id."""
        return [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(self.pieces)]

    def ids(self, words: list[str]) -> list[list[int]]:
        """Token ids of words that start with a space."""
        return self.processor.encode([w[1:] for w in words], num_threads=1)


@functools.lru_cache(maxsize=2)
def byte_vocabulary(definition: bytes) -> ByteVocabulary:
    """The vocabulary of a definition, kept by each Python worker with the pre-tokens it has merged."""
    return ByteVocabulary(definition)


@functools.lru_cache(maxsize=2)
def piece_vocabulary(model: bytes) -> PieceVocabulary:
    """The vocabulary of a model, kept by each Python worker."""
    return PieceVocabulary(model)
