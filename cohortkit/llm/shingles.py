"""Vectorised hashing of words and word shingles for whole batches of texts.

Words are runs of non-whitespace (space and the control characters tab to carriage return separate
them) with A-Z lower-cased.  All hashes are 64 bits wide and do not depend on the process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Odd multipliers: of the polynomial over a word's bytes, and of the words of a shingle.
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
#: Bytes of text hashed at a time, so that the arrays stay near the processor's caches.
SLAB_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_values() -> np.ndarray:
    """A random value per byte; upper-case letters share that of lower case and whitespace has none."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD_STEP))
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _byte_values()
_SPACE = _VALUES == 0


def slabs(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about SLAB_BYTES each; a longer text is a range of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLAB_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the offsets at which each text's words begin."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.cumsum([1 + len(t) for t in texts]) if texts else np.zeros(0, dtype=np.int64)
    offsets = np.concatenate([[0], np.searchsorted(starts, ends)])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), offsets
    powers = _powers(_BYTE_STEP, len(data))
    sums = np.add.reduceat(_VALUES[data] * powers, starts)
    inverse = _powers(pow(_BYTE_STEP, -1, 1 << 64), len(data))
    return mix(sums * inverse[starts]), offsets


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words, but not none, has its whole word sequence as one shingle.
    """
    words, offsets = word_hashes(texts)
    scale = _powers(_WORD_STEP, width + 1)
    n = len(words) - width + 1
    rolled = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(width if n > 0 else 0):
        rolled += words[k : k + n] * scale[k]
    rolled = mix(rolled)
    out = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= width:
            own = np.sort(rolled[start : end - width + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif end > start:
            short = (words[start:end] * scale[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            out.append(mix(np.array([short], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
