"""Language of texts from a convolutional network over their bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows; each keeps its strongest
response in the window, and a softmax layer turns those into languages.  The network is trained in numpy on
labelled windows.  A text's windows, all of them, vote with their mean log-probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import read_table

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
#: The network is fitted on about this many labelled documents, drawn by hash, and so many windows of each.
MAX_EXAMPLES, EXAMPLE_WINDOWS = 5_000, 4
STEPS, BATCH, RATE = 900, 256, 0.01
#: Windows evaluated at a time.
SLAB = 2048
UNDETERMINED = "und"

def _windows(text: bytes) -> np.ndarray:
    """The bytes of a text in rows of WINDOW, the last one filled with spaces."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """Byte filters, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        # One table per filter tap: the response to each byte value, for all filters of that width.
        self.taps = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.3, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest responses per window, a constant 1 last, and the positions where they arose."""
        out, at = [], []
        for taps in self.taps:
            n = WINDOW - len(taps) + 1
            response = taps[0][windows[:, :n]]
            for j in range(1, len(taps)):
                response += taps[j][windows[:, j : j + n]]
            at.append(response)
            out.append(response.max(axis=1))
        return np.hstack([np.tanh(np.hstack(out)), np.ones((len(windows), 1), np.float32)]), at

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        logits = self._pooled(windows)[0] @ self.dense
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 11) -> None:
        """Adam on mini-batches with equal shares of all languages; some windows are cut short."""
        rng = np.random.default_rng(seed)
        weights = 1 / np.bincount(labels, minlength=len(self.languages))[labels]
        params = [*self.taps, self.dense]
        mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, STEPS + 1):
            pick = rng.choice(len(windows), BATCH, p=weights / weights.sum())
            batch = windows[pick].copy()
            for row in range(0, BATCH, 4):
                batch[row, rng.integers(6, WINDOW) :] = 32
            hidden, responses = self._pooled(batch)
            logits = hidden @ self.dense
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(BATCH), labels[pick]] -= 1
            error /= BATCH
            back = ((error @ self.dense.T) * (1 - hidden**2))[:, :-1]
            gradients = []
            for k, response in enumerate(responses):
                best, own = response.argmax(axis=1), back[:, k * FILTERS : (k + 1) * FILTERS]
                gradient = np.zeros_like(self.taps[k])
                for j in range(len(gradient)):
                    seen = np.take_along_axis(batch, best + j, axis=1)
                    np.add.at(gradient[j], (seen, np.arange(FILTERS)), own)
                gradients.append(gradient)
            gradients.append(hidden.T @ error)
            for p, g, m, s in zip(params, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text."""
        rows = [_windows((t or "").encode()) for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])[:-1]]).astype(int)
        windows = np.concatenate(rows)
        scores = np.concatenate([self.log_probabilities(windows[i : i + SLAB]) for i in range(0, len(windows), SLAB)])
        scores = np.add.reduceat(scores, starts) / np.array([[len(r)] for r in rows])
        share = np.exp(scores - scores.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        known = np.array([any(map(str.isalpha, t or "")) for t in texts])
        names = [self.languages[i] if k else UNDETERMINED for i, k in zip(share.argmax(axis=1), known)]
        return names, np.where(known, share.max(axis=1), 0.0).astype(float)


def _example_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, window = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            rows = _windows(text.encode())
            for i in np.unique(np.linspace(0, len(rows) - 1, EXAMPLE_WINDOWS).astype(int)):
                lang.append(label)
                window.append(rows[i].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(window, pa.binary())], names=["lang", "window"])


def fit(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> ByteNetwork | None:
    """Train on ``docs (text, lang)``; rows without either are skipped and copies count once.

    None if there is nothing to learn.
    """
    known = docs.select("text", "lang").where("lang is not null and text is not null and text != ''")
    share = min(1.0, max_examples / max(known.count(), 1))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = known.where(drawn).distinct().mapInArrow(_example_windows, "lang string, window binary").toArrow()
    rows = rows.sort_by([("lang", "ascending"), ("window", "ascending")])
    if not rows.num_rows:
        return None
    languages, labels = np.unique(rows["lang"].to_pylist(), return_inverse=True)
    network = ByteNetwork([str(x) for x in languages])
    network.train(np.frombuffer(b"".join(rows["window"].to_pylist()), np.uint8).reshape(-1, WINDOW), labels)
    return network


def with_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``language``, a struct of ``name`` and ``score``, to ``docs (text)``."""

    @F.pandas_udf("name string, score double")
    def language(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            names, scores = [], []
            for start in range(0, len(texts), 256):
                own = network.predict(list(texts[start : start + 256]))
                names += own[0]
                scores += list(own[1])
            yield pd.DataFrame({"name": names, "score": scores})

    if network is None:
        return docs.withColumn("language", F.struct(F.lit(UNDETERMINED).alias("name"), F.lit(0.0).alias("score")))
    return docs.withColumn("language", language("text"))


def _held_out() -> Column:
    """A quarter of the documents, by their doc_id, that are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, held_out, lang_pred, score)`` per row of ``docs (doc_id, text, lang)``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text when no row has a
    language to learn from.  Repeated rows get equal results; other columns are ignored.
    """
    network = fit(docs.where(~_held_out()))
    return with_language(docs.select("doc_id", "text"), network).select(
        "doc_id", _held_out().alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table."""
    return identify_languages(read_table(spark, data_dir, "documents"))
