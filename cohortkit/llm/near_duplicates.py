"""Near-duplicate documents: MinHash bands, odd-sketch screening and confirmation on full shingle sets.

Each text becomes its set of word shingles.  Texts with equal sets form one node.  MinHash bands propose
nodes that may be similar; odd sketches (the MinHash samples folded into a parity bitmap, whose XOR
population count estimates high similarities closely) screen the proposals; the full sets confirm them.
A second bitmap folds the whole set: two sets differ in at least as many shingles as bits, which rules out
texts that merely share a long passage, however many there are, and never rules out a link.

Groups of copies may be very large, so links are gathered in three passes.  The first compares every node
only with the least node of each band bucket.  The second compares every node with the one of the closest
sketch in each bucket that still holds several components; in a group of edited copies that is the text they
were made from, so the group becomes one component with a few links per node.  The last compares all nodes
of a bucket that are still in different components.  No link between components is lost, and no pass lists
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.components import components
from cohortkit.llm.shingles import mix, shingle_sets, slabs
from cohortkit.llm.storage import row_key, store, whole
from cohortkit.session import read_table

WIDTH = 5
#: Links join texts with at least this many hundredths of their shingles in common.
SIMILARITY = 75
#: A pair at the similarity limit shares no band with probability (1 - 0.75 ** ROWS) ** BANDS, below 1e-5.
BANDS, ROWS = 44, 5
SKETCH_BITS = 1024
#: Differing sketch bits above which a pair is not confirmed.  At the similarity limit 99 are expected with
#: a standard deviation of 13, so a true link is lost here about once in 100,000 such pairs.
SKETCH_LIMIT = 156
#: Bits of the bitmap of the whole set.
SET_BITS = 2048
#: Nodes of a bucket compared in one task; larger buckets are compared in pairs of blocks.
BLOCK = 4096

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _sketches(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band values and packed odd sketches of non-empty shingle sets."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    flat = np.concatenate(sets)
    least = np.empty((len(sets), len(_SEEDS)), dtype=np.uint64)
    scaled = np.empty_like(flat)
    for i, seed in enumerate(_SEEDS):
        np.multiply(flat, seed, out=scaled)
        least[:, i] = np.minimum.reduceat(scaled, starts)
    samples = mix(least + _SEEDS)
    bands = mix(samples.reshape(len(sets), BANDS, ROWS).sum(axis=2, dtype=np.uint64))
    folded = _parity(samples.ravel(), np.repeat(np.arange(len(sets)), len(_SEEDS)), len(sets), SKETCH_BITS)
    sizes = np.array([len(s) for s in sets], np.uint64)
    whole = _parity(mix(flat), np.repeat(np.arange(len(sets)), sizes.astype(int)), len(sets), SET_BITS)
    return bands, np.hstack([folded.view(np.uint64), whole.view(np.uint64), sizes[:, None]])


def _parity(values: np.ndarray, owner: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Packed bitmaps in which every value of an owner flips one bit."""
    cells = (values % np.uint64(bits)).astype(np.int64) + owner * bits
    odd = np.bincount(cells, minlength=n * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, bits), axis=1)


def _unpack(sketches: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A row per sketch: the folded samples, the folded set and the set's size."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), -1)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of the folded samples; more than any limit where the sets surely differ too much."""
    cut = SKETCH_BITS // 64
    differ = np.bitwise_count(a[..., :-1] ^ b[..., :-1])
    least = differ[..., cut:].sum(axis=-1, dtype=np.int64)
    possible = (100 + SIMILARITY) * least <= (100 - SIMILARITY) * (a[..., -1] + b[..., -1]).astype(np.int64)
    return np.where(possible, differ[..., :cut].sum(axis=-1, dtype=np.int64), SKETCH_BITS + 1)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _texts(batch)
        for start, end in slabs(texts):
            sets = shingle_sets(texts[start:end], WIDTH)
            full = [i for i, s in enumerate(sets) if len(s)]
            bands, bits = _sketches([sets[i] for i in full]) if full else ((), ())
            at = dict(zip(full, range(len(full))))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row")[start:end],
                    batch.column("doc_id")[start:end],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(
                        [int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets], pa.int64()
                    ),
                    pa.array([bands[at[i]].view(np.int64) if i in at else None for i in range(len(sets))], pa.list_(pa.int64())),
                    pa.array([bits[at[i]].tobytes() if i in at else None for i in range(len(sets))], pa.binary()),
                ],
                names=["row", "doc_id", "n_shingles", "node", "bands", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _texts(batch)
        for start, end in slabs(texts):
            sets = [s.tobytes() for s in shingle_sets(texts[start:end], WIDTH)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node")[start:end], pa.array(sets, pa.binary())], names=["node", "shingles"]
            )


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose odd sketches are close."""
    for batch in batches:
        apart = _distance(_unpack(batch.column("a")), _unpack(batch.column("b")))
        yield batch.select(["src", "dst"]).filter(pa.array(apart <= SKETCH_LIMIT))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            if len(a) > len(b):
                a, b = b, a
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            common = int(np.count_nonzero(b[at] == a))
            keep.append(100 * common >= SIMILARITY * (len(a) + len(b) - common))
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def _crossing(shared: DataFrame, sketches: DataFrame, parts: DataFrame, closest: bool) -> DataFrame:
    """Pairs of nodes with close sketches that share a bucket of ``shared`` but no component of ``parts``.

    ``closest`` keeps only the closest partner of each node and bucket.
    """

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        node, part, block = (rows.column(c).to_numpy() for c in ("node", "component", "block"))
        sketches = _unpack(rows.column("sketch"))
        left, right = (np.flatnonzero(block == k.as_py()) for k in key[2:])
        src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in left:
            others = right[part[right] != part[i]]
            apart = _distance(sketches[others], sketches[i])
            near = others[apart <= SKETCH_LIMIT]
            if closest and len(near):
                near = others[[np.argmin(apart)]]
            src.append(np.full(len(near), node[i]))
            dst.append(node[near])
        src, dst = np.concatenate(src), np.concatenate(dst)
        return pa.table({"src": np.maximum(src, dst), "dst": np.minimum(src, dst)})

    placed = shared.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = store(placed.select("band", "value", "n", "node", "component"), "placed")
    mixed = placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_rows = placed.join(mixed.where("low < high"), ["band", "value"]).join(sketches, "node")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        open_rows.withColumn("block", F.pmod("node", blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "band", "value", F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper"),
            "node", "component", "sketch", "block",
        )
    )
    return dealt.groupBy("band", "value", "lower", "upper").applyInArrow(compare, "src bigint, dst bigint")


def _confirmed(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Confirm candidate pairs ``(src, dst)`` on full sets; only texts that occur in a pair are read again."""
    pairs = store(pairs.distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    first = nodes.join(wanted, "node").select("node", F.col("first_row").alias("row"))
    texts = docs.join(first, "row").select("node", "text")
    sets = texts.mapInArrow(_sets, "node bigint, shingles binary")
    sets = store(sets.dropDuplicates(["node"]), "shingles")
    both = pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("a_shingles")), "src").join(
        sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b_shingles")), "dst"
    )
    both = both.select("src", "dst", "a_shingles", "b_shingles")
    return store(both.mapInArrow(_confirm, "src bigint, dst bigint"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs (doc_id, text)``.

    Two texts are linked when they share at least three quarters of their distinct five-word shingles;
    ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks the row that carries it.
    Other columns of ``docs`` are ignored.  A null or blank text has no shingles and is linked with nothing.
    Rows that repeat a doc_id with the same text are one document and share their flags.  A row without a
    doc_id is kept unless a document with one is linked to it.  An empty table gives an empty result.
    """
    return _grouped(docs).drop("row")


def _grouped(docs: DataFrame) -> DataFrame:
    """The result of :func:`near_duplicates` with each row's key as ``row``."""
    docs = docs.select(row_key().alias("row"), "doc_id", "text")
    signed = store(
        docs.mapInArrow(_sign, "row bigint, doc_id bigint, n_shingles bigint, node bigint, bands array<bigint>, sketch binary"),
        "signatures",
    )
    nodes = store(
        signed.where("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.min("row").alias("first_row"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "nodes",
    )
    banded = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    shared = store(banded.join(buckets, ["band", "value"]), "buckets")

    sketches = nodes.select("node", "sketch")
    led = shared.where("node > least").select(F.col("node").alias("src"), F.col("least").alias("dst")).distinct()
    led = (
        led.join(sketches.select(F.col("node").alias("src"), F.col("sketch").alias("a")), "src")
        .join(sketches.select(F.col("node").alias("dst"), F.col("sketch").alias("b")), "dst")
        .select("src", "dst", "a", "b")
        .mapInArrow(_screen, "src bigint, dst bigint")
    )
    links = _confirmed(docs, nodes, led)
    parts = store(components(links), "components")
    for closest in (True, False):
        links = links.union(_confirmed(docs, nodes, _crossing(shared, sketches, parts, closest)))
        parts = store(components(links), "components")

    labelled = nodes.select("node", "first_id").join(parts, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    least_id = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = labelled.join(least_id, "component").select("node", "component_id")
    out = signed.select("row", "doc_id", "n_shingles", "node").join(labelled, "node", "left")
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select(
        "row", "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns."""
    dropped = store(_grouped(docs).where("not kept").select("row").distinct(), "near-duplicate-rows")
    return docs.select(whole(docs), row_key().alias("row")).join(dropped, "row", "left_anti").select("doc.*")
