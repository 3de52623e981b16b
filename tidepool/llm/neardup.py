"""Near-duplicate documents by min-max hashing.

Every permutation of a document's shingle set gives two signature values, its
smallest and its largest hash.  That halves the hash evaluations of plain
MinHash, and the estimate stays unbiased with less variance.  Bands of four
values propose candidates; full shingle sets then confirm or refuse every
proposed link.

Scale: documents with the same shingle set are represented by one of them, so
a large group of exact copies is one candidate.  A band value links its
documents to the smallest of them, never to each other.  Documents that meet
in this way form a cluster.  Clusters are compared in blocks of bounded size;
a cluster too large for one block is dealt over a grid of block pairs.  Each
block returns one link per document, not the pairs it compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.sieve import sieve
from tidepool.llm.words import mix, shingles, words
from tidepool.operators.joins import salted_lookup
from tidepool.sources.landing import land

SHINGLE_WORDS = 5
PERMUTATIONS = 80
BAND_ROWS = 4
BLOCK_SHINGLES = 400_000

_SKETCH = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
    return seeds[:PERMUTATIONS], seeds[PERMUTATIONS:] | np.uint32(1)


def signatures(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row per non-empty set: the minimum under each permutation, then the maximum under each."""
    at = offsets[:-1][np.diff(offsets) > 0]
    folded = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((2 * PERMUTATIONS, len(at)), np.uint32)
    for k, (flip, factor) in enumerate(zip(*_permutations())):
        hashed = (folded ^ flip) * factor
        hashed ^= hashed >> np.uint32(15)
        np.minimum.reduceat(hashed, at, out=out[k])
        np.maximum.reduceat(hashed, at, out=out[PERMUTATIONS + k])
    return out.T


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_bands = 2 * PERMUTATIONS // BAND_ROWS
    for batch in batches:
        for w in words(batch.column(1)):
            sets, offsets = shingles(w, SHINGLE_WORDS)
            sizes = np.diff(offsets)
            full = sizes > 0
            keys = np.zeros((2, w.rows), np.uint64)
            bands = np.zeros((0, n_bands), np.int64)
            if full.any():
                at = offsets[:-1][full]
                keys[0, full] = np.add.reduceat(mix(sets, 1), at)
                keys[1, full] = np.add.reduceat(mix(sets, 2), at)
                rows = signatures(sets, offsets).astype(np.uint64).reshape(-1, n_bands, BAND_ROWS)
                h = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), rows.shape[:2])
                for i in range(BAND_ROWS):
                    h = mix(h * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
                bands = h.view(np.int64)
            ends = np.concatenate(([0], np.cumsum(full) * n_bands)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(w.first, w.rows), pa.array(sizes.astype(np.int64)),
                 pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))],
                names=["doc_id", "n_shingles", "key_a", "key_b", "bands"])


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set that it reaches by links of at least ``percent`` similarity."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    root = np.arange(n)
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[inverse] > 1
    column = (np.cumsum(counts > 1) - 1)[inverse[shared]]
    row = np.repeat(root, sizes)[shared]
    # Most of a set must be shared with others, or it cannot have a link.
    able = np.bincount(row, minlength=n) * 100 >= percent * sizes
    common = np.zeros((n, n), np.float32)
    width = max(1, 4_000_000 // n)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        here = np.zeros((n, min(width, int(column[b - 1]) - low + 1)), np.float32)
        here[row[a:b], column[a:b] - low] = 1
        common += here @ here.T
    either = sizes[:, None] + sizes[None, :] - common
    linked = (common * 100 >= percent * either) & able[:, None] & able[None, :]
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block; each block is compared once its last row has arrived."""
        block, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            order = np.argsort(ids, kind="stable")
            named = np.array(ids, np.int64)[order]
            root = _linked([sets[i] for i in order], percent)
            moved = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(named[moved]), pa.array(named[root[moved]])], names=["a", "b"])

        for batch in batches:
            blocks, docs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for w in words(batch.column(2)):
                found, offsets = shingles(w, SHINGLE_WORDS)
                for i in range(w.rows):
                    if blocks[w.first + i] != block:
                        if len(ids) > 1:
                            yield links()
                        block, ids, sets = blocks[w.first + i], [], []
                    ids.append(docs[w.first + i])
                    sets.append(found[offsets[i]:offsets[i + 1]].copy())
        if len(ids) > 1:
            yield links()

    return compare


def _blocks(clusters: DataFrame) -> DataFrame:
    """(doc_id, block): every two documents of a cluster meet in at least one block.

    A cluster of n parts has a block for each pair of parts, so a document is in n of them.
    """
    sizes = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") * 2 / F.lit(BLOCK_SHINGLES)).alias("by_size"),
        F.ceil(F.count("*") * 2 / F.lit(2048)).alias("by_count"))
    sizes = sizes.select("cluster", F.greatest("by_size", "by_count").alias("weight"))
    parts = F.when(F.col("weight") <= 2, F.lit(1)).otherwise(F.col("weight")).cast("int")
    dealt = clusters.join(sizes, "cluster").withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.select("doc_id", "cluster", "part", other.alias("other"))
    return dealt.select("doc_id", F.struct("cluster", F.least("part", "other").alias("i"),
                                           F.greatest("part", "other").alias("j")).alias("cell")).select(
        "doc_id", F.xxhash64("cell.cluster", "cell.i", "cell.j").alias("block"))


def near_duplicates(docs: DataFrame, percent: int = 75, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Two documents are linked when their sets of five-word shingles share at
    least ``percent`` of their union.  ``component_id`` is the smallest id
    that links can reach, and ``kept`` marks the document that has it.

    Null, empty and blank texts have no shingles and no links.  Texts of fewer
    than five words are one shingle.  A row with a null id is returned
    unlinked, with a null component and ``kept`` true.  Repeated rows are
    returned as often as they come.  Other columns are not read.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sketch = land(plain.mapInArrow(_sketch, _SKETCH), "sketches")
    filled = sketch.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("key_a", "key_b", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = salted_lookup(filled, first.where("n > 1"), ["key_a", "key_b", "n_shingles"], ["doc_id"], how="inner").where(
        "doc_id != first").select(F.col("doc_id").alias("copy"), "first").distinct()
    copies = land(copies, "copies")
    single = filled.join(copies, filled["doc_id"] == copies["copy"], "left_anti")

    banded = single.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    met = components(banded.join(hubs.select("band", "hub"), "band").select("doc_id", "hub"), "clusters")
    members = met.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")).union(
        met.select(F.col("root").alias("doc_id"), F.col("root").alias("cluster")).distinct())
    members = members.join(filled.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]), "doc_id")
    blocks = land(_blocks(members), "blocks")

    texts = sieve(plain, "doc_id", blocks.select("doc_id")).join(blocks, "doc_id").select("block", "doc_id", "text")
    texts = texts.repartition("block").sortWithinPartitions("block", "doc_id")
    links = texts.mapInArrow(_compare(percent), "a long, b long")
    joined = components(links, "links")

    root = copies.join(joined, copies["first"] == joined["node"], "left").select(
        F.col("copy").alias("node"), F.coalesce("root", "first").alias("root")).union(joined)
    out = sketch.join(root, sketch["doc_id"] == root["node"], "left")
    component = F.coalesce("root", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
