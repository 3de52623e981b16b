"""Benchmark decontamination with spaced seeds.

A mask is laid over consecutive words and ignores some of them, so a hash of
the others is unchanged when an ignored word was replaced.  Hashes of the
benchmark are joined with those of the documents.  Every hit says how an item
lies on a document; the words around it are then compared one by one, and
replaced words are tolerated.

Items too short for a mask are hashed as a whole and found as exact copies.

Scale: a table of 2^24 bits, a size that no benchmark can exceed, lets tasks
drop nearly all document hashes before the join.  Texts are read again only
for documents with a hit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.sieve import sieve
from tidepool.llm.words import Words, mix, words
from tidepool.sources.landing import land

MASKS = ("11011011", "1110010011", "101100111")
SHORTEST = min(map(len, MASKS))
BITS = 24


def seeds(w: Words, masks: Sequence[str] = MASKS) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(mask, word position in the slice, hash) of every place where a mask fits into one text."""
    row = w.row_of_word()
    for mask in masks:
        last = len(w.hashes) - len(mask) + 1
        if last <= 0:
            continue
        h = np.full(last, int(mask, 2), np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                h = h * np.uint64(0x9E3779B97F4A7C15) + w.hashes[i:i + last]
        at = np.flatnonzero(row[:last] == row[len(mask) - 1:])
        yield mask, at, mix(h[at])


def _seed_rows(bits: np.ndarray | None, masks: Sequence[str]):
    """Seeds of documents that are in ``bits``; without ``bits`` those of items, where a mask below the shortest fits whole ones."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bits is None else np.unpackbits(bits).view(bool)
        for batch in batches:
            for w in words(batch.column(1), punctuation=False):
                row = w.row_of_word()
                for mask, at, h in seeds(w, masks):
                    if known is None and len(mask) < SHORTEST:
                        whole = np.diff(w.offsets)[row[at]] == len(mask)
                        at, h = at[whole], h[whole]
                    if known is not None:
                        maybe = known[(h >> np.uint64(64 - BITS)).astype(np.int64)]
                        at, h = at[maybe], h[maybe]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(w.first + row[at])), pa.array(at - w.offsets[row[at]]),
                         pa.array(h.view(np.int64))], names=["id", "place", "seed"])
    return rows


def overlap(doc: np.ndarray, item: np.ndarray, shift: int, penalty: int = 2) -> tuple[int, int, int]:
    """(first word in the document, words, equal words) of the best stretch when the item starts at ``shift``.

    Equal words count 1 and replaced ones ``-penalty``; the stretch of the largest sum is the best.
    """
    a, b = max(0, -shift), min(len(item), len(doc) - shift)
    if b <= a:
        return 0, 0, 0
    same = doc[a + shift:b + shift] == item[a:b]
    sums = np.concatenate(([0], np.cumsum(np.where(same, 1, -penalty))))
    gain = sums - np.minimum.accumulate(sums)
    end = int(gain.argmax())
    start = int(np.flatnonzero(sums[:end + 1] == sums[end] - gain[end])[-1])
    return a + shift + start, end - start, int(same[start:end].sum())


def _verify(min_words: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [w.hashes[a:b] for w in words(batch.column(3), punctuation=False) for a, b in zip(w.offsets, w.offsets[1:])]
            shifts = batch.column(2).to_pylist()
            found = []
            for w in words(batch.column(4), punctuation=False):
                for i in range(w.rows):
                    r = w.first + i
                    start, n, same = overlap(w.hashes[w.offsets[i]:w.offsets[i + 1]], items[r], shifts[r])
                    if same >= min(min_words, len(items[r])):
                        found.append((r, start, n, same))
            r, start, n, same = (pa.array([f[i] for f in found], pa.int64()) for i in range(4))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(r), batch.column(1).take(r), start, n, same],
                                             names=["doc_id", "item_id", "start_word", "words", "equal_words"])
    return verify


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 10, least_words: int = 4, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, start_word, words, equal_words): the longest overlap of each document with each item.

    An overlap has at least ``min_words`` equal words in order, or the whole
    item if that is shorter, and at most one replaced word for every two equal
    ones.  Case and punctuation of ASCII are ignored.

    Items of fewer than ``least_words`` words turn up in ordinary text by
    chance and are not looked for.  Null and empty texts overlap with nothing, rows with a null id are left out, and
    repeated rows give one result.  Other columns are not read.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).where(
        "doc_id is not null and text is not null")
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).cast("string").alias(
        "item")).where("item_id is not null and item is not null").distinct()
    schema = "id long, place long, seed long"
    masks = [*MASKS, *["1" * n for n in range(least_words, SHORTEST)]]
    wanted = land(items.mapInArrow(_seed_rows(None, masks), schema), "benchmark_seeds")
    number = F.shiftrightunsigned("seed", 64 - BITS).cast("int")
    bits = np.zeros(1 << BITS, bool)
    bits[wanted.select(number.alias("number")).distinct().toArrow()["number"].to_numpy()] = True

    found = plain.mapInArrow(_seed_rows(np.packbits(bits), masks), schema)
    hits = found.withColumnsRenamed({"id": "doc_id", "place": "at"}).join(
        wanted.withColumnRenamed("id", "item_id"), "seed").select(
        "doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    hits = land(hits, "benchmark_hits")
    pairs = hits.join(items, "item_id").join(sieve(plain, "doc_id", hits.select("doc_id")), "doc_id").select(
        "doc_id", "item_id", "shift", "item", "text")
    checked = pairs.mapInArrow(_verify(min_words), "doc_id long, item_id long, start_word long, words long, equal_words long")
    best = F.max(F.struct("equal_words", "words", (-F.col("start_word")).alias("start"))).alias("best")
    return checked.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.start")).alias("start_word"), "best.words", "best.equal_words")
