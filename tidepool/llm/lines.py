"""Line deduplication with a tree of line templates.

Lines are parsed to a fixed depth: by their number of words, then by their two
leading words, then by the remaining words.  Words with a digit are variable
fields.  Other words may vary in one place: a template leaves out one quarter of
the line's words, and all others have to be equal.  A template that recurs over
documents is dropped from all but the first of them.

So is a passage of 50 words or more that two documents share, over however many
lines it runs.  From each line on, and from each line back, the fewest lines
with 50 words make a window.  Two documents with a common passage have all
windows within it in common, and these cover it from its first to its last line.

Scale: a task emits each template once per document as a 64-bit number, and
counts are combined before the shuffle.  Texts are dealt once, to meet the
list of templates that their document loses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import mix, words
from tidepool.sources.landing import land

PASSAGE_WORDS = 50
VARIED_WORDS = 4
_FIELD = np.uint64(0x5851F42D4C957F2D)


def templates(texts: pa.Array) -> Iterator[tuple]:
    """(words, first byte, end, row, number of words and hashes of each line) for slices of texts.

    Only lines with words are listed.  The first column of hashes is the whole
    line's, the others leave out its second, third or last quarter.
    """
    for w in words(texts):
        digits = np.concatenate(([0], np.cumsum((w.data >= 48) & (w.data <= 57))))
        h = np.where(digits[w.ends] > digits[w.starts], _FIELD, w.hashes)
        row = w.row_of_word()
        breaks = np.flatnonzero(w.data == 10)
        line = np.searchsorted(breaks, w.starts)
        new = np.ones(len(h), bool)
        new[1:] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        n = np.diff(np.append(at, len(h)))
        place = np.arange(len(h)) - np.repeat(at, n)
        spread = mix(h + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spread)))
        part = lambda a, b, seed: mix((sums[b] - sums[a]) + n.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D), seed)
        lead = part(at, at + np.minimum(n, 2), 0)
        quarters = [part(at, at + n, 1)]
        for i in (1, 2, 3):
            a, b = at + n * i // 4, at + n * (i + 1) // 4
            quarters.append(mix((sums[at + n] - sums[b]) + (sums[a] - sums[at]) + n.astype(np.uint64), i + 1))
        keys = mix(lead[:, None] + np.stack(quarters, axis=1))
        edges = np.concatenate(([0], breaks + 1, [len(w.data)]))
        first, row = edges[line[at]], row[at]
        yield w, np.maximum(first, w.bounds[row]), np.minimum(edges[line[at] + 1], w.bounds[row + 1]), row, n, keys


def used(n: np.ndarray) -> np.ndarray:
    """Which hashes are the templates of lines of ``n`` words; very short lines have to be equal as a whole."""
    return (n < VARIED_WORDS)[:, None] == np.array([True, False, False, False])


def windows(row: np.ndarray, n: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first line, last line, key) of the shortest runs of lines with ``PASSAGE_WORDS`` words, from and up to each line."""
    lines, total = np.arange(len(n)), np.concatenate(([0], np.cumsum(n)))
    last = np.searchsorted(total, total[:-1] + PASSAGE_WORDS) - 1
    first = np.searchsorted(total, total[1:] - PASSAGE_WORDS, "right") - 1
    a, b = np.concatenate((lines, first)), np.concatenate((last, lines))
    inside = (a >= 0) & (b < len(n))
    a, b = a[inside], b[inside]
    same = row[a] == row[b]
    a, b = a[same], b[same]
    links = np.zeros(len(n) + 1, np.uint64)
    np.cumsum(mix(keys[:-1, 0] * np.uint64(0x9E3779B97F4A7C15) + keys[1:, 0], 7), out=links[1:len(n)])
    return a, b, mix(keys[a, 0] + links[b] - links[a], 8)


def _emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w, _, _, row, n, keys in templates(batch.column(1)):
            first, _, passages = windows(row, n, keys)
            line, place = np.nonzero(used(n))
            long = np.repeat([False, True], [len(line), len(passages)])
            row, key = np.concatenate((row[line], row[first])), np.concatenate((keys[line, place], passages))
            _, once = np.unique(mix(row.astype(np.uint64), 5) ^ key, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(w.first + row[once])), pa.array(key[once].view(np.int64)), pa.array(long[once])],
                names=["doc_id", "template", "long"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lost, texts = batch.column(2).to_pylist(), batch.column(1).to_pylist()
        counts = [0] * len(texts)
        losing = [i for i, x in enumerate(lost) if x]
        for w, starts, ends, row, n, keys in templates(batch.column(1).take(pa.array(losing, pa.int64()))):
            for r in np.unique(row).tolist():
                a, b = np.searchsorted(row, [r, r + 1])
                i = losing[w.first + r]
                dropped = np.array(lost[i], np.int64).view(np.uint64)
                first, last, passages = windows(row[a:b], n[a:b], keys[a:b])
                shared = np.isin(passages, dropped)
                cover = np.bincount(first[shared], minlength=b - a + 1) - np.bincount(last[shared] + 1, minlength=b - a + 1)
                gone = (np.isin(keys[a:b], dropped) & used(n[a:b])).any(axis=1) | (np.cumsum(cover)[:-1] > 0)
                at, end = w.bounds[r:r + 2].tolist()
                pieces = []
                for s, e in zip(starts[a:b][gone].tolist(), ends[a:b][gone].tolist()):
                    pieces.append(w.data[at:s].tobytes())
                    at = e
                texts[i] = b"".join([*pieces, w.data[at:end].tobytes()]).decode()
                counts[i] = int(gone.sum())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32())],
                                         names=["doc_id", "text", "dropped_lines"])


def drop_recurring(docs: DataFrame, min_docs: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, dropped_lines) for every document, without the lines of recurring templates.

    A template recurs when ``min_docs`` documents have it.  For a passage of
    whole lines with 50 words or more in total two documents are enough.
    The document with the smallest id keeps its lines.  A dropped line goes
    with its line feed; all else stays as it was.

    Null texts stay null, and blank lines are never dropped.  A line repeated
    within one document only stays.  Rows that repeat an id are one document.
    Rows with a null id are returned unchanged.  Other columns are not read.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = plain.where("doc_id is not null").mapInArrow(_emit, "doc_id long, template long, long boolean")
    rows = land(rows, "line_templates")
    recurring = rows.groupBy("template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias(
        "last"), F.max("long").alias("long")).where((F.col("first") < F.col("last")) & (
            (F.col("n") >= min_docs) | F.col("long"))).select("template", "first")
    lost = rows.join(recurring, "template").where("doc_id != first").groupBy("doc_id").agg(
        F.collect_set("template").alias("lost"))
    return plain.join(lost, "doc_id", "left").select("doc_id", "text", "lost").mapInArrow(
        _cut, "doc_id long, text string, dropped_lines int")
