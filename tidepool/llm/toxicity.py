"""Toxicity score from a factorization machine over hashed terms.

Terms are words and the first four bytes of words, hashed into 2^20 numbers.
A document is the set of its terms.  Besides a weight for each term the model
has a short vector for each, and the product of two vectors says how much more
or less toxic two terms are together than apart.

The model learns from at most ``max_rows`` labels, picked by a hash of the id.
Two kinds of terms take part, however many there are: those whose toxic count
is ``LEAST_SPREAD`` deviations or more from what chance would give, and those
common enough to show what they mean together with others, even if each alone
says nothing.  A word found in three documents, all toxic, is of the first kind
where few documents are toxic.  The number of terms is bounded by their hash and
the sample by ``max_rows``, so neither grows with the corpus, and every document
is scored in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import mix, words
from tidepool.sources.landing import land

TERM_BITS = 20
LEAST_SPREAD = 3.0
COMMON_SHARE = 0.1
COMMON_ROWS = 200
FACTORS = 4
BATCH = 64


def terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row, term) of slices of texts; a term may repeat within a row."""
    for w in words(texts, punctuation=False):
        row = w.row_of_word()
        short = np.zeros(len(row), np.uint64)
        for i in range(4):
            at = np.minimum(w.starts + i, max(len(w.data) - 1, 0))
            letter = (w.data[at] | 32).astype(np.uint64) if len(w.data) else short
            short = short * np.uint64(257) + np.where(w.starts + i < w.ends, letter, np.uint64(0))
        both = np.concatenate((w.hashes, mix(short, 3)))
        yield w.first, w.rows, np.concatenate((row, row)), (both >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term, in how many clean and how many toxic documents of the task it occurs."""
    counts = np.zeros((2, 1 << TERM_BITS), np.int64)
    for batch in batches:
        labels = np.asarray(batch.column(1)).astype(np.int64)
        for first, _, row, term in terms(batch.column(0)):
            pair = np.unique((row.astype(np.int64) << TERM_BITS) | term)
            row, term = pair >> TERM_BITS, pair & ((1 << TERM_BITS) - 1)
            for label in (0, 1):
                counts[label] += np.bincount(term[labels[first + row] == label], minlength=1 << TERM_BITS)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                     names=["term", "clean", "toxic"])


class Machine:
    """Factorization machine over the chosen terms; term numbers map to 1 and up, all others to 0."""

    def __init__(self, chosen: np.ndarray) -> None:
        self.chosen = chosen
        rng = np.random.default_rng(7)
        self.bias = -10.0
        self.weights = np.zeros(len(chosen) + 1)
        self.vectors = rng.normal(0, 0.02, (len(chosen) + 1, FACTORS))
        self.vectors[0] = 0

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(row, feature) pairs of the chosen terms that occur in each text, each once."""
        place = np.zeros(1 << TERM_BITS, np.int64)
        place[self.chosen] = np.arange(1, len(self.chosen) + 1)
        out = [np.zeros(0, np.int64)]
        for first, _, row, term in terms(texts):
            feature = place[term]
            out.append(np.unique(((first + row[feature > 0]) << TERM_BITS) | feature[feature > 0]))
        pair = np.concatenate(out)
        return pair >> TERM_BITS, pair & ((1 << TERM_BITS) - 1)

    def _logits(self, row: np.ndarray, feature: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(row, self.vectors[feature, f], n) for f in range(FACTORS)], axis=1)
        squares = np.bincount(row, (self.vectors[feature] ** 2).sum(axis=1), n)
        return self.bias + np.bincount(row, self.weights[feature], n) + ((sums ** 2).sum(axis=1) - squares) / 2, sums

    def scores(self, row: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        """Chance that each of ``n`` documents is toxic."""
        return 1 / (1 + np.exp(-np.clip(self._logits(row, feature, n)[0], -30, 30)))

    def fit(self, row: np.ndarray, feature: np.ndarray, labels: np.ndarray, rounds: int = 20, rate: float = 0.05,
            shrink: float = 1e-4) -> None:
        """Minimise the logistic loss by adaptive gradient steps over small batches; ``row`` ascends."""
        n = len(labels)
        rng = np.random.default_rng(11)
        share = min(max(labels.mean(), 1e-4), 1 - 1e-4)
        self.bias = float(np.log(share / (1 - share)))
        starts = np.searchsorted(row, np.arange(n + 1))
        grown_w, grown_v, grown_b = np.full_like(self.weights, 1e-4), np.full_like(self.vectors, 1e-4), 1e-4
        for _ in range(rounds):
            order = rng.permutation(n)
            for docs in np.split(order, range(BATCH, n, BATCH)):
                sizes = starts[docs + 1] - starts[docs]
                at = np.arange(sizes.sum()) + np.repeat(starts[docs] - np.cumsum(sizes) + sizes, sizes)
                here, terms_here = np.repeat(np.arange(len(docs)), sizes), feature[at]
                logits, sums = self._logits(here, terms_here, len(docs))
                error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[docs]) / len(docs)
                used, place = np.unique(terms_here, return_inverse=True)
                step = np.bincount(place, error[here], len(used)) + shrink * self.weights[used]
                inner = error[here, None] * (sums[here] - self.vectors[terms_here])
                bend = np.stack([np.bincount(place, inner[:, f], len(used)) for f in range(FACTORS)], axis=1)
                bend = bend + shrink * self.vectors[used]
                grown_w[used] += step ** 2
                grown_v[used] += bend ** 2
                grown_b += error.sum() ** 2
                self.weights[used] -= rate * step / np.sqrt(grown_w[used])
                self.vectors[used] -= rate * bend / np.sqrt(grown_v[used])
                self.bias -= float(rate * error.sum() / np.sqrt(grown_b))


def train(labelled: DataFrame, max_rows: int) -> Machine:
    """Fit a machine to (text, label, place) rows; ``place`` puts them in an order that does not depend on the tasks.

    The texts stay in the tasks; the driver gets the chosen terms of at most
    ``2 * max_rows`` rows, which is more than there are unless ids repeat.
    """
    counts = labelled.mapInArrow(_count, "term long, clean long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    rows_with = F.col("clean") + F.col("toxic")
    wanted = rows_with * F.lit(n.toxic / max(n.n, 1))
    telling = F.abs(F.col("toxic") - wanted) / F.sqrt(wanted + 0.3) >= LEAST_SPREAD
    common = (rows_with >= COMMON_ROWS) & rows_with.between(COMMON_SHARE * n.n, (1 - COMMON_SHARE) * n.n)
    best = counts.where((rows_with >= 3) & (telling | common)).select("term")
    machine = Machine(np.sort(np.array([r.term for r in best.collect()], np.int64)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, feature = machine.features(b.column(0))
            ends = np.searchsorted(row, np.arange(b.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(
                feature.astype(np.int32))), b.column(1), b.column(2)], names=["features", "label", "place"])

    rows = labelled.mapInArrow(gather, "features array<int>, label int, place long").limit(2 * max_rows).toArrow().sort_by("place")
    lists = rows["features"].combine_chunks()
    if n.toxic and len(lists):
        machine.fit(np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy().astype(
            np.int64), np.asarray(rows["label"]).astype(np.float64))
    return machine


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 20_000, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every document.

    ``labels`` has an id and a label, 1 for toxic and 0 for clean; rows where
    either is null or the label is another number are not learned from.  Only
    the text decides a score.  Null and empty texts get the score of a text
    without any known term.  Without toxic labels every score is near 0.
    Repeated rows are scored as often as they come.  Other columns are not read.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    key, label = labels.columns[:2]
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).distinct()
    sample = known.orderBy(F.xxhash64("doc_id", "label"), "doc_id", "label").limit(max_rows)
    labelled = land(plain.join(F.broadcast(sample), "doc_id").select(
        "text", "label", F.xxhash64("doc_id", "label", "text").alias("place")), "labelled")
    machine = train(labelled, max_rows)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(machine.scores(
                *machine.features(b.column(1)), b.num_rows))], names=["doc_id", "score"])

    return plain.mapInArrow(rate, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
