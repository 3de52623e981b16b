"""Quality filter: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts a word from the word before it; a mark stands before the
first and after the last word.  Word pairs of all trusted documents are counted,
and joins of the counts give each pair and each word a value, such that the
log-probability of a text is the sum of the values of what it holds.  What is
not in the model adds nothing, and an unknown word has a fixed probability.

Scale: the model grows with the trusted text and stays in shards.  Values of
the most frequent pairs and words are sent to every task, in bounded number.
The others are joined with what each document holds, counted per document; a
bitmap of fixed size keeps most of what the model lacks out of that join.
Pairs are counted in ``COUNTED_PARTS`` and joined in ``PARTS`` rounds, each for a
part of the first words, so that only one part at a time takes disk for its
shuffles.  A pair that one trusted document alone holds says nothing about that
document, so trusted documents keep such pairs out of the join.  Pairs are stored
in the order of their first words, one column for each of the two words, which
takes less disk than whole pairs.

Words are 31-bit hashes, so that a pair is one number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.sieve import sieve, without
from tidepool.llm.words import words
from tidepool.operators.joins import salted_lookup
from tidepool.sources.landing import land, landed_meanwhile

FREQUENT = 1 << 20
BITMAP_BITS = 27
ID_BITS = 25
PARTS = 4
COUNTED_PARTS = 2  # divides PARTS
_CHUNK = 1 << 11
_MARK = 1
_LOW = (1 << 32) - 1


def pairs(texts: pa.Array, part: int | None = None, parts: int = PARTS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, rows, row, pair, count) of slices of texts: each row's different word pairs in order.

    With ``part`` only the pairs whose first word belongs to that one of ``parts``.
    """
    for w in words(texts):
        number = np.maximum(w.hashes >> np.uint64(33), np.uint64(_MARK + 1)).astype(np.int64)
        full = np.flatnonzero(np.diff(w.offsets))
        row = np.insert(w.row_of_word(), w.offsets[full + 1], full)
        before, after = np.insert(number, w.offsets[full], _MARK), np.insert(number, w.offsets[full + 1], _MARK)
        if part is not None:
            own = before % parts == part
            row, before, after = row[own], before[own], after[own]
        pair = (before << 32) | after
        order = np.lexsort((pair, row))
        row, pair = row[order], pair[order]
        at = np.flatnonzero(_changes(row, pair))
        yield w.first, w.rows, row[at], pair[at], np.diff(np.append(at, len(row)))


def _changes(*columns: np.ndarray) -> np.ndarray:
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _count(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
    """Pairs of each document; ``first`` is 1 for one of the pairs that start with the same word."""
    for batch in batches:
        for _, _, row, pair, n in pairs(batch.column(0), part, COUNTED_PARTS):
            first = _changes(row, pair >> 32).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n), pa.array(first)], names=["gram", "n", "first"])


def _land_pairs(grams: DataFrame, name: str) -> DataFrame:
    """Like :func:`land`, for a table with a column ``gram``, which is stored as two columns ordered by the first word."""
    others = [c for c in grams.columns if c != "gram"]
    stored = land(grams.select(F.shiftright("gram", 32).cast("int").alias("before"), F.col("gram").bitwiseAND(F.lit(_LOW)).cast(
        "int").alias("after"), *others).sortWithinPartitions("before"), name)
    return stored.select(F.shiftleft(F.col("before").cast("long"), 32).bitwiseOR(F.col("after").cast("long")).alias("gram"), *others)


def _discounts(grams: DataFrame) -> dict[int, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many pairs occur 1 to 4 times."""
    n = dict(grams.where("n <= 4").groupBy("n").count().collect())
    once, twice = n.get(1, 0), n.get(2, 0)
    share = once / (once + 2 * twice) if once else 0.5
    out = {}
    for k in (1, 2, 3):
        d = k - (k + 1) * share * n.get(k + 1, 0) / n[k] if n.get(k) else k / 2
        out[k] = min(max(d, 0.1), k - 0.1)
    return out


def _bit(gram, shared: bool = False):
    """Place of a pair or word in the bitmap, for columns and arrays; words are hashes, so a sum spreads them.

    What several trusted documents hold has a second place.
    """
    low = gram.bitwiseAND(F.lit(_LOW)) if isinstance(gram, Column) else gram & _LOW
    high = F.shiftright(gram, 32) if isinstance(gram, Column) else gram >> 32
    return (high * 5 + low * 7 + 1 if shared else high + low * 3) % (1 << BITMAP_BITS)


def _set_bits(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The task's places as a bitmap, in chunks; those without any are left out."""
    bitmap = np.zeros((1 << (bits - 6)) // _CHUNK * _CHUNK, np.int64)
    for batch in batches:
        place = np.sort(np.asarray(batch.column(0)))
        at = np.flatnonzero(_changes(place >> 6))
        if len(place):
            bitmap[place[at] >> 6] |= np.bitwise_or.reduceat(np.int64(1) << (place & 63), at)
    chunks = bitmap.reshape(-1, _CHUNK)
    full = np.flatnonzero(chunks.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array([chunks[i].tobytes() for i in full], pa.binary())], names=["chunk", "bits"])


def _merge_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            merged[chunk] = merged.get(chunk, 0) | np.frombuffer(bits, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([*merged], pa.int64()), pa.array([b.tobytes() for b in merged.values()], pa.binary())], names=["chunk", "bits"])


def bitmap(places: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of ``2 ** bits`` places from a table with one column of places."""
    schema = "chunk long, bits binary"
    merged = places.mapInArrow(partial(_set_bits, bits=bits), schema).repartition("chunk").mapInArrow(_merge_bits, schema)
    with landed_meanwhile(merged, "bitmap") as landed:
        chunks = landed.toArrow()
    out = np.zeros((1 << (bits - 6)) // _CHUNK * _CHUNK, np.int64).reshape(-1, _CHUNK)
    for chunk, held in zip(chunks["chunk"].to_pylist(), chunks["bits"].to_pylist()):
        out[chunk] = np.frombuffer(held, np.int64)
    return out.reshape(-1)


def _is_set(bitmap: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bitmap[place >> 6] >> (place & 63)) & 1 == 1


class Model:
    """Values of all pairs and words by part, and what every task gets of them."""

    def __init__(self, counts: list[DataFrame], known: DataFrame, values: Callable[[DataFrame, DataFrame], DataFrame],
                 unknown: float, frequent: int) -> None:
        """``counts`` has the pairs of each part and ``known`` all words; ``values`` gives the values of some of both."""
        self.unknown = unknown
        size = F.floor(F.log2("docs")).cast("int")
        grams = reduce(DataFrame.union, counts)
        both = grams.select("gram", "docs").union(known.select("word", "docs"))
        least, total = 64, 0
        for power, n in sorted(both.groupBy(size).count().collect(), reverse=True):
            total += n
            if total > frequent:
                break
            least = power
        common = values(grams.where(size >= least), known.where(size >= least)).orderBy("gram").toArrow()
        self.gram, self.value, self.shared = (np.asarray(common[c]) for c in common.column_names)
        rare = both.where(size < least)
        self.bitmap = bitmap(rare.select(_bit(F.col("gram"))).union(rare.where("docs > 1").select(_bit(F.col("gram"), True))), BITMAP_BITS)
        self.rare = [values(counts[part % len(counts)].where((size < least) & (F.shiftright("gram", 32) % PARTS == part)),
                            known.where((size < least) & (F.col("word") % PARTS == part))) for part in range(PARTS)]

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "rare"}

    def look_up(self, texts: pa.Array, part: int, trusted: np.ndarray) -> Iterator[tuple]:
        """(first row, words and marks, sum of values, sum of shared values, (row, gram, count) left to join) of slices.

        Of the rows that are ``trusted`` only what has a shared value is left to join.
        """
        for first, rows, row, pair, n in pairs(texts, part):
            at = np.flatnonzero(_changes(row, pair >> 32))
            single = np.add.reduceat(n, at) if len(at) else n
            length = np.bincount(row, n, rows).astype(float)
            row, gram, n = np.append(row, row[at]), np.append(pair, pair[at] >> 32), np.append(n, single)
            place = np.searchsorted(self.gram, gram).clip(0, max(len(self.gram) - 1, 0))
            known = self.gram[place] == gram if len(self.gram) else np.zeros(len(gram), bool)
            sums = [np.bincount(row[known], n[known] * v[place[known]], rows).astype(float) for v in (self.value, self.shared)]
            row, gram, n = row[~known], gram[~known], n[~known]
            left = _is_set(self.bitmap, _bit(gram))
            left &= ~trusted[first + row] | _is_set(self.bitmap, _bit(gram, True))
            yield first, length, *sums, (row[left], gram[left], n[left])


def train(texts: DataFrame, frequent: int = FREQUENT) -> Model:
    """Fit the model to the whole texts of a one-column table."""
    counts = [_land_pairs(texts.mapInArrow(partial(_count, part=part), "gram long, n long, first long").groupBy("gram").agg(
        F.sum("n").alias("n"), F.count("*").alias("docs"), F.sum("first").alias("first")), "word_pairs") for part in range(COUNTED_PARTS)]
    grams = reduce(DataFrame.union, counts)
    d = _discounts(grams)
    less = lambda n: F.when(n <= 1, d[1]).when(n <= 2, d[2]).otherwise(d[3])
    others = lambda n: F.col(n) * (F.col("docs") - 1) / F.col("docs")
    before, after = F.shiftright("gram", 32), F.col("gram").bitwiseAND(F.lit(_LOW))
    fronts = grams.groupBy(after.alias("word")).agg(F.count("*").alias("fronts"))
    known = land(grams.groupBy(before.alias("word")).agg(F.sum("n").alias("n"), F.sum(less(F.col("n"))).alias("held"), F.sum(
        "first").alias("docs")).join(fronts, "word"), "words")
    total = grams.count() + 0.5 * (known.count() + 1)
    chance = lambda n: (n + 0.5) / total
    single = lambda n: F.log(F.col("held") / F.col("n") * chance(n) * (total / 0.5))
    gain = lambda n: F.greatest(n - less(n), F.lit(0.0)) / F.col("held")

    # a word has one row in these tables, so the tables of a hash join stay small, and no pairs are sorted
    firsts = known.select(F.col("word").alias("before"), "held").hint("shuffle_hash")
    seconds = known.select("word", chance(F.col("fronts")).alias("p")).hint("shuffle_hash")

    def values(grams: DataFrame, words: DataFrame) -> DataFrame:
        singles = words.select(F.col("word").alias("gram"), single(F.col("fronts")).alias("value"), F.when(
            F.col("docs") > 1, single(others("fronts"))).otherwise(0.0).alias("shared"))
        doubles = grams.withColumn("before", before).join(firsts, "before").select(
            "gram", gain(F.col("n")).cast("float").alias("gain"), gain(others("n")).cast("float").alias("rest"), after.alias("word"))
        doubles = doubles.join(seconds, "word").select(
            "gram", F.log1p(F.col("gain") / F.col("p")).alias("value"), F.log1p(F.col("rest") / F.col("p")).alias("shared"))
        return singles.union(doubles).withColumns({c: F.col(c).cast("float") for c in ("value", "shared")})

    return Model(counts, known, values, 0.5 / total, frequent)


def _place_of_id(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << ID_BITS))


def perplexities(docs: DataFrame, model: Model, trusted: DataFrame) -> DataFrame:
    """(key, perplexity, left_out) of (key, text, doc_id) rows; null for texts without words.

    ``left_out`` has the counts reduced by one document's average part: about
    what a trusted document would get if the model did not know it.  It is the
    one to use for documents in ``trusted``, whose ``perplexity`` may lack pairs.
    """
    # a document is surely trusted if no other one has its place
    others = bitmap(docs.select("doc_id").join(trusted, "doc_id", "left_anti").select(_place_of_id("doc_id")), ID_BITS)
    sent = docs.sparkSession.sparkContext.broadcast((model, others))
    docs = docs.select("key", "text", _place_of_id("doc_id").alias("place"))

    def held(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        """What each text has of the part: the sums known here under negative numbers, and the pairs left to join."""
        model, others = sent.value
        for b in batches:
            for first, *known, (row, gram, n) in model.look_up(b.column(1), part, ~_is_set(others, np.asarray(b.column(2)))):
                full = np.flatnonzero(known[0])
                rows = np.concatenate([full] * len(known) + [row])
                gram = np.concatenate([kind - len(known) * (full + 1) for kind in range(len(known))] + [gram])
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(first + rows)), pa.array(gram), pa.array(
                    np.concatenate([k[full] for k in known] + [n]))], names=["key", "gram", "n"])

    names = ["length", "value", "shared"]
    kind = F.when(F.col("gram") < 0, F.pmod("gram", F.lit(len(names))))
    joined = F.when(kind.isNull(), F.col("n"))
    sums = [F.sum(F.coalesce(F.when(kind == i, F.col("n")), joined * F.col(c) if i else F.lit(0.0), F.lit(0.0))).alias(c) for i, c in enumerate(names)]
    parts = []
    for part, rare in enumerate(model.rare):
        with landed_meanwhile(rare, "values") as rare:
            parts.append(land(docs.mapInArrow(partial(held, part=part), "key long, gram long, n double").join(
                rare.hint("shuffle_hash"), "gram", "left").groupBy("key").agg(*sums), "sums"))
    whole = reduce(DataFrame.union, parts).groupBy("key").agg(*[F.sum(c).alias(c) for c in names])
    mean = lambda c: F.exp(-F.col(c) / F.col("length") - float(np.log(model.unknown)))
    scores = land(whole.select("key", mean("value").alias("perplexity"), mean("shared").alias("left_out")), "perplexities")
    sent.destroy()
    return scores


def _document_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text).cast("string"))


def _measure(docs: DataFrame, trusted: DataFrame, quantile: float, doc_id: str, text: str, lang: str,
             frequent: int) -> tuple[DataFrame, DataFrame]:
    """(__key, perplexity) of all documents with words, and (__lang, threshold) of the languages with trusted ones."""
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(lang).cast("string").alias("__lang"),
                        F.col(text).cast("string").alias("text"), _document_key(doc_id, text).alias("key"))
    good = trusted.select(F.col(trusted.columns[0]).cast("long").alias("doc_id")).distinct()
    model = train(sieve(plain, "doc_id", good).join(good, "doc_id", "left_semi").select("text"), frequent)
    scores = perplexities(plain.select("key", "text", "doc_id"), model, good)
    own = plain.select("key", "doc_id", "__lang").join(good, "doc_id", "left_semi").join(scores, "key")
    # the fewer documents a quantile is taken from, the further the true one may lie above it
    limit = F.percentile_approx("left_out", quantile, 10_000) * (1 + 1 / F.sqrt(F.count("left_out")))
    limits = land(own.groupBy("__lang").agg(limit.alias("threshold")), "limits")
    scores = scores.join(own.select("key", F.lit(True).alias("own")).distinct(), "key", "left").select(
        F.col("key").alias("__key"), F.when(F.col("own"), F.col("left_out")).otherwise(F.col("perplexity")).alias("perplexity"))
    return land(scores, "scores"), limits


def judge(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang", frequent: int = FREQUENT) -> DataFrame:
    """The rows of ``docs`` with perplexity, threshold and kept added; columns of these names are replaced.

    ``trusted`` has one column, the ids of the documents that are known to be
    good; the model is trained on all of them.  A language's threshold is the
    ``quantile`` of the perplexities of its n trusted documents, plus a margin
    of one part in the square root of n.  Trusted documents are
    measured with counts reduced by one document's part, so that none vouches
    for itself.

    Documents are kept when nothing speaks against them: null texts and those
    without words, which have no perplexity, and languages without trusted
    documents.  A null language is a language of its own.  Repeated rows are
    judged as often as they come.
    """
    scores, limits = _measure(docs, trusted, quantile, doc_id, text, lang, frequent)
    judged = docs.drop("threshold", "perplexity").withColumns({"__key": _document_key(doc_id, text), "__lang": F.col(lang).cast("string")})
    judged = salted_lookup(judged.join(scores, "__key", "left"), limits, ["__lang"], [doc_id])
    return judged.drop("__lang", "__key").withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))


def keep_fluent(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, doc_id: str = "doc_id", text: str = "text",
                lang: str = "lang", frequent: int = FREQUENT) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, as they came.

    Texts are not shuffled to meet their verdict, but for those of documents
    that are rejected or look like one by a hash.
    """
    scores, limits = _measure(docs, trusted, quantile, doc_id, text, lang, frequent)
    rows = docs.select(_document_key(doc_id, text).alias("__key"), F.col(lang).cast("string").alias("__lang")).join(scores, "__key")
    rejected = salted_lookup(rows, limits, ["__lang"], ["__key"]).where("perplexity > threshold").select("__key").distinct()
    return without(docs, _document_key(doc_id, text), land(rejected, "rejected"))
