"""Sharding by best-fit-decreasing bin packing of groups that stay together.

Groups of equal texts enter, largest first, the shard with the least free
space that still holds them; a balanced tree finds it.

Scale: only groups that matter to the packing are packed one by one, those of
at least 1/256 of a shard.  The others are hashed into parcels, about 512 for
each shard, and a parcel is packed like a group.  So the driver packs at most
some 800 items per shard, whatever the number of documents.  A group larger
than a shard cannot stay together and is dealt out in pieces.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARCELS = 512
LARGE = 256
PIECES = 64


class _Bins:
    """Free space of open bins in a treap, a binary tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self._root, self._random = None, random.Random(0)

    def add(self, free: int, number: int) -> None:
        low, high = self._split(self._root, (free, number))
        self._root = self._merge(self._merge(low, [(free, number), self._random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        node = high
        while node and node[2]:
            node = node[2]
        if node:
            _, high = self._split(high, (node[0][0], node[0][1] + 1))
        self._root = self._merge(low, high)
        return node and node[0]

    def _split(self, node, key):
        """Trees of the keys below ``key`` and of the others."""
        if not node:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if not low or not high:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit_decreasing(sizes: dict[int, int], capacity: int) -> dict[int, int]:
    """Bin number of each item; no item may be larger than ``capacity``."""
    bins, placed, opened = _Bins(), {}, 0
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        free, number = bins.take_tightest(size) or (capacity, opened)
        opened = max(opened, number + 1)
        placed[item] = number
        bins.add(free - size, number)
    return placed


def pack(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Pack into at most ``shards`` bins of the smallest capacity, in steps of 1/2048, that suffices."""
    least = max(-(-sum(sizes.values()) // shards), max(sizes.values(), default=0))
    step = 0
    while True:
        placed = best_fit_decreasing(sizes, least + least * step // 2048 + (step > 0))
        if max(placed.values(), default=0) < shards:
            return placed
        step = step * 2 or 1


def shard(docs: DataFrame, shards: int, overhead: int = 8, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every document.

    ``size`` is the text's bytes plus ``overhead``.  Sizes of the shards are
    near equal, equal texts share a shard unless all of them are larger than
    one, and ``slot`` numbers a shard's rows from 0 without gaps.

    A null text counts as empty, and null ids are documents like others.
    Repeated rows are placed as often as they come.  Other columns are not read.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + F.lit(overhead)).cast("long").alias(
        "size"), F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("text_hash"))
    groups = rows.groupBy("text_hash", "text_crc32").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    total, count = groups.agg(F.sum("bytes"), F.sum("n")).first()
    mean = -(-(total or 0) // shards)
    large = groups.where(F.col("bytes") * LARGE >= max(mean, 1)).select("text_hash", "text_crc32", "bytes").collect()

    first, known = PARCELS * shards, []
    for g in sorted(large):
        pieces = 1 if g.bytes <= mean else -(-g.bytes * PIECES // mean)
        known.append((g.text_hash, g.text_crc32, first, pieces))
        first += pieces
    known = spark.createDataFrame(pa.table(
        [pa.array([x[i] for x in known], pa.int64()) for i in range(4)], names=["text_hash", "text_crc32", "first", "pieces"]))
    item = F.coalesce(F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("pieces")),
                      F.pmod(F.col("text_hash"), F.lit(PARCELS * shards)))
    rows = rows.join(F.broadcast(known), ["text_hash", "text_crc32"], "left").withColumn("item", item)
    placed = pack({r.item: r.bytes for r in rows.groupBy("item").agg(F.sum("size").alias("bytes")).collect()}, shards)
    placed = spark.createDataFrame(pa.table([pa.array(list(placed), pa.int64()), pa.array(list(placed.values()), pa.int32())],
                                            names=["item", "shard"]))
    buckets = 16 + (count or 0) // (shards * 100_000)
    rows = rows.join(F.broadcast(placed), "item").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)).cast("int"))

    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_hash"))
    return rows.join(counts.select("shard", "bucket", before.alias("before")), ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + place - 1).alias("slot"))
