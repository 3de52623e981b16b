"""Exact top-k search by inner product, aggregating sorted lists without random access.

Each component of the candidate vectors is a list sorted by value.  A query
reads the lists of its positive components from the top and those of its
negative components from the bottom.  After each step every candidate has a
lower and an upper bound: entries not yet read lie between the last value read
and the far end of the list.  Reading stops when few candidates can still
reach the k-th best lower bound, and only their final scores are resolved.

Scale: queries and candidates are dealt into blocks of bounded size, and every
pair of blocks is one task's work.  All queries of a block read the lists in
step, which makes each step a few matrix products.  A block pair returns at
most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
_STEPS = (16, 4, 1)
_EXACT = 1 << 52


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(
        np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _candidates(vectors: np.ndarray, lists: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which vectors (columns) can be among the k best of each query (rows)."""
    n = len(vectors)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    able = ~own
    for step in _STEPS:
        depth = max(1, n // step)
        top, bottom = lists[n - depth], lists[depth - 1]
        high = up @ np.maximum(vectors, top).T + down @ np.minimum(vectors, bottom).T
        low = up @ np.where(vectors >= top, vectors, lists[0]).T + down @ np.where(
            vectors <= bottom, vectors, lists[-1]).T
        low[own] = -np.inf
        least = np.partition(low, n - k, axis=1)[:, n - k]
        able = (high >= least[:, None]) & ~own
        if able.sum(axis=1).max() <= 4 * k:
            break
    return able


def best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of the k best vectors for each query, ties to the smaller id."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    exact = largest < _EXACT
    floats = vectors.astype(np.float64)
    lists = np.sort(floats, axis=0)
    for a in range(0, len(queries), 256):
        some = queries[a:a + 256]
        own = ids[None, :] == query_ids[a:a + 256, None]
        if exact:
            able = _candidates(floats, lists, some.astype(np.float64), own, min(k, len(ids)))
        else:  # bounds in doubles would round, so every candidate is resolved
            able = ~own
        q, v = np.nonzero(able)
        score = np.empty(len(q), np.int64)
        for b in range(0, len(q), 1 << 16):
            score[b:b + (1 << 16)] = np.einsum("ij,ij->i", some[q[b:b + (1 << 16)]], vectors[v[b:b + (1 << 16)]])
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((query_ids[a:a + 256][q[place < k]], ids[v[place < k]], score[place < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
          embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of largest inner product for each query row.

    Components are turned into whole numbers, ``floor(scale * x)``.  A query's
    own id is no candidate.  Scores have to fit into 64 bits.  Ties go to the smaller id.  Rows with a null id,
    a null vector, or a null or non-finite component take no part.  Of rows
    that repeat an id the largest vector counts.  Shorter vectors are filled
    up with zeros.  Other columns are not read.
    """
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(vec_id).isNotNull() & sound).select(
        F.col(vec_id).cast("long").alias("vec_id"), whole.alias("v"), is_query.alias("query"))
    rows = rows.groupBy("vec_id").agg(F.max(F.struct("v", "query")).alias("r")).select("vec_id", "r.v", "r.query")
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    across, down = n // CANDIDATE_BLOCK + 1, n_queries // QUERY_BLOCK + 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    candidates = rows.select("vec_id", "v", part(across).alias("i"), every(down).alias("j"))
    queries = rows.where("query").select("vec_id", "v", every(across).alias("i"), part(down).alias("j"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        width = max(int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max()) for t in (left, right))
        found = best(left["vec_id"].to_numpy(), _matrix(left["v"], width), right["vec_id"].to_numpy(),
                     _matrix(right["v"], width), k)
        return pa.table([pa.array(x) for x in found], names=names)

    found = candidates.groupBy("i", "j").cogroup(queries.groupBy("i", "j")).applyInArrow(
        compare, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
