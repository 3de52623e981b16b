"""Hard negatives for contrastive training, found with bounds along a spanning tree of the anchors.

An anchor's positives are the rows of its label with the largest inner product.
Its hard negatives are rows of other labels that score nearly as high as a
positive: the best ones within a window below the positive's score.

The anchors of a block are joined by a minimum spanning tree.  A candidate's
score at an anchor differs from its score at the anchor's parent by at most the
length of the edge times the candidate's norm, so what is known at the parent
bounds all scores.  Only candidates whose bounds reach into a window, and that
can be among its best, are scored again.

Scale: anchors and candidates are dealt into blocks of bounded size, and each
pair of blocks is one task's work, which returns at most k rows per window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.sources.landing import land

ANCHOR_BLOCK = 2048
CANDIDATE_BLOCK = 32768
_SLICE = 2048
_EXACT = 1 << 52
_FOUND = "anchor_id long, positive_id long, vec_id long, positive_score long, score long"


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(point, parent, distance) of a minimum spanning tree, parents first; the root's parent is -1."""
    squares = (points ** 2).sum(axis=1)
    away = squares[:, None] + squares - 2 * (points @ points.T)
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    done = np.zeros(len(points), bool)
    order, at = [], 0
    for _ in range(len(points)):
        order.append((at, int(parent[at]), float(np.sqrt(max(away[at, parent[at]], 0))) if len(order) else 0.0))
        done[at] = True
        closer = (away[at] < nearest) & ~done
        nearest[closer], parent[closer] = away[at][closer], at
        at = int(np.where(done, np.inf, nearest).argmin())
    return order


def reaching(low: np.ndarray, high: np.ndarray, windows: np.ndarray, k: int) -> np.ndarray:
    """Which candidates can have one of the k largest scores within one of the (least, most) windows."""
    able = np.zeros(len(low), bool)
    for least, most in windows:
        sure = low[(low >= least) & (high <= most)]
        if len(sure) >= k:
            least = np.partition(sure, len(sure) - k)[len(sure) - k]
        able |= (high >= least) & (low <= most)
    return able


def rescored(anchors: np.ndarray, candidates: np.ndarray, tree: list[tuple[int, int, float]], eligible: Callable[
        [int], np.ndarray], windows: list[np.ndarray], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, candidates, scores) for every anchor: all eligible candidates that can be among a window's k best.

    Vectors hold whole numbers.  Where doubles cannot hold all scores, nothing
    is bounded and every eligible candidate is scored.
    """
    norms = np.sqrt((candidates.astype(np.float64) ** 2).sum(axis=1))
    exact = float(np.abs(anchors).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * candidates.shape[1] < _EXACT
    if exact:
        anchors, candidates = anchors.astype(np.float64), candidates.astype(np.float64)
    bounds = {-1: (np.full(len(candidates), -np.inf), np.full(len(candidates), np.inf))}
    for at, parent, length in tree:
        # one more than the bound, which covers rounding
        reach = length * norms * (1 + 1e-9) + 1 if exact else np.inf
        low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
        found = np.flatnonzero(eligible(at))
        found = found[reaching(low[found], high[found], windows[at], k)]
        scores = candidates[found] @ anchors[at]
        low[found] = high[found] = scores
        bounds[at] = low, high
        yield at, found, scores.astype(np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search(k: int, window: tuple[int, int] | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search a block of candidates for a block of anchors: without a window for positives, else for negatives."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [x.split()[0] for x in _FOUND.split(", ")]
        out = [[np.zeros(0, np.int64)] for _ in names]
        if len(left) and len(right):
            width = max(int(np.diff(c.combine_chunks().offsets.to_numpy()).max()) for c in (left["w"], right["v"]))
            anchors, every = _matrix(right["v"], width), _matrix(left["w"], width)
            tree = spanning_tree(anchors.astype(np.float64))
            anchor_ids, anchor_labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
            positives = [[(x["vec_id"], x["score"]) for x in p] for p in right["positives"].to_pylist()]
            if window:
                limits = [np.array([[-(-window[0] * s // 100), window[1] * s // 100] for _, s in p], float) for p in positives]
            else:
                limits = [np.array([[-np.inf, np.inf]])] * len(anchors)
                positives = [[(0, 0)]] * len(anchors)
            for a in range(0, len(every), _SLICE):
                ids, labels = left["id"].to_numpy()[a:a + _SLICE], left["kind"].to_numpy()[a:a + _SLICE]

                def eligible(at: int) -> np.ndarray:
                    same = labels == anchor_labels[at]
                    return ~same if window else same & (ids != anchor_ids[at])

                sought = [np.unique(x[x[:, 0] <= x[:, 1]], axis=0) for x in limits]
                for at, found, scores in rescored(anchors, every[a:a + _SLICE], tree, eligible, sought, k):
                    order = np.lexsort((ids[found], -scores))
                    found, scores = found[order], scores[order]
                    for (positive, value), (least, most) in zip(positives[at], limits[at]):
                        best = np.flatnonzero((scores >= least) & (scores <= most))[:k]
                        for column, x in zip(out, (anchor_ids[at], positive, ids[found[best]], value, scores[best])):
                            column.append(np.broadcast_to(x, len(best)))
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in out], names=names)
    return search


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
         vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Components are turned into whole numbers, ``floor(scale * x)``, and scores
    are inner products, which have to fit into 64 bits.  Positives are the best
    ``positives`` other rows of the anchor's label.  Negatives are the best
    ``negatives`` rows of other labels that score between ``window`` percent of
    the positive's score, both ends included.  Ties go to the smaller id.  A
    negative positive score has an empty window.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part.  Of rows that repeat an id the largest vector
    counts, then the largest label.  Shorter vectors are filled up with zeros.
    Other columns are not read.
    """
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & sound).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.struct(whole.alias("v"), F.col(label).cast("long").alias("label"), is_anchor.alias(
            "anchor")).alias("r"))
    rows = land(rows.groupBy("vec_id").agg(F.max("r").alias("r")).select("vec_id", "r.v", "r.label", "r.anchor"), "vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    across, down = n // CANDIDATE_BLOCK + 1, n_anchors // ANCHOR_BLOCK + 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    candidates = rows.select(F.col("vec_id").alias("id"), F.col("v").alias("w"), F.col("label").alias("kind"), part(across).alias(
        "i"), every(down).alias("j"))

    def best(anchors: DataFrame, k: int, within: tuple[int, int] | None) -> DataFrame:
        dealt = anchors.select("vec_id", "v", "label", "positives", every(across).alias("i"), part(down).alias("j"))
        found = candidates.groupBy("i", "j").cogroup(dealt.groupBy("i", "j")).applyInArrow(_search(k, within), _FOUND)
        place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    anchors = rows.where("anchor")
    first = best(anchors.withColumn("positives", F.array().cast("array<struct<vec_id: long, score: long>>")), positives, None)
    known = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    return best(land(anchors.join(known, "vec_id"), "anchors"), negatives, window).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
