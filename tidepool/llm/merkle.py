"""Merkle manifest of a dataset: one root digest that any single row can be checked against.

Rows are the leaves of one tree per source, and the trees' roots are the leaves
of a last tree.  Every ``ARITY`` neighbours become one node, the digest of
their digests.  A row's proof is the siblings on its way to the root.

A tree is stored in aligned blocks of ``levels`` levels, one row each, whose
nodes lie in van Emde Boas order: a tree is cut at half its height, the upper
part comes first and then each lower part, all of them cut again.  A path then
stays within few neighbouring stretches at any height.  :func:`address` gives a
node's place, both for writing and for finding siblings.  The roots of a tree's
blocks are the leaves of its next tier of blocks, until one block is left.

Scale: leaves are numbered from counts per sorted range, so a source may hold
any share of the rows, and a task sees one block at a time.  Only digests are
shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.sources.landing import land

ARITY = 3
LEVELS = 8
_PATH = "array<struct<left: string, right: string>>"


def _size(levels: int) -> int:
    return (ARITY ** levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` (the root has 0) in the van Emde Boas order of a tree of ``levels``."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    width = ARITY ** (depth - upper)
    return _size(upper) + index // width * _size(levels - upper) + address(levels - upper, depth - upper, index % width)


@cache
def _places(levels: int, depth: int) -> list[int]:
    return address(levels, depth, np.arange(ARITY ** depth)).tolist()


def _digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def fill_block(leaves: Sequence[str], levels: int) -> list[str]:
    """Nodes of a block in van Emde Boas order; places without a node are empty."""
    nodes, row = [""] * _size(levels), list(leaves)
    for depth in range(levels - 1, -1, -1):
        for place, digest in zip(_places(levels, depth), row):
            nodes[place] = digest
        row = [_digest(row[i:i + ARITY]) for i in range(0, len(row), ARITY)]
    return nodes


def siblings(nodes: Sequence[str], levels: int, leaf: int) -> list[dict[str, str]]:
    """Digests left and right of the path from a leaf up to the root of its block."""
    path = []
    for depth in range(levels - 1, 0, -1):
        places, first = _places(levels, depth), leaf - leaf % ARITY
        path.append({"left": "".join(nodes[p] for p in places[first:leaf]),
                     "right": "".join(nodes[p] for p in places[leaf + 1:first + ARITY])})
        leaf //= ARITY
    return path


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each preceded by its length in bytes; a null is a dash."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, gapless from 0 within each ``tree`` in the given order, and ``total``, the tree's leaves."""
    order = ["tree", *order]
    rows = land(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "__row", F.monotonically_increasing_id()), "merkle_leaves")
    part = F.shiftright("__row", 33).alias("__part")
    ranges = rows.groupBy("tree", part).agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    tree = Window.partitionBy("tree")
    so_far = F.sum("__n").over(tree.orderBy("__part")) - F.col("__n")
    ranges = ranges.select("tree", "__part", (so_far - F.col("__first")).alias("__shift"), F.sum("__n").over(tree).alias("total"))
    return rows.withColumn("__part", part).join(ranges, ["tree", "__part"]).withColumn(
        "place", F.col("__row") + F.col("__shift")).drop("__row", "__part", "__shift")


def _fill(levels: int) -> Callable[[pa.Table], pa.Table]:
    most = ARITY ** (levels - 1)

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        total, height = group["total"][0].as_py(), levels
        if total <= most:
            height = next(h for h in range(1, levels + 1) if ARITY ** (h - 1) >= total)
        nodes = fill_block(group["digest"].to_pylist(), height)
        return pa.table([group["tree"][:1], pa.array([group["place"][0].as_py() // most]), pa.array([total]), pa.array(
            [height], pa.int32()), pa.array([nodes]), pa.array([nodes[0]])], names=["tree", "block", "total", "levels", "nodes", "root"])
    return fill


def build(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """Tiers of stored blocks (tree, block, total, levels, nodes, root) over (tree, place, total, digest) rows.

    ``total`` is the number of a tree's leaves in the tier; a tree's last tier is the one where a block holds all.
    """
    most, tiers = ARITY ** (levels - 1), []
    left = leaves.agg(F.max("total")).first()[0] or 0
    while left:
        grouped = leaves.select("tree", "place", "total", "digest").groupBy("tree", F.floor(F.col("place") / most))
        tiers.append(land(grouped.applyInArrow(_fill(levels), "tree string, block long, total long, levels int, "
                                               "nodes array<string>, root string"), "merkle_blocks"))
        leaves = tiers[-1].where(F.col("total") > most).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / most).alias("total"), F.col("root").alias("digest"))
        left = -(-left // most) if left > most else 0
    return tiers


def _prove(levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    most = ARITY ** (levels - 1)

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        nodes, height, above = (block[c][0].as_py() for c in ("nodes", "levels", "above"))
        paths = [siblings(nodes, height, place % most) + above for place in rows["place"].to_pylist()]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return rows.append_column("path", pa.array(paths, kind)).append_column(
            "tree_root", pa.array([block["tree_root"][0].as_py()] * len(rows), pa.string()))
    return prove


def _unproved(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"path": F.lit(None).cast(_PATH), "tree_root": F.lit(None).cast("string")})


def paths(rows: DataFrame, tiers: Sequence[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add to (tree, place, ...) rows ``path``, the siblings from the leaf up, and ``tree_root``.

    ``above`` gives for each tree the path that goes on from its root (tree, above).
    """
    most, carried = ARITY ** (levels - 1), None
    block = F.floor(F.col("place") / most)
    for tier in range(len(tiers) - 1, -1, -1):
        heads = tiers[tier].where(F.col("total") <= most).select("tree", "block", F.col("root").alias("tree_root")).join(above, "tree")
        if carried is not None:
            heads = heads.unionByName(carried.select("tree", F.col("place").alias("block"), "tree_root", F.col("path").alias("above")))
        blocks = tiers[tier].select("tree", "block", "levels", "nodes").join(heads, ["tree", "block"])
        below = rows if tier == 0 else tiers[tier - 1].where(F.col("total") > most).select("tree", F.col("block").alias("place"))
        carried = below.groupBy("tree", block).cogroup(blocks.groupBy("tree", "block")).applyInArrow(
            _prove(levels), _unproved(below).schema)
    return carried if tiers else _unproved(rows)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf digest and its siblings lead to."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def verify(rows: DataFrame, levels: int = LEVELS, doc_id: str = "doc_id", source: str = "source", leaf: str = "leaf",
           found: str = "found") -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row.

    The manifest is built over the digests in ``leaf``, one tree per source
    with leaves in order of id.  ``found`` has the digest of the row as it is
    now.  Together with the siblings stored in the manifest it leads to
    ``folded_root``, which equals ``root`` only if the row is unchanged.
    ``proof_sha256`` is the digest of these siblings.

    A null source is a tree of its own and comes first.  Null ids come first
    in their tree, rows that repeat an id are ordered by digest, and each is a
    leaf.  A null in ``found`` is not verified.  Other columns are not read.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col(doc_id).alias("doc_id"), F.col(leaf).alias("digest"), F.col(
        found).alias("found")), ["doc_id", "digest"])
    tiers = build(leaves, levels)
    roots = [t.where(F.col("total") <= ARITY ** (levels - 1)).select("tree", F.col("root").alias("digest")) for t in tiers]
    subroots = roots[0] if roots else leaves.select("tree", "digest")
    for more in roots[1:]:
        subroots = subroots.unionByName(more)
    subroots = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    last = paths(subroots, build(subroots, levels), rows.sparkSession.range(1).select(
        F.lit("").alias("tree"), F.array().cast(_PATH).alias("above")), levels)
    last = land(last.select("name", "path", "tree_root"), "merkle_subroots")
    root = last.select("tree_root").limit(1).collect()
    proved = paths(leaves, tiers, last.select(F.col("name").alias("tree"), F.col("path").alias("above")), levels)
    text = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    proved = proved.select("doc_id", F.col("digest").alias("leaf"), F.col("tree_root").alias("subroot"), F.lit(
        root[0].tree_root if root else None).cast("string").alias("root"), F.sha2(text, 256).alias("proof_sha256"), fold(
            F.col("found"), F.col("path")).alias("folded_root"))
    return proved.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
