"""Connected components of a link table, by alternating large-star and small-star steps.

Each step sends every node's links to the smallest neighbour.  Minima are
combined before the shuffle, so a node with very many links is no burden for
one task.  The link table of each round is written to the shared checkpoint
folder, which cuts the lineage and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.sources.landing import land


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (larger ones only, or smaller ones only) to the smallest of them and itself."""
    if larger:
        near = links.union(links.select(F.col("b"), F.col("a")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a > b").distinct()


def components(links: DataFrame, name: str) -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns); root is the smallest node it can reach.

    Self-links and nulls are ignored, repeated links count once, and roots themselves are not listed.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    links = land(links, name)
    seen = None
    while True:
        links = land(_star(_star(links, larger=True), larger=False), name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
