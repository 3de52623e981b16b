"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

Every document draws an exponential key divided by its quality weight.  A
source that must give more than its own size first gives complete epochs.  The
rest of its target is filled with the documents of smallest key, up to the
point where the prefix sum of their sizes meets the budget.

Scale: keys are counted into buckets first, so the prefix sum runs over at
most ``BUCKETS`` sums per source.  Only the documents of the one bucket in
which a budget ends are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.joins import salted_lookup

BUCKETS = 1024


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weight 1, 2, 3, 1, ... for (source, source_size) rows in code point order of the source, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def capped_targets(weighted: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target``: the size of all sources, shared by weight, at most ``max_epochs`` times a source's size.

    What a capped source cannot take is shared among the others by weight.
    Taking sources in order of cap per weight, each either meets its cap or
    gets the share that the sources from it onwards can all take.  The table
    has one row per source.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().orderBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum(
        "weight").over(onwards)
    leveled = weighted.withColumn("__level", level).withColumn("__open", F.col("__level") * F.col("weight") < cap)
    level = F.min(F.when(F.col("__open"), F.struct(cap / F.col("weight"), "__level"))).over(everything)["__level"]
    return leveled.withColumn("target", F.least(cap, F.coalesce(level * F.col("weight"), cap))).drop("__level", "__open")


def mix(docs: DataFrame, size: Column, quality: Column | None = None, weights=cycled_weights, max_epochs: float = 3.0,
        seed: int = 17, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with size, source_size, target, copies and taken added; columns of these names are replaced.

    ``copies`` says how often the mix holds the document, ``taken`` is
    ``copies * size``.  ``weights`` maps (source, source_size) rows to rows
    with a ``weight``.  ``quality`` is a positive sampling weight; null, NaN
    and values that are not positive count as 1.

    A null source is a source of its own.  Documents of size 0 are taken once
    per complete epoch, and with the fraction when their key comes early
    enough.  Repeated rows draw the same key and enter one after the other.
    The same input and seed give the same mix.
    """
    quality = F.lit(1.0) if quality is None else quality.cast("double")
    quality = F.when((quality > 0) & ~F.isnan(quality) & (quality < float("inf")), quality).otherwise(1.0)
    text_hash = F.xxhash64(text)
    unit = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), text_hash, F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    rows = docs.withColumns({"size": F.coalesce(size.cast("long"), F.lit(0)), "__source": F.col(source),
                             "__doc": F.col(doc_id), "__hash": text_hash, "__key": -F.log(unit) / quality})
    # exp(-key) is uniform for weight 1, so buckets fill evenly
    rows = rows.withColumn("__bucket", F.floor((1 - F.exp(-F.col("__key"))) * (BUCKETS - 1)).cast("int"))

    sums = rows.groupBy(F.col("__source").alias("source"), F.col("__bucket").alias("bucket")).agg(
        F.sum("size").alias("bucket_size"))
    sizes = sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = capped_targets(weights(sizes), max_epochs)
    rest = F.when(F.col("source_size") > 0, F.col("target") - F.col("epochs") * F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("epochs", F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(1).cast("int"))
    targets = targets.select("source", "source_size", "target", "epochs", F.greatest(rest, F.lit(0.0)).alias("rest"))

    so_far = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket"))
    cut = salted_lookup(sums.withColumn("so_far", so_far), targets, ["source"], ["bucket"]).where("so_far > rest")
    cut = cut.groupBy("source").agg(F.min(F.struct("bucket", (F.col("rest") - F.col("so_far") + F.col(
        "bucket_size")).alias("left"))).alias("cut"))
    plan = targets.join(cut, targets["source"].eqNullSafe(cut["source"]), "left").select(
        targets["source"].alias("__source"), "source_size", "target", F.col("epochs").alias("__epochs"),
        F.col("rest").alias("__rest"), F.col("cut.bucket").alias("__cut"), F.col("cut.left").alias("__left"))

    rows = salted_lookup(rows.drop("source_size", "target"), plan, ["__source"], ["__doc", "__hash"])
    inside = Window.partitionBy("__source", "__bucket").orderBy("__key", "__doc", "__hash").rowsBetween(
        Window.unboundedPreceding, 0)
    ending = rows.where(F.col("__bucket") == F.col("__cut"))
    # the document on the border enters when that brings the source nearer to its target
    ending = ending.withColumn("__more", F.sum("size").over(inside) - F.col("size") / 2 < F.col("__left"))
    whole = rows.where(F.col("__cut").isNull() | (F.col("__bucket") != F.col("__cut")))
    whole = whole.withColumn("__more", F.when(F.col("__cut").isNull(), F.col("__rest") > 0).otherwise(
        F.col("__bucket") < F.col("__cut")))
    mixed = whole.unionByName(ending)
    copies = F.col("__epochs") + F.when(F.col("__more") & (F.col("__epochs") < max_epochs), 1).otherwise(0)
    mixed = mixed.withColumn("copies", copies.cast("int")).withColumn("taken", F.col("copies") * F.col("size"))
    return mixed.drop(*[c for c in mixed.columns if c.startswith("__") and c not in docs.columns])
