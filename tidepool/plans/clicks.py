"""Shop click-log jobs: the most viewed items per sliding window, and items seen by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.timefmt import fits_timestamp
from tidepool.operators.topn import window_top_n
from tidepool.sources.tables import read_table


def hot_items_of(clicks: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items by page views per sliding window; ties by smaller item id.

    Counting uses a hash aggregate with map-side combining, so an item that
    holds a tenth of all clicks costs one row per task before the shuffle.
    """
    views = clicks.where((F.col("behavior") == "pv") & fits_timestamp(F.col("timestamp")))
    top = window_top_n(views, "item_id", F.timestamp_seconds(F.col("timestamp")), size, slide, n, "view_count")
    return top.select("window_end", "rank", "item_id", "view_count")


def hot_items(spark: SparkSession, root: str) -> DataFrame:
    """Top three most-viewed items per one-hour window sliding every five minutes."""
    return hot_items_of(read_table(spark, root, "user_behavior"))


def similar_items_of(clicks: DataFrame, n: int = 10) -> DataFrame:
    """Per item, the ``n`` items whose viewers overlap most with its own; ties by smaller item id.

    Similarity is shared viewers over all viewers of the two.  Each pair of a
    user's items is counted once, smaller id first, and turned round only after
    counting.  The work grows with the square of a user's distinct items.
    """
    views = clicks.where("behavior = 'pv'").select("user_id", "item_id").dropna().distinct()
    viewers = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"))
    a = views.withColumnRenamed("item_id", "a")
    pairs = a.join(views.withColumnRenamed("item_id", "b"), "user_id").where("a < b")
    common = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_viewers"))
    common = common.join(viewers.toDF("a", "of_a"), "a").join(viewers.toDF("b", "of_b"), "b")
    scored = common.withColumn("similarity", F.col("common_viewers") / (F.col("of_a") + F.col("of_b") - F.col("common_viewers")))
    either = F.explode(F.array(*[F.struct(F.col(x).alias("item_id"), F.col(y).alias("similar_item_id"))
                                 for x, y in (("a", "b"), ("b", "a"))]))
    both = scored.select(either.alias("pair"), "common_viewers", "similarity").select("pair.*", "common_viewers", "similarity")
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_item_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "item_id", "rank", "similar_item_id", "common_viewers", "similarity")


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    """Item recommendations: the ten items most often seen by the same users."""
    return similar_items_of(read_table(spark, root, "user_behavior"))
