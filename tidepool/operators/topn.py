"""Top-N per window.

Counts per (window, item) use a hash aggregate with map-side combining, so a
hot item costs one row per task before the shuffle.  Ranking uses
``row_number`` over the window, which Spark limits per partition before the
sort (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_top_n(df: DataFrame, item: str, time_col: Column, size: str, slide: str, n: int,
                 count_name: str = "count") -> DataFrame:
    """The ``n`` most frequent ``item`` values per sliding window; ties by smaller item.

    Output: ``window_end``, ``rank`` (from 1), the item and its count.
    """
    counts = df.groupBy(F.window(time_col, size, slide).alias("w"), F.col(item)).agg(F.count(F.lit(1)).alias(count_name))
    rank_w = Window.partitionBy("w").orderBy(F.col(count_name).desc(), F.col(item).asc())
    return (
        counts.withColumn("rank", F.row_number().over(rank_w))
        .where(F.col("rank") <= n)
        .select(F.col("w.end").alias("window_end"), F.col("rank").cast("int"), item, count_name)
    )
