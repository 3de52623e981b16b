"""Time and count windows.

Time windows use Spark's ``window`` expression on an event-time column, so
the same code runs in batch and in Structured Streaming (with a watermark).
Sessions and count windows are built from running aggregates, which keeps a
hot key spread over order buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import running_aggregates, sequence_bucket, null_safe_join

DEFAULT_TIME_BUCKET_SECONDS = 3600


def with_event_time(df: DataFrame, seconds: str, delay: str, out: str = "event_time") -> DataFrame:
    """Event time from an epoch-seconds column, with a watermark ``delay`` behind the largest time seen."""
    return df.withColumn(out, F.timestamp_seconds(F.col(seconds))).withWatermark(out, delay)


def _window_cols(w: str = "window") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def windowed(df: DataFrame, keys: Sequence[str], time_col: Column, size: str, aggs: Sequence[Column],
             slide: str | None = None) -> DataFrame:
    """Aggregates per key and tumbling (``slide=None``) or sliding window.

    Windows with no rows emit nothing.  Output: keys, ``window_start``,
    ``window_end`` and the aggregates.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    g = df.groupBy(*keys, w.alias("window")).agg(*aggs)
    rest = [c for c in g.columns if c not in list(keys) + ["window"]]
    return g.select(*keys, *_window_cols(), *rest)


def gapped_window(df: DataFrame, keys: Sequence[str], ts_seconds: Column, size: int, slide: int,
                  aggs: Sequence[Column]) -> DataFrame:
    """Windows ``[k * slide, k * slide + size)`` with ``slide > size``; rows between windows are dropped.

    Spark's ``window`` rejects a slide larger than the size, so the rows are
    tumbled by ``slide`` and only offsets below ``size`` are kept.
    """
    start = F.floor(ts_seconds / F.lit(slide)) * F.lit(slide)
    d = df.withColumn("__start", start).where(ts_seconds - F.col("__start") < F.lit(size))
    g = d.groupBy(*keys, "__start").agg(*aggs)
    rest = [c for c in g.columns if c not in list(keys) + ["__start"]]
    return g.select(*keys, F.timestamp_seconds(F.col("__start")).alias("window_start"),
                    F.timestamp_seconds(F.col("__start") + F.lit(size)).alias("window_end"), *rest)


def session_windows(df: DataFrame, keys: Sequence[str], ts_seconds: str, tiebreak: str, gap: Column,
                    aggs: Sequence[Column], bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS) -> DataFrame:
    """Sessions per key: each row spans ``[ts, ts + gap)``, overlapping spans merge, touching ones do not.

    ``gap`` may be a constant or computed per row (dynamic gaps).  A row opens
    a new session when its ``ts`` is at or beyond the largest span end of all
    earlier rows of the key in ``(ts, tiebreak)`` order.  Output: keys,
    ``session_start``, ``session_end`` (timestamps) and the aggregates.
    """
    order = [ts_seconds, tiebreak]
    bucket = F.floor(F.col(ts_seconds) / F.lit(bucket_seconds)).cast("long")
    d = df.withColumn("__end", F.col(ts_seconds) + gap)
    d = running_aggregates(d, keys, order, {"__prev_end": ("max", F.col("__end"))}, bucket, inclusive=False)
    d = d.withColumn("__new", F.when(F.col("__prev_end").isNull() | (F.col(ts_seconds) >= F.col("__prev_end")), 1).otherwise(0))
    d = running_aggregates(d, keys, order, {"__session": ("sum", F.col("__new"))}, bucket)
    g = d.groupBy(*keys, "__session").agg(
        F.min(ts_seconds).alias("__s"), F.max("__end").alias("__e"), *aggs)
    rest = [c for c in g.columns if c not in list(keys) + ["__session", "__s", "__e"]]
    return g.select(*keys, F.timestamp_seconds("__s").alias("session_start"),
                    F.timestamp_seconds("__e").alias("session_end"), *rest)


def count_window(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, aggs: Sequence[Column],
                 width: int = 1 << 20) -> DataFrame:
    """Windows of every ``n`` consecutive rows per key; an incomplete tail never fires.

    Output: keys, ``window_no`` (from 0) and the aggregates.
    """
    d = running_aggregates(df, keys, order, {"__k": ("count", F.lit(1))}, sequence_bucket(order[0], width))
    d = d.withColumn("window_no", F.floor((F.col("__k") - 1) / F.lit(n)).cast("long"))
    g = d.groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("__cnt"), *aggs)
    return g.where(F.col("__cnt") == n).drop("__cnt")


def sliding_count_window(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, n: int, step: int,
                         width: int = 1 << 20) -> DataFrame:
    """At every ``step``-th row ``k`` of a key, aggregate rows ``max(1, k - n + 1) .. k``.

    Output: keys, ``k``, ``cnt``, ``sum`` and the firing row's order column.
    The window sum is ``S(k) - S(k - n)`` of the running sum ``S``, found by
    an equi-join on ``(key, k - n)``, so no frame spans a whole key.
    """
    keys = list(keys)
    first = order[0]
    d = running_aggregates(
        df, keys, order,
        {"k": ("count", F.lit(1)), "__s": ("sum", F.col(value).cast("long"))},
        sequence_bucket(first, width),
    )
    fired = d.where(F.col("k") % F.lit(step) == 0).withColumn("__back", F.col("k") - F.lit(n))
    earlier = d.select(*keys, F.col("k").alias("__back"), F.col("__s").alias("__s_back"))
    j = null_safe_join(fired, earlier, keys + ["__back"])
    return j.select(
        *keys, "k",
        F.least(F.col("k"), F.lit(n)).cast("long").alias("cnt"),
        (F.col("__s") - F.coalesce(F.col("__s_back"), F.lit(0))).alias("sum"),
        F.col(first).alias("last_" + first),
    )


def window_apply(df: DataFrame, keys: Sequence[str], time_col: Column, size: str, order: str, value: str) -> DataFrame:
    """Hand all rows of each key's window to one function: here the ordered list of ``value``.

    The rows of a window are gathered with ``collect_list`` (bounded by the
    window length times the key's rate) and ordered by ``order``.
    """
    g = df.groupBy(*keys, F.window(time_col, size).alias("window")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))).alias("__rows"),
    )
    return g.select(*keys, *_window_cols(), "cnt", F.transform("__rows", lambda r: r["v"]).alias(value + "s"))
