"""Stream joins: many-to-many equi-joins, window joins, interval joins and lookups.

Interval joins add a time bucket to the equality key so a hot key does not
collapse into one task; each right row is copied into the (at most two)
buckets its interval touches, and every pair is produced exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stream_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner many-to-many join: every matching pair once, whatever the arrival order."""
    return left.join(right, list(keys), "inner")


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: Column, right_time: Column,
                size: str) -> DataFrame:
    """Pairs with equal keys in the same tumbling window; ``window_start`` is added."""
    lw = left.withColumn("window_start", F.window(left_time, size).start)
    rw = right.withColumn("window_start", F.window(right_time, size).start)
    return lw.join(rw, list(keys) + ["window_start"], "inner")


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                  lower: int, upper: int) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper`` (both inclusive).

    Times are numbers (for example epoch seconds).  The left row's bucket is
    ``floor(left_ts / width)`` with ``width = upper - lower``; each right row
    is sent to every bucket that can hold a matching left row.
    """
    width = max(upper - lower, 1)
    lb = left.withColumn("__b", F.floor(F.col(left_ts) / F.lit(width)).cast("long"))
    lo = F.floor((F.col(right_ts) - F.lit(upper)) / F.lit(width)).cast("long")
    hi = F.floor((F.col(right_ts) - F.lit(lower)) / F.lit(width)).cast("long")
    rb = right.withColumn("__b", F.explode(F.sequence(lo, hi)))
    cond = (F.col(right_ts) >= F.col(left_ts) + F.lit(lower)) & (F.col(right_ts) <= F.col(left_ts) + F.lit(upper))
    return lb.join(rb, list(keys) + ["__b"], "inner").where(cond).drop("__b")


def lookup_join(df: DataFrame, dictionary: DataFrame, code: Column, dic_key: str = "dic_code",
                value: str = "dic_name", out: str = "dic_name") -> DataFrame:
    """Inner lookup of ``code`` in a small, fixed-size dictionary; unknown codes drop the row.

    The dictionary is broadcast: it is a table of codes that does not grow with the data.
    """
    dic = F.broadcast(dictionary.select(F.col(dic_key).alias("__code"), F.col(value).alias(out)))
    return df.join(dic, code == F.col("__code"), "inner").drop("__code")


def enrich(df: DataFrame, dim: DataFrame, left_key: Column, dim_key: str, columns: dict[str, str]) -> DataFrame:
    """Left lookup of dimension columns; a miss or a null key keeps the row with nulls.

    ``dim`` must be unique on ``dim_key``.  No broadcast hint: adaptive
    execution broadcasts the dimension when its measured size allows and
    sort-merges otherwise.
    """
    tag = f"__dk_{dim_key}"
    d = dim.select(F.col(dim_key).alias(tag), *[F.col(src).alias(dst) for dst, src in columns.items()])
    return df.join(d, left_key == F.col(tag), "left").drop(tag)


def retained_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
                  retention: int | None, how: str = "inner") -> DataFrame:
    """Join on ``keys`` where the right row is at most ``retention`` after the left one (None: no bound).

    In streaming, the same condition on event-time columns with watermarks
    lets Spark drop join state older than the retention.
    """
    cond = None
    for k in keys:
        term = left[k] == right[k]
        cond = term if cond is None else cond & term
    if retention is not None:
        gap = right[right_time] - left[left_time]
        cond = cond & (gap >= 0) & (gap <= retention)
    return left.join(right, cond, how)


def salted_lookup(big: DataFrame, per_key: DataFrame, keys: Sequence[str], salt_from: Sequence[str],
                  buckets: int = 16, how: str = "left") -> DataFrame:
    """Join a large table to a table with one row per key, with hot keys spread over ``buckets`` tasks.

    Each large-side row gets a salt from a hash of ``salt_from`` (columns
    that vary within a key, such as partition and offset); the per-key table
    is copied once per salt value.  Keys match null-safely.  A key holding a
    third of the rows is then joined by ``buckets`` tasks instead of one.
    """
    salted = big.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(buckets)))
    copies = per_key.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    for k in keys:
        copies = copies.withColumnRenamed(k, f"__r_{k}")
    cond = F.col("__salt") == F.col("__r_salt")
    copies = copies.withColumnRenamed("__salt", "__r_salt")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__r_{k}"))
    return salted.join(copies, cond, how).drop("__salt", "__r_salt", *[f"__r_{k}" for k in keys])
