"""Keeping texts out of a shuffle when most of them will find no partner in the join behind it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20


def _number(key: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(key.cast("long"), F.lit(seed)), F.lit(BUCKETS)).cast("int").alias("__number")


def sieve(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the one column of ``wanted``; an exact join must follow.

    Keys are hashed into ``BUCKETS`` numbers, twice, and the numbers that occur
    are broadcast: at most ``2 * BUCKETS`` rows, however many keys there are.
    With very many keys the sieve lets everything pass, and the join does the work.
    """
    for seed in (1, 2):
        found = wanted.select(_number(F.col(wanted.columns[0]), seed)).distinct()
        df = df.withColumn("__number", _number(F.col(key), seed)).join(F.broadcast(found), "__number", "left_semi").drop("__number")
    return df


def without(df: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key``, a whole number, is not in the one column of ``unwanted``.

    Numbers are broadcast as in :func:`sieve`.  Rows whose numbers do not occur
    are surely not in ``unwanted`` and stay where they are; only the others
    are shuffled, for an exact join.
    """
    name = unwanted.columns[0]
    rows = df.withColumn("__key", key.cast("long"))
    for seed in (1, 2):
        found = unwanted.select(_number(F.col(name), seed)).distinct().withColumn(f"__hit{seed}", F.lit(True))
        rows = rows.withColumn("__number", _number(F.col("__key"), seed)).join(F.broadcast(found), "__number", "left")
    maybe = F.coalesce(F.col("__hit1") & F.col("__hit2"), F.lit(False))
    checked = rows.where(maybe).join(unwanted.select(F.col(name).cast("long").alias("__key")), "__key", "left_anti")
    return rows.where(~maybe).select(df.columns).unionByName(checked.select(df.columns))
