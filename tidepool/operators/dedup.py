"""First row per group, and identical-value deduplication.

Both use ``min(struct(order..., payload...))`` in a hash aggregate rather than
``row_number`` over a window: partial aggregation combines rows before the
shuffle, so a hot key sends one row per task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] | None = None) -> DataFrame:
    """The earliest row by ``order`` per group of ``keys``; rows with a null first order column are skipped.

    Returns the keys plus the order and ``carry`` columns of the earliest row.
    """
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])
    g = (df.where(F.col(order[0]).isNotNull())
         .groupBy(*keys).agg(F.min(packed).alias("__first")))
    return g.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in list(order) + carry])


def distinct_values(df: DataFrame, value: str, order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``value``: the copy that is earliest by ``order`` (for example partition, offset)."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])
    g = df.groupBy(value).agg(F.min(packed).alias("__first"))
    return g.select(value, *[F.col(f"__first.{c}").alias(c) for c in list(order) + list(carry)])
