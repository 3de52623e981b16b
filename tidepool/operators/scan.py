"""Running (prefix) aggregates that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key holding a third of the data becomes a third of the job in
a single task.  ``running_aggregates`` splits each key's ordered rows into
buckets of the order column (for example ``seq div 1_000_000``), so a group
is at most one bucket of rows:

1. one partial aggregate per (key, bucket), with map-side combining;
2. a carry per (key, bucket) = the aggregate of all earlier buckets of the
   key, a window over the small partial table;
3. a window per (key, bucket) over the rows, combined with the carry.

Supported kinds are associative: ``sum``, ``count``, ``max``, ``min`` (also
over structs, which gives arg-max) and ``last`` (the latest non-null value in
the order).  With ``inclusive=False`` the current row is left out, which gives
``lag``-style "previous value" columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 20

_BUCKET = "__scan_bucket"


def sequence_bucket(order: Column | str, width: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Bucket number of a monotone long order column: ``floor(order / width)``."""
    c = F.col(order) if isinstance(order, str) else order
    return F.floor(c / F.lit(width)).cast("long")


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``on`` where null keys match each other; keeps the left key columns."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in on])


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, tuple[str, Column]],
    bucket: Column | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, column)``.  ``order`` must be a
    total order within each key, and ``bucket`` a long column that never
    decreases along that order (default: ``order[0] div 2**20``).
    """
    keys = list(keys)
    order = list(order)
    if bucket is None:
        bucket = sequence_bucket(order[0])
    d = df.withColumn(_BUCKET, bucket)
    for name, (kind, c) in aggs.items():
        if kind == "last":
            d = d.withColumn(f"__v_{name}", F.when(c.isNotNull(), F.struct(*[F.col(o) for o in order], c.alias("v"))))
        else:
            d = d.withColumn(f"__v_{name}", c)

    def part(kind: str, v: Column) -> Column:
        return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "last": F.max}[kind](v)

    partial_exprs = [part(kind, F.col(f"__v_{name}")).alias(f"__p_{name}") for name, (kind, _) in aggs.items()]
    partial = d.groupBy(*keys, _BUCKET).agg(*partial_exprs)

    prev = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)

    def carry(kind: str, p: Column) -> Column:
        fn = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min, "last": F.max}[kind]
        return fn(p).over(prev)

    carries = partial.select(
        *keys, _BUCKET, *[carry(kind, F.col(f"__p_{name}")).alias(f"__c_{name}") for name, (kind, _) in aggs.items()]
    )
    d = null_safe_join(d, carries, keys + [_BUCKET], "left")

    end = 0 if inclusive else -1
    within_w = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    for name, (kind, _) in aggs.items():
        v = F.col(f"__v_{name}")
        cc = F.col(f"__c_{name}")
        if kind == "sum":
            w = F.sum(v).over(within_w)
            out = F.coalesce(cc + w, w, cc)
        elif kind == "count":
            out = F.coalesce(cc, F.lit(0)) + F.count(v).over(within_w)
        elif kind == "max":
            out = F.greatest(cc, F.max(v).over(within_w))
        elif kind == "min":
            out = F.least(cc, F.min(v).over(within_w))
        else:
            out = F.greatest(cc, F.max(v).over(within_w))["v"]
        d = d.withColumn(name, out)
    drop = [_BUCKET] + [f"__v_{n}" for n in aggs] + [f"__c_{n}" for n in aggs]
    return d.drop(*drop)
