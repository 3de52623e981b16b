"""Stateless routing: flat maps, named outputs, redistribution, keys and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flat_map(df: DataFrame, values: Column, keep: Sequence[str], pos: str = "pos", value: str = "value") -> DataFrame:
    """Zero to many rows per row: one per element of the array ``values`` (null or empty gives none)."""
    return df.select(*keep, F.posexplode(values).alias(pos, value))


def route_tag(routes: Sequence[tuple[str, Column]], remainder: str) -> Column:
    """Name of the first route whose predicate holds, else ``remainder``."""
    tag = None
    for name, pred in routes:
        tag = F.when(pred, F.lit(name)) if tag is None else tag.when(pred, F.lit(name))
    return tag.otherwise(F.lit(remainder)) if tag is not None else F.lit(remainder)


def split_stream(df: DataFrame, routes: Sequence[tuple[str, Column]], remainder: str = "main",
                 tag: str = "output") -> dict[str, DataFrame]:
    """Named outputs, first match wins, plus a remainder output; each is its own DataFrame."""
    tagged = df.withColumn(tag, route_tag(routes, remainder))
    names = [n for n, _ in routes] + [remainder]
    return {n: tagged.where(F.col(tag) == n) for n in names}


def redistribute(df: DataFrame, n: int, partition: Column, out: str = "partition") -> DataFrame:
    """Place each row in the partition computed from its content (``0 <= partition < n``)."""
    return df.withColumn(out, F.pmod(partition, F.lit(n)).cast("int")).repartitionById(n, F.col(out))


def spread(df: DataFrame, n: int, by: Sequence[str] | None = None) -> DataFrame:
    """Spread rows over ``n`` partitions: by a hash of ``by`` (equal keys together), or evenly (round robin)."""
    return df.repartition(n, *[F.col(c) for c in by]) if by else df.repartition(n)


def keyed_records(df: DataFrame, line: str = "line") -> DataFrame:
    """Record key = the text before the first comma (the whole line if none); value = the line."""
    return df.withColumn("key", F.substring_index(F.col(line), ",", 1)).withColumn("value", F.col(line))


def route_records(df: DataFrame, value: str = "value", needle: str = "lin", suffix: str = "2") -> DataFrame:
    """Target partition 0 when the value contains ``needle`` else 1, and the value with ``suffix`` appended."""
    return (df.withColumn("target_partition", F.when(F.col(value).contains(needle), 0).otherwise(1).cast("int"))
              .withColumn("new_value", F.concat(F.col(value), F.lit(suffix))))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge same-typed inputs by column name, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def co_map(left: DataFrame, right: DataFrame, left_cols: Mapping[str, Column], right_cols: Mapping[str, Column]) -> DataFrame:
    """Map two differently typed inputs to one set of columns and merge them."""
    lsel = left.select(*[c.alias(n) for n, c in left_cols.items()])
    rsel = right.select(*[c.alias(n) for n, c in right_cols.items()])
    return lsel.unionByName(rsel)
