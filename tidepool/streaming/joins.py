"""Joins of two streams whose state expires with event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expiring_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], left_time: str, right_time: str,
                  within: int, allowed: int, how: str = "inner", left_rows: Column | None = None,
                  right_rows: Column | None = None) -> DataFrame:
    """Join two streams on ``keys`` where the right row is 0 to ``within`` seconds after the left one.

    Rows may come up to ``allowed`` seconds behind the newest event time of
    earlier batches.  A row's state is dropped once no row that is still in
    time could match it; with ``how="left_outer"`` an unmatched left row comes
    out then, once.  ``how="inner"`` gives the pairs only.

    Time is taken from all rows of both streams.  ``left_rows`` and
    ``right_rows`` pick the rows to join, so that two streams cut from one
    source share its clock.
    """
    def timed(df: DataFrame, time: str, rows: Column | None) -> DataFrame:
        # half a second more keeps a row exactly on the limit in time
        df = df.withWatermark(time, f"{allowed * 1000 + 500} milliseconds")
        # the condition holds the time column, or Spark would filter before it reads the clock
        return df if rows is None else df.where(F.when(rows, F.col(time)).isNotNull())

    left = timed(left, left_time, left_rows)
    right = timed(right, right_time, right_rows).drop(*[c for c in right.columns if c in left.columns])
    condition = (F.col(right_time) >= F.col(left_time)) & (F.col(right_time) <= F.col(left_time) + F.expr(f"interval {within} seconds"))
    for a, b in keys:
        condition = condition & (F.col(a) == F.col(b))
    return left.join(right, condition, how)
