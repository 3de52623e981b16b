"""Sequence matching: "A, then immediately B, within a time bound".

``next_within`` finds each row's next row of the same key when that next row
is less than ``within`` later.  Rows are cut into time buckets of width
``within``; each bucket's partition also receives a copy of the following
bucket's rows, so the next row, if close enough, is always in the same
partition.  A window ``lead`` then finds it.  Partitions hold at most two
buckets of one key, so a device writing a tenth of all logs still spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_within(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: Sequence[str], within: int,
                carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry`` (and the time) from the key's next row.

    Order is ``(time_col, *tiebreak)``.  The next row is reported only when its
    time is less than ``within`` after the current one; otherwise the added
    columns are null.  Rows with a null time are dropped.
    """
    keys = list(keys)
    order = [time_col, *tiebreak]
    cols = list(dict.fromkeys([time_col, *carry]))
    base = df.where(F.col(time_col).isNotNull()).withColumn("__b", F.floor(F.col(time_col) / F.lit(within)).cast("long"))
    own = base.withColumn("__own", F.lit(True))
    ahead = (base.select(*keys, *order, *[c for c in cols if c not in order], "__b")
             .withColumn("__b", F.col("__b") - 1).withColumn("__own", F.lit(False)))
    both = own.unionByName(ahead, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "__b").orderBy(*order)
    for c in cols:
        both = both.withColumn(prefix + c, F.lead(F.col(c)).over(w))
    close = F.col(prefix + time_col) - F.col(time_col) < F.lit(within)
    for c in cols:
        both = both.withColumn(prefix + c, F.when(close, F.col(prefix + c)))
    return both.where("__own").drop("__b", "__own")
