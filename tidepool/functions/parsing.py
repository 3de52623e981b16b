"""Strict text parsing for sensor lines and thresholds.

Spark's ``cast`` trims blanks and accepts forms such as ``'5 '``; these
helpers accept only an ASCII decimal integer with an optional sign, and give
null for anything else or for a value outside the target type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits and nothing else (\z: no trailing newline).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_int(text: Column, type_name: str = "int") -> Column:
    """``text`` as ``int``/``bigint`` when it is exactly a signed decimal in range, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split at every separator and drop trailing empty pieces, as Java's ``String.split`` does."""
    stripped = F.regexp_replace(text, f"{sep}+\\z", "")
    return F.split(stripped, sep, -1)


def parse_delimited(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``id,ts,vc`` text into ``ok, id, ts, vc``; lines that do not parse get ``ok = false``.

    Piece 1 is the id exactly as written, piece 2 a 64-bit and piece 3 a 32-bit
    integer; further pieces are ignored.  Nothing is thrown for a bad line, so
    the caller can quarantine rows with ``ok = false``.
    """
    parts = split_fields(F.col(line))
    pid = F.try_element_at(parts, F.lit(1))
    pts = strict_int(F.try_element_at(parts, F.lit(2)), "bigint")
    pvc = strict_int(F.try_element_at(parts, F.lit(3)), "int")
    ok = (F.size(parts) >= 3) & pts.isNotNull() & pvc.isNotNull()
    return (
        df.withColumn("ok", F.coalesce(ok, F.lit(False)))
        .withColumn("id", F.when(F.col("ok"), pid))
        .withColumn("ts", F.when(F.col("ok"), pts))
        .withColumn("vc", F.when(F.col("ok"), pvc))
    )
