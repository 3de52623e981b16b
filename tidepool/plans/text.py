"""Word counts over a text collection.

Words are what Java's ``String.split(" ")`` gives per line: a split at every
single space with trailing empty pieces dropped, so an empty line is one
empty word and a line of only spaces is none.  Case, tabs, carriage returns
and Unicode forms are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table


def line_words(line: Column) -> Column:
    """The words of one line as an array."""
    stripped = F.regexp_replace(line, r" +\z", "")
    return F.when(line == "", F.array(F.lit(""))).when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1))


def words(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per word occurrence of the text column (lines cut at line feeds)."""
    lines = df.where(F.col(text).isNotNull()).select(F.explode(F.split(F.col(text), "\n", -1)).alias("line"))
    return lines.select(F.explode(line_words(F.col("line"))).alias("word"))


def count_words(df: DataFrame, text: str = "text") -> DataFrame:
    """Count per distinct word."""
    return words(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the ``documents`` texts."""
    return count_words(read_table(spark, root, "documents").select("text"))
