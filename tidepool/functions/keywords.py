"""Search-keyword segmentation.

The default splitter keeps maximal runs of Unicode letters and decimal
digits, lower-cased; a run of Han characters is one word.  With a dictionary
table, Han characters are separated from other letters, and Han runs are cut
into every dictionary word they contain (fine-grained, overlapping matches
allowed).  Stretches of a run that no dictionary word covers are kept as words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximal runs of Unicode letters (category L) and decimal digits (category Nd).
WORD_PATTERN = r"[\p{L}\p{Nd}]+"
HAN_PATTERN = r"\p{IsHan}"
# The parts of a word with and without Han characters.
SCRIPT_PATTERN = r"\p{IsHan}+|[^\p{IsHan}]+"


def keyword_array(text: Column) -> Column:
    """Array of the letter-and-digit runs of ``text``, lower-cased once they are cut, since that can add marks to letters."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), F.lower)


def split_keywords(df: DataFrame, text: str, out: str = "keyword") -> DataFrame:
    """One row per word occurrence of ``text``; texts without words give no rows."""
    return df.withColumn(out, F.explode(keyword_array(F.col(text))))


def split_keywords_with_dictionary(df: DataFrame, text: str, dictionary: DataFrame, word: str = "word",
                                   out: str = "keyword") -> DataFrame:
    """Cut the words of :func:`keyword_array` further: parts without Han stay, Han parts yield every dictionary word inside.

    Substrings of the lengths that dictionary words have are matched with an
    equi-join, so no per-row dictionary lookup runs in Python.
    """
    words = dictionary.select(F.col(word).alias("__sub")).where(F.length("__sub") > 0).distinct()
    lengths = sorted(r.n for r in words.select(F.length("__sub").alias("n")).distinct().collect())
    runs = df.withColumn("__run_id", F.monotonically_increasing_id()).select("*", F.posexplode(F.flatten(F.transform(
        keyword_array(F.col(text)), lambda w: F.regexp_extract_all(w, F.lit(SCRIPT_PATTERN), F.lit(0))))).alias("__pos", "__run"))
    is_han = F.col("__run").rlike(HAN_PATTERN)
    plain = runs.where(~is_han).withColumn(out, F.col("__run"))
    han = runs.where(is_han)
    n = F.length("__run")
    subs = (han.withColumn("__len", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))).where(F.col("__len") <= n)
               .withColumn("__start", F.explode(F.sequence(F.lit(1), n - F.col("__len") + 1)))
               .withColumn("__sub", F.col("__run").substr(F.col("__start"), F.col("__len"))))
    found = subs.join(words, "__sub", "inner").withColumn(out, F.col("__sub"))
    covered = found.groupBy("__run_id", "__pos").agg(F.array_distinct(F.flatten(F.collect_list(
        F.sequence("__start", F.col("__start") + F.col("__len") - 1)))).alias("__covered"))
    letters = F.transform(F.sequence(F.lit(1), n), lambda i: F.when(
        F.array_contains(F.coalesce("__covered", F.array().cast("array<int>")), i), " ").otherwise(F.col("__run").substr(i, F.lit(1))))
    left = han.join(covered, ["__run_id", "__pos"], "left").withColumn(
        out, F.explode(F.regexp_extract_all(F.array_join(letters, ""), F.lit(r"\S+"), F.lit(0))))
    cols = df.columns + [out]
    return plain.select(*cols).unionByName(found.select(*cols)).unionByName(left.select(*cols))
