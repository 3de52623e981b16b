"""From raw documents to shards of training data, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the rows for the
next one; :func:`run` writes every stage's result as Parquet before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import contamination, mixing, neardup, quality, sharding
from tidepool.llm.jobs import WORD
from tidepool.sources.landing import land
from tidepool.sources.tables import read_table

SHARDS = 24


def keep_fluent(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read far less like text than the documents labelled as good."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return quality.keep_fluent(docs, good)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; of repeated rows one stays as well."""
    dropped = neardup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text"))
    return left.dropDuplicates(["doc_id", "__text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = contamination.contaminated(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    # columns of the documents keep their values, whatever the mix adds
    marked = docs.toDF(*[f"in_{c}" for c in docs.columns])
    mixed = mixing.mix(marked, F.regexp_count("in_text", F.lit(WORD)), doc_id="in_doc_id", source="in_source", text="in_text")
    copies = mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.select(*[F.col(f"in_{c}").alias(c) for c in docs.columns])


def pack_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard and place of every document of the mix."""
    return sharding.shard(docs, SHARDS)


STAGES = [
    ("quality", keep_fluent),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), name)
    return docs
