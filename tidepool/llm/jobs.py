"""The corpus operators applied to whole tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import contamination, lines, mixing, neardup, quality, rules, search, sharding, toxicity, urls
from tidepool.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
QUALITY_OF_LABEL = {0: 0.25, 1: 2.0}
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix in which sources have weights 1, 2, 3 and repeat at most three times.

    Documents labelled as good are drawn earlier and those labelled as poor later than unlabelled ones.
    """
    weight = F.coalesce(*[F.when(F.col("quality") == label, w) for label, w in QUALITY_OF_LABEL.items()], F.lit(1.0))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # texts are measured before the join, so they are never shuffled
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("words"), F.xxhash64("text").alias("text"))
    return mixing.mix(docs.join(labels, "doc_id", "left"), F.col("words"), weight).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth vector."""
    return search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def fluent_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose perplexity is in the range of the documents labelled as good."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return quality.judge(read_table(spark, folder, "documents"), good).where("kept").select(
        "doc_id", "lang", "perplexity", "threshold")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the passages' places."""
    return contamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    return toxicity.score(read_table(spark, folder, "documents"), labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document in 24 shards of near equal bytes."""
    placed = sharding.shard(read_table(spark, folder, "documents"), 24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page, by rule or by the template of its address."""
    return urls.judge(read_table(spark, folder, "pages"), URL_RULES)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose templates recur in other documents."""
    return lines.drop_recurring(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether it passes the quality rules."""
    judged = rules.judge(read_table(spark, folder, "documents"))
    base = F.array_contains("failed", "few_words") | F.array_contains("failed", "repeated_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (F.size("failed") == 0).alias("kept"), "failed")
