"""Topic records: Kafka-shaped rows ``topic, partition, offset, timestamp, key, value``.

Offline, a topic is a table with Kafka's columns; on a cluster the same
functions take a ``readStream.format("kafka")`` frame after casting ``key``
and ``value`` to strings.  ``(topic, partition, offset)`` identifies a record
and offset order within a partition is arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table


def read_topic(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Topic records of an offline topic table, all partitions from the earliest offset."""
    return read_table(spark, root, table)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               committed_only: bool = True) -> DataFrame:
    """A streaming frame over a Kafka topic with ``key`` and ``value`` as strings.

    ``starting_offsets`` is ``earliest``, ``latest`` or Kafka's JSON of
    per-partition offsets; ``committed_only`` reads with ``read_committed``.
    Needs the Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if committed_only:
        reader = reader.option("kafka.isolation.level", "read_committed")
    df = reader.load()
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def replay_topic(records: DataFrame, partitions: Iterable[int], from_offset: int) -> DataFrame:
    """Records of the chosen partitions at or after ``from_offset``; the filter reaches the scan."""
    parts = sorted(set(int(p) for p in partitions))
    return records.where(F.col("partition").isin(*parts) & (F.col("offset") >= F.lit(from_offset)))


def partitions_of(records: DataFrame) -> DataFrame:
    """The distinct partition numbers present in a topic table."""
    return records.select("partition").distinct()
