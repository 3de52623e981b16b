"""Text and CSV inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

USER_BEHAVIOR_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("item_id", LongType()), StructField("category_id", IntegerType()),
    StructField("behavior", StringType()), StructField("timestamp", LongType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, column ``value``."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType = USER_BEHAVIOR_SCHEMA) -> DataFrame:
    """Headerless CSV read with an explicit field order and types (nothing is inferred)."""
    return spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)
