"""Jobs over topic records: replay, content-based routing and record keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.routing import keyed_records, route_records
from tidepool.sources.tables import read_table
from tidepool.sources.topics import read_topic, replay_topic


def log_topic_replay(spark: SparkSession, root: str, partitions=None, from_offset: int = 100) -> DataFrame:
    """Records of chosen log-topic partitions from an offset on (default: partitions divisible by 3)."""
    recs = read_topic(spark, root, "log_records")
    if partitions is None:
        sel = recs.where((F.col("partition") % 3 == 0) & (F.col("offset") >= from_offset))
    else:
        sel = replay_topic(recs, partitions, from_offset)
    return sel.select("partition", "offset", "timestamp", "value")


def log_route_records(spark: SparkSession, root: str) -> DataFrame:
    """Output partition by content ('lin' → 0, else 1) and the value with '2' appended; null values dropped."""
    recs = read_topic(spark, root, "log_records").where(F.col("value").isNotNull())
    return route_records(recs, "value", "lin", "2").select("partition", "offset", "target_partition", "new_value")


def keyed_sensor_records(spark: SparkSession, root: str) -> DataFrame:
    """Sensor lines as topic records: key = text before the first comma, value = the line."""
    lines = read_table(spark, root, "sensor_feed")
    return keyed_records(lines, "line").select("seq", "key", "value")
