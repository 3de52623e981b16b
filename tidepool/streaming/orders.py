"""Orders and their payments as two streams, joined while both may still arrive.

The change log is first read into order and payment events, with late ones
marked.  The events that are in time then meet in a join whose state expires:
an order waits for its payment for a fixed time, and leaves as unpaid when no
payment that is still to come could fit it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.plans.trade import MONEY, SHOP
from tidepool.sources.changelog import data, parse_change_log
from tidepool.sources.tables import read_table
from tidepool.streaming.arrivals import mark_late, replay
from tidepool.streaming.folding import add_part, current_state
from tidepool.streaming.joins import expiring_join
from tidepool.streaming.sinks import read_batches, run_available
from tidepool.streaming.storage import new_run_dir

PAY_WITHIN = 905
EVENT_SCHEMA = ("kind string, digest string, timestamp timestamp, partition int, offset long, order_id string, user_id string, "
          f"total_amount {MONEY}, ts long, late boolean")


def order_events(records: DataFrame) -> DataFrame:
    """New orders and successful payments among change records, each with the digest of its record."""
    keyed = records.withColumn("digest", F.sha2("value", 256))
    ch = parse_change_log(keyed, ("order_info", "payment_info"), distinct=False, carry=["timestamp", "digest"])
    order = (F.col("table") == "order_info") & (F.col("type") == "insert")
    paid = (F.col("table") == "payment_info") & (F.col("type") == "update") & (data("payment_status") == "1602")
    kind = F.when(order, "order").when(paid, "payment")
    return ch.where((F.col("database") == SHOP) & kind.isNotNull() & F.col("ts").isNotNull()).select(
        kind.alias("kind"), "digest", "timestamp", "partition", "offset", F.when(order, data("id")).otherwise(data("order_id")).alias(
            "order_id"), data("user_id").alias("user_id"), data("total_amount").try_cast(MONEY).alias("total_amount"), "ts")


def start_order_events(records: DataFrame, target: str, checkpoint: str, allowed: int = PAY_WITHIN) -> StreamingQuery:
    """Write order and payment events to ``target/events``; an event more than ``allowed`` seconds behind is marked late."""
    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.unix_seconds("timestamp") / 3600)
        marked = mark_late(order_events(batch), batch_id, f"{target}/newest", ["timestamp", "partition", "offset"], hour, "ts", allowed)
        marked.write.mode("overwrite").parquet(f"{target}/events/batch_id={batch_id}")
    return (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def _outcomes(rows: DataFrame) -> DataFrame:
    """One row per order: copies of its record have the same payments, and the copy read first counts."""
    read = F.struct("timestamp", "partition", "offset", "order_id", "user_id", "total_amount", "order_ts")
    one = rows.groupBy("digest").agg(F.min(read).alias("order"), F.min("payment_ts").alias("payment_ts"))
    return one.select("digest", "order.*", "payment_ts")


def start_order_outcomes(events: DataFrame, target: str, checkpoint: str, within: int = PAY_WITHIN,
                         allowed: int = PAY_WITHIN) -> StreamingQuery:
    """Join orders with payments made within ``within`` seconds; orders whose time has run out come without one."""
    timed = events.where("not late").withColumn("time", F.timestamp_seconds("ts"))
    orders = timed.select("kind", "digest", "timestamp", "partition", "offset", "order_id", "user_id", "total_amount",
                          F.col("ts").alias("order_ts"), "time")
    payments = timed.select("kind", F.col("order_id").alias("paid_order"), F.col("ts").alias("payment_ts"), F.col(
        "time").alias("payment_time"))
    joined = expiring_join(orders, payments, [("order_id", "paid_order")], "time", "payment_time", within, allowed, "left_outer",
                           F.col("kind") == "order", F.col("kind") == "payment")

    def write(batch: DataFrame, batch_id: int) -> None:
        add_part(batch.drop("time", "payment_time", "paid_order", "kind"), batch_id, target, _outcomes)
    return (joined.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def order_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """The orders whose outcome is known: ``paid`` with the time of the first fitting payment, or ``timeout``."""
    return current_state(spark, target, _outcomes).select(
        "partition", "offset", "order_id", "user_id", "total_amount", "order_ts", "payment_ts", F.when(
            F.col("payment_ts").isNotNull(), "paid").otherwise("timeout").alias("outcome"))


def late_order_events(spark: SparkSession, target: str) -> DataFrame:
    """Orders and payments that came too late to count."""
    return read_batches(spark, f"{target}/events").where("late").drop("batch_id", "late")


def order_payment_timeout_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Which orders were paid in time and which ran out of time, from the change topic delivered in three pieces."""
    run = new_run_dir(spark, "order_payments")

    def start(records: DataFrame) -> StreamingQuery:
        run_available(lambda: start_order_events(records, run, f"{run}/checkpoints/events"))
        events = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/events")
        return start_order_outcomes(events, f"{run}/outcomes", f"{run}/checkpoints/outcomes")
    topic = read_table(spark, root, "db_change_records").select("partition", "offset", "timestamp", "value")
    replay(topic, "timestamp", f"{run}/topic", start)
    return order_outcomes(spark, f"{run}/outcomes")
