"""Upsert logs: keyed records in which a later one replaces an earlier one and a null value deletes.

A log is kept as one folder per micro-batch.  Every few batches a part takes in
all parts before it and drops what was replaced, so a reader never merges more
than those few.  Deletes stay as marks, so that an older record that comes late
does not revive its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.plans.dimensions import ROUTED_TYPES
from tidepool.plans.trade import MONEY, SHOP
from tidepool.sources.changelog import data, parse_change_log
from tidepool.sources.tables import read_table
from tidepool.streaming.arrivals import replay
from tidepool.streaming.folding import add_part, current_state
from tidepool.streaming.sinks import upsert_records
from tidepool.streaming.storage import new_run_dir

VERSION = ["ts", "partition", "offset"]


def _newest_records(records: DataFrame) -> DataFrame:
    """The records of each key's latest ``ts``, each once, at the first place it was read.

    All records of that second stay, since a copy of one that is read later may
    still show an earlier place and so change which of them is the last.
    """
    place = F.struct("partition", "offset", "value")
    once = records.groupBy("key", "ts", "source").agg(F.min(place).alias("first")).select("key", "ts", "source", "first.*")
    # Spark ranks within each task first, so replaced records are not shuffled
    newest = Window.partitionBy("key").orderBy(F.desc_nulls_last("ts"))
    return once.withColumn("__rank", F.rank().over(newest)).where("__rank = 1").drop("__rank")


def write_upserts(rows: DataFrame, pk: list[str], batch_id: int, target: str) -> None:
    """Append one batch of rows to the log at ``target`` as records keyed by ``pk``.

    Besides its own columns a row has those of ``VERSION``, which order the
    records of a key, ``source``, which is equal for copies of one record, and
    ``deleted``, whether the record removes its key.
    """
    place = [*VERSION, "source"]
    columns = [c for c in rows.columns if c not in [*place, "deleted"]]
    add_part(upsert_records(rows, pk, F.col("deleted"), columns, place), batch_id, target, _newest_records)


def read_upserts(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The current rows of a log with the columns of ``schema``, and ``last_ts``, the time of their last record."""
    last = current_state(spark, target, _newest_records).groupBy("key").agg(
        F.max_by(F.struct("value", "ts"), F.struct(*VERSION)).alias("last"))
    rows = last.where("last.value is not null").select(F.from_json("last.value", schema).alias("row"), F.col("last.ts").alias("last_ts"))
    return rows.select("row.*", "last_ts")


# --- shopping carts -----------------------------------------------------------------------------

CART = "id string, user_id string, is_ordered string, sku_num string, cart_price string"


def start_cart_log(records: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Write every change of a cart row to an upsert log keyed by the row's id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = parse_change_log(batch.withColumn("source", F.sha2("value", 256)), ("cart_info",), distinct=False, carry=["source"])
        known = (F.col("database") == SHOP) & F.col("type").isin(*ROUTED_TYPES, "delete") & data("id").isNotNull()
        columns = [data(field.split()[0]).alias(field.split()[0]) for field in CART.split(", ")]
        rows = changes.where(known).select(*columns, *VERSION, "source", (F.col("type") == "delete").alias("deleted"))
        write_upserts(rows, ["id"], batch_id, target)
    return (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def open_carts(spark: SparkSession, target: str) -> DataFrame:
    """Rows, pieces and amount that lie unbought in each user's cart, by the log of :func:`start_cart_log`."""
    rows = read_upserts(spark, target, CART).where("is_ordered is null or is_ordered != '1'")
    pieces = F.coalesce(F.col("sku_num").try_cast("long"), F.lit(0))
    price = F.coalesce(F.col("cart_price").try_cast(MONEY), F.lit(0).cast(MONEY))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cart_rows"), F.sum(pieces).alias("sku_num"),
        F.sum(price * pieces.cast("decimal(19,0)")).cast("decimal(28,2)").alias("amount"), F.max("last_ts").alias("last_ts"))


def open_carts_streaming(spark: SparkSession, root: str) -> DataFrame:
    """What lies unbought in each cart, from the change topic delivered in three pieces with a restart after each."""
    run = new_run_dir(spark, "carts")
    topic = read_table(spark, root, "db_change_records").select("partition", "offset", "timestamp", "value")
    replay(topic, "timestamp", f"{run}/topic", lambda s: start_cart_log(s, f"{run}/log", f"{run}/checkpoint"))
    return open_carts(spark, f"{run}/log")
