"""Keyed state in Structured Streaming: running counts and sums, and value counts that expire.

The batch forms live in ``operators/running.py``.  Here a processor keeps each
key's state in the state store (RocksDB), where it survives restarts, and emits
one row per input row.  Within a micro-batch a key's rows are ordered by the
order column; across micro-batches, arrival order is batch order, so the stream
equals the batch form when each batch only holds later rows.

:func:`process_by_key` runs any such processor.  With an event-time column,
timers fire when the watermark passes them, and state can be dropped then.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.plans.sensors import readings_of
from tidepool.sources.tables import read_table
from tidepool.streaming.arrivals import replay
from tidepool.streaming.sinks import batch_folder_writer, read_batches
from tidepool.streaming.storage import new_run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RUNNING_SCHEMA = StructType([StructField("seq", LongType()), StructField("id", StringType()),
                             StructField("n", LongType()), StructField("sum", LongType())])


class RunningCountSum(StatefulProcessor):
    """Per key: rows seen so far (``n``) and the running sum of ``vc`` (``sum``)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", StructType([StructField("n", LongType()), StructField("s", LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n, s = (self.total.get() if self.total.exists() else (0, 0))
        batch = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="mergesort")
        counts = n + np.arange(1, len(batch) + 1, dtype=np.int64)
        sums = s + np.cumsum(batch["vc"].to_numpy(dtype=np.int64))
        if len(batch):
            self.total.update((int(counts[-1]), int(sums[-1])))
        yield pd.DataFrame({"seq": batch["seq"].to_numpy(dtype=np.int64), "id": key[0], "n": counts, "sum": sums})

    def close(self) -> None:
        pass


def process_by_key(stream: DataFrame, keys: Sequence[str], processor: StatefulProcessor, schema: StructType | str,
                   event_time: str | None = None, allowed: int = 0) -> DataFrame:
    """Run a processor with its own state for every key of a stream.

    With ``event_time``, a timestamp column, the processor can set timers.
    Rows more than ``allowed`` seconds behind the newest event time of earlier
    batches are then dropped; to keep them, mark and divert them first.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    if event_time is not None:
        # half a second more keeps a row exactly on the limit in time
        stream = stream.withWatermark(event_time, f"{allowed * 1000 + 500} milliseconds")
    return stream.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append",
        timeMode="None" if event_time is None else "EventTime")


def running_count_sum_stream(readings: DataFrame) -> DataFrame:
    """Streaming running count and sum per sensor id."""
    return process_by_key(readings.select("seq", "id", "vc"), ["id"], RunningCountSum(), RUNNING_SCHEMA)


def start_running_count_sum(readings: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append the running rows of each micro-batch to ``target`` (one folder per batch id)."""
    return (running_count_sum_stream(readings).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint).foreachBatch(batch_folder_writer(target))
            .trigger(availableNow=True).start())


class ExpiringCounts(StatefulProcessor):
    """Per key, how often each value was seen since its entry last expired, ``ttl`` seconds after the latest write.

    A timer per batch removes the entries that no later row can meet any more.
    """

    def __init__(self, ttl: int) -> None:
        self.ttl = ttl

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getMapState("seen", "vc long", "n long, ts long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["vc", "seq"], ignore_index=True)
        first = ~batch["vc"].duplicated()
        known = {}
        for value in batch["vc"][first].tolist():
            if self.seen.containsKey((value,)):
                known[value] = self.seen.getValue((value,))
        before = batch["ts"].shift().where(~first, batch["vc"].map({v: s[1] for v, s in known.items()}))
        # a run goes on while each row comes less than ttl after the one before it
        goes_on = (batch["ts"] - before) < self.ttl
        run = (~goes_on | first).cumsum()
        so_far = batch["vc"].map({v: s[0] for v, s in known.items()}).where(first & goes_on, 0).fillna(0).astype("int64")
        batch["n"] = batch.groupby(run).cumcount() + 1 + so_far.groupby(run).transform("first")
        for value, n, ts in batch[~batch["vc"].duplicated(keep="last")][["vc", "n", "ts"]].itertuples(index=False):
            self.seen.updateValue((int(value),), (int(n), int(ts)))
        self.handle.registerTimer(int(batch["ts"].max() + self.ttl) * 1000)
        yield pd.DataFrame({"seq": batch["seq"], "id": key[0], "vc": batch["vc"].astype("int32"), "occurrences": batch["n"]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs()
        for (value,) in [v for v, (_, ts) in self.seen.iterator() if (ts + self.ttl) * 1000 <= now]:
            self.seen.removeKey((value,))
        return iter([])

    def close(self) -> None:
        pass


def start_expiring_counts(lines: DataFrame, target: str, checkpoint: str, ttl: int = 5, allowed: int = 600) -> StreamingQuery:
    """Expiring value counts per sensor from a stream of sensor lines; readings may be ``allowed`` seconds late."""
    readings = readings_of(lines).select("seq", "id", "vc", "ts", F.timestamp_seconds("ts").alias("time"))
    counts = process_by_key(readings, ["id"], ExpiringCounts(ttl), "seq long, id string, vc int, occurrences long", "time", allowed)
    return (counts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_folder_writer(target))
            .trigger(availableNow=True).start())


def expiring_value_counts_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Expiring value counts over the sensor feed, delivered in three pieces with a restart after each."""
    run = new_run_dir(spark, "expiring_counts")
    replay(read_table(spark, root, "sensor_feed"), "seq", f"{run}/feed", lambda s: start_expiring_counts(s, f"{run}/out", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/out").drop("batch_id")
