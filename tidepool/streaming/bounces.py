"""Bounces as a stream: each device's open pages wait in keyed state until the next page or a timer settles them.

The log topic is first read into page events, with those that come too late
marked.  Of the others each device keeps a buffer.  What the watermark has
passed is in its final order, so an entry page is settled by the page after
it, or by a timer once no page can follow it in time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidepool.functions.timefmt import utc_day_of_millis
from tidepool.plans import logs
from tidepool.sources.tables import read_table
from tidepool.streaming.arrivals import mark_late, replay
from tidepool.streaming.sinks import batch_folder_writer, read_batches, run_available
from tidepool.streaming.stateful import process_by_key
from tidepool.streaming.storage import new_run_dir
from tidepool.streaming.warehouse import first_days, start_unique_visitors

_PAGE = "ts long, partition int, offset long, digest string, is_entry boolean, page_id string, ch string, ar string, vc string, is_new string"
_FIELDS = [x.split()[0] for x in _PAGE.split(", ")]


def start_page_events(records: DataFrame, target: str, checkpoint: str, allowed_ms: int = 600_000) -> StreamingQuery:
    """Write the page logs of devices to ``target/events``; those more than ``allowed_ms`` behind are marked late."""
    def write(batch: DataFrame, batch_id: int) -> None:
        clean = logs.flat_logs(batch, "timestamp", F.sha2("value", 256).alias("digest"))
        pages = clean.where("log.start is null and mid is not null and ts is not null").select(
            "timestamp", "mid", "ts", "partition", "offset", "digest", F.col("log.page.last_page_id").isNull().alias("is_entry"),
            "log.page.page_id", "log.common.ch", "log.common.ar", "log.common.vc", "log.common.is_new")
        hour = F.floor(F.unix_seconds("timestamp") / 3600)
        marked = mark_late(pages, batch_id, f"{target}/newest", ["timestamp", "partition", "offset"], hour, "ts", allowed_ms)
        marked.write.mode("overwrite").parquet(f"{target}/events/batch_id={batch_id}")
    return (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


class OpenPages(StatefulProcessor):
    """Per device, the pages that are not settled yet; gives the entry pages that turn out to be bounces."""

    def __init__(self, within_ms: int) -> None:
        self.within = within_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", _PAGE)

    def _settle(self, mid: str, pages: list[tuple], now: int) -> Iterator[pd.DataFrame]:
        # of copies the one with the smallest partition and offset stays
        pages = list({p[3]: p for p in sorted(pages, reverse=True)}.values())[::-1]
        bounced, at = [], 0
        while at < len(pages) and pages[at][0] <= now:
            ts, entry = pages[at][0], pages[at][4]
            following = pages[at + 1] if at + 1 < len(pages) and pages[at + 1][0] <= now else None
            if entry and following is None and now < ts + self.within:
                break
            if entry and (following is None or following[4] or following[0] - ts >= self.within):
                bounced.append(pages[at])
            at += 1
        left = pages[at:]
        if left:
            self.open.put(left)
            self.handle.registerTimer(left[0][0] + self.within)
        else:
            self.open.clear()
        if bounced:
            yield pd.DataFrame(bounced, columns=_FIELDS).drop(columns=["digest", "is_entry"]).assign(mid=mid)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = [tuple(r) for batch in rows for r in batch[_FIELDS].astype(object).itertuples(index=False)]
        known = list(self.open.get()) if self.open.exists() else []
        return self._settle(key[0], known + new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        known = list(self.open.get()) if self.open.exists() else []
        return self._settle(key[0], known, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def start_bounces(events: DataFrame, target: str, checkpoint: str, within_ms: int = 10_000, allowed_ms: int = 600_000) -> StreamingQuery:
    """Write each bounce once, as soon as no later page can change it."""
    pages = events.where("not late").select("mid", *_FIELDS, F.timestamp_millis("ts").alias("time"))
    schema = "ts long, partition int, offset long, page_id string, ch string, ar string, vc string, is_new string, mid string"
    found = process_by_key(pages, ["mid"], OpenPages(within_ms), schema, "time", allowed_ms // 1000)
    return (found.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_folder_writer(target))
            .trigger(availableNow=True).start())


def bounce_table(spark: SparkSession, bounces: str, visitors: str) -> DataFrame:
    """The bounces found so far, with the new-visitor flag repaired by what is known of each device by now."""
    found = read_batches(spark, bounces).join(first_days(spark, visitors), "mid")
    is_new = logs.repaired_flag(F.col("is_new"), utc_day_of_millis(F.col("ts")), F.col("first_day"))
    return found.withColumn("is_new", is_new).select(*logs.BOUNCE_COLS)


def late_pages(spark: SparkSession, target: str) -> DataFrame:
    """Page logs that came too late to be looked at for bounces."""
    return read_batches(spark, f"{target}/events").where("late").drop("batch_id", "late")


def run_bounces(records: DataFrame, run: str, pieces: int = 3) -> DataFrame:
    """Deliver log records in pieces to the streams of visitors, page events and bounces; the bounces at the end."""
    spark = records.sparkSession
    schema = f"timestamp timestamp, mid string, {_PAGE}, late boolean"

    def start(stream: DataFrame) -> StreamingQuery:
        run_available(lambda: start_unique_visitors(stream, f"{run}/visitors", f"{run}/checkpoints/visitors"))
        run_available(lambda: start_page_events(stream, run, f"{run}/checkpoints/events"))
        events = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{run}/events")
        return start_bounces(events, f"{run}/bounces", f"{run}/checkpoints/bounces")
    replay(records, "timestamp", f"{run}/topic", start, pieces)
    return bounce_table(spark, f"{run}/bounces", f"{run}/visitors")


def bounce_detail_streaming(spark: SparkSession, root: str) -> DataFrame:
    """The bounces of the log topic that are certain when it ends."""
    return run_bounces(read_table(spark, root, "log_records"), new_run_dir(spark, "bounce_stream"))
