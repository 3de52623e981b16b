"""Sessions of a stream that grow from batch to batch, and alarm spells made of them.

A session is a span of time with totals.  Each batch merges its spans with the
sessions that were open before it, so a row that bridges two open sessions joins
them, also when the stream was stopped in between.  A session is settled once no
row that is still in time can reach it.  Only open ones are read again, so the
work of a batch does not grow with all that came before.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.timefmt import fits_timestamp
from tidepool.operators.lateness import with_class
from tidepool.operators.scan import sequence_bucket
from tidepool.operators.windows import session_windows
from tidepool.plans import sensors
from tidepool.sources.tables import read_table
from tidepool.streaming.arrivals import mark_late, newest_after, replay, with_newest
from tidepool.streaming.folding import add_part, state_before
from tidepool.streaming.storage import new_run_dir

Totals = Mapping[str, Callable[[str], Column]]
COUNTED: Totals = {"first_seq": F.min, "cnt": F.sum}
ALARMS: Totals = {"first_seq": F.min, "alarm_count": F.sum, "max_vc": F.max}


def merge_sessions(spans: DataFrame, keys: Sequence[str], totals: Totals) -> DataFrame:
    """Join the overlapping spans ``[start, end)`` of each key; spans that only touch stay apart.

    ``start`` and ``end`` are epoch seconds.  ``totals`` says how each further
    column is merged; one of them is ``first_seq``, which no two spans share.
    """
    merged = session_windows(spans, keys, "start", "first_seq", F.col("end") - F.col("start"),
                             [merge(name).alias(name) for name, merge in totals.items()])
    return merged.select(*keys, F.unix_seconds("session_start").alias("start"), F.unix_seconds("session_end").alias("end"), *totals)


def add_spans(spans: DataFrame, batch_id: int, target: str, keys: Sequence[str], totals: Totals, settled: int | None) -> None:
    """Merge the spans of one batch into the sessions at ``target``; a retried batch overwrites its own part.

    No span of a later batch may start before ``settled``.
    """
    if batch_id:
        before = spans.sparkSession.read.parquet(f"{target}/batch_id={batch_id - 1}").where("open").drop("open")
        spans = spans.unionByName(before)
    is_open = F.coalesce(F.col("end") > F.lit(settled), F.lit(True))
    merge_sessions(spans, keys, totals).withColumn("open", is_open).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def sessions_so_far(spark: SparkSession, target: str) -> DataFrame:
    """All sessions at ``target``: those settled by any batch, and those open after the last one."""
    parts = spark.read.parquet(target)
    last = parts.agg(F.max("batch_id")).first()[0]
    kept = parts if last is None else parts.where(~F.col("open") | (F.col("batch_id") == last))
    return kept.drop("batch_id", "open")


# --- sessions of readings -----------------------------------------------------------------------

def start_sessions(lines: DataFrame, target: str, checkpoint: str, gap: Column, allowed: int = 600) -> StreamingQuery:
    """Sessions per sensor, in which each reading holds its session open for ``gap`` seconds.

    Readings more than ``allowed`` seconds behind the newest one before them
    are left out and written to ``target/late``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        readings = sensors.readings_of(batch).where(fits_timestamp(F.col("ts"))).select("seq", "id", "ts", "vc")
        marked = mark_late(readings, batch_id, f"{target}/newest", ["seq"], sequence_bucket("seq"), "ts", allowed)
        marked.where("late").drop("late").write.mode("overwrite").parquet(f"{target}/late/batch_id={batch_id}")
        spans = marked.where("not late").select("id", F.col("ts").alias("start"), (F.col("ts") + gap).alias("end"), F.col("seq").alias(
            "first_seq"), F.lit(1).cast("long").alias("cnt"))
        newest = newest_after(batch.sparkSession, f"{target}/newest", batch_id)
        add_spans(spans, batch_id, f"{target}/sessions", ["id"], COUNTED, None if newest is None else newest - allowed)
    return (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def _replayed_sessions(spark: SparkSession, root: str, gap: Column) -> DataFrame:
    run = new_run_dir(spark, "sessions")
    replay(read_table(spark, root, "sensor_feed"), "seq", f"{run}/feed", lambda s: start_sessions(s, run, f"{run}/checkpoint", gap))
    return sessions_so_far(spark, f"{run}/sessions").select(
        "id", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"), "cnt")


def session_window_count_streaming(spark: SparkSession, root: str, gap: int = 5) -> DataFrame:
    """Sessions of the sensor feed that end after ``gap`` seconds without readings, with a restart after each third."""
    return _replayed_sessions(spark, root, F.lit(gap).cast("long"))


def dynamic_session_window_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of the sensor feed in which each reading sets its own gap, ``max(vc, 1)`` seconds."""
    return _replayed_sessions(spark, root, F.greatest(F.col("vc"), F.lit(1)).cast("long"))


# --- alarm spells -------------------------------------------------------------------------------

def _latest_threshold(changes: DataFrame) -> DataFrame:
    return changes.groupBy().agg(F.max(F.struct("seq", "threshold")).alias("last")).where("last is not null").select("last.*")


def start_alarms(lines: DataFrame, target: str, checkpoint: str, gap: int = 5, size: int = 10, delay: int = 3,
                 allowed: int = 2) -> StreamingQuery:
    """Spells of readings above the threshold in force when they arrive; too late readings go to ``target/late``.

    The latest threshold is kept from batch to batch, and each change within a
    batch holds for all readings after it, whatever task they are in.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = sensors.thresholds_of(batch)
        kept = f"{target}/thresholds"
        before = state_before(batch.sparkSession, kept, batch_id, _latest_threshold).first() if batch_id else None
        add_part(changes, batch_id, kept, _latest_threshold)

        readings = sensors.readings_of(batch).where(fits_timestamp(F.col("ts"))).select("seq", "id", "ts", "vc")
        timed = with_newest(readings, batch_id, f"{target}/newest", ["seq"], sequence_bucket("seq"), "ts")
        classed = with_class(sensors.with_threshold(timed, changes), "newest", "ts", size, delay, allowed)
        classed.where("class = 'late'").select("seq", "id", "ts", "vc").write.mode("overwrite").parquet(
            f"{target}/late/batch_id={batch_id}")
        in_force = F.coalesce("threshold", F.lit(before.threshold if before else 0))
        alarms = classed.where((F.col("class") != "late") & (F.col("vc") > in_force)).select(
            "id", F.col("ts").alias("start"), (F.col("ts") + gap).alias("end"), F.col("seq").alias("first_seq"),
            F.lit(1).cast("long").alias("alarm_count"), F.col("vc").alias("max_vc"))
        # a reading further behind than this would be late, since its window has closed for good
        newest = newest_after(batch.sparkSession, f"{target}/newest", batch_id)
        settled = None if newest is None else newest - size - delay - allowed
        add_spans(alarms, batch_id, f"{target}/spells", ["id"], ALARMS, settled)
    return (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def alarm_spells(spark: SparkSession, target: str) -> DataFrame:
    """The alarm spells found so far by :func:`start_alarms`, open ones included."""
    return sessions_so_far(spark, f"{target}/spells").select(
        "id", F.timestamp_seconds("start").alias("alarm_start"), F.timestamp_seconds("end").alias("alarm_end"), "alarm_count",
        "max_vc", "first_seq")


def sensor_alarm_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Alarm spells of the sensor feed, delivered in three pieces with a restart after each."""
    run = new_run_dir(spark, "alarms")
    replay(read_table(spark, root, "sensor_feed"), "seq", f"{run}/feed", lambda s: start_alarms(s, run, f"{run}/checkpoint"))
    return alarm_spells(spark, run)
