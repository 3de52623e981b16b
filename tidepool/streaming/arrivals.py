"""What a stream has seen so far: late rows found row by row, and stored records delivered again in order.

Spark drops rows behind its watermark, and moves the watermark between batches
only.  Here each row is compared with the newest event time of all rows read
before it, in this batch or an earlier one.  So the same rows are late however
the input is cut into batches, and they are kept as an output of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.timefmt import fits_timestamp
from tidepool.operators.lateness import with_class
from tidepool.operators.scan import running_aggregates, sequence_bucket
from tidepool.plans.sensors import readings_of
from tidepool.sources.tables import read_table
from tidepool.streaming.folding import add_part, state_before
from tidepool.streaming.sinks import read_batches, run_available
from tidepool.streaming.storage import new_run_dir


def _newest(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("newest").alias("newest"))


def with_newest(rows: DataFrame, batch_id: int, target: str, order: Sequence[str], bucket: Column, time: str) -> DataFrame:
    """Add ``newest``: the largest ``time``, a number, of all rows read before; null for the very first.

    Rows are read in ``order``, batch after batch; ``bucket`` is a number that
    never falls along it and cuts a batch into parts for the tasks.  The newest
    time of each batch is kept under ``target``.
    """
    before = None
    if batch_id:
        before = state_before(rows.sparkSession, target, batch_id, _newest).first().newest
    add_part(rows.select(F.col(time).cast("long").alias("newest")), batch_id, target, _newest)
    marked = running_aggregates(rows, [], order, {"newest": ("max", F.col(time))}, bucket, inclusive=False)
    return marked.withColumn("newest", F.greatest("newest", F.lit(before).cast("long")))


def newest_after(spark: SparkSession, target: str, batch_id: int) -> int | None:
    """The largest time up to and including a batch that :func:`with_newest` has read; null before any row."""
    return state_before(spark, target, batch_id + 1, _newest).first().newest


def mark_late(rows: DataFrame, batch_id: int, target: str, order: Sequence[str], bucket: Column, time: str,
              allowed: int) -> DataFrame:
    """Add ``late``: whether ``time`` is more than ``allowed`` below that of any row read before, as in :func:`with_newest`."""
    marked = with_newest(rows, batch_id, target, order, bucket, time)
    return marked.withColumn("late", F.coalesce(F.col(time) < F.col("newest") - allowed, F.lit(False))).drop("newest")


def start_lateness(lines: DataFrame, target: str, checkpoint: str, size: int = 10, delay: int = 3, allowed: int = 2) -> StreamingQuery:
    """Tell sensor readings that are on time or accepted late from those that are too late, which have an output of their own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        readings = readings_of(batch).where(fits_timestamp(F.col("ts")))
        timed = with_newest(readings, batch_id, f"{target}/newest", ["seq"], sequence_bucket("seq"), "ts")
        classed = with_class(timed, "newest", "ts", size, delay, allowed).select("seq", "id", "ts", "window_start", "class")
        for output, rows in (("accepted", "class != 'late'"), ("late", "class = 'late'")):
            classed.where(rows).write.mode("overwrite").parquet(f"{target}/{output}/batch_id={batch_id}")
    return (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def late_data_classify_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of the readings of the sensor feed, delivered in three pieces with a restart after each; both outputs."""
    run = new_run_dir(spark, "lateness")
    replay(read_table(spark, root, "sensor_feed"), "seq", f"{run}/feed", lambda s: start_lateness(s, run, f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/accepted").unionByName(read_batches(spark, f"{run}/late")).drop("batch_id")


def replay(records: DataFrame, order: str, source: str, start: Callable[[DataFrame], StreamingQuery], pieces: int = 3) -> None:
    """Deliver stored records to a streaming job in the order of a column, in some pieces.

    After each piece the job is started, runs to the end of what has arrived,
    and stops; so it goes on from its checkpoint ``pieces - 1`` times.
    """
    spark = records.sparkSession
    cuts = records.select(F.percentile_approx(order, [i / pieces for i in range(1, pieces)])).first()[0] or []
    piece = sum((F.when(F.col(order) > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    for i in range(pieces):
        records.where(piece == i).write.parquet(f"{source}/piece={i}")
        stream = spark.readStream.schema(records.schema).option("recursiveFileLookup", "true").parquet(source)
        run_available(lambda: start(stream))
