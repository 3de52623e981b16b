"""Sensor-feed jobs: parsing, stateless transforms, running state, windows, joins and late data.

``sensor_feed`` holds lines typed into socket streams (``sensor``,
``sensor_b`` and ``threshold``) with an arrival sequence ``seq``.  Readings
are the lines of one stream that parse as ``id,ts,vc`` (``ts`` in epoch
seconds).  Each job below is the batch form of one stream operator and
returns the rows the operator emits over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import parse_delimited, strict_int
from tidepool.functions.timefmt import fits_timestamp
from tidepool.operators import joins, lateness, routing, running, topn, windows
from tidepool.operators.scan import running_aggregates, sequence_bucket
from tidepool.sources.tables import read_table


def sensor_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_feed")


def parsed_lines(spark: SparkSession, root: str, streams=("sensor", "sensor_b")) -> DataFrame:
    """Lines of the given streams with ``ok, id, ts, vc``; bad lines keep ``ok = false``."""
    return parse_delimited(sensor_lines(spark, root).where(F.col("stream").isin(*streams)), "line")


def readings_of(lines: DataFrame, stream: str = "sensor") -> DataFrame:
    """Parsed readings of one stream: ``seq, stream, id, ts, vc, arrival_ts``."""
    parsed = parse_delimited(lines.where(F.col("stream") == stream), "line")
    return parsed.where("ok").select("seq", "stream", "id", "ts", "vc", "arrival_ts")


def readings(spark: SparkSession, root: str, stream: str = "sensor") -> DataFrame:
    """Parsed readings of one stream of the sensor feed."""
    return readings_of(sensor_lines(spark, root), stream)


def timed_readings(spark: SparkSession, root: str, stream: str = "sensor") -> DataFrame:
    """The readings with a time that a timestamp can hold; jobs on event time set the others aside."""
    return readings(spark, root, stream).where(fits_timestamp(F.col("ts")))


def thresholds_of(lines: DataFrame) -> DataFrame:
    """Threshold lines that are a plain 32-bit integer: ``seq, threshold``."""
    df = lines.where(F.col("stream") == "threshold")
    return (df.select("seq", strict_int(F.col("line"), "int").alias("threshold"))
              .where(F.col("threshold").isNotNull()))


def with_threshold(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``threshold``: the latest change that arrived before each reading; null before the first."""
    both = readings.withColumn("__reading", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    scanned = running_aggregates(both, [], ["seq"], {"__t": ("last", F.col("threshold"))}, sequence_bucket("seq"))
    return scanned.where("__reading").withColumn("threshold", F.col("__t")).drop("__reading", "__t")


def _event_time():
    return F.timestamp_seconds(F.col("ts"))


# --- parsing and stateless transforms -------------------------------------------------------

def parse_sensor_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of both reading streams; lines that do not parse are kept with ``ok = false``."""
    return parsed_lines(spark, root).select("seq", "stream", "ok", "id", "ts", "vc")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that did not parse, with their sequence number and text."""
    return parsed_lines(spark, root).where(~F.col("ok")).select("seq", "stream", "line")


def sensor_project(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading: the value plus one as a 64-bit integer."""
    return readings(spark, root).select("seq", "id", (F.col("vc").cast("long") + 1).alias("vc_plus_one"))


def sensor_filter(spark: SparkSession, root: str, sensor_id: str = "s1") -> DataFrame:
    """Readings of one sensor id, compared exactly."""
    return readings(spark, root).where(F.col("id") == F.lit(sensor_id)).select("seq", "id", "ts", "vc")


def sensor_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """``s1`` emits its value, ``s2`` its time then its value, other sensors nothing."""
    r = readings(spark, root)
    values = (F.when(F.col("id") == "s1", F.array(F.col("vc").cast("long")))
              .when(F.col("id") == "s2", F.array(F.col("ts"), F.col("vc").cast("long"))))
    return routing.flat_map(r, values, ["seq"]).select("seq", F.col("pos").cast("int"), F.col("value").cast("long"))


SIDE_OUTPUT_ROUTES = (("s1", "s1"), ("s2", "s2"))


def sensor_side_output_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Named outputs ``s1``, ``s2`` and the remainder ``main``, each its own DataFrame."""
    r = readings(spark, root).select("seq", "id")
    return routing.split_stream(r, [(name, F.col("id") == sid) for name, sid in SIDE_OUTPUT_ROUTES], "main")


def sensor_side_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Each reading tagged with the one output it goes to (first match wins)."""
    r = readings(spark, root).select("seq", "id")
    tag = routing.route_tag([(name, F.col("id") == sid) for name, sid in SIDE_OUTPUT_ROUTES], "main")
    return r.withColumn("output", tag)


def sensor_custom_partition(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Readings placed physically in partition ``vc mod n`` (non-negative remainder)."""
    r = readings(spark, root).select("seq", "vc")
    return routing.redistribute(r, n, F.col("vc"))


def sensor_union(spark: SparkSession, root: str) -> DataFrame:
    """Readings of both streams merged, duplicates kept."""
    cols = ["seq", "stream", "id", "ts", "vc"]
    return routing.union_all(readings(spark, root, "sensor").select(*cols), readings(spark, root, "sensor_b").select(*cols))


def sensor_threshold_co_map(spark: SparkSession, root: str) -> DataFrame:
    """Readings (as their id) and thresholds (as plain decimal text) merged into one text stream."""
    return routing.co_map(
        readings(spark, root), thresholds_of(sensor_lines(spark, root)),
        {"seq": F.col("seq"), "source": F.lit("reading"), "text": F.col("id")},
        {"seq": F.col("seq"), "source": F.lit("threshold"), "text": F.col("threshold").cast("string")},
    )


# --- running state -----------------------------------------------------------------------------

def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative value sum per sensor, one row per reading."""
    r = readings(spark, root)
    return running.running_sum(r, ["id"], ["seq"], "vc", "sum_vc").select("seq", "id", "vc", "sum_vc")


def running_max_by(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the reading with the largest value so far (earliest on ties)."""
    r = readings(spark, root)
    out = running.running_max_by(r, ["id"], ["seq"], "vc", ["seq", "ts"])
    return out.select("seq", "id", "max_seq", "max_ts", "max_vc")


def running_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise fold per sensor: the current time and the accumulated value."""
    r = readings(spark, root)
    return running.running_reduce_sum(r, ["id"], ["seq"], "vc", "acc_vc").select("seq", "id", "ts", "acc_vc")


def running_avg(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative mean of the value per sensor, as a double."""
    r = readings(spark, root)
    return running.running_avg(r, ["id"], ["seq"], "vc", "avg_vc").select("seq", "id", "avg_vc")


def running_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences so far of the current value per sensor."""
    r = readings(spark, root)
    return running.running_value_counts(r, ["id"], ["seq"], "vc").select("seq", "id", "vc", "occurrences")


def expiring_value_counts(spark: SparkSession, root: str, ttl: int = 5) -> DataFrame:
    """Value counts per sensor whose entries expire ``ttl`` seconds after their last write."""
    r = readings(spark, root)
    return running.expiring_value_counts(r, ["id"], ["seq"], "vc", "ts", ttl).select("seq", "id", "vc", "occurrences")


def running_count(spark: SparkSession, root: str) -> DataFrame:
    """Readings seen so far per sensor."""
    r = readings(spark, root)
    return running.running_count(r, ["id"], ["seq"], "n").select("seq", "id", "n")


def jump_alerts(spark: SparkSession, root: str, delta: int = 10) -> DataFrame:
    """Readings whose value jumps by more than ``delta`` from the sensor's previous value (first: 0)."""
    r = readings(spark, root)
    return running.jump_alerts(r, ["id"], ["seq"], "vc", delta, 0, "prev_vc").select("seq", "id", "vc", "prev_vc")


def running_top3(spark: SparkSession, root: str) -> DataFrame:
    """The three largest values so far per sensor, descending, repeats kept."""
    r = readings(spark, root).select("seq", "id", "vc")
    return running.running_top_k(r, ["id"], ["seq"], "vc", 3, "top3").select("seq", "id", "top3")


# --- windows -------------------------------------------------------------------------------------

def tumbling_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Readings per sensor in 10-second event-time tumbling windows."""
    r = timed_readings(spark, root)
    return windows.windowed(r, ["id"], _event_time(), "10 seconds", [F.count(F.lit(1)).alias("cnt")])


def tumbling_window_all(spark: SparkSession, root: str) -> DataFrame:
    """Unkeyed 10-second windows over all readings; empty windows emit nothing."""
    r = timed_readings(spark, root)
    return windows.windowed(r, [], _event_time(), "10 seconds",
                            [F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum")])


def sliding_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Readings per sensor in 10-second windows starting every 5 seconds."""
    r = timed_readings(spark, root)
    return windows.windowed(r, ["id"], _event_time(), "10 seconds", [F.count(F.lit(1)).alias("cnt")], "5 seconds")


def gapped_window_count(spark: SparkSession, root: str) -> DataFrame:
    """10-second windows every minute; readings between windows are dropped."""
    r = timed_readings(spark, root)
    return windows.gapped_window(r, ["id"], F.col("ts"), 10, 60, [F.count(F.lit(1)).alias("cnt")])


def session_window_count(spark: SparkSession, root: str, gap: int = 5) -> DataFrame:
    """Per-sensor sessions closed by ``gap`` seconds without readings."""
    r = timed_readings(spark, root)
    return windows.session_windows(r, ["id"], "ts", "seq", F.lit(gap).cast("long"), [F.count(F.lit(1)).alias("cnt")])


def dynamic_session_window(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor sessions whose gap is ``max(vc, 1)`` seconds for each reading."""
    r = timed_readings(spark, root)
    gap = F.greatest(F.col("vc"), F.lit(1)).cast("long")
    return windows.session_windows(r, ["id"], "ts", "seq", gap, [F.count(F.lit(1)).alias("cnt")])


def count_window(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Windows of every ``n`` consecutive readings per sensor; a short tail never fires."""
    r = readings(spark, root)
    return windows.count_window(r, ["id"], ["seq"], n, [
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.sum(F.col("vc").cast("long")).alias("vc_sum")]).select("id", "window_no", "first_seq", "last_seq", "vc_sum")


def sliding_count_window(spark: SparkSession, root: str, n: int = 5, step: int = 2) -> DataFrame:
    """At every second reading, aggregate the sensor's last up to five readings."""
    r = readings(spark, root)
    out = windows.sliding_count_window(r, ["id"], ["seq"], "vc", n, step)
    return out.select("id", "k", "cnt", F.col("sum").alias("vc_sum"), "last_seq")


def arrival_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Readings per sensor in 10-second windows of arrival (processing) time."""
    r = readings(spark, root)
    return windows.windowed(r, ["id"], F.col("arrival_ts"), "10 seconds", [F.count(F.lit(1)).alias("cnt")])


def window_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum, min, max and mean per sensor and 10-second window, with the bounds."""
    r = timed_readings(spark, root)
    vc = F.col("vc")
    out = windows.windowed(r, ["id"], _event_time(), "10 seconds", [
        F.count(F.lit(1)).alias("cnt"), F.sum(vc.cast("long")).alias("vc_sum"),
        F.min(vc).alias("vc_min"), F.max(vc).alias("vc_max")])
    return out.withColumn("vc_avg", F.col("vc_sum").cast("double") / F.col("cnt"))


def window_apply(spark: SparkSession, root: str) -> DataFrame:
    """All values of each sensor's 10-second window, in arrival order."""
    r = timed_readings(spark, root)
    return windows.window_apply(r, ["id"], _event_time(), "10 seconds", "seq", "vc")


def window_top_n(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The two most frequent values per 10-second window sliding every 5 seconds."""
    r = timed_readings(spark, root)
    return topn.window_top_n(r, "vc", _event_time(), "10 seconds", "5 seconds", n, "count")


def keyed_timers(spark: SparkSession, root: str, delay: int = 5) -> DataFrame:
    """Event-time timers at ``ts + delay`` per sensor; each distinct timer fires once."""
    r = timed_readings(spark, root)
    return (r.groupBy("id", (F.col("ts") + F.lit(delay)).alias("__at"))
             .agg(F.count(F.lit(1)).alias("registrations"))
             .select("id", F.timestamp_seconds("__at").alias("fire_at"), "registrations"))


# --- joins, broadcast state and late data --------------------------------------------------------------

def _sides(spark: SparkSession, root: str, read=None):
    read = read or timed_readings
    left = read(spark, root, "sensor").select(
        F.col("seq").alias("left_seq"), "id", F.col("ts").alias("left_ts"), F.col("vc").alias("left_vc"))
    right = read(spark, root, "sensor_b").select(
        F.col("seq").alias("right_seq"), "id", F.col("ts").alias("right_ts"), F.col("vc").alias("right_vc"))
    return left, right


def sensor_stream_join(spark: SparkSession, root: str) -> DataFrame:
    """Many-to-many join of the two reading streams on (id, ts)."""
    left, right = _sides(spark, root, readings)
    j = joins.stream_join(left.withColumnRenamed("left_ts", "ts"), right.withColumnRenamed("right_ts", "ts"), ["id", "ts"])
    return j.select("left_seq", "right_seq", "id", "ts", "left_vc", "right_vc")


def sensor_window_join(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of readings with the same sensor in the same 5-second window."""
    left, right = _sides(spark, root)
    j = joins.window_join(left, right, ["id"], F.timestamp_seconds("left_ts"), F.timestamp_seconds("right_ts"), "5 seconds")
    return j.select("left_seq", "right_seq", "id", "window_start")


def sensor_interval_join(spark: SparkSession, root: str, lower: int = -2, upper: int = 2) -> DataFrame:
    """Pairs of readings with the same sensor whose times differ by at most 2 seconds."""
    left, right = _sides(spark, root)
    j = joins.interval_join(left, right, ["id"], "left_ts", "right_ts", lower, upper)
    return j.select("left_seq", "right_seq", "id", "left_ts", "right_ts")


def _tagged_sides(spark: SparkSession, root: str) -> DataFrame:
    left = timed_readings(spark, root, "sensor").select("seq", F.lit("left").alias("side"), "id", "ts")
    right = timed_readings(spark, root, "sensor_b").select("seq", F.lit("right").alias("side"), "id", "ts")
    return left.unionByName(right)


def interval_join_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readings behind the interval join's watermark, tagged with their side."""
    tagged = lateness.interval_join_late(_tagged_sides(spark, root), "seq", "side", "ts")
    return tagged.where("late").select("seq", "side", "id", "ts")


def interval_join_on_time(spark: SparkSession, root: str, lower: int = -2, upper: int = 2) -> DataFrame:
    """The interval join over readings that are not late; late ones go to ``interval_join_late_rows``."""
    tagged = lateness.interval_join_late(_tagged_sides(spark, root), "seq", "side", "ts").where(~F.col("late"))
    left = tagged.where(F.col("side") == "left").select(F.col("seq").alias("left_seq"), "id", F.col("ts").alias("left_ts"))
    right = tagged.where(F.col("side") == "right").select(F.col("seq").alias("right_seq"), "id", F.col("ts").alias("right_ts"))
    j = joins.interval_join(left, right, ["id"], "left_ts", "right_ts", lower, upper)
    return j.select("left_seq", "right_seq", "id", "left_ts", "right_ts")


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Readings above the latest threshold that arrived before them (0 before the first)."""
    lines = sensor_lines(spark, root)
    limited = with_threshold(readings_of(lines), thresholds_of(lines))
    return (limited.select("seq", "id", "vc", F.coalesce("threshold", F.lit(0)).cast("int").alias("threshold"))
            .where(F.col("vc") > F.col("threshold")))


def window_count_refires(spark: SparkSession, root: str) -> DataFrame:
    """Every 10-second window count: the first at closing, then one per reading accepted late."""
    classified = lateness.classify_lateness(timed_readings(spark, root), "seq", "ts", size=10, delay=3, allowed=2)
    return lateness.window_firings(classified, "id", "seq")


def late_data_classify(spark: SparkSession, root: str) -> DataFrame:
    """On time, refire or late under a 3-second watermark delay and 2 seconds of allowed lateness."""
    r = timed_readings(spark, root)
    out = lateness.classify_lateness(r, "seq", "ts", size=10, delay=3, allowed=2)
    return out.select("seq", "id", "ts", "window_start", "class")


def late_data_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Window counts over on-time and refire readings; late readings are left to the side output."""
    r = timed_readings(spark, root)
    out = lateness.classify_lateness(r, "seq", "ts").where(F.col("class") != "late")
    return out.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("cnt"))
