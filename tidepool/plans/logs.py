"""Behaviour-log jobs of the traffic layer.

``log_records`` holds one app log per record as JSON: ``common`` (device,
user, channel, area, version, new flag), ``page`` or ``start``, optional
``err``, ``displays`` and ``actions`` arrays, and ``ts`` in epoch ms.

A record is *clean* when its value is a JSON object whose ``common`` is an
object; anything else goes to quarantine.  The new-visitor flag is repaired
per device: the device's first log fixes a first-visit date (its own UTC date
if it says ``is_new = '1'``, else the day before) and a later ``'1'`` on
another date becomes ``'0'``.  Clean logs split into start, page, error,
display and action outputs; page logs feed unique visitors and bounces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, MapType, StringType, StructField, StructType)

from tidepool.functions.timefmt import DAY_MS, utc_date_of_millis, utc_day_of_millis
from tidepool.operators.dedup import distinct_values, first_per_group
from tidepool.operators.joins import salted_lookup
from tidepool.operators.sequence import next_within
from tidepool.sources.landing import land
from tidepool.sources.topics import read_topic

_S = StringType()
COMMON = StructType([StructField(n, _S) for n in ("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc")])
PAGE = StructType([StructField("page_id", _S), StructField("last_page_id", _S), StructField("item", _S),
                   StructField("item_type", _S), StructField("during_time", LongType())])
START = StructType([StructField("entry", _S)] + [StructField(n, LongType()) for n in
                   ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")])
ERR = StructType([StructField("error_code", LongType()), StructField("msg", _S)])
ELEMENTS = ArrayType(MapType(_S, _S))
LOG_SCHEMA = StructType([
    StructField("common", COMMON), StructField("page", PAGE), StructField("start", START),
    StructField("err", ERR), StructField("displays", ELEMENTS), StructField("actions", ELEMENTS),
    StructField("ts", LongType()),
])
_LISTED = ArrayType(StructType([StructField(f.name, _S if f.name == "ts" else f.dataType) for f in LOG_SCHEMA]))


def parse_logs(records: DataFrame) -> DataFrame:
    """Parse log values; adds ``log`` (the parsed struct) and ``clean``.

    A log is clean when its value is one JSON object whose ``common`` is an
    object.  The value is read as the first of two elements of an array, so
    that text after the object shows, whatever brackets it holds.  A field of
    the wrong type becomes null and takes nothing else with it.
    """
    listed = F.from_json(F.concat(F.lit("["), "value", F.lit(",{}]")), _LISTED, {"allowSingleQuotes": "false"})
    # read from an explode, since a filter on a plain parsed value would parse each record a second time
    parsed = records.withColumn("__log", F.explode(F.array(listed)))
    log = F.get("__log", F.lit(0))
    clean = (F.size("__log") == 2) & log["common"].isNotNull()
    return parsed.withColumns({"log": F.struct(*[log[f.name].try_cast("long").alias("ts") if f.name == "ts" else log[f.name].alias(
        f.name) for f in LOG_SCHEMA]), "clean": F.coalesce(clean, F.lit(False))}).drop("__log")


def log_records(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, root, "log_records")


def flat_logs(records: DataFrame, *extra: Column) -> DataFrame:
    """The clean logs among ``records`` with flat ``mid, ts, day`` columns next to the parsed ``log``."""
    clean = parse_logs(records).where("clean")
    return (clean.select("partition", "offset", "log", *extra).withColumn("mid", F.col("log.common.mid"))
            .withColumn("ts", F.col("log.ts")).withColumn("day", utc_day_of_millis(F.col("ts"))))


def clean_logs(spark: SparkSession, root: str, distinct: bool = False) -> DataFrame:
    """Clean logs of the log topic.

    With ``distinct``, identical record values count once (the earliest copy
    by partition and offset).
    """
    records = log_records(spark, root)
    if distinct:
        records = distinct_values(records.where(F.col("value").isNotNull()), "value", ["partition", "offset"])
    return flat_logs(records)


def first_visit_days(clean: DataFrame) -> DataFrame:
    """Per device, the first-visit day fixed by its first log in ``(ts, partition, offset)`` order."""
    firsts = first_per_group(clean.select("mid", "ts", "partition", "offset", F.col("log.common.is_new").alias("is_new")),
                             ["mid"], ["ts", "partition", "offset"], ["is_new"])
    return firsts.select("mid", first_visit_day(utc_day_of_millis(F.col("ts")), F.col("is_new")).alias("__first_day"))


def first_visit_day(day: Column, is_new: Column) -> Column:
    """A device's first-visit day from the day and flag of its first log."""
    return day - F.when(is_new == "1", 0).otherwise(1)


def repaired_flag(is_new: Column, day: Column, first_day: Column) -> Column:
    """The new-visitor flag; ``'1'`` holds only on the first-visit day."""
    return F.when((is_new == "1") & (day != first_day), F.lit("0")).otherwise(is_new)


def repair_new_visitor(clean: DataFrame) -> DataFrame:
    """Add ``is_new`` repaired: a ``'1'`` on a day other than the device's first-visit day becomes ``'0'``.

    The per-device first-visit day is joined back with a salted join, since one
    demo device can write a large share of all logs.
    """
    fixed = salted_lookup(clean, first_visit_days(clean), ["mid"], ["partition", "offset"])
    return fixed.withColumn("is_new", repaired_flag(F.col("log.common.is_new"), F.col("day"), F.col("__first_day"))).drop("__first_day")


def repaired_logs(spark: SparkSession, root: str) -> DataFrame:
    """Clean logs with the repaired flag; landed, since the repair reads them twice."""
    return repair_new_visitor(land(clean_logs(spark, root), "clean_logs"))


def behaviour_log_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per record: its route (start, page or dirty) and the repaired flag and sizes of clean logs."""
    rec = log_records(spark, root).select("partition", "offset")
    clean = repaired_logs(spark, root).select(
        "partition", "offset",
        F.when(F.col("log.start").isNotNull(), "start").otherwise("page").alias("route"),
        "mid", "ts", "is_new",
        F.col("log.err").isNotNull().alias("has_error"),
        F.when(F.col("log.displays").isNull(), 0).otherwise(F.size("log.displays")).cast("int").alias("n_displays"),
        F.when(F.col("log.actions").isNull(), 0).otherwise(F.size("log.actions")).cast("int").alias("n_actions"),
    )
    out = rec.join(clean, ["partition", "offset"], "left")
    return out.select("partition", "offset", F.coalesce(F.col("route"), F.lit("dirty")).alias("route"),
                      "mid", "ts", "is_new", "has_error", "n_displays", "n_actions")


def dirty_logs(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: records that are not clean logs, with partition, offset and the raw value."""
    return parse_logs(log_records(spark, root)).where(~F.col("clean")).select("partition", "offset", "value")


def _page_logs(repaired: DataFrame) -> DataFrame:
    return repaired.where(F.col("log.start").isNull())


def page_views(repaired: DataFrame) -> DataFrame:
    """Page-view fact: a flat row per clean page log, arrays removed, flag repaired."""
    p = _page_logs(repaired)
    c = "log.common."
    g = "log.page."
    return p.select(
        "partition", "offset", "mid", F.col(c + "uid").alias("uid"), F.col(c + "ch").alias("ch"),
        F.col(c + "ar").alias("ar"), F.col(c + "vc").alias("vc"), F.col(c + "ba").alias("ba"),
        F.col(c + "md").alias("md"), F.col(c + "os").alias("os"), "is_new",
        F.col(g + "page_id").alias("page_id"), F.col(g + "last_page_id").alias("last_page_id"),
        F.col(g + "item").alias("item"), F.col(g + "item_type").alias("item_type"),
        F.col(g + "during_time").alias("during_time"), "ts")


def page_log_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`page_views`."""
    return page_views(repaired_logs(spark, root))


def page_output(repaired: DataFrame) -> DataFrame:
    """Page output of the split: the page log with ``displays``, ``actions`` and ``err`` removed, ``common`` kept a struct."""
    p = _page_logs(repaired)
    return p.select("partition", "offset", F.col("log.common").withField("is_new", F.col("is_new")).alias("common"),
                    F.col("log.page").alias("page"), "ts")


def start_output(repaired: DataFrame) -> DataFrame:
    """Start output of the split: logs with a ``start`` object, ``err`` removed."""
    p = repaired.where(F.col("log.start").isNotNull())
    return p.select("partition", "offset", F.col("log.common").withField("is_new", F.col("is_new")).alias("common"),
                    F.col("log.start").alias("start"), "ts")


def displays(clean: DataFrame) -> DataFrame:
    """Exposure fact: one row per display element of a page log, with page id and the log's time."""
    p = _page_logs(clean).where(F.col("log.displays").isNotNull())
    e = p.select("partition", "offset", "mid", F.col("log.page.page_id").alias("page_id"), "ts",
                 F.posexplode("log.displays").alias("idx", "el"))
    return e.select("partition", "offset", F.col("idx").cast("int"), "mid", "page_id", "ts",
                    *[F.col("el")[k].alias(k) for k in ("display_type", "item", "item_type", "order", "pos_id")])


def display_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`displays`."""
    return displays(clean_logs(spark, root))


def actions(clean: DataFrame) -> DataFrame:
    """User action fact: one row per action element with the action's own time (not the log's)."""
    p = _page_logs(clean).where(F.col("log.actions").isNotNull())
    e = p.select("partition", "offset", "mid", F.col("log.common.uid").alias("uid"),
                 F.col("log.page.page_id").alias("page_id"), F.posexplode("log.actions").alias("idx", "el"))
    return e.select("partition", "offset", F.col("idx").cast("int"), "mid", "uid", "page_id",
                    F.col("el")["action_id"].alias("action_id"), F.col("el")["item"].alias("item"),
                    F.col("el")["item_type"].alias("item_type"),
                    F.col("el")["ts"].try_cast("bigint").alias("ts"))


def action_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`actions`."""
    return actions(clean_logs(spark, root))


def errors(clean: DataFrame) -> DataFrame:
    """Error fact: a copy of every clean log with ``err``, start or page alike."""
    p = clean.where(F.col("log.err").isNotNull())
    is_start = F.col("log.start").isNotNull()
    return p.select("partition", "offset", "mid", F.when(is_start, "start").otherwise("page").alias("kind"),
                    F.when(~is_start, F.col("log.page.page_id")).alias("page_id"),
                    F.col("log.err.error_code").alias("error_code"), F.col("log.err.msg").alias("msg"), "ts")


def error_log_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`errors`."""
    return errors(clean_logs(spark, root))


# --- page logs, visitors and bounces -------------------------------------------------------

def distinct_page_logs(spark: SparkSession, root: str) -> DataFrame:
    """Page logs with identical record values counted once, landed for the facts that share them."""
    return land(flat_pages(land(clean_logs(spark, root, distinct=True), "distinct_clean_logs")), "distinct_page_logs")


def flat_pages(clean: DataFrame) -> DataFrame:
    """Page logs as flat rows, with the repaired flag and whether the page is an entry page."""
    return _page_logs(repair_new_visitor(clean)).select(
        "partition", "offset", "mid", "ts", "day", "is_new",
        F.col("log.common.uid").alias("uid"), F.col("log.common.ch").alias("ch"),
        F.col("log.common.ar").alias("ar"), F.col("log.common.vc").alias("vc"),
        F.col("log.page.page_id").alias("page_id"), F.col("log.page.last_page_id").alias("last_page_id"),
        F.col("log.page.item").alias("item"), F.col("log.page.item_type").alias("item_type"),
        F.col("log.page.during_time").alias("during_time"),
        F.col("log.page.last_page_id").isNull().alias("is_entry"))


def unique_visitors(pages: DataFrame) -> DataFrame:
    """First entry page per device and UTC day, ties by smallest (partition, offset)."""
    entries = pages.where(F.col("is_entry") & F.col("mid").isNotNull())
    first = first_per_group(entries, ["mid", "day"], ["ts", "partition", "offset"],
                            ["uid", "ch", "ar", "vc", "is_new"])
    return first.withColumn("dt", utc_date_of_millis(F.col("ts")))


VISITOR_COLS = ("mid", "dt", "ts", "partition", "offset", "uid", "ch", "ar", "vc", "is_new")


def unique_visitor_detail(spark: SparkSession, root: str) -> DataFrame:
    """Unique-visitor fact: the first entry page of each device per day."""
    return unique_visitors(distinct_page_logs(spark, root)).select(*VISITOR_COLS)


def bounces(pages: DataFrame, within_ms: int = 10_000) -> DataFrame:
    """Entry pages whose device's next page log is absent, ``within_ms`` or more later, or another entry page."""
    nxt = next_within(pages, ["mid"], "ts", ["partition", "offset"], within_ms, ["is_entry"])
    return nxt.where(F.col("is_entry") & (F.col("next_ts").isNull() | F.col("next_is_entry")))


BOUNCE_COLS = ("partition", "offset", "mid", "ts", "page_id", "ch", "ar", "vc", "is_new")


def bounce_detail(spark: SparkSession, root: str) -> DataFrame:
    """Bounce fact: entry pages not followed by a further page of the visit within 10 seconds."""
    return bounces(distinct_page_logs(spark, root)).select(*BOUNCE_COLS)
