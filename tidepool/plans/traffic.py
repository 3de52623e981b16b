"""Traffic summaries per 10-second event-time window, and the dashboard queries over them.

All windows are tumbling, aligned to the epoch, over the log's ``ts``;
``stt`` and ``edt`` are the bounds as ``yyyy-MM-dd HH:mm:ss`` in UTC.  Late
records count like any other in batch; the streaming forms use a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.keywords import split_keywords
from tidepool.functions.timefmt import format_seconds, time_of_millis
from tidepool.operators.dedup import first_per_group
from tidepool.plans.logs import bounces, distinct_page_logs, unique_visitors
from tidepool.sources.landing import store_by_day
from tidepool.streaming.storage import new_run_dir

WINDOW = "10 seconds"


def _window(ts_ms: Column) -> Column:
    return F.window(time_of_millis(ts_ms), WINDOW)


def _bounds(w: str = "w") -> list[Column]:
    return [format_seconds(F.unix_seconds(F.col(f"{w}.start"))).alias("stt"),
            format_seconds(F.unix_seconds(F.col(f"{w}.end"))).alias("edt")]


def keyword_window(pages: DataFrame) -> DataFrame:
    """Search keyword occurrences per window, from pages that follow a search with keyword text."""
    searched = pages.where((F.col("last_page_id") == "search") & (F.col("item_type") == "keyword")
                           & F.col("item").isNotNull())
    words = split_keywords(searched, "item")
    g = words.groupBy(_window(F.col("ts")).alias("w"), "keyword").agg(F.count(F.lit(1)).alias("keyword_count"))
    return g.select(*_bounds(), F.lit("search").alias("source"), "keyword", "keyword_count")


def keyword_page_view_window(spark: SparkSession, root: str) -> DataFrame:
    """Keyword summary over the log topic."""
    return keyword_window(distinct_page_logs(spark, root))


def channel_window(pages: DataFrame, within_ms: int = 10_000) -> DataFrame:
    """Visitors, sessions, page views, dwell time and bounces per window and (vc, ch, ar, is_new).

    The three inputs are measure rows of one union (0/1 per measure), so a
    single aggregation with map-side combining produces all five measures.
    """
    keys = ["vc", "ch", "ar", "is_new"]
    zero = F.lit(0).cast("long")
    pv = pages.select("ts", *keys, zero.alias("uv"), F.col("is_entry").cast("long").alias("sv"),
                      F.lit(1).cast("long").alias("pv"), F.coalesce(F.col("during_time"), zero).alias("dur"),
                      zero.alias("uj"))
    uv = unique_visitors(pages).select("ts", *keys, F.lit(1).cast("long").alias("uv"), zero.alias("sv"),
                                       zero.alias("pv"), zero.alias("dur"), zero.alias("uj"))
    uj = bounces(pages, within_ms).select("ts", *keys, zero.alias("uv"), zero.alias("sv"), zero.alias("pv"),
                                          zero.alias("dur"), F.lit(1).cast("long").alias("uj"))
    rows = pv.unionByName(uv).unionByName(uj)
    g = rows.groupBy(_window(F.col("ts")).alias("w"), *keys).agg(
        F.sum("uv").alias("uv_ct"), F.sum("sv").alias("sv_ct"), F.sum("pv").alias("pv_ct"),
        F.sum("dur").alias("dur_sum"), F.sum("uj").alias("uj_ct"))
    return g.where(F.col("pv_ct") >= 1).select(*_bounds(), *keys, "uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct")


def channel_page_view_window(spark: SparkSession, root: str) -> DataFrame:
    """Traffic summary by app version, channel, area and new flag."""
    return channel_window(distinct_page_logs(spark, root))


def page_visitor_window(pages: DataFrame) -> DataFrame:
    """Devices making their first visit of the day to ``home`` and to ``good_detail``, counted separately."""
    firsts = first_per_group(pages.where(F.col("page_id").isin("home", "good_detail")),
                             ["mid", "day", "page_id"], ["ts", "partition", "offset"], [])
    g = firsts.groupBy(_window(F.col("ts")).alias("w")).agg(
        F.sum(F.when(F.col("page_id") == "home", 1).otherwise(0)).cast("long").alias("home_uv_ct"),
        F.sum(F.when(F.col("page_id") == "good_detail", 1).otherwise(0)).cast("long").alias("good_detail_uv_ct"))
    return g.where((F.col("home_uv_ct") > 0) | (F.col("good_detail_uv_ct") > 0)).select(
        *_bounds(), "home_uv_ct", "good_detail_uv_ct")


def home_detail_visitor_window(spark: SparkSession, root: str) -> DataFrame:
    """Home and product-detail first visits per window."""
    return page_visitor_window(distinct_page_logs(spark, root))


def login_window(pages: DataFrame, gap_days: int = 8) -> DataFrame:
    """Daily unique logged-in users, and those whose previous login day is ``gap_days`` or more earlier.

    The first login per user and day comes from a hash aggregate; the
    previous login day is a ``lag`` per user over at most one row per day.
    """
    logins = pages.where(F.col("uid").isNotNull()
                         & (F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")))
    daily = first_per_group(logins, ["uid", "day"], ["ts", "partition", "offset"], [])
    prev = F.lag("day").over(Window.partitionBy("uid").orderBy("day"))
    daily = daily.withColumn("__back", F.when((F.col("day") - prev) >= gap_days, 1).otherwise(0))
    g = daily.groupBy(_window(F.col("ts")).alias("w")).agg(
        F.sum("__back").cast("long").alias("back_ct"), F.count(F.lit(1)).alias("uu_ct"))
    return g.where(F.col("uu_ct") >= 1).select(*_bounds(), "back_ct", "uu_ct")


def user_login_window(spark: SparkSession, root: str) -> DataFrame:
    """Login summary per window."""
    return login_window(distinct_page_logs(spark, root))


def visitors_of_day(summary: DataFrame, day: str) -> DataFrame:
    """Dashboard: unique visitors and bounces per channel of one ``yyyyMMdd`` day of the stored channel summary."""
    s = summary.where(F.col("day") == f"{day[0:4]}-{day[4:6]}-{day[6:8]}")
    return s.groupBy("ch").agg(F.sum("uv_ct").alias("uv_ct"), F.sum("uj_ct").alias("uj_ct"))


def visitors_by_channel(spark: SparkSession, root: str, day: str = "20260305") -> DataFrame:
    """Store the channel summary by day and read the requested day."""
    summary = store_by_day(channel_page_view_window(spark, root), F.substring("stt", 1, 10),
                           new_run_dir(spark, "channel_page_view_window"))
    return visitors_of_day(summary, day)


def daily_channels(summary: DataFrame) -> DataFrame:
    """Traffic report per day and channel from the stored channel summary."""
    return summary.groupBy(F.col("day").alias("dt"), "ch").agg(
        *[F.sum(c).alias(c) for c in ("uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct")])


def catalogue_words(spark: SparkSession, root: str) -> DataFrame:
    """A segmentation dictionary derived from the shop catalogue: the Han runs of SKU, SPU, brand and category names."""
    from tidepool.functions.keywords import HAN_PATTERN
    from tidepool.plans.trade import SHOP, changes

    names = changes(spark, root, "sku_info", "spu_info", "base_category1", "base_category2", "base_category3",
                    "base_trademark").where(F.col("database") == SHOP)
    text = F.coalesce(F.col("data")["sku_name"], F.col("data")["spu_name"], F.col("data")["name"], F.col("data")["tm_name"])
    runs = F.regexp_extract_all(text, F.lit(f"{HAN_PATTERN}+"), F.lit(0))
    return names.select(F.explode(runs).alias("word")).distinct()


def keyword_segmentation_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Keyword summary with dictionary segmentation: Han search runs are cut into every catalogue word they contain."""
    from tidepool.functions.keywords import split_keywords_with_dictionary

    pages = distinct_page_logs(spark, root)
    searched = pages.where((F.col("last_page_id") == "search") & (F.col("item_type") == "keyword")
                           & F.col("item").isNotNull()).select("ts", "item")
    words = split_keywords_with_dictionary(searched, "item", catalogue_words(spark, root))
    g = words.groupBy(_window(F.col("ts")).alias("w"), "keyword").agg(F.count(F.lit(1)).alias("keyword_count"))
    return g.select(*_bounds(), F.lit("search").alias("source"), "keyword", "keyword_count")
