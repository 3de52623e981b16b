"""The daily load: every fact and summary stored as a table partitioned by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefmt import date_text, format_seconds, utc_date_of_millis
from tidepool.plans import logs, trade, traffic
from tidepool.plans.dimensions import catalogue_rows, refund_window
from tidepool.sources.landing import land, store_by_day
from tidepool.streaming.storage import new_run_dir


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, Column]]:
    """Every table by name, with the UTC day (``yyyy-MM-dd``) of its rows.

    The logs, the page logs and the changes are each landed once and shared.
    """
    clean = land(logs.clean_logs(spark, root), "clean_logs")
    pages = logs.distinct_page_logs(spark, root)
    ch, dic = trade.landed_changes(spark, root), trade.dictionary(spark, root)
    details = trade.order_details(trade.order_wide(ch, dic))
    carts, refunds = trade.cart_adds(ch, dic), trade.order_refunds(ch, dic)
    window_day = F.substring("stt", 1, 10)
    log_day, date = utc_date_of_millis(F.col("ts")), F.col("date_id")
    return {
        "page_log_detail": (logs.page_views(logs.repair_new_visitor(clean)), log_day),
        "display_detail": (logs.displays(clean), log_day),
        "action_detail": (logs.actions(clean), log_day),
        "error_log_detail": (logs.errors(clean), log_day),
        "unique_visitor_detail": (logs.unique_visitors(pages).select(*logs.VISITOR_COLS), log_day),
        "bounce_detail": (logs.bounces(pages).select(*logs.BOUNCE_COLS), log_day),
        "keyword_page_view_window": (traffic.keyword_window(pages), window_day),
        "channel_page_view_window": (traffic.channel_window(pages), window_day),
        "home_detail_visitor_window": (traffic.page_visitor_window(pages), window_day),
        "user_login_window": (traffic.login_window(pages), window_day),
        "user_register_window": (trade.register_window(trade.registrations(ch)), window_day),
        "cart_add_user_window": (trade.cart_user_window(carts), window_day),
        "trademark_category_refund_window": (refund_window(refunds, catalogue_rows(ch)), window_day),
        "cart_add_detail": (carts, format_seconds(F.col("ts"), "yyyy-MM-dd")),
        "coupon_claim_detail": (trade.coupon_claims(ch), date),
        "coupon_order_detail": (trade.coupon_orders(ch), date),
        "coupon_payment_detail": (trade.coupon_payments(ch), date),
        "favorite_add_detail": (trade.favorite_adds(ch), date),
        "comment_detail": (trade.comments(ch, dic), date),
        "user_register_detail": (trade.registrations(ch), date),
        "order_refund_detail": (refunds, date),
        "refund_payment_success": (trade.refund_payments(ch, dic), date),
        "order_detail_fact": (details.select(*trade.FACT_COLS), date_text(F.col("create_time"))),
        "order_cancel_detail": (trade.order_cancels(ch, dic), date_text(F.col("cancel_time"))),
        "payment_success_detail": (trade.payments(ch, details, dic), date_text(F.col("callback_time"))),
    }


def load_warehouse(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Store every table as ``target/<name>``; ``target`` is new, so readers of an earlier load keep theirs."""
    return {name: store_by_day(df, day, f"{target}/{name}") for name, (df, day) in warehouse_tables(spark, root).items()}


def warehouse_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse and report the rows of each stored table and day."""
    stored = load_warehouse(spark, root, new_run_dir(spark, "warehouse"))
    counts = [t.groupBy(F.lit(name).alias("table_name"), F.col("day").alias("dt")).agg(F.count(F.lit(1)).alias("row_count"))
              for name, t in stored.items()]
    return reduce(DataFrame.unionByName, counts)
