"""Facts of the trade, coupon, interaction and user domains from the row-change log.

Every job starts from the Maxwell change log with identical record values
counted once, takes one table's changes, lifts the needed ``data``/``old``
keys into typed columns and, where a code must be named, does an inner
lookup in the ``base_dic`` dictionary (unknown codes drop the row).  The
dictionary is a fixed-size table and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefmt import date_text, format_seconds, parse_utc_seconds
from tidepool.operators.dedup import first_per_group
from tidepool.operators.joins import lookup_join
from tidepool.sources.landing import land, store_by_day
from tidepool.sources.changelog import column_transition, data, old, parse_change_log, select_changes
from tidepool.sources.tables import read_table
from tidepool.sources.topics import read_topic
from tidepool.streaming.storage import new_run_dir

MONEY = "decimal(18,2)"
SHOP = "shop"


ORDER_TABLES = ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon")


def changes(spark: SparkSession, root: str, *tables: str) -> DataFrame:
    """Changes of ``tables`` (all when none is named), identical values once."""
    return parse_change_log(read_topic(spark, root, "db_change_records"), tables)


def landed_changes(spark: SparkSession, root: str, *tables: str) -> DataFrame:
    """The same, written once by table, for jobs in which several branches read them."""
    return land(changes(spark, root, *tables).where(F.col("table").isNotNull()), "changes", "table")


def dictionary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "base_dic")


def _money(c: str) -> Column:
    return data(c).try_cast(MONEY).alias(c)


def _int(c: str) -> Column:
    return data(c).try_cast("int").alias(c)


def _text(*cols: str) -> list[Column]:
    return [data(c).alias(c) for c in cols]


def _named(df: DataFrame, dic: DataFrame, code: Column, name: str) -> DataFrame:
    return lookup_join(df, dic, code, out=name)


# --- cart, coupons, favourites, comments, users -------------------------------------------------

def cart_adds(ch: DataFrame, dic: DataFrame) -> DataFrame:
    """New cart rows, and updates that raise ``sku_num``; the quantity is the increase."""
    cart = select_changes(ch, "cart_info", database=SHOP)
    new_n = data("sku_num").try_cast("bigint")
    old_n = old("sku_num").try_cast("bigint")
    raised = (F.col("type") == "update") & old("sku_num").isNotNull() & (new_n > old_n)
    kept = cart.where((F.col("type") == "insert") | raised)
    qty = F.when(F.col("type") == "insert", new_n).otherwise(new_n - old_n).cast("int")
    named = _named(kept, dic, data("source_type"), "source_type_name")
    return named.select(
        *_text("id", "user_id", "sku_id"), _money("cart_price"), qty.alias("sku_num"),
        *_text("sku_name", "is_checked", "create_time", "operate_time", "is_ordered", "order_time"),
        data("source_type").alias("source_type_id"), "source_type_name", data("source_id").alias("source_id"), "ts")


def cart_add_detail(spark: SparkSession, root: str) -> DataFrame:
    """Cart-add fact."""
    return cart_adds(changes(spark, root, "cart_info"), dictionary(spark, root))


def coupon_claims(ch: DataFrame) -> DataFrame:
    """Coupon claims: inserted ``coupon_use`` rows, dated by claim time."""
    c = select_changes(ch, "coupon_use", ["insert"])
    return c.select(*_text("id", "coupon_id", "user_id"), date_text(data("get_time")).alias("date_id"),
                    data("get_time").alias("get_time"), "ts")


def coupon_claim_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`coupon_claims`."""
    return coupon_claims(changes(spark, root, "coupon_use"))


def coupon_orders(ch: DataFrame) -> DataFrame:
    """Coupons put on an order: status changed from got (1401) to in use (1402)."""
    c = select_changes(ch, "coupon_use").where(column_transition("coupon_status", "1402", "1401"))
    return c.select(*_text("id", "coupon_id", "user_id", "order_id"), date_text(data("using_time")).alias("date_id"),
                    data("using_time").alias("order_time"), "ts")


def coupon_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`coupon_orders`."""
    return coupon_orders(changes(spark, root, "coupon_use"))


def coupon_payments(ch: DataFrame) -> DataFrame:
    """Coupons paid with an order: every update of a coupon that carries a used time."""
    c = select_changes(ch, "coupon_use", ["update"]).where(data("used_time").isNotNull())
    return c.select(*_text("id", "coupon_id", "user_id", "order_id"), date_text(data("used_time")).alias("date_id"),
                    data("used_time").alias("payment_time"), "ts")


def coupon_payment_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`coupon_payments`."""
    return coupon_payments(changes(spark, root, "coupon_use"))


def favorite_adds(ch: DataFrame) -> DataFrame:
    """Favourite adds: inserts, and updates that leave the favourite active."""
    c = select_changes(ch, "favor_info")
    c = c.where((F.col("type") == "insert") | ((F.col("type") == "update") & (data("is_cancel") == "0")))
    return c.select(*_text("id", "user_id", "sku_id"), date_text(data("create_time")).alias("date_id"),
                    data("create_time").alias("create_time"), "ts")


def favorite_add_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`favorite_adds`."""
    return favorite_adds(changes(spark, root, "favor_info"))


def comments(ch: DataFrame, dic: DataFrame) -> DataFrame:
    """Product comments with the appraisal name."""
    c = select_changes(ch, "comment_info", ["insert"])
    named = _named(c, dic, data("appraise"), "appraise_name")
    return named.select(*_text("id", "user_id", "sku_id", "order_id"), date_text(data("create_time")).alias("date_id"),
                        data("create_time").alias("create_time"), data("appraise").alias("appraise_code"),
                        "appraise_name", "ts")


def comment_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`comments`."""
    return comments(changes(spark, root, "comment_info"), dictionary(spark, root))


def registrations(ch: DataFrame) -> DataFrame:
    """Inserted users (bootstrap rows are existing users, not registrations)."""
    c = select_changes(ch, "user_info", ["insert"])
    return c.select(data("id").alias("user_id"), date_text(data("create_time")).alias("date_id"),
                    data("create_time").alias("create_time"), "ts")


def user_register_detail(spark: SparkSession, root: str) -> DataFrame:
    """Registration fact."""
    return registrations(changes(spark, root, "user_info"))


def _window_counts(df: DataFrame, seconds: Column, name: str, size: int = 10) -> DataFrame:
    start = (F.floor(seconds / F.lit(size)) * F.lit(size)).cast("long")
    g = df.where(seconds.isNotNull()).groupBy(start.alias("__s")).agg(F.count(F.lit(1)).alias(name))
    return g.select(format_seconds(F.col("__s")).alias("stt"), format_seconds(F.col("__s") + F.lit(size)).alias("edt"), name)


def register_window(registered: DataFrame) -> DataFrame:
    """Registrations per 10-second window of creation time (UTC)."""
    return _window_counts(registered, parse_utc_seconds(F.col("create_time")), "register_ct")


def user_register_window(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`register_window`."""
    return register_window(user_register_detail(spark, root))


def cart_user_window(adds: DataFrame) -> DataFrame:
    """Users making their first cart add of the day, per 10-second window of the add's time."""
    t = parse_utc_seconds(F.coalesce(F.col("operate_time"), F.col("create_time")))
    timed = adds.select("user_id", t.alias("__t")).withColumn("__day", F.floor(F.col("__t") / 86400))
    firsts = first_per_group(timed, ["user_id", "__day"], ["__t"], [])
    return _window_counts(firsts, F.col("__t"), "cart_add_uu_ct")


def cart_add_user_window(spark: SparkSession, root: str) -> DataFrame:
    """Cart-user summary."""
    return cart_user_window(cart_add_detail(spark, root))


def daily_total(summary: DataFrame, day: str, measure: str = "cart_add_uu_ct") -> DataFrame:
    """Dashboard: the sum of ``measure`` over one ``yyyyMMdd`` day of a stored summary; 0 when none."""
    rows = summary.where(F.col("day") == f"{day[0:4]}-{day[4:6]}-{day[6:8]}")
    return rows.agg(F.coalesce(F.sum(F.col(measure)), F.lit(0)).cast("long").alias("total")).select(
        F.lit(day).alias("day"), "total")


def daily_cart_user_total(spark: SparkSession, root: str, day: str = "20260305") -> DataFrame:
    """Store the cart-user summary by day and total the requested day."""
    summary = store_by_day(cart_add_user_window(spark, root), F.substring("stt", 1, 10),
                           new_run_dir(spark, "cart_add_user_window"))
    return daily_total(summary, day)


# --- orders -------------------------------------------------------------------------------------

DETAIL_COLS = ("id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time", "source_id",
               "split_total_amount", "split_activity_amount", "split_coupon_amount")


def order_wide(ch: DataFrame, dic: DataFrame) -> DataFrame:
    """Every order-detail change joined with every change of its order, activity, coupon and source type.

    Inner join on order id, then left joins on detail id (several matches
    multiply rows), then the source-type lookup.  Only final join rows are
    produced; no null-padded intermediate rows.  Also keeps the detail
    change's ``ts`` as ``detail_ts`` for time-bounded joins downstream.
    """
    shop = ch.where(F.col("database") == SHOP)
    detail = select_changes(shop, "order_detail").select(
        data("id").alias("id"), data("order_id").alias("order_id"), data("sku_id").alias("sku_id"),
        data("sku_name").alias("sku_name"), _money("order_price"), _int("sku_num"),
        data("create_time").alias("create_time"), data("source_id").alias("source_id"),
        data("source_type").alias("source_type_id"),
        _money("split_total_amount"), _money("split_activity_amount"), _money("split_coupon_amount"),
        F.col("ts").alias("detail_ts"))
    info = select_changes(shop, "order_info").select(
        data("id").alias("__oid"), data("user_id").alias("user_id"), data("province_id").alias("province_id"),
        data("order_status").alias("order_status"), data("operate_time").alias("operate_time"),
        "type", "old", F.col("ts").alias("order_ts"), F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"))
    activity = select_changes(shop, "order_detail_activity").select(
        data("order_detail_id").alias("__did"), data("activity_id").alias("activity_id"),
        data("activity_rule_id").alias("activity_rule_id"))
    coupon = select_changes(shop, "order_detail_coupon").select(
        data("order_detail_id").alias("__cid"), data("coupon_id").alias("coupon_id"))
    j = detail.join(info, F.col("order_id") == F.col("__oid"), "inner").drop("__oid")
    j = lookup_join(j, dic, F.col("source_type_id"), out="source_type_name")
    j = j.join(activity, F.col("id") == F.col("__did"), "left").drop("__did")
    j = j.join(coupon, F.col("id") == F.col("__cid"), "left").drop("__cid")
    return (j.withColumn("date_id", date_text(F.col("create_time")))
             .withColumn("operate_date_id", date_text(F.col("operate_time"))))


WIDE_COLS = ("id", "order_id", "user_id", "order_status", "sku_id", "sku_name", "order_price", "province_id",
             "activity_id", "activity_rule_id", "coupon_id", "date_id", "create_time", "operate_date_id",
             "operate_time", "source_id", "source_type_id", "source_type_name", "sku_num",
             "split_activity_amount", "split_coupon_amount", "split_total_amount", "type", "old")

FACT_COLS = ("id", "order_id", "user_id", "sku_id", "sku_name", "order_price", "province_id", "activity_id",
             "activity_rule_id", "coupon_id", "source_id", "source_type_id", "source_type_name", "sku_num",
             "split_activity_amount", "split_coupon_amount", "create_time", "split_total_amount")


def order_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Wide order table."""
    return order_wide(landed_changes(spark, root, *ORDER_TABLES), dictionary(spark, root)).select(*WIDE_COLS)


def order_details(wide: DataFrame) -> DataFrame:
    """Order-detail fact rows: wide rows of the order's insert, plus the detail change time."""
    return wide.where(F.col("type") == "insert")


def order_detail_fact(spark: SparkSession, root: str) -> DataFrame:
    """Order-detail fact: one row per ordered line at order creation."""
    return order_details(order_wide(landed_changes(spark, root, *ORDER_TABLES), dictionary(spark, root))).select(*FACT_COLS)


def order_cancels(ch: DataFrame, dic: DataFrame) -> DataFrame:
    """Order lines of orders whose status changed to cancelled (1003)."""
    wide = order_wide(ch, dic)
    c = wide.where((F.col("type") == "update") & F.col("old")["order_status"].isNotNull()
                   & (F.col("order_status") == "1003"))
    cols = [c_ for c_ in FACT_COLS if c_ not in ("create_time", "split_total_amount")]
    return c.select(*cols, F.col("operate_time").alias("cancel_time"), "split_total_amount")


def order_cancel_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`order_cancels`."""
    return order_cancels(landed_changes(spark, root, *ORDER_TABLES), dictionary(spark, root))


def payments(ch: DataFrame, details: DataFrame, dic: DataFrame, within: int = 905) -> DataFrame:
    """Successful payments joined to the order's detail rows paid within ``within`` seconds, one row per detail.

    The latest payment change per detail wins (by ts, partition, offset);
    among its activity and coupon rows the smallest activity then coupon id.
    """
    pay = select_changes(ch, "payment_info", ["update"]).where(data("payment_status") == "1602").select(
        data("order_id").alias("__poid"), data("payment_type").alias("payment_type_code"),
        data("callback_time").alias("callback_time"), F.col("ts").alias("pay_ts"),
        F.col("partition").alias("pay_partition"), F.col("offset").alias("pay_offset"))
    j = details.join(pay, (F.col("order_id") == F.col("__poid"))
                     & (F.col("pay_ts") - F.col("detail_ts") >= 0) & (F.col("pay_ts") - F.col("detail_ts") <= within),
                     "inner")
    j = lookup_join(j, dic, F.col("payment_type_code"), out="payment_type_name")
    keep = ["order_id", "user_id", "sku_id", "sku_name", "order_price", "province_id", "activity_id",
            "activity_rule_id", "coupon_id", "payment_type_code", "payment_type_name", "callback_time", "source_id",
            "source_type_id", "source_type_name", "sku_num", "split_activity_amount", "split_coupon_amount",
            "split_total_amount"]
    j = j.withColumn("order_detail_id", F.col("id"))
    pick = first_per_group(
        j.withColumn("__nts", -F.col("pay_ts")).withColumn("__np", -F.col("pay_partition"))
         .withColumn("__no", -F.col("pay_offset")),
        ["order_detail_id"], ["__nts", "__np", "__no", "activity_id", "coupon_id"],
        [c for c in keep if c not in ("activity_id", "coupon_id")])
    return pick.select("order_detail_id", *[c for c in keep if c != "split_total_amount"],
                       F.col("split_total_amount").alias("split_payment_amount"))


def payment_success_detail(spark: SparkSession, root: str) -> DataFrame:
    """Paid order lines, upserted by detail id."""
    ch = landed_changes(spark, root, *ORDER_TABLES, "payment_info")
    dic = dictionary(spark, root)
    return payments(ch, order_details(order_wide(ch, dic)), dic)


def order_refunds(ch: DataFrame, dic: DataFrame) -> DataFrame:
    """Refund requests joined to the order change that marked them (status 1005)."""
    refunds = select_changes(ch, "order_refund_info", ["insert"])
    orders = select_changes(ch, "order_info").where(column_transition("order_status", "1005")).select(
        data("id").alias("__oid"), data("province_id").alias("province_id"))
    j = refunds.join(orders, data("order_id") == F.col("__oid"), "inner")
    j = lookup_join(j, dic, data("refund_type"), out="refund_type_name")
    j = lookup_join(j, dic, data("refund_reason_type"), out="refund_reason_type_name")
    return j.select(
        *_text("id", "user_id", "order_id", "sku_id"), "province_id", date_text(data("create_time")).alias("date_id"),
        data("create_time").alias("create_time"), data("refund_type").alias("refund_type_code"), "refund_type_name",
        data("refund_reason_type").alias("refund_reason_type_code"), "refund_reason_type_name",
        data("refund_reason_txt").alias("refund_reason_txt"), _int("refund_num"), _money("refund_amount"), "ts")


def order_refund_detail(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`order_refunds`."""
    return order_refunds(landed_changes(spark, root, "order_refund_info", "order_info"), dictionary(spark, root))


def refund_payments(ch: DataFrame, dic: DataFrame) -> DataFrame:
    """Completed refund payments (0702) joined to the refunded order change (1006) and the refund request."""
    rp = select_changes(ch, "refund_payment").where(data("refund_status") == "0702")
    orders = select_changes(ch, "order_info").where(column_transition("order_status", "1006")).select(
        data("id").alias("__oid"), data("user_id").alias("user_id"), data("province_id").alias("province_id"))
    refunds = select_changes(ch, "order_refund_info").select(
        data("order_id").alias("__roid"), data("sku_id").alias("__rsku"), data("refund_num").try_cast("int").alias("refund_num"))
    j = rp.join(orders, data("order_id") == F.col("__oid"), "inner")
    j = j.join(refunds, (data("order_id") == F.col("__roid")) & (data("sku_id") == F.col("__rsku")), "inner")
    j = lookup_join(j, dic, data("payment_type"), out="payment_type_name")
    return j.select(*_text("id"), "user_id", data("order_id").alias("order_id"), data("sku_id").alias("sku_id"),
                    "province_id", data("payment_type").alias("payment_type_code"), "payment_type_name",
                    date_text(data("callback_time")).alias("date_id"), data("callback_time").alias("callback_time"),
                    "refund_num", data("total_amount").try_cast(MONEY).alias("refund_amount"), "ts")


def refund_payment_success(spark: SparkSession, root: str) -> DataFrame:
    """Job of :func:`refund_payments`."""
    return refund_payments(landed_changes(spark, root, "refund_payment", "order_info", "order_refund_info"), dictionary(spark, root))
