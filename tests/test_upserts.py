"""Upsert logs: the latest record of a key counts, whatever order they come in."""

import json

import pytest
from pyspark.sql import functions as F
from tidepool.plans import trade
from tidepool.statements import statement
from tidepool.streaming import upserts


def test_one_row_per_paid_order_line_until_it_is_deleted(spark, sf001, tmp_path):
    paid = trade.payment_success_detail(spark, sf001).select("order_detail_id", "order_id", "split_payment_amount").distinct()
    rows = paid.withColumns({"ts": F.lit(5).cast("long"), "partition": F.lit(0), "offset": F.lit(1).cast("long"),
                             "source": F.sha2("order_detail_id", 256), "deleted": F.lit(False)})
    upserts.write_upserts(rows, ["order_detail_id"], 0, str(tmp_path))
    one = rows.orderBy("order_detail_id").limit(1)
    gone = one.withColumns({"ts": F.lit(7).cast("long"), "source": F.lit("gone"), "deleted": F.lit(True)})
    upserts.write_upserts(gone, ["order_detail_id"], 1, str(tmp_path))
    older = one.withColumns({"ts": F.lit(6).cast("long"), "source": F.lit("older")})
    upserts.write_upserts(older, ["order_detail_id"], 2, str(tmp_path))
    got = upserts.read_upserts(spark, str(tmp_path), "order_detail_id string, order_id string").drop("last_ts")
    expected = rows.select("order_detail_id", "order_id").subtract(one.select("order_detail_id", "order_id"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) != []
