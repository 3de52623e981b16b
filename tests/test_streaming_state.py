"""Keyed state with timers, against the batch forms and plain loops."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import data_root
from tidepool.plans import logs, sensors
from tidepool.sources.tables import read_table
from tidepool.streaming import arrivals, bounces, stateful


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expiring_counts_equal_the_batch_form(spark, folder):
    root = f"{data_root()}/{folder}"
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(stateful.expiring_value_counts_streaming(spark, root)) == rows(sensors.expiring_value_counts(spark, root))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lateness_equals_the_batch_form_across_restarts(spark, folder):
    root = f"{data_root()}/{folder}"
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(arrivals.late_data_classify_streaming(spark, root)) == rows(sensors.late_data_classify(spark, root))


LOG = "partition int, offset long, timestamp timestamp, value string"


def page(mid, ts, last=None, number=0):
    """A made-up page log."""
    return json.dumps({"common": {"mid": mid, "is_new": "1"}, "page": {"page_id": f"p{number}", "last_page_id": last}, "ts": ts})


@pytest.mark.parametrize("pieces", [1, 4])
def test_bounces_come_out_once_by_next_page_and_by_timer(spark, tmp_path, pieces):
    at = 1_772_400_000_000
    steps = [("a", 0, None), ("a", 9_999, "p"), ("b", 0, None), ("b", 10_000, "p"), ("c", 0, None), ("c", 5_000, None), ("d", 0, None),
             ("e", 20_000, None), ("e", 26_000, "p"), ("e", 25_000, None), ("a", 0, None), ("f", 2_000_000, "p"), ("g", 1_000, None),
             ("f", 2_000_001, None)]
    rows = [(i % 2, i, dt.datetime(2026, 3, 2, 0, 0, i), page(mid, at + ts, last, 0 if (mid, ts) == ("a", 0) else i))
            for i, (mid, ts, last) in enumerate(steps)]
    got = bounces.run_bounces(spark.createDataFrame(rows, LOG), str(tmp_path), pieces).collect()
    assert sorted((r.mid, r.ts - at, r.is_new) for r in got) == [
        ("b", 0, "1"), ("c", 0, "1"), ("c", 5_000, "1"), ("d", 0, "1"), ("e", 20_000, "1")]
    assert [r.mid for r in bounces.late_pages(spark, str(tmp_path)).collect()] == ["g"]


def test_bounces_equal_the_batch_form_when_no_log_is_late(spark, sf001, tmp_path):
    newest = F.max("ts").over(Window.orderBy("timestamp", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1))
    clean = logs.parse_logs(read_table(spark, sf001, "log_records")).where("clean").withColumn("ts", F.col("log.ts"))
    punctual = clean.withColumn("newest", newest).where("newest is null or ts >= newest - 600000")
    end = punctual.agg(F.max("ts")).first()[0]
    punctual.select("partition", "offset", "timestamp", "value").write.parquet(f"{tmp_path}/log_records.parquet")
    got = bounces.run_bounces(spark.read.parquet(f"{tmp_path}/log_records.parquet"), f"{tmp_path}/run")
    # what the stream has not settled yet lies within the last minutes
    settled = lambda df: sorted(map(repr, df.where(F.col("ts") < end - 700_000).collect()))
    assert settled(got) == settled(logs.bounce_detail(spark, str(tmp_path))) != []
