"""The stored warehouse tables hold exactly the rows of their jobs, and a day is read alone."""

from tidepool.catalog import JOBS
from tidepool.plans.warehouse import load_warehouse, warehouse_daily_load


def test_stored_tables_equal_their_jobs(spark, sf001, tmp_path):
    stored = load_warehouse(spark, sf001, str(tmp_path / "warehouse"))
    report = {(r.table_name, r.dt): r.row_count for r in warehouse_daily_load(spark, sf001).collect()}
    assert report == {(name, r.day): r["count"] for name, t in stored.items() for r in t.groupBy("day").count().collect()}
    for name in ("unique_visitor_detail", "coupon_claim_detail", "user_register_window", "payment_success_detail"):
        job = JOBS[name](spark, sf001)
        assert sorted(map(repr, job.collect())) == sorted(map(repr, stored[name].select(job.columns).collect()))


def test_one_day_reads_one_partition(spark, sf001, tmp_path):
    from tidepool.plans.warehouse import store_by_day
    # Made-up windows of two days, and one without a time.
    rows = spark.createDataFrame([("2026-03-04 00:00:00", 1), ("2026-03-05 00:00:00", 2), (None, 3)], "stt string, n int")
    table = store_by_day(rows, rows.stt.substr(1, 10), str(tmp_path / "windows"))
    day = table.where("day = '2026-03-05'")
    assert [r.n for r in day.collect()] == [2]
    assert "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().toString()
    assert [r.n for r in table.where("day is null").collect()] == [3]
