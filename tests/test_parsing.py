"""Rows chosen for the edges of log parsing, keyword cutting, time text and topic records."""

import pytest
from pyspark.sql import functions as F

from tidepool.functions.keywords import split_keywords_with_dictionary
from tidepool.functions.timefmt import format_seconds
from tidepool.plans.logs import parse_logs

LOGS = [
    ('{"common":{"mid":"a"},"page":{"during_time":1.5,"page_id":"home"},"ts":7}', True),
    ('{"common":{"mid":"a"},"displays":[1],"ts":7}', True),
    ('{"common":{"mid":"a"},"err":{"error_code":"x"},"ts":7}', True),
    ("{'common':{'mid':'a'}}", False),
    ('{"common":{"mid":"a"}} tail', False),
    ('{"common":{"mid":"a"}},{"common":{"mid":"b"}}', False),
    ('{"common":{"mid":"a"}}] tail', False), ('{"common":{"mid":"a"}}} tail', False), ('{"common":"{\\"mid\\":1}"}', False),
    ('{"common":"a"}', False), ('{"common":null}', False), ("{}", False), ("[]", False), ("", False), (None, False),
]


def test_one_bad_field_does_not_make_a_log_dirty(spark):
    got = parse_logs(spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LOGS)], "i int, value string")).orderBy("i").collect()
    assert [r.clean for r in got] == [clean for _, clean in LOGS]
    assert got[0].log.page.page_id == "home" and got[0].log.ts == 7 and got[0].log.common.mid == "a"


def test_only_objects_are_starts_and_errors(spark):
    values = ['{"common":{},"start":[],"err":"{}"}', '{"common":{},"start":{},"err":{}}']
    got = parse_logs(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [(r.log.start is None, r.log.err is None) for r in got] == [(True, True), (False, False)]


@pytest.mark.parametrize("text, expected", [
    ("İstanbul 二〇二六", ["i̇stanbul", "二", "二六"]),
    ("买abcdefghij手机壳", ["abcdefghij", "买", "壳", "手机"]),
    ("一二三四五六七八九十百", ["一二三四五六七八九十", "百"]),
    ("没有", ["没有"]), ("", []), (None, []),
])
def test_no_text_is_lost_around_dictionary_words(spark, text, expected):
    words = spark.createDataFrame([("手机",), ("一二三四五六七八九十",)], "word string")
    got = split_keywords_with_dictionary(spark.createDataFrame([(text,)], "t string"), "t", words)
    assert sorted(r.keyword for r in got.collect()) == sorted(expected)


def test_time_text_ignores_summer_time_of_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(format_seconds(F.lit(1772937000)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == "2026-03-08 02:30:00"


def test_changes_keep_number_spelling(spark):
    from tidepool.sources.changelog import parse_change_log
    # Made-up changes; a text with escaped quotes and digits must stay as it is.
    value = ('{"database":"d","table":"t","type":"insert","ts":17,"data":'
             '{"id":-3,"a":10.50,"b":12345678.90,"c":1E+5,"d":"x\\"7, 8","e":null,"f":true}}')
    rows = [(0, 1, value), (0, 2, value), (0, 3, value.replace('"t"', '"u"')), (0, 4, "{"), (0, 5, None)]
    records = spark.createDataFrame(rows, "partition int, offset long, value string")
    row, = parse_change_log(records, ["t"]).collect()
    assert (row.offset, row.ts) == (1, 17)
    assert row.data == {"id": "-3", "a": "10.50", "b": "12345678.90", "c": "1E+5", "d": 'x"7, 8', "e": None, "f": "true"}


def test_times_beyond_timestamps_are_set_aside(spark, tmp_path):
    from tidepool.plans import sensors
    rows = [(i, "sensor", line) for i, line in enumerate(["s1,9223372036854775807,1", "s1,-9223372036854775808,1", "s1,100,1"])]
    feed = spark.createDataFrame(rows, "seq long, stream string, line string").withColumn("arrival_ts", F.timestamp_seconds(F.lit(0)))
    feed.write.parquet(f"{tmp_path}/sensor_feed.parquet")
    assert sensors.running_count(spark, str(tmp_path)).count() == 3
    for job in (sensors.tumbling_window_count, sensors.session_window_count, sensors.keyed_timers, sensors.late_data_classify,
                sensors.gapped_window_count, sensors.window_top_n):
        assert job(spark, str(tmp_path)).count() >= 1 or job is sensors.gapped_window_count
