"""Sessions and alarm spells of a stream; the readings here are made up for the tests."""

import datetime as dt

import pytest

from oracle import compare, data_root
from tidepool.plans import sensors
from tidepool.sources.tables import read_table
from tidepool.statements import statement
from tidepool.streaming import arrivals, sessions

FEED = "seq long, stream string, line string, arrival_ts timestamp"
NOW = dt.datetime(2026, 3, 2)


def deliver(spark, lines, folder, start, pieces):
    """Deliver (stream, line) pairs in order; the stream restarts after each piece."""
    feed = spark.createDataFrame([(i, stream, line, NOW) for i, (stream, line) in enumerate(lines)], FEED)
    arrivals.replay(feed, "seq", f"{folder}/feed", lambda s: start(s, f"{folder}/out", f"{folder}/checkpoint"), pieces)
    return f"{folder}/out"


@pytest.mark.parametrize("job", ["session_window_count", "dynamic_session_window"])
def test_sessions_equal_the_batch_form(spark, sf001, job):
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(getattr(sessions, f"{job}_streaming")(spark, sf001)) == rows(getattr(sensors, job)(spark, sf001)) != []


@pytest.mark.parametrize("pieces", [2, 5])
def test_spells_do_not_depend_on_the_batches(spark, tmp_path, pieces):
    for folder in ("sf0.001", "odd"):
        root, run = f"{data_root()}/{folder}", f"{tmp_path}/{folder}"
        arrivals.replay(read_table(spark, root, "sensor_feed"), "seq", f"{run}/feed",
                        lambda s: sessions.start_alarms(s, f"{run}/out", f"{run}/checkpoint"), pieces)
        compare(sessions.alarm_spells(spark, f"{run}/out"), root, statement("sensor_alarm_streaming"))
