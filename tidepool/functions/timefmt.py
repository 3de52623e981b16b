"""Time helpers that do not depend on the session time zone.

Logs carry epoch milliseconds, sensors and clicks epoch seconds, and change
rows carry ``yyyy-MM-dd HH:mm:ss`` strings that are read as UTC.  Formatting
goes through ``timestamp_ntz`` values, which Spark prints without any zone
shift, so the results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
DAY_MS = 86_400_000
DAY_S = 86_400


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_from_seconds(seconds: Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of an epoch-seconds column."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def ntz_from_millis(millis: Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of an epoch-milliseconds column."""
    return F.timestamp_add("MILLISECOND", millis, _epoch_ntz())


def _zone_free(time: Column, fmt: str) -> Column:
    """Text of a ``timestamp_ntz``.

    ``date_format`` goes through the session's time zone and moves times that
    summer time skips there; a cast does not.
    """
    if fmt in (DATETIME_FORMAT, DATE_FORMAT):
        return F.substring(time.cast("string"), 1, len(fmt))
    return F.date_format(time, fmt)


def format_seconds(seconds: Column, fmt: str = DATETIME_FORMAT) -> Column:
    """Epoch seconds rendered as UTC text, ``yyyy-MM-dd HH:mm:ss`` by default."""
    return _zone_free(ntz_from_seconds(seconds), fmt)


def format_millis(millis: Column, fmt: str = DATETIME_FORMAT) -> Column:
    """Epoch milliseconds rendered as UTC text."""
    return _zone_free(ntz_from_millis(millis), fmt)


def utc_day_of_millis(millis: Column) -> Column:
    """Whole days since the epoch (UTC) of an epoch-milliseconds column."""
    return F.floor(millis / F.lit(DAY_MS)).cast("long")


def utc_date_of_millis(millis: Column) -> Column:
    """UTC calendar date text ``yyyy-MM-dd`` of epoch milliseconds."""
    return format_millis(millis, DATE_FORMAT)


def parse_utc_seconds(text: Column, fmt: str = DATETIME_FORMAT) -> Column:
    """Epoch seconds of a zone-less date-time string read as UTC; null if it does not parse."""
    stamped = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.unix_seconds(stamped)


def date_text(text: Column, fmt: str = DATETIME_FORMAT) -> Column:
    """``yyyy-MM-dd`` of a zone-less date-time string, null if it does not parse."""
    return format_seconds(parse_utc_seconds(text, fmt), DATE_FORMAT)


def window_text(start_seconds: Column) -> Column:
    """Window bound as ``yyyy-MM-dd HH:mm:ss`` text, from epoch seconds."""
    return format_seconds(start_seconds)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as an absolute ``timestamp`` instant."""
    return F.timestamp_seconds(seconds)


def with_processing_time(df, now=None, out: str = "proc_ts"):
    """Stamp rows with processing time: ``current_timestamp()`` (constant within a query or micro-batch), or ``now``."""
    return df.withColumn(out, F.current_timestamp() if now is None else F.lit(now).cast("timestamp"))


def fits_timestamp(seconds: Column) -> Column:
    """Whether a timestamp can hold a number of epoch seconds, with room for the bounds of a window around it."""
    return F.abs(F.coalesce(seconds.try_cast("double"), F.lit(float("inf")))) < 9e12


def time_of_millis(millis: Column) -> Column:
    """The timestamp of epoch milliseconds; null where no timestamp can hold them."""
    return F.when(fits_timestamp(millis / 1000), F.timestamp_millis(millis))
