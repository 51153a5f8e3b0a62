"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `timestamp_diff` and `unix_micros` first convert these timestamps to the
session time zone, which shifts times that fall in a daylight-saving gap. These expressions use
interval arithmetic instead, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName, as_column

# A year 1 origin keeps offsets non-negative, so integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

MICROS_PER_SECOND = 1_000_000


def interval(duration: str) -> Column:
    """Build an interval literal, such as `interval("30 minutes")`."""
    return F.expr(f"INTERVAL {duration}")


def time_bucket(timestamp: ColumnOrName, duration: str) -> Column:
    """Return the index of the clock-aligned bucket of size `duration` containing the timestamp."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_ORIGIN), interval(duration)
    )


def bucket_start(bucket: ColumnOrName, duration: str) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return F.expr(_ORIGIN) + as_column(bucket) * interval(duration)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return time_bucket(timestamp, "1 microsecond")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` after truncating both to seconds, so 0.9 s to 1.1 s is one second."""
    return time_bucket(end, "1 second") - time_bucket(start, "1 second")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(timestamp), "week")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")
