"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's `width`-long bucket. Bucket 0 starts at the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(duration_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_micros(bucket_index.cast("long") * duration_micros(width))


def floor_timestamp(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket, such as the UTC minute, hour or day."""
    return time_bucket_start(slot(timestamp, width), width)


def date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + duration_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_micros(duration)} microseconds"
