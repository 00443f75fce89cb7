"""UTC time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    sequence,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

# Durations in seconds.
SECOND = 1
BUCKET = 5
MINUTE = 60
HOUR = 3_600
DAY = 86_400

MICROS_PER_SECOND = 1_000_000


def bucket_number(time: Column | str, bucket_seconds: int = BUCKET) -> Column:
    """Return the index of the bucket containing `time`, counted from the Unix epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def bucket_start(bucket_index: Column, bucket_seconds: int = BUCKET) -> Column:
    """Return the inclusive start timestamp of a bucket."""
    return timestamp_seconds(bucket_index.cast("bigint") * bucket_seconds)


def bucket_end(bucket_index: Column, bucket_seconds: int = BUCKET) -> Column:
    """Return the exclusive end timestamp of a bucket."""
    return bucket_start(bucket_index + 1, bucket_seconds)


def last_second_before(end: Column | str) -> Column:
    """Return the last second of the bucket ending at `end`, which falls on that bucket's day."""
    return timestamp_seconds(unix_seconds(end) - SECOND)


def bucket_range(time: Column | str, duration_seconds: int) -> Column:
    """Return the default-size bucket indices spanning a duration, from the bucket of `time`."""
    first_bucket = bucket_number(time)
    return sequence(first_bucket, first_bucket + max(duration_seconds // BUCKET, 1) - 1)


def floor_time(time: Column | str, bucket_seconds: int) -> Column:
    """Round `time` down to a multiple of `bucket_seconds`."""
    return bucket_start(bucket_number(time, bucket_seconds), bucket_seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(bucket_number(time, DAY).cast("int"))


def utc_text(time: Column | str) -> Column:
    """Format `time` in UTC as yyyy-MM-dd HH:mm:ss."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
