"""Heartbeats that advance stream time when no posts arrive.

A job can only close a bucket, window or session once a later row arrives. Its input may therefore
contain *heartbeats* alongside posts: rows with only `received_at` set, which indicate that the
feed has been consumed up to that time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds


def is_heartbeat() -> Column:
    """Return whether a row in a post stream is a heartbeat."""
    return col("post_id").isNull()


def add_wall_clock_heartbeats(posts: DataFrame, landing_seconds: int) -> DataFrame:
    """Add one heartbeat per second to a live stream, so buckets close even during an outage.

    Heartbeats lag the wall clock by `landing_seconds`, the maximum expected delay between a post
    being received and appearing in the stream.
    """
    rate_stream = posts.sparkSession.readStream.load(format="rate", numPartitions=1)
    heartbeat_time = timestamp_seconds(unix_seconds("timestamp") - landing_seconds)
    heartbeats = rate_stream.select(heartbeat_time.alias("received_at"))
    return posts.unionByName(heartbeats, allowMissingColumns=True)
