"""Filter, deduplicate and join posts.

Each row of the post table is one *delivery*. A post can be delivered multiple times, and rows with
the same `post_id` and `received_at` are duplicates.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from earshot.functions.clock import MINUTE, seconds_between, utc_date
from earshot.functions.text import has_line_break
from earshot.operators.joins import materialize_lookup

MONITORED_LANGUAGES = ("en", "es")
DELIVERY_KEY = ["post_id", "received_at"]

# Maximum difference between event time and arrival time, in either direction, for an on-time post.
ON_TIME_SECONDS = 10 * MINUTE


def is_monitored() -> Column:
    """Return whether `lang` is exactly 'en' or 'es'; 'EN' and 'en-gb' do not match."""
    return col("lang").isin(*MONITORED_LANGUAGES)


def filter_monitored(df: DataFrame) -> DataFrame:
    """Keep the English and Spanish rows of any DataFrame with a `lang` column."""
    return df.filter(is_monitored())


def filter_matchable(posts: DataFrame, multiline: bool = False) -> DataFrame:
    """Keep monitored posts eligible for product matching: non-null text, single-line by default."""
    posts_with_text = filter_monitored(posts).filter(col("text").isNotNull())
    return (
        posts_with_text
        if multiline
        else posts_with_text.filter(~has_line_break("text"))
    )


def filter_by_arrival_day(posts: DataFrame, days: Collection[date]) -> DataFrame:
    """Keep posts received on `days`. The plain range predicate enables file skipping."""
    start = datetime.combine(min(days), time.min, UTC)
    end = datetime.combine(max(days), time.min, UTC) + timedelta(days=1)
    in_range = (col("received_at") >= start) & (col("received_at") < end)
    return posts.filter(in_range & utc_date("received_at").isin(list(days)))


def delay_seconds() -> Column:
    """Return the delay from creation to arrival; negative if the sender's clock is ahead."""
    return seconds_between("created_at", "received_at")


def is_on_time() -> Column:
    """Return whether the event time is known and within tolerance of arrival; never null."""
    return coalesce(F.abs(delay_seconds()) <= ON_TIME_SECONDS, lit(False))


def first_deliveries(posts: DataFrame) -> DataFrame:
    """Deduplicate by `post_id`, keeping the earliest received row."""
    value_columns = [name for name in posts.columns if name != "post_id"]
    earliest = min_by(struct(*value_columns), "received_at").alias("earliest")
    return posts.groupBy("post_id").agg(earliest).select("post_id", "earliest.*")


def with_text(deliveries: DataFrame, posts: DataFrame) -> DataFrame:
    """Join `text` back onto distinct `deliveries`, so that upstream steps need not carry it."""
    return (
        posts.select(*DELIVERY_KEY, "text")
        .join(materialize_lookup(deliveries), DELIVERY_KEY)
        .distinct()
    )


def as_mentions(matches: DataFrame) -> DataFrame:
    """Rename the columns of matched posts to fit the mention table schema."""
    return matches.withColumnsRenamed(
        {"created_at": "date", "text": "description", "name": "product_name"}
    )
