"""Streaming state that persists running totals between micro-batches.

A bucket is *closed* once no later post can fall into it. Rates are computed only for closed
buckets; counts for open buckets are buffered in the state, so results do not depend on batch
boundaries. The state has one row per subject, each with a copy of the stream's `BucketProgress`.
"""

from dataclasses import asdict, dataclass, fields, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from earshot.functions.clock import bucket_number
from earshot.operators.trends import SUBJECT_KEY, BucketSpan

TREND_STATE_SCHEMA = (
    "subject STRING, product_id BIGINT, total BIGINT, mentions BIGINT, bucket BIGINT, "
    "open_counts ARRAY<STRUCT<bucket: BIGINT, mentions: BIGINT>>, "
    "bucket_no BIGINT, curr_avg DOUBLE, rate DOUBLE, moment TIMESTAMP, "
    "first_bucket BIGINT, first_open BIGINT, last_seen BIGINT, last_filled BIGINT, "
    "bucket_seconds BIGINT"
)


@dataclass(frozen=True)
class BucketProgress:
    """Stream progress in bucket numbers. Heartbeats advance `last_seen` but not `last_filled`."""

    first_bucket: int
    first_open: int
    last_seen: int
    last_filled: int
    bucket_seconds: int

    @classmethod
    def starting_with(cls, batch_span: BucketSpan) -> Self:
        """Create the initial progress, with no closed buckets."""
        return cls(
            batch_span.first,
            batch_span.first,
            batch_span.last,
            batch_span.first - 1,
            batch_span.seconds,
        )

    @classmethod
    def stored_in(cls, state: DataFrame) -> Self | None:
        """Read the progress from `state`, or return None if it is empty."""
        row = state.select(*(field.name for field in fields(cls))).first()
        return None if row is None else cls(*row)

    def having_seen(self, batch_span: BucketSpan, last_post_bucket: int | None) -> Self:
        """Include a batch's buckets. The start can move earlier only while no bucket is closed."""
        if batch_span.seconds != self.bucket_seconds:
            raise ValueError(
                f"this run has buckets of {self.bucket_seconds} s; start a new run"
            )
        if not batch_span:
            return self
        updated = replace(self, last_seen=max(self.last_seen, batch_span.last))
        if batch_span.first < self.first_bucket == self.first_open:
            updated = replace(
                updated, first_bucket=batch_span.first, first_open=batch_span.first
            )
        if last_post_bucket is None:
            return updated
        return replace(
            updated,
            last_filled=max(self.last_filled, last_post_bucket, updated.first_open),
        )

    def unfinished(self) -> BucketSpan:
        """Return the open buckets to flush when a run ends, up to the last one with a post."""
        last = max(self.last_filled, self.first_open - 1)
        return BucketSpan(self.first_open, last, self.bucket_seconds)

    def closable(self, watermark: int) -> BucketSpan:
        """Return the open buckets that end at or before `watermark` (epoch seconds)."""
        last = min(self.last_seen, watermark // self.bucket_seconds - 1)
        return BucketSpan(
            self.first_open, max(last, self.first_open - 1), self.bucket_seconds
        )

    def having_closed(self, closed_span: BucketSpan) -> Self:
        """Return the progress advanced past a processed span from `closable`."""
        return replace(self, first_open=closed_span.last + 1)


def get_stored_counts(state: DataFrame, progress: BucketProgress) -> DataFrame:
    """Return stored counts per subject and bucket, collapsing closed buckets into the last two."""
    closed_counts = array(
        _bucket_count_struct(progress.first_open - 2, col("total") - col("mentions")),
        _bucket_count_struct(progress.first_open - 1, col("mentions")),
    )
    return state.select(*SUBJECT_KEY, inline(concat(closed_counts, "open_counts")))


def add_matches(
    state: DataFrame, matches: DataFrame, progress: BucketProgress
) -> DataFrame:
    """Add a batch's matches, bucketed by `counted_at`, to the counts from `get_stored_counts`.

    A late post whose bucket is already closed counts in the first open bucket.
    """
    event_bucket = bucket_number("counted_at", progress.bucket_seconds)
    bucket = greatest(event_bucket, lit(progress.first_open))
    return (
        matches.select(*SUBJECT_KEY, bucket.alias("bucket"), lit(1).alias("mentions"))
        .unionByName(get_stored_counts(state, progress))
        .groupBy(*SUBJECT_KEY, "bucket")
        .agg(F.sum("mentions").alias("mentions"))
    )


def compute_running_totals(
    counts: DataFrame, subjects: DataFrame, progress: BucketProgress
) -> DataFrame:
    """Return each subject's running total at the last closed bucket and its open bucket counts."""
    bucket = col("bucket")
    mentions = col("mentions")
    last_closed = progress.first_open - 1
    open_count = when(bucket > last_closed, struct(bucket, mentions))
    constants = asdict(progress) | {"bucket": last_closed}
    return (
        counts.unionByName(subjects, allowMissingColumns=True)
        .groupBy(*SUBJECT_KEY)
        .agg(
            F.sum(when(bucket <= last_closed, mentions).otherwise(0)).alias("total"),
            F.sum(when(bucket == last_closed, mentions).otherwise(0)).alias("mentions"),
            collect_list(open_count).alias("open_counts"),
        )
        .withColumns(
            {name: lit(value).cast("bigint") for name, value in constants.items()}
        )
    )


def _bucket_count_struct(bucket: int, mentions: Column) -> Column:
    return struct(
        lit(bucket).cast("bigint").alias("bucket"), mentions.alias("mentions")
    )
