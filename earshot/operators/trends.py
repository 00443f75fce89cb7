"""Mention counts per time bucket, with running averages and their rate of change.

A *subject* identifies a series: the brand ('brand', null) or a product ('product', its id).
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from earshot.functions.clock import BUCKET, bucket_end, bucket_number
from earshot.operators.joins import fan_out
from earshot.operators.windows import STEPS_PER_BLOCK, with_block_seed_rows

BRAND, PRODUCT = "brand", "product"
SUBJECT_KEY = ["subject", "product_id"]


@dataclass(frozen=True)
class BucketSpan:
    """An inclusive range of time buckets from `first` to `last`, each `seconds` long."""

    first: int
    last: int
    seconds: int = BUCKET

    @classmethod
    def between(
        cls, first: int | None, last: int | None, seconds: int = BUCKET
    ) -> Self:
        """Build a span from min and max bucket numbers; None bounds (no rows) give an empty one."""
        return cls(0, -1, seconds) if first is None else cls(first, last, seconds)

    @classmethod
    def of(cls, posts: DataFrame, seconds: int = BUCKET) -> Self:
        """Return the span covering all post arrival times; empty if there are no posts."""
        first, last = posts.agg(
            bucket_number(F.min("received_at"), seconds),
            bucket_number(F.max("received_at"), seconds),
        ).first()
        return cls.between(first, last, seconds)

    def __len__(self) -> int:
        return max(0, self.last - self.first + 1)


def with_subject(subject: str, df: DataFrame) -> DataFrame:
    """Label rows with a non-product subject, such as the brand, and a null `product_id`."""
    return df.withColumns(
        {"subject": lit(subject), "product_id": lit(None).cast("bigint")}
    )


def with_product_subject(df: DataFrame) -> DataFrame:
    """Label rows as belonging to the series of their `product_id`."""
    return df.withColumn("subject", lit(PRODUCT))


def single_subject(spark: SparkSession, subject: str) -> DataFrame:
    """Return a single-row DataFrame for a non-product subject."""
    return with_subject(subject, spark.range(1, numPartitions=1)).select(*SUBJECT_KEY)


def bucket_counts(labelled_posts: DataFrame, seconds: int = BUCKET) -> DataFrame:
    """Count labelled posts as `mentions` per subject and arrival-time `bucket`."""
    bucket = bucket_number("received_at", seconds).alias("bucket")
    return labelled_posts.groupBy(*SUBJECT_KEY, bucket).agg(
        count("*").alias("mentions")
    )


def running_totals(
    counts: DataFrame, subjects: DataFrame, span: BucketSpan
) -> DataFrame:
    """Return `mentions` and the cumulative `total` for each subject and bucket in `span`.

    `counts` before the span contribute only to the totals. The span is processed in blocks and
    empty buckets are gap-filled last, so only buckets with mentions are shuffled.
    """
    bucket = col("bucket")
    first = lit(span.first).cast("bigint")
    last = lit(max(span.first, span.last))
    block_starts = subjects.select(
        *SUBJECT_KEY,
        explode(sequence(first, last, lit(STEPS_PER_BLOCK))).alias("bucket"),
        lit(0).alias("mentions"),
    )
    counts_with_blocks = (
        counts.unionByName(block_starts)
        .filter(bucket <= span.last)
        .withColumn("block", floor(greatest(bucket - first, lit(0)) / STEPS_PER_BLOCK))
    )
    if len(span) > STEPS_PER_BLOCK:
        counts_with_blocks = with_block_seed_rows(
            counts_with_blocks, F.sum, "mentions", SUBJECT_KEY
        )

    block_window = Window.partitionBy(*SUBJECT_KEY, "block").orderBy("bucket")
    block_end = least(first + (col("block") + 1) * STEPS_PER_BLOCK - 1, last)
    gap_end = coalesce(lead("bucket").over(block_window) - 1, block_end)
    return (
        fan_out(counts_with_blocks, *SUBJECT_KEY, "block")
        .groupBy(*SUBJECT_KEY, "block", "bucket")
        .agg(F.sum("mentions").alias("mentions"))
        .withColumns(
            {"total": F.sum("mentions").over(block_window), "quiet_until": gap_end}
        )
        .filter(bucket >= first)
        .withColumn("filled", explode(sequence("bucket", "quiet_until")))
        .select(
            *SUBJECT_KEY,
            col("filled").alias("bucket"),
            when(col("filled") == bucket, col("mentions"))
            .otherwise(0)
            .alias("mentions"),
            "total",
        )
    )


def with_rates(
    totals: DataFrame, first_bucket: int, seconds: int = BUCKET, relative: bool = False
) -> DataFrame:
    """Add `moment`, `bucket_no`, `prev_avg`, `curr_avg` and `rate` to running totals.

    The averages are mentions per bucket since `first_bucket`, excluding and including the current
    bucket. The rate is 100 times their difference or, with `relative`, the percentage change from
    the previous average. It is 0 whenever the previous average is 0.
    """
    bucket_no = col("bucket") - first_bucket + 1
    prev_total = col("total") - col("mentions")
    averages = totals.withColumns(
        {
            "moment": bucket_end(col("bucket"), seconds),
            "bucket_no": bucket_no,
            "prev_avg": _mean(prev_total, bucket_no - 1),
            "curr_avg": _mean(col("total"), bucket_no),
        }
    )
    prev_avg = col("prev_avg")
    scaled_delta = (col("curr_avg") - prev_avg) * 100
    rate = try_divide(scaled_delta, prev_avg) if relative else scaled_delta
    return averages.withColumn("rate", when(prev_avg == 0, 0.0).otherwise(rate))


def trend_series(
    matches: DataFrame, subjects: DataFrame, span: BucketSpan, relative: bool = False
) -> DataFrame:
    """Build each subject's full time series of counts, averages and rates from labelled matches."""
    totals = running_totals(bucket_counts(matches, span.seconds), subjects, span)
    return with_rates(totals, span.first, span.seconds, relative)


def _mean(total: Column, num_buckets: Column) -> Column:
    return total / greatest(num_buckets, lit(1))
