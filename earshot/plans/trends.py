"""Mention volume time series, threshold calibration and spike detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import MINUTE, bucket_number, bucket_start
from earshot.functions.numbers import magnitude_band
from earshot.operators.trends import SUBJECT_KEY, BucketSpan
from earshot.operators.windows import accumulate, trailing_sums
from earshot.plans.archive import Archive
from earshot.workspace import eager_checkpoint

_SERIES_COLUMNS = ("moment", "bucket_no", "mentions", "prev_avg", "curr_avg", "rate")


def brand_trend_series(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the brand's count, running mean and rate per bucket, including empty buckets."""
    return (
        Archive(spark, data_dir, config).series(products=False).select(*_SERIES_COLUMNS)
    )


def product_trend_series(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each watched product's count, running mean and rate for every bucket."""
    return (
        Archive(spark, data_dir, config)
        .series(brand=False)
        .select("product_id", *_SERIES_COLUMNS)
    )


def threshold_calibration(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each subject's exact 95th and 99th percentile rates as suggested thresholds."""
    archive = Archive(spark, data_dir, config)
    rate_counts = eager_checkpoint(
        archive.series().groupBy(*SUBJECT_KEY, "rate").agg(count("*").alias("ties"))
    )
    cumulative_counts = accumulate(
        rate_counts,
        F.sum,
        col("ties"),
        into="below",
        keys=SUBJECT_KEY,
        order="rate",
        block=magnitude_band("rate", resolution=16),
    )

    def mask_below_percentile(percentile: int, value_col: str) -> Column:
        max_rank = coalesce("below", lit(0)) + col("ties")
        return when(max_rank * 100 >= percentile * len(archive.span), col(value_col))

    return cumulative_counts.groupBy(*SUBJECT_KEY).agg(
        F.sum("ties").alias("buckets"),
        F.min(mask_below_percentile(95, "rate")).alias("rate_p95"),
        F.min(mask_below_percentile(99, "rate")).alias("rate_p99"),
        F.max("rate").alias("rate_max"),
        F.sum(mask_below_percentile(99, "ties")).alias("fired_at_p99"),
    )


def product_spikes_trailing(
    spark: SparkSession,
    data_dir: str,
    baseline_minutes: int = 30,
    factor: int = 3,
    min_mentions: int = 3,
) -> DataFrame:
    """Detect minutes in which a product's mentions reach `factor` times its trailing average.

    Unlike a running mean, a trailing baseline does not lose sensitivity as history grows.
    """
    archive = Archive(spark, data_dir)
    mentions = col("mentions")
    counts = (
        archive.phrase_mentions()
        .groupBy("phrase", bucket_number("received_at", MINUTE).alias("minute"))
        .agg(count("*").alias("mentions"))
    )
    warmup_end = BucketSpan.of(archive.posts, MINUTE).first + baseline_minutes
    window_sizes = {"recent": baseline_minutes}
    return (
        trailing_sums(counts, "mentions", window_sizes, keys=["phrase"], step="minute")
        .filter(col("minute") >= warmup_end)
        .filter(mentions >= min_mentions)
        .filter(mentions * baseline_minutes >= factor * col("recent"))
        .join(archive.products, "phrase")
        .select(
            "product_id",
            bucket_start(col("minute"), MINUTE).alias("minute_start"),
            "mentions",
            (col("recent") / baseline_minutes).alias("baseline"),
        )
    )
