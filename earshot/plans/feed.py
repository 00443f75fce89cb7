"""Feed health reports: ingestion volume, language coverage, outages and latency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    percentile_approx,
)

from earshot.functions.clock import (
    HOUR,
    MINUTE,
    bucket_end,
    bucket_start,
    bucket_range,
    floor_time,
)
from earshot.functions.text import has_line_break
from earshot.operators.joins import repartition_small_scan
from earshot.operators.posts import (
    ON_TIME_SECONDS,
    delay_seconds,
    is_monitored,
    filter_monitored,
)
from earshot.operators.trends import SUBJECT_KEY, with_subject, bucket_counts
from earshot.operators.windows import STEPS_PER_BLOCK, accumulate
from earshot.sources.feed import parse_lines
from earshot.sources.tables import Tables
from earshot.workspace import eager_checkpoint

_DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw feed's posts, notices, keep-alives and malformed lines per minute."""
    lines_in_minute = F.sum("line_count").over(Window.partitionBy("minute_start"))
    return (
        parse_lines(repartition_small_scan(Tables(spark, data_dir).read("feed_lines")))
        .groupBy(floor_time("received_at", MINUTE).alias("minute_start"), "line_kind")
        .agg(count("*").alias("line_count"))
        .withColumn("share", col("line_count") / lines_in_minute)
    )


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monitoring coverage and null or multiline text counts per hour and language."""
    rows_in_hour = F.sum("row_count").over(Window.partitionBy("hour_start"))
    return (
        Tables(spark, data_dir)
        .read("posts")
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"), "lang")
        .agg(
            coalesce(is_monitored(), lit(False)).alias("monitored"),
            count("*").alias("row_count"),
            count_distinct("post_id").alias("post_count"),
            count_if(col("text").isNull()).alias("null_text_rows"),
            count_if(has_line_break("text")).alias("multi_line_rows"),
        )
        .withColumn("share", col("row_count") / rows_in_hour)
    )


def feed_gaps(
    spark: SparkSession,
    data_dir: str,
    min_empty_buckets: int = 6,
    flood_seconds: int = MINUTE,
) -> DataFrame:
    """Detect feed outages and count the posts received in the `flood_seconds` after each."""
    posts = Tables(spark, data_dir).read("posts")
    arrival_counts = eager_checkpoint(bucket_counts(with_subject("feed", posts)))
    bucket = col("bucket")
    prev_bucket = col("previous")
    window_args = {
        "keys": SUBJECT_KEY,
        "order": "bucket",
        "block": floor(bucket / STEPS_PER_BLOCK),
    }
    gaps = (
        accumulate(arrival_counts, F.max, bucket, into="previous", **window_args)
        .select(
            bucket_end(prev_bucket).alias("gap_start"),
            bucket_start(bucket).alias("gap_end"),
            (bucket - prev_bucket - 1).alias("empty_buckets"),
        )
        .filter(col("empty_buckets") >= min_empty_buckets)
    )
    return (
        gaps.withColumn("bucket", explode(bucket_range("gap_end", flood_seconds)))
        .join(arrival_counts, "bucket")
        .groupBy("gap_start", "gap_end", "empty_buckets")
        .agg(F.sum("mentions").alias("rows_after"))
    )


def feed_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per hour and language, to tune alerts' allowed lateness."""
    posts = filter_monitored(Tables(spark, data_dir).read("posts"))
    return (
        posts.filter(col("created_at").isNotNull())
        .withColumn("delay", delay_seconds())
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"), "lang")
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > ON_TIME_SECONDS).alias("late_rows"),
            F.max("delay").alias("max_delay"),
            percentile_approx("delay", list(_DELAY_QUANTILES.values())).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(_DELAY_QUANTILES)}
        )
        .drop("quantiles")
    )
