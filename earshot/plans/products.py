"""Product and author reports based on full-name product mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from earshot.functions.clock import (
    HOUR,
    MINUTE,
    bucket_number,
    bucket_start,
    floor_time,
)
from earshot.operators.joins import join_summary
from earshot.operators.posts import DELIVERY_KEY, first_deliveries
from earshot.operators.rules import product_rules
from earshot.operators.trends import BucketSpan
from earshot.operators.windows import peak_counts, top_per_group
from earshot.plans.archive import Archive
from earshot.sinks.tables import Table
from earshot.workspace import eager_checkpoint, output_path

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14
_HOURLY_REACH_SCHEMA = (
    "product_id BIGINT, hour_start TIMESTAMP, mentions BIGINT, sketch BINARY"
)


def top_products_hourly(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the most mentioned products per hour and language."""
    archive = Archive(spark, data_dir)
    counts = (
        archive.phrase_mentions()
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"), "lang", "phrase")
        .agg(count("*").alias("mentions"))
        .join(archive.products, "phrase")
    )
    order = [desc("mentions"), "product_id"]
    ranked = top_per_group(counts, top, keys=["hour_start", "lang"], order=order)
    return ranked.select(
        "hour_start", "lang", "place", "product_id", "name", "mentions"
    )


def product_mention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mention totals for every catalogue product, including those with no mentions."""
    archive = Archive(spark, data_dir)
    totals = (
        archive.phrase_mentions()
        .groupBy("phrase")
        .agg(
            count("*").alias("mentions"),
            count_distinct("post_id").alias("post_count"),
            count_distinct("user_id").alias("authors"),
            count("repost_of_id").alias("reposts"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    watched = _get_product_ids_with_rules(archive).withColumn("watched", lit(True))
    products = archive.products.select("product_id", "phrase").join(
        watched, "product_id", "left"
    )
    return (
        join_summary(products, totals, "phrase", "left")
        .drop("phrase")
        .fillna(
            {
                "watched": False,
                "mentions": 0,
                "post_count": 0,
                "authors": 0,
                "reposts": 0,
            }
        )
    )


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product mentions by category and language, with subtotals and a grand total."""
    grain = lit(["category_lang", "category", "lang", "total"])[
        grouping_id().cast("int")
    ]
    mention_cube = eager_checkpoint(
        Archive(spark, data_dir)
        .phrase_mentions("category")
        .cube("category", "lang")
        .agg(
            grain.alias("grain"),
            F.sum("same_phrase").alias("mentions"),
            count_distinct("post_id").alias("post_count"),
        )
    )
    total_mentions = (
        mention_cube.filter(col("grain") == "total").select("mentions").scalar()
    )
    share = (col("mentions") / total_mentions).alias("share")
    return mention_cube.select(
        "grain", "category", "lang", "mentions", "post_count", share
    )


def unwatched_rising_products(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank unwatched products by hour-over-hour gain in distinct authors, to suggest new rules."""
    archive = Archive(spark, data_dir)
    hour = col("hour")
    counts = (
        archive.phrase_mentions()
        .groupBy("phrase", bucket_number("received_at", HOUR).alias("counted_hour"))
        .agg(count_distinct("user_id").alias("counted"))
    )
    is_current_hour = hour == col("counted_hour")
    gains = (
        counts.withColumn(
            "hour", explode(array("counted_hour", col("counted_hour") + 1))
        )
        .groupBy("phrase", "hour")
        .agg(
            F.sum(when(is_current_hour, col("counted")).otherwise(0)).alias("authors"),
            F.sum(when(is_current_hour, 0).otherwise(col("counted"))).alias(
                "authors_before"
            ),
        )
        .withColumn("gain", col("authors") - col("authors_before"))
        .filter((col("gain") > 0) & (hour > BucketSpan.of(archive.posts, HOUR).first))
        .join(archive.products, "phrase")
        .join(_get_product_ids_with_rules(archive), "product_id", "left_anti")
    )
    ranked = top_per_group(
        gains, top, keys=["hour"], order=[desc("gain"), "product_id"]
    )
    return ranked.withColumn("hour_start", bucket_start(hour, HOUR)).select(
        "hour_start", "place", "product_id", "authors", "authors_before", "gain"
    )


def product_reach_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct authors mentioning each product, per hour and overall.

    One HyperLogLog sketch is stored per product and hour. Sketches are mergeable, so the overall
    estimate, or that of any other period, can be computed without rescanning the posts.
    """
    archive = Archive(spark, data_dir)
    table = Table(
        spark, output_path(spark, output_dir, "hourly_reach"), _HOURLY_REACH_SCHEMA
    )
    hourly = table.overwrite(
        archive.phrase_mentions()
        .groupBy("phrase", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("mentions"),
            hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("sketch"),
        )
        .join(archive.products, "phrase")
    )
    overall = hourly.groupBy("product_id").agg(
        F.sum("mentions").alias("mentions"), hll_union_agg("sketch").alias("sketch")
    )
    return (
        hourly.withColumn("grain", lit("hour"))
        .unionByName(
            overall.withColumn("grain", lit("total")), allowMissingColumns=True
        )
        .withColumn("authors", hll_sketch_estimate("sketch"))
        .select("product_id", "grain", "hour_start", "mentions", "authors")
    )


def mention_flooding_authors(
    spark: SparkSession, data_dir: str, burst_seconds: int = MINUTE
) -> DataFrame:
    """Measure each author's product mention volume to detect bots that inflate counts.

    `peak_posts` is the author's maximum count of posts with a mention within `burst_seconds`.
    """
    mentions = eager_checkpoint(
        Archive(spark, data_dir)
        .phrase_mentions()
        .filter(col("user_id").isNotNull())
        .select(*DELIVERY_KEY, "user_id", "lowest_id", "same_phrase")
        .distinct()
    )
    posts = eager_checkpoint(
        first_deliveries(mentions.select(*DELIVERY_KEY, "user_id"))
    )
    product_counts = (
        mentions.join(posts, DELIVERY_KEY, "left_semi")
        .dropDuplicates(["user_id", "lowest_id", "same_phrase"])
        .groupBy("user_id")
        .agg(F.sum("same_phrase").alias("product_count"))
    )
    peaks = peak_counts(posts, key="user_id", time="received_at", seconds=burst_seconds)
    return (
        posts.groupBy("user_id")
        .agg(count("*").alias("post_count"))
        .join(product_counts, "user_id")
        .join(peaks, "user_id")
        .withColumnRenamed("peak", "peak_posts")
        .withColumn("share", col("post_count") / posts.agg(count("*")).scalar())
    )


def _get_product_ids_with_rules(archive: Archive) -> DataFrame:
    return product_rules(archive.read("alert_rules")).select("product_id").distinct()
