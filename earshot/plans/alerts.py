"""Batch jobs that rebuild alerts, explain them and backtest rules over the whole archive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import MINUTE, bucket_number, bucket_range
from earshot.operators.joins import materialize_lookup
from earshot.operators.posts import DELIVERY_KEY, as_mentions, with_text
from earshot.operators.rules import (
    BRAND_RULE,
    PRODUCT_RULE,
    as_notifications,
    firings,
    usable_threshold,
    watched_products,
)
from earshot.operators.trends import (
    BRAND,
    SUBJECT_KEY,
    with_product_subject,
    trend_series,
)
from earshot.operators.windows import top_per_group, with_streak
from earshot.plans.archive import Archive
from earshot.plans.feed import feed_gaps
from earshot.sinks.audit import union_records, build_audit_entries
from earshot.sinks.monitor_tables import MonitorTables
from earshot.sinks.schemas import NOTIFICATIONS
from earshot.sinks.tables import Table
from earshot.workspace import eager_checkpoint, output_path


def product_alerts_own_rules(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write product alerts, evaluating each rule against its own product only."""
    alerts = Archive(spark, data_dir, replace(config, own_rules_only=True)).firings(
        brand=False
    )
    table = Table(
        spark, output_path(spark, output_dir, "own_rule_notifications"), NOTIFICATIONS
    )
    notifications = table.overwrite(as_notifications(alerts))
    return notifications.select(
        "product_rule_id", "moment", "product_id", "percentage_exceeded"
    )


def brand_alerts_relative(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write brand alerts, matching the brand anywhere and using percentage change as the rate."""
    config = replace(config, brand_anywhere=True, relative_rates=True)
    alerts = Archive(spark, data_dir, config).firings(products=False)
    table = Table(
        spark,
        output_path(spark, output_dir, "relative_brand_notifications"),
        "brand_rule_id STRING, moment TIMESTAMP, mentions BIGINT, percentage_exceeded DOUBLE",
    )
    column_mapping = {"rule_id": "brand_rule_id", "rate": "percentage_exceeded"}
    return table.overwrite(alerts.withColumnsRenamed(column_mapping))


def monitor_audit_log(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Append a text line per mention and notification to the audit log, and return the entries."""
    archive = Archive(spark, data_dir, config)
    records = union_records(
        as_mentions(archive.brand_mentions()),
        as_mentions(archive.product_mentions()),
        as_notifications(archive.firings()),
    )
    entries = eager_checkpoint(build_audit_entries(records))
    MonitorTables(spark, output_dir).audit_log.append(entries)
    return entries


def alert_episodes(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Group a rule's alerts in consecutive buckets into one episode, with its peak rate."""
    alerts = Archive(spark, data_dir, replace(config, own_rules_only=True)).firings()
    alerts = eager_checkpoint(
        alerts.select("rule_id", "product_id", "bucket", "moment", "rate")
    )
    return (
        with_streak(alerts, keys=["rule_id"], step="bucket")
        .groupBy("rule_id", "streak")
        .agg(
            F.min("moment").alias("first_moment"),
            F.max("moment").alias("last_moment"),
            F.max("product_id").alias("product_id"),
            count("*").alias("firings"),
            F.max("rate").alias("peak_rate"),
            max_by("moment", struct("rate", -col("bucket"))).alias("peak_moment"),
        )
        .drop("streak")
    )


def alert_evidence_posts(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    posts_per_alert: int = 3,
) -> DataFrame:
    """Return the top posts contributing to each product alert, ranked by author follower count."""
    archive = Archive(spark, data_dir, config)
    alert_key = ["product_id", "moment"]
    matches = eager_checkpoint(
        with_product_subject(archive.keyword_matches()).select(
            *SUBJECT_KEY, *DELIVERY_KEY, "followers"
        )
    )
    subjects = with_product_subject(archive.watch_list)
    series = trend_series(matches, subjects, archive.span, config.relative_rates)
    alerts = firings(series, archive.read("alert_rules"), own_product_only=True)
    candidates = (
        matches.withColumn(
            "bucket", bucket_number("received_at", config.bucket_seconds)
        )
        .join(
            materialize_lookup(alerts.select(*alert_key, "bucket").distinct()),
            ["product_id", "bucket"],
        )
        .groupBy(*alert_key, "post_id")
        .agg(
            F.min("received_at").alias("received_at"),
            min_by("followers", "received_at").alias("followers"),
        )
    )
    follower_order = [desc_nulls_last("followers"), "post_id"]
    top_posts = top_per_group(
        candidates, posts_per_alert, keys=alert_key, order=follower_order
    )
    return with_text(top_posts, archive.posts).select(
        *alert_key, "place", "post_id", "followers", col("text").alias("description")
    )


def rule_firing_report(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Backtest every rule, reporting its validity and its total and own-subject alert counts."""
    archive = Archive(spark, data_dir, config)
    rules = archive.read("alert_rules")
    rule_type = col("rule_type")
    is_own_subject = (col("subject") == BRAND) | (
        col("product_id") == col("rule_product_id")
    )
    rule_stats = (
        archive.firings()
        .groupBy("rule_id")
        .agg(
            count("*").alias("notifications"),
            count_if(is_own_subject).alias("own_notifications"),
            count_distinct("moment").alias("buckets_fired"),
            F.min("moment").alias("first_moment"),
            F.max("moment").alias("last_moment"),
        )
    )
    known_products = watched_products(archive.read("products"), rules).select(
        "product_id", lit(1).alias("known")
    )
    status = (
        when(
            rule_type.isNull() | ~rule_type.isin(BRAND_RULE, PRODUCT_RULE),
            "unknown_type",
        )
        .when(usable_threshold().isNull(), "no_threshold")
        .when((rule_type == PRODUCT_RULE) & col("known").isNull(), "no_product")
        .otherwise("ok")
    )
    return (
        rules.join(known_products, "product_id", "left")
        .select("rule_id", status.alias("status"))
        .join(rule_stats, "rule_id", "left")
        .fillna(0, ["notifications", "own_notifications", "buckets_fired"])
    )


def outage_alert_report(
    spark: SparkSession, data_dir: str, flood_seconds: int = MINUTE
) -> DataFrame:
    """Count notifications raised during the catch-up burst after each feed outage.

    These may be false positives: the backlog arrives all at once and looks like a mention spike.
    """
    is_brand = col("subject") == BRAND
    notification_counts = (
        Archive(spark, data_dir)
        .firings()
        .groupBy("bucket")
        .agg(count_if(is_brand).alias("brand"), count_if(~is_brand).alias("product"))
    )
    return (
        feed_gaps(spark, data_dir, flood_seconds=flood_seconds)
        .withColumn("bucket", explode(bucket_range("gap_end", flood_seconds)))
        .join(notification_counts, "bucket", "left")
        .fillna(0, ["brand", "product"])
        .groupBy("gap_start", "gap_end", "rows_after")
        .agg(
            F.sum("brand").alias("brand_notifications"),
            F.sum("product").alias("product_notifications"),
        )
    )
