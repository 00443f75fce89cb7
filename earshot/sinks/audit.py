"""Combine the monitor's output tables into a unified view and derive the audit log from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, map_from_arrays

from earshot.functions.clock import SECOND, floor_time, last_second_before, utc_text
from earshot.operators.rules import BRAND_NOTIFICATION, PRODUCT_NOTIFICATION

BRAND_MENTION = "BrandMention"
PRODUCT_MENTION = "ProductMention"

# Log level and message per record type. The rule ID is appended to the message without a space.
LOG_LEVEL = "INFO"
LOG_MESSAGES = {
    BRAND_MENTION: "Ocurrencia de marca",
    PRODUCT_MENTION: "Ocurrencia de producto",
    BRAND_NOTIFICATION: "Brand notification for rule",
    PRODUCT_NOTIFICATION: "Product notification for rule",
}


def union_mentions(brand_mentions: DataFrame, product_mentions: DataFrame) -> DataFrame:
    """Union both mention tables, adding a `record_type` discriminator column."""
    return brand_mentions.withColumn("record_type", lit(BRAND_MENTION)).unionByName(
        product_mentions.withColumn("record_type", lit(PRODUCT_MENTION)),
        allowMissingColumns=True,
    )


def union_records(
    brand_mentions: DataFrame, product_mentions: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Union the three output tables, adding a `record_type` discriminator column.

    `moment` is a mention's `date` or a notification's `moment`. Only mentions have `received_at`.
    """
    alerts = notifications.withColumnRenamed(
        "notification_type", "record_type"
    ).withColumn("rule_id", coalesce("brand_rule_id", "product_rule_id"))
    return (
        union_mentions(brand_mentions, product_mentions)
        .withColumnRenamed("date", "moment")
        .unionByName(alerts, allowMissingColumns=True)
        .select(
            "record_type",
            "moment",
            "post_id",
            "product_id",
            "description",
            "rule_id",
            "percentage_exceeded",
            "received_at",
        )
    )


def record_time() -> Column:
    """Return a mention's arrival time, or the last second of a notification's time bucket."""
    return coalesce("received_at", last_second_before("moment"))


def build_audit_entries(records: DataFrame) -> DataFrame:
    """Build one log entry per record: `logged_at`, `log_level`, `message` and formatted `line`."""
    message_map = map_from_arrays(
        lit(list(LOG_MESSAGES)), lit(list(LOG_MESSAGES.values()))
    )
    entries = records.select(
        floor_time(coalesce("received_at", "moment"), SECOND).alias("logged_at"),
        lit(LOG_LEVEL).alias("log_level"),
        concat_ws("", message_map[col("record_type")], "rule_id").alias("message"),
    )
    line = concat(utc_text("logged_at"), lit(" "), "log_level", lit(": "), "message")
    return entries.withColumn("line", line)
