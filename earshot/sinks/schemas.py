"""Schemas for the monitor's output tables.

In the mention tables, `date` is the post's creation time and `description` is its original text.
"""

BRAND_MENTIONS = (
    "post_id BIGINT, date TIMESTAMP, description STRING, received_at TIMESTAMP"
)
PRODUCT_MENTIONS = (
    "post_id BIGINT, product_id BIGINT, date TIMESTAMP, description STRING, product_name STRING, "
    "received_at TIMESTAMP"
)
NOTIFICATIONS = (
    "notification_type STRING, percentage_exceeded DOUBLE, brand_rule_id STRING, "
    "product_rule_id STRING, moment TIMESTAMP, product_id BIGINT"
)
EXPIRED_COUNTS = "hour_start TIMESTAMP, product_id BIGINT, expired_rows BIGINT"
UNTIMELY_POSTS = "post_id BIGINT, text STRING, created_at TIMESTAMP, lang STRING, received_at TIMESTAMP"
