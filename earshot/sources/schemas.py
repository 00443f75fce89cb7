"""Explicit schemas for all input tables. Schema inference is never used."""

POSTS = (
    "post_id BIGINT, text STRING, created_at TIMESTAMP, lang STRING, received_at TIMESTAMP, "
    "user_id BIGINT, followers BIGINT, reply_to_id BIGINT, repost_of_id BIGINT, "
    "repost_of_user_id BIGINT"
)
FEED_LINES = "line_id BIGINT, received_at TIMESTAMP, payload STRING"
POST_DELETIONS = "post_id BIGINT, received_at TIMESTAMP"
POST_REVIEWS = "post_id BIGINT, on_topic BOOLEAN, tone STRING, holdout BOOLEAN"
PRODUCTS = "product_id BIGINT, name STRING, category STRING"
PRODUCT_EDITS = (
    "edit_id BIGINT, product_id BIGINT, edited_at TIMESTAMP, op STRING, name STRING, "
    "category STRING"
)
ALERT_RULES = "rule_id STRING, rule_type STRING, threshold DOUBLE, product_id BIGINT"
RULE_EDITS = (
    "edit_id BIGINT, rule_id STRING, edited_at TIMESTAMP, op STRING, rule_type STRING, "
    "threshold DOUBLE, product_id BIGINT"
)
STOP_WORDS = "lang STRING, word STRING"
STORE_DOCUMENTS = "doc_no BIGINT, doc_kind STRING, payload STRING"

BY_TABLE = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "post_deletions": POST_DELETIONS,
    "post_reviews": POST_REVIEWS,
    "products": PRODUCTS,
    "product_edits": PRODUCT_EDITS,
    "alert_rules": ALERT_RULES,
    "rule_edits": RULE_EDITS,
    "stop_words": STOP_WORDS,
    "store_documents": STORE_DOCUMENTS,
}


def get_column_names(table_name: str) -> list[str]:
    """Return the column names of an input table."""
    return [field.split()[0] for field in BY_TABLE[table_name].split(",")]
