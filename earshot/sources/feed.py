"""Parse the raw line feed, which mixes posts with notices, keep-alives and invalid records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, try_to_timestamp, when
from pyspark.sql.types import StructType

from earshot.functions.json_fields import json_integer, json_string, parse_object
from earshot.sources import schemas

_PAYLOAD_SCHEMA = """
    id VARIANT, text VARIANT, lang VARIANT, created_at VARIANT, in_reply_to_status_id VARIANT,
    `user` STRUCT<id: VARIANT, followers_count: VARIANT>,
    retweeted_status STRUCT<id: VARIANT, `user`: STRUCT<id: VARIANT>>,
    `delete` STRING, `limit` STRING
"""

# Feed timestamps look like 'Fri Mar 08 21:05:06 +0000 2024'. The weekday is not validated.
_TIMESTAMP_PATTERN = (
    r"\A[A-Za-z]{3} ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
)
_TIMESTAMP_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming feed lines, adding `line_kind` and the post columns.

    `line_kind` is the first match among 'blank', 'malformed' (not a single JSON object), 'post'
    (has an integer `id` and a string `text`), 'delete', 'limit' and 'unusable'.
    """
    body = col("body")
    repost = body["retweeted_status"]
    parsed = lines.withColumn(
        "body", parse_object("payload", StructType.fromDDL(_PAYLOAD_SCHEMA))
    )
    parsed = parsed.withColumns(
        {
            "post_id": json_integer(body["id"]),
            "text": json_string(body["text"]),
            "created_at": _parse_feed_timestamp(json_string(body["created_at"])),
            "lang": json_string(body["lang"]),
            "user_id": json_integer(body["user"]["id"]),
            "followers": json_integer(body["user"]["followers_count"]),
            "reply_to_id": json_integer(body["in_reply_to_status_id"]),
            "repost_of_id": json_integer(repost["id"]),
            "repost_of_user_id": json_integer(repost["user"]["id"]),
        }
    )
    line_kind = (
        when(col("payload").isNull() | ~col("payload").rlike(r"[^ \t\r\n]"), "blank")
        .when(body.isNull(), "malformed")
        .when(col("post_id").isNotNull() & col("text").isNotNull(), "post")
        .when(body["delete"].isNotNull(), "delete")
        .when(body["limit"].isNotNull(), "limit")
        .otherwise("unusable")
    )
    return parsed.withColumn("line_kind", line_kind).drop("body")


def select_post_lines(parsed: DataFrame) -> DataFrame:
    """Filter parsed lines to posts, selecting `line_id` and the post table columns."""
    columns = StructType.fromDDL(schemas.POSTS).names
    return parsed.filter(col("line_kind") == "post").select("line_id", *columns)


def parse_posts_and_heartbeats(lines: DataFrame) -> DataFrame:
    """Parse raw lines into posts. Non-post lines become heartbeats with only `received_at` set."""
    is_post = col("line_kind") == "post"
    columns = [
        name
        for name in StructType.fromDDL(schemas.POSTS).names
        if name != "received_at"
    ]
    return parse_lines(lines).select(
        "received_at", *(when(is_post, col(name)).alias(name) for name in columns)
    )


def select_non_post_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are not posts, with `line_kind` renamed to `reason`."""
    return parsed.filter(col("line_kind") != "post").select(
        "line_id", "received_at", "payload", col("line_kind").alias("reason")
    )


def _parse_feed_timestamp(text: Column) -> Column:
    return try_to_timestamp(
        regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit(_TIMESTAMP_FORMAT)
    )
