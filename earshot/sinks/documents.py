"""Serialize the monitor's records to JSON in the format used by the shop's document store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, unix_millis, when

from earshot.operators.rules import BRAND_NOTIFICATION, PRODUCT_NOTIFICATION
from earshot.sinks.audit import BRAND_MENTION, PRODUCT_MENTION

# Maps each document store collection to the record types it contains.
COLLECTIONS = {
    "social_media_brand_data": [BRAND_MENTION],
    "social_media_product_data": [PRODUCT_MENTION],
    "social_media_notifications": [BRAND_NOTIFICATION, PRODUCT_NOTIFICATION],
}


def build_collection(records: DataFrame, name: str) -> DataFrame:
    """Select a collection's records, adding `collection` and a single-line JSON `document`."""
    date = when(col("moment").isNotNull(), struct(unix_millis("moment").alias("$date")))
    mention_fields = {"date": date, "description": col("description")}
    notification_fields = {
        "_type": col("record_type"),
        "percentageExceeded": col("percentage_exceeded"),
        "moment": date,
    }
    fields = {
        BRAND_MENTION: mention_fields,
        PRODUCT_MENTION: mention_fields | {"product_id": col("product_id")},
        BRAND_NOTIFICATION: notification_fields | {"brand_rule_id": col("rule_id")},
        PRODUCT_NOTIFICATION: notification_fields | {"product_rule_id": col("rule_id")},
    }
    record_types = COLLECTIONS[name]
    type_col = col("record_type")
    doc = coalesce(
        *(when(type_col == t, _to_json_object(fields[t])) for t in record_types)
    )
    collection_records = records.filter(type_col.isin(record_types))
    return collection_records.withColumns({"collection": lit(name), "document": doc})


def _to_json_object(fields: dict[str, Column]) -> Column:
    struct_col = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(struct_col, {"ignoreNullFields": "false"})
