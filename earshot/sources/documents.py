"""Parse and validate schemaless product and rule documents from a document store export.

Each document gets a `verdict`: a rejection reason if it is invalid, 'superseded' if a later valid
document has the same key, or 'accepted'. Typed columns are null for invalid documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get_json_object,
    lit,
    regexp_substr,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from earshot.functions.json_fields import (
    json_integer,
    json_key,
    json_number,
    json_string,
    parse_object,
)
from earshot.operators.joins import materialize_lookup
from earshot.operators.rules import BRAND_RULE, PRODUCT_RULE
from earshot.workspace import eager_checkpoint

ACCEPTED = "accepted"

_PRODUCT_FIELDS = "_id VARIANT, name VARIANT"
_RULE_FIELDS = "_id VARIANT, _type VARIANT, increaseRate VARIANT, product_id VARIANT"


def judge_product_documents(documents: DataFrame) -> DataFrame:
    """Validate each product document, returning doc_no, payload, verdict, product_id and name."""
    name = col("body.name")
    # Integers that overflow 64 bits retain their exact digits only in the raw payload.
    digits = regexp_substr(get_json_object("payload", "$.name"), lit(r"\A-?[0-9]+\z"))
    fields = {
        "product_id": json_key(col("body._id")),
        "name": coalesce(
            json_string(name),
            json_integer(name).cast("string"),
            when(json_number(name).isNotNull(), digits),
        ),
    }
    parsed = _parse_documents(documents, "products", _PRODUCT_FIELDS)
    return _validate_documents(
        parsed, fields, key="product_id", required={"name": "bad_name"}
    )


def judge_rule_documents(documents: DataFrame) -> DataFrame:
    """Validate each rule document, returning doc_no, payload, verdict and the rule columns."""
    raw_id = col("body._id")
    rule_type = json_string(col("body._type"))
    object_id = try_variant_get(raw_id, "$['$oid']", "variant")
    fields = {
        "rule_id": coalesce(json_string(raw_id), json_string(object_id)),
        "rule_type": when(rule_type.isin(BRAND_RULE, PRODUCT_RULE), rule_type),
        "threshold": json_number(col("body.increaseRate")),
        "product_id": when(rule_type == PRODUCT_RULE, json_key(col("body.product_id"))),
    }
    parsed = _parse_documents(documents, "rules", _RULE_FIELDS)
    return _validate_documents(
        parsed, fields, key="rule_id", required={"rule_type": "unknown_type"}
    )


def _parse_documents(documents: DataFrame, doc_kind: str, schema: str) -> DataFrame:
    body = parse_object("payload", StructType.fromDDL(schema))
    return documents.filter(col("doc_kind") == doc_kind).withColumn("body", body)


def _validate_documents(
    parsed: DataFrame, fields: dict[str, Column], key: str, required: dict[str, str]
) -> DataFrame:
    """Assign each document a `verdict`. `required` maps a field to its rejection reason if null."""
    error = when(col("body").isNull(), "malformed").when(col(key).isNull(), "bad_id")
    for field, reason in required.items():
        error = error.when(col(field).isNull(), reason)
    is_valid = col("fault").isNull()
    validated = eager_checkpoint(
        parsed.withColumns(fields)
        .withColumn("fault", error)
        .withColumns({field: when(is_valid, col(field)) for field in fields})
        .select("doc_no", "payload", "fault", *fields)
    )
    duplicate_keys = (
        validated.filter(is_valid)
        .groupBy(key)
        .agg(count("*").alias("documents"), F.max("doc_no").alias("last_doc_no"))
        .filter(col("documents") > 1)
    )
    status = when(col("doc_no") < col("last_doc_no"), "superseded").otherwise(ACCEPTED)
    return validated.join(materialize_lookup(duplicate_keys), key, "left").select(
        "doc_no", "payload", coalesce("fault", status).alias("verdict"), *fields
    )
