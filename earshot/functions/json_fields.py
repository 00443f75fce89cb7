"""Strict parsing of JSON whose fields may be missing or of the wrong type.

Fields are declared as VARIANT, which preserves the JSON type, so 7, 7.0 and "7" can be
distinguished after parsing.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    regexp_substr,
    schema_of_variant,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(payload: Column | str, schema: StructType) -> Column:
    """Parse a payload into a struct, or null unless it is exactly one well-formed JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    parsed once wrapped in an array and once in an object, since no trailing text is valid in both.
    """
    parsed_array = from_json(
        concat(lit("["), payload, lit("]")), ArrayType(StructType()), _STANDARD_JSON
    )
    parsed_object = from_json(
        concat(lit('{"body":'), payload, lit("}")),
        StructType([StructField("body", schema)]),
        _STANDARD_JSON,
    )
    return when(size(parsed_array) == 1, parsed_object["body"])


def json_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal with one JVM call rather than several per element."""
    return from_json(lit(json.dumps(value)), data_type)


def json_string(field: Column) -> Column:
    """Return the unescaped value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def json_integer(field: Column) -> Column:
    """Return the value if it is a JSON integer in the signed 64-bit range, otherwise null."""
    return when(schema_of_variant(field) == "BIGINT", field.try_cast("bigint"))


def json_number(field: Column) -> Column:
    """Return the value as a double if it is any JSON number, otherwise null."""
    is_number = schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, field.try_cast("double"))


def json_key(field: Column) -> Column:
    """Parse an integer key from a JSON integer or string: 7, "7", "+7" and "007" all yield 7."""
    digits = regexp_substr(json_string(field), lit(r"\A[+-]?[0-9]+\z"))
    return coalesce(json_integer(field), digits.try_cast("bigint"))
