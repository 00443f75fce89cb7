"""Shared helpers for reading document DataFrames and processing their text in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.arrays import run_offsets

SLICE_BYTES = 512 * 1024

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space and replace null with an empty string."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE, " ")


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    return make_valid_utf8(text.cast("string"))


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as bigint, `text` as valid UTF-8, and any `extra_cols`."""
    doc_id = col("doc_id").cast("bigint")
    text = sanitize_utf8(col("text"))
    return documents.select(doc_id.alias("doc_id"), text.alias("text"), *extra_cols)


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, temporarily renaming passthrough columns to avoid name collisions."""
    temp_names = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(documents.columns)
    ]
    extra_cols = [name for name in temp_names if name.startswith("other_")]
    return (
        transform(select_texts(documents.toDF(*temp_names), *extra_cols))
        .select(temp_names)
        .toDF(*documents.columns)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to about `target_bytes` of `column` each, to bound memory."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        for start, end in pairwise(run_offsets(cumulative_bytes // target_bytes)):
            yield batch[start:end]


def extend_schema(df: DataFrame, extra_ddl: str) -> tuple[StructType, pa.Schema]:
    """Return the Spark and Arrow schemas of `df` with the `extra_ddl` columns appended.

    Use the Arrow schema to cast task output: tasks receive timestamps in the session time zone
    but must return them in UTC.
    """
    schema = StructType([*df.schema, *StructType.fromDDL(extra_ddl)])
    return schema, to_arrow_schema(schema)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value and its code. Each worker reuses one copy across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_texts(
    documents: DataFrame, compute_columns: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Apply `compute_columns` to batches of texts and return its output alongside `doc_id`."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **compute_columns(batch["text"])}
            )

    return select_texts(documents).mapInArrow(map_partition, f"doc_id bigint, {schema}")
