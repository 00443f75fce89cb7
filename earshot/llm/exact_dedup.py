"""Exact document deduplication using a Golomb-coded fingerprint exchange.

Texts are duplicates if they are equal after collapsing each run of ASCII whitespace to one space.
Each partition sends its short fingerprints, sorted and compressed, to their owners and receives a
bitmap of those that also occur in another partition. Only duplicate *candidates* are then grouped
by full text, so a fingerprint collision never removes a document.

Edge cases: null text is treated as empty, and texts are compared in full regardless of length.
Null ids sort last. Duplicate rows each count toward `group_size` and get the same result, and
`deduplicate` keeps one of them. Empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, lit, min_by, sha2, struct, substring

from earshot.llm.arrays import run_offsets
from earshot.llm.corpus import (
    apply_preserving_columns,
    normalize_whitespace,
    select_texts,
)
from earshot.llm.exchange import MESSAGE_SCHEMA, Exchange, unpack_replies
from earshot.operators.joins import materialize_lookup, join_summary
from earshot.workspace import eager_checkpoint


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates documents by text, keeping the smallest id in each group.

    Fingerprints are sized for a false positive rate of about `false_suspects` among unique
    documents. Each sender or owner holds about `fingerprints_per_task` fingerprints at a time.
    A sender writes to at most `fan_out` receivers, which act as relays if needed. These settings
    do not affect the result.
    """

    false_suspects: float = 1 / 256
    fingerprints_per_task: int = 1_000_000
    fan_out: int = 2048

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row."""
        texts = select_texts(documents)
        digests = _compute_digests(texts)
        candidate_ids = self._suspect_ids(digests)
        unique = digests.join(candidate_ids, _is_candidate(), "left_anti").withColumns(
            {"keep_id": col("doc_id"), "group_size": lit(1)}
        )
        candidates = texts.join(candidate_ids, _is_candidate(), "left_semi")
        candidates = candidates.withColumn("text", normalize_whitespace(col("text")))
        groups = candidates.groupBy("text").agg(
            F.min("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            sha2("text", 256).alias("text_sha256"),
        )
        results = (
            join_summary(candidates, groups, "text").drop("text").unionByName(unique)
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return results.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return one unmodified row for each distinct text."""
        return apply_preserving_columns(documents, self._first_rows)

    def _first_rows(self, df: DataFrame) -> DataFrame:
        candidate_ids = self._suspect_ids(_compute_digests(df))
        sort_key = struct(col("doc_id").isNull(), "doc_id")
        first_rows = (
            df.join(candidate_ids, _is_candidate(), "left_semi")
            .groupBy(normalize_whitespace(col("text")))
            .agg(min_by(struct(*df.columns), sort_key).alias("first"))
        )
        return df.join(candidate_ids, _is_candidate(), "left_anti").union(
            first_rows.select("first.*")
        )

    def _suspect_ids(self, digests: DataFrame) -> DataFrame:
        """Return the ids of rows that share a short fingerprint, as `suspect_id`."""
        row_count = max(digests.count(), 1)
        sender_count = max(
            digests.rdd.getNumPartitions(), ceil(row_count / self.fingerprints_per_task)
        )
        key_count = ceil(row_count / self.false_suspects)
        direct_exchange = Exchange(
            ceil(key_count / sender_count), sender_count / self.false_suspects
        )
        exchange = direct_exchange.relayed(sender_count, key_count, self.fan_out)
        leading_bits = conv(substring("text_sha256", 1, 15), 16, 10).cast("bigint")
        fingerprints = digests.select("doc_id", (leading_bits % key_count).alias("key"))

        # Checkpoint the messages so each reply bitmap joins back to the exact rows it describes.
        rows_per_chunk = self.fingerprints_per_task
        messages = eager_checkpoint(
            fingerprints.mapInArrow(
                lambda batches: _build_messages(batches, exchange, rows_per_chunk),
                f"{MESSAGE_SCHEMA}, holders array<array<bigint>>",
            )
        )
        bitmaps = exchange.replies(messages, _is_duplicate_key)
        replies = messages.select("sender", "owner", "holders").join(
            bitmaps, ["sender", "owner"]
        )
        return materialize_lookup(
            replies.mapInArrow(_find_candidates, "suspect_id bigint")
        )


def _compute_digests(df: DataFrame) -> DataFrame:
    digest = sha2(normalize_whitespace(col("text")), 256)
    return eager_checkpoint(df.select("doc_id", digest.alias("text_sha256")))


def _is_candidate() -> Column:
    return col("doc_id").eqNullSafe(col("suspect_id"))


def _build_messages(
    batches: Iterable[pa.RecordBatch], exchange: Exchange, rows_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Build a partition's messages. Keys are sent once per chunk; ids in `holders` are not sent."""
    for chunk_index, chunk in enumerate(_coalesce_batches(batches, rows_per_chunk)):
        chunk = chunk.sort_by("key")
        keys = chunk["key"].to_numpy()
        offsets = run_offsets(keys)
        ids_by_key = pa.ListArray.from_arrays(offsets, chunk["doc_id"].combine_chunks())
        distinct_keys = keys[offsets[:-1]]
        messages = exchange.messages(
            TaskContext.get().partitionId() << 32 | chunk_index, distinct_keys
        )
        ids_by_owner = pa.ListArray.from_arrays(
            run_offsets(distinct_keys // exchange.owner_range), ids_by_key
        )
        yield from messages.append_column("holders", ids_by_owner).to_batches()


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows_per_chunk: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows_per_chunk:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _is_duplicate_key(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for replies in batches:
        ids_by_key = replies["holders"].flatten()
        is_shared = unpack_replies(replies) | (
            ids_by_key.value_lengths().to_numpy() > 1
        )
        yield pa.record_batch({"suspect_id": ids_by_key.filter(is_shared).flatten()})
