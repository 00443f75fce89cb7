"""Training sequence packing using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents and attention cost (the sum of its pieces'
squared lengths). Pieces are placed in descending order of length. Each is assigned to the sequence
that fits it in all three dimensions and has the smallest weighted norm of remaining capacity.
Pieces are hash-partitioned into shards of bounded size, which are packed independently.

Edge cases: null or empty text produces only the end token, and long text is split without
truncation. Rows with null or duplicate ids are packed normally. Pieces of equal length are placed
in id order, and ties between sequences go to the oldest. Empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)

from earshot.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from earshot.llm.bpe import Encoder
from earshot.llm.corpus import broadcast_with_code, select_texts, extend_schema
from earshot.llm.vocabulary import Vocabulary
from earshot.workspace import eager_checkpoint

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Packer:
    """Packs sequences up to `max_tokens` tokens, `max_documents` pieces and `max_attention` cost.

    `max_attention` defaults to the cost of one full-length piece. A piece that exceeds this budget
    by itself gets its own sequence. `weights` scale the remaining token, document and attention
    capacity in the norm. Each task packs about `pieces_per_shard` pieces at a time.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    pieces_per_shard: int = 32_768

    def __post_init__(self) -> None:
        if self._capacity.min() < 1 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive, and weights must not be negative"
            )

    @property
    def _capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])

    def pieces(
        self, documents: DataFrame, vocabulary: Vocabulary, end_token_id: int
    ) -> DataFrame:
        """Tokenize each text, append `end_token_id` and split it into pieces of up to `max_tokens`.

        The first piece holds the remainder and the rest are full length. Each row has `doc_id`,
        `piece` (its index), `start` (its token offset in the document), `length` and `ids`.
        """
        max_tokens = self.max_tokens
        encoder = broadcast_with_code(documents.sparkSession, Encoder(vocabulary))

        def tokenize_and_split(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, token_ids in encoder.value.encode(batches):
                terminated_ids = np.insert(
                    token_ids.values, token_ids.offsets[1:], end_token_id
                )
                yield _cut(
                    doc_ids,
                    RaggedArray(
                        terminated_ids, lengths_to_offsets(token_ids.lengths + 1)
                    ),
                    max_tokens,
                )

        return select_texts(documents).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)

    def place(self, pieces: DataFrame) -> DataFrame:
        """Assign each row a `sequence_id` and `offset`. Requires `doc_id`, `piece` and `length`."""
        pieces = eager_checkpoint(pieces.drop("sequence_id", "offset"))
        shard_count = max(1, ceil(pieces.count() / self.pieces_per_shard))
        shard = pmod(xxhash64("doc_id", "piece"), lit(shard_count))
        capacity = self._capacity
        weights = np.array(self.weights)
        schema, arrow_schema = extend_schema(pieces, _PLACEMENT_SCHEMA)

        def pack_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
            sort_keys = [
                ("length", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
            table = table.sort_by(sort_keys)
            local_ids, offsets = best_fit(table["length"].to_numpy(), capacity, weights)
            table = table.append_column(
                "sequence_id", [local_ids * shard_count + key[0].as_py()]
            )
            return table.append_column("offset", [offsets]).cast(arrow_schema)

        return pieces.groupBy(shard).applyInArrow(pack_shard, schema)


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Aggregate placed pieces into one row per `sequence_id` with `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        placements.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset. `lengths` must be in descending order.

    Adding a piece only reduces a sequence's norm, so the best sequence remains the best for pieces
    of the same length until it is full. All pieces of one length are therefore placed in one step.
    """
    if len(lengths) and not 1 <= lengths[-1] <= lengths[0] <= capacity[0]:
        raise ValueError(f"pieces must have from 1 to {capacity[0]} tokens")
    remaining = np.tile(capacity, (len(lengths), 1))
    assignments, offsets = np.empty((2, len(lengths)), np.int64)
    sequence_count = 0
    for start, end in pairwise(run_offsets(lengths)):
        length = int(lengths[start])
        piece_count = end - start
        demand = np.minimum([length, 1, length**2], capacity)
        candidates = np.flatnonzero(remaining[:sequence_count, 0] >= length)
        norms = ((remaining[candidates] - demand) / capacity) ** 2 @ weights
        ranked = np.append(
            candidates[np.argsort(norms, kind="stable")],
            sequence_count + np.arange(piece_count),
        )
        free_slots = (remaining[ranked] // demand).min(axis=1)
        assigned_counts = np.diff(
            np.minimum(lengths_to_offsets(free_slots), piece_count)
        )

        assignments[start:end] = np.repeat(ranked, assigned_counts)
        offsets[start:end] = (
            capacity[0]
            - remaining[assignments[start:end], 0]
            + length * concat_ranges(0, assigned_counts)
        )
        remaining[ranked] -= np.outer(assigned_counts, demand)
        sequence_count = max(sequence_count, assignments[end - 1] + 1)
    return assignments, offsets


def _cut(doc_ids: pa.Array, token_ids: RaggedArray, max_tokens: int) -> pa.RecordBatch:
    piece_counts = -(-token_ids.lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        token_ids.lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": RaggedArray(
                token_ids.values, lengths_to_offsets(lengths)
            ).to_binary(),
        }
    )
