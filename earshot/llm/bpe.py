"""Byte-level BPE encoding, by traversing a trie of distinct words, and decoding.

Dropping the last token of an encoding leaves the encoding of a shorter prefix. Each prefix
therefore only needs its *last token*: the unique token that ends there and does not merge with the
preceding prefix's last token. Each task builds a trie of the distinct words in its texts and
propagates that state depth-first. Every word and shared prefix is encoded once, with no shuffle.

Token ids use the training file format: a binary value of little-endian unsigned 32-bit integers.

Edge cases: a null text is treated as empty and has no ids. Runtime is linear even for one very long
word. Each input row produces one output row, even if its id is null or duplicated. Empty input
produces an empty result.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from earshot.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from earshot.llm.corpus import (
    broadcast_with_code,
    slice_batches,
    select_texts,
    sanitize_utf8,
)
from earshot.llm.vocabulary import Vocabulary, WordSplitter

ID_TYPE = "<u4"
ID_BYTES = 4

_TEXT_BYTES_PER_TRIE = 32 * 1024 * 1024
_STEP_CACHE_SIZE = 500_000


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and token `ids` for each row. Special tokens map to their reserved ids."""
    encoder = broadcast_with_code(documents.sparkSession, Encoder(vocabulary))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encoder.value.encode(batches):
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids.to_binary()})

    return select_texts(documents).mapInArrow(
        encode_partition, "doc_id bigint, ids binary"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `ids` column with its decoded `text`, passing all other columns through.

    Null is treated as no ids, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_table = _build_decode_table(vocabulary)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column="ids"):
            text_bytes = _decode_ids(
                RaggedArray.of(batch["ids"], ID_TYPE), decode_table
            )
            yield batch.set_column(batch.column_names.index("ids"), "ids", text_bytes)

    encoded_df = encoded_df.drop("text")
    decoded_df = encoded_df.mapInArrow(decode_partition, encoded_df.schema)
    return decoded_df.withColumn("text", sanitize_utf8(decoded_df["ids"])).drop("ids")


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, token `ids` and the decoded `text` for each row.

    Unlike chaining `encode` and `decode`, this needs only one Python worker per task.
    """
    encoder = broadcast_with_code(documents.sparkSession, Encoder(vocabulary))
    decode_table = _build_decode_table(vocabulary)

    def round_trip_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encoder.value.encode(batches):
            columns = [doc_ids, ids.to_binary(), _decode_ids(ids, decode_table)]
            yield pa.record_batch(columns, ["doc_id", "ids", "text"])

    result_df = select_texts(documents).mapInArrow(
        round_trip_partition, "doc_id bigint, ids binary, text binary"
    )
    return result_df.withColumn("text", sanitize_utf8(result_df["text"]))


class Trie:
    """A trie of sorted, distinct, non-empty words, with its nodes numbered in depth-first order.

    Node 0 is the root. `depths` and `labels` hold the depth and incoming edge label of each
    non-root node, and `word_nodes` holds the terminal node of each word.
    """

    def __init__(self, sorted_words: pa.Array):
        # Each word adds one node per byte after its common prefix with the previous word.
        words = RaggedArray.of(sorted_words)
        starts = words.offsets[:-1]
        lengths = words.lengths
        prefix_lengths = np.zeros(len(words), np.int64)
        active_rows = np.arange(1, len(words))
        while len(active_rows):
            depth = prefix_lengths[active_rows[0]]
            active_rows = active_rows[lengths[active_rows - 1] > depth]
            prev_bytes, curr_bytes = (
                words.values[starts[rows] + depth]
                for rows in (active_rows - 1, active_rows)
            )
            active_rows = active_rows[prev_bytes == curr_bytes]
            prefix_lengths[active_rows] += 1
        self.depths = concat_ranges(prefix_lengths + 1, lengths - prefix_lengths)
        self.labels = words.values[
            concat_ranges(starts + prefix_lengths, lengths - prefix_lengths)
        ]
        self.word_nodes = np.cumsum(lengths - prefix_lengths)


class _MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        return self.setdefault(key, self._compute(key))


class Encoder:
    """Encodes texts within a task. Its size is bounded by the vocabulary and `_STEP_CACHE_SIZE`.

    The state of a prefix is its longest *suffix* that is also a prefix of some token. The tokens
    that end after the next byte depend only on that suffix, so state transitions are cached, as
    are token pair compatibility checks.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = WordSplitter(list(vocabulary.special))
        self._token_starts = {
            token[:end]
            for token in vocabulary.ordinary
            for end in range(1, len(token) + 1)
        }
        self._steps_from = _MemoDict(
            lambda suffix: _MemoDict(partial(self._step, suffix))
        )
        self._may_follow = _MemoDict(
            lambda token: _MemoDict(partial(vocabulary.stay_apart, right=token))
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield the `doc_id` column and token ids for each successive slice of rows."""
        for batch in slice_batches(batches, _TEXT_BYTES_PER_TRIE):
            chunks = list(slice_batches([batch]))
            dictionaries, split_texts = zip(
                *(self._splitter.split(chunk["text"]) for chunk in chunks)
            )
            merged = pa.concat_arrays(dictionaries).dictionary_encode()
            sort_order = pc.sort_indices(merged.dictionary).cast(pa.int32())
            encodings = self._encode_words(merged.dictionary.take(sort_order))
            encoding_indices = (
                pc.inverse_permutation(sort_order).take(merged.indices).to_numpy()
            )
            encoding_indices = np.split(
                encoding_indices, np.cumsum(list(map(len, dictionaries)))
            )
            for chunk, chunk_indices, words in zip(
                chunks, encoding_indices, split_texts
            ):
                yield chunk["doc_id"], encodings.take(chunk_indices).take(
                    words.values
                ).merge(words.offsets)

    def _encode_words(self, sorted_words: pa.Array) -> RaggedArray:
        """Encode the words by traversing their trie, building it in bounded-size chunks."""
        encodings = []
        for chunk in slice_batches([pa.record_batch({"text": sorted_words})]):
            trie = Trie(chunk["text"])
            last_tokens, backpointers = self._walk(trie)
            for name, token in self._vocabulary.special.items():
                is_special = np.asarray(pc.equal(chunk["text"], name.encode()))
                trie.word_nodes[is_special] = len(last_tokens)
                last_tokens.append(token)
                backpointers.append(0)
            chunk_encodings = _backtrack_tokens(
                trie.word_nodes, np.asarray(last_tokens), np.asarray(backpointers)
            )
            encodings.append(chunk_encodings.to_binary())
            self._forget_if_full()
        return RaggedArray.of(pa.chunked_array(encodings, pa.binary()), ID_TYPE)

    def _walk(self, trie: Trie) -> tuple[array, array]:
        """Return each node's last token and a backpointer to the node where that token starts."""
        last_tokens = array("i", [0])
        backpointers = array("i", [0])
        path = [(self._steps_from[b""], 0, 0)] * (trie.depths.max() + 1)
        for node, (depth, byte) in enumerate(
            zip(trie.depths.data, trie.labels.data), 1
        ):
            transitions, candidates = path[depth - 1][0][byte]
            for token, length, may_follow in candidates:
                _, prev_token, prev_node = path[depth - length]
                if length == depth or may_follow[prev_token]:
                    break
            path[depth] = (transitions, token, node)
            last_tokens.append(token)
            backpointers.append(prev_node)
        return last_tokens, backpointers

    def _step(
        self, suffix: bytes, byte: int
    ) -> tuple[_MemoDict, list[tuple[int, int, _MemoDict]]]:
        """Consume `byte`; return the next transitions and tokens ending there, longest first."""
        extended = suffix + bytes([byte])
        token_to_id = self._vocabulary.ordinary
        matches = [
            extended[start:]
            for start in range(len(extended))
            if extended[start:] in self._token_starts
        ]
        candidates = [
            (token_to_id[match], len(match), self._may_follow[token_to_id[match]])
            for match in matches
            if match in token_to_id
        ]
        return self._steps_from[matches[0]], candidates

    def _forget_if_full(self) -> None:
        caches = [*self._steps_from.values(), *self._may_follow.values()]
        if sum(map(len, caches)) > _STEP_CACHE_SIZE:
            for cache in caches:
                cache.clear()


def _build_decode_table(vocabulary: Vocabulary) -> RaggedArray:
    """Build a lookup table from token id to bytes, with a final empty row for unknown ids."""
    return RaggedArray.of(pa.array([*vocabulary.spellings, b""]))


def _decode_ids(ids: RaggedArray, decode_table: RaggedArray) -> pa.Array:
    return (
        decode_table.take(np.minimum(ids.values, len(decode_table) - 1))
        .merge(ids.offsets)
        .to_binary()
    )


def _backtrack_tokens(
    nodes: np.ndarray, last_tokens: np.ndarray, backpointers: np.ndarray
) -> RaggedArray:
    """Rebuild the encoding of each node's prefix by following backpointers from its last token."""

    def follow_backpointers() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_indices = np.arange(len(nodes))
        curr_nodes = nodes
        while len(word_indices):
            yield word_indices, curr_nodes
            curr_nodes = backpointers[curr_nodes]
            word_indices = word_indices[curr_nodes > 0]
            curr_nodes = curr_nodes[curr_nodes > 0]

    lengths = np.zeros(len(nodes), np.int64)
    for word_indices, _ in follow_backpointers():
        lengths[word_indices] += 1
    encodings = RaggedArray(
        np.empty(lengths.sum(), ID_TYPE), lengths_to_offsets(lengths)
    )
    for offset_from_end, (word_indices, curr_nodes) in enumerate(
        follow_backpointers(), 1
    ):
        encodings.values[encodings.offsets[word_indices + 1] - offset_from_end] = (
            last_tokens[curr_nodes]
        )
    return encodings
