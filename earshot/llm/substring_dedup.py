"""Cross-document substring deduplication with a count-min sketch prefilter.

A *window* is a fixed-length word n-gram within one document. A word is removed if it lies in a
window that also occurs in a document with a smaller id. Documents are hash-partitioned once into
blocks of a few megabytes, and each block is processed in three passes:

1. Sketch the block's windows. The per-block sketches are summed into one count-min sketch. It
   grows with the corpus, so it is partitioned by counter range and never collected in one place.
2. Look up which of the block's counters are at least two. The sketch never underestimates, so no
   duplicate is missed. Only these candidate windows are shuffled and grouped by their exact words.
3. Remove the windows that were found in an earlier document.

Edge cases: null text has no words and stays null. Texts shorter than a window and repeats within
a single text are left unchanged. Rows with the same id are not deduplicated against each other.
A row with a null id is never modified and never causes a removal. A very long text is processed
in full by one task, which needs about 40 times its size in memory. Empty input yields empty output.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    substring_index,
    xxhash64,
)

from earshot.llm.arrays import (
    TokenizedTexts,
    coverage_mask,
    ngram_hashes,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from earshot.llm.corpus import apply_preserving_columns, select_texts, extend_schema
from earshot.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    unpack_replies,
    cap_duplicates,
)

_ANCHOR_WORDS = 5
_MAX_RUN_LENGTH = 32
_COUNTERS_PER_OWNER = 2**22

_RUN_SCHEMA = (
    "block bigint, start bigint, windows bigint, route bigint, words string, "
    "doc_id bigint, first_id bigint"
)
_REMOVAL_STATS_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: bigint, length: bigint>>"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes duplicate windows of `window_words` words. Other settings only affect performance.

    The sketch has `depth` rows, each with `counters_per_byte` counters per byte of text. A task
    holds about `block_bytes` of text at a time. Windows whose anchor phrase is counted at least
    `crowd` times are spread across all tasks to avoid skew. A block writes to at most `fan_out`
    destinations; a sketch with more counter ranges than that is merged in multiple stages.
    """

    window_words: int = 13
    depth: int = 2
    counters_per_byte: float = 2.0
    block_bytes: int = 4 * 1024 * 1024
    crowd: int = 1024
    fan_out: int = 32_768

    def cuts(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the deduplicated `text`, `n_words`, `n_removed` and `spans` per row.

        Each span gives the `start` and `length` of a removed range, in words. Whitespace following
        a removed word is also removed; all other text is preserved.
        """
        return self._cut(select_texts(documents))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate passages and drop documents that had all their words removed.

        Other columns are passed through, so they must have Arrow-compatible types.
        """
        is_fully_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
        return apply_preserving_columns(
            documents, lambda df: self._cut(df).filter(~is_fully_removed)
        )

    def _cut(self, documents: DataFrame) -> DataFrame:
        total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 1
        block_count = ceil(total_bytes / self.block_bytes)
        block_id = pmod(xxhash64("doc_id"), lit(block_count))
        blocks = documents.withColumn("block", block_id).groupBy("block")

        sketch = _CountMinSketch(
            self, ceil(total_bytes * self.counters_per_byte), block_count
        )
        block_sketches = blocks.applyInArrow(
            lambda block: sketch.of_block(block), MESSAGE_SCHEMA
        )
        estimates = sketch.exchange.replies(
            block_sketches, sketch.merge, enough=max(2, self.crowd)
        )
        runs = blocks.cogroup(estimates.groupBy("sender")).applyInArrow(
            lambda block, replies: sketch.candidates(block, replies), _RUN_SCHEMA
        )
        repeats = _find_repeated_windows(runs, self.window_words).groupBy("block")
        schema, arrow_schema = extend_schema(documents, _REMOVAL_STATS_SCHEMA)
        return blocks.cogroup(repeats).applyInArrow(
            lambda block, block_repeats: _remove_repeats(
                block, block_repeats, self.window_words
            ).cast(arrow_schema),
            schema,
        )


class _Windows:
    """A block's windows, with their word offsets (`starts`), `hashes` and `anchors`.

    An anchor is a minimiser: the smallest hash among a window's shorter n-grams. Identical windows
    share an anchor, as do most adjacent ones, which can therefore be shuffled as one run of words.
    """

    def __init__(self, block: pa.Table, size: int):
        self.rows, self.size = _sort_block(block), size
        self.words = TokenizedTexts(self.rows["text"])
        self.starts = self.words.by_text.gram_starts(size).values
        word_hashes = self.words.hashes()
        hashes = ngram_hashes(word_hashes, size)
        phrase_words = min(_ANCHOR_WORDS, size)
        phrase_hashes = ngram_hashes(word_hashes, phrase_words)
        shifted = (
            phrase_hashes[shift:][: len(hashes)]
            for shift in range(size - phrase_words + 1)
        )
        self.hashes, self.anchors = (
            hashes[self.starts],
            reduce(np.minimum, shifted)[self.starts],
        )

    def runs(self, starts: np.ndarray, partition_keys: np.ndarray) -> dict:
        """Merge adjacent windows with the same partition key into runs, as `_RUN_SCHEMA` columns.

        A run that occurs in an earlier document of the same block is a known duplicate. It gets
        null `words` and its own partition key, so a hot passage is shuffled only once per block.
        """
        row_indices = np.searchsorted(self.words.by_text.offsets, starts, "right") - 1
        run_bounds = run_offsets(
            starts - np.arange(len(starts)), partition_keys, row_indices
        )
        first_indices = np.flatnonzero(
            concat_ranges(0, np.diff(run_bounds)) % _MAX_RUN_LENGTH == 0
        )
        window_counts = np.diff(first_indices, append=len(starts))
        starts = starts[first_indices]
        partition_keys = partition_keys[first_indices]
        doc_ids = self.rows["doc_id"].take(row_indices[first_indices])

        lengths = window_counts + self.size - 1
        run_words = self.words.spellings(concat_ranges(starts, lengths))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), run_words), b" "
        )
        first_ids = doc_ids.take(pc.index_in(texts, texts))
        is_unresolved = pc.equal(doc_ids, first_ids).fill_null(False).to_numpy()
        per_run_keys = mix_hash(
            doc_ids.fill_null(0).to_numpy().view(np.uint64)
        ) + starts.view(np.uint64)
        return {
            "start": starts,
            "windows": window_counts,
            "route": np.where(is_unresolved, partition_keys, per_run_keys).view(
                np.int64
            ),
            "words": pc.if_else(is_unresolved, texts.cast(pa.string()), None),
            "doc_id": doc_ids,
            "first_id": first_ids,
        }


class _CountMinSketch:
    """Layout of the distributed count-min sketch, with counters indexed in row-major order.

    A narrower extra row counts anchors so that all blocks agree on which anchors are hot keys.
    """

    def __init__(self, settings: SubstringDedup, width: int, block_count: int):
        self._settings = settings
        self._width = width
        self._anchor_width = ceil(width / 4)
        avg_word_bytes = 6
        mean_gap = block_count * avg_word_bytes * settings.counters_per_byte
        counter_count = settings.depth * width + self._anchor_width
        direct_exchange = Exchange(_COUNTERS_PER_OWNER, mean_gap)
        self.exchange = direct_exchange.relayed(
            block_count, counter_count, settings.fan_out
        )

    def of_block(self, block: pa.Table) -> pa.Table:
        """Build a block's sparse sketch as messages to the owners of its counter ranges."""
        counters = self._counters(_Windows(block, self._settings.window_words))
        return self.exchange.messages(block["block"][0].as_py(), _increments(counters))

    def merge(self, increments: np.ndarray) -> np.ndarray:
        """Sum one counter range across blocks and flag entries whose total meets the threshold."""
        local_indices = increments & (_COUNTERS_PER_OWNER - 1)
        sums = np.zeros(_COUNTERS_PER_OWNER, np.uint32)
        np.add.at(sums, local_indices, np.uint32(1))
        is_window_counter = increments < self._settings.depth * self._width
        return sums[local_indices] >= np.where(
            is_window_counter, 2, self._settings.crowd
        )

    def candidates(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Return runs of the block's windows whose estimated count is at least two."""
        windows = _Windows(block, self._settings.window_words)
        counters = self._counters(windows)
        flagged = _increments(counters)[unpack_replies(replies.sort_by("owner"))]
        row_bounds = np.searchsorted(flagged, np.arange(1, len(counters)) * self._width)
        *flagged_by_row, hot_anchors = np.split(flagged, row_bounds)
        candidate_indices = np.arange(len(windows.starts))
        for row, flagged_in_row in zip(counters, flagged_by_row):
            candidate_indices = candidate_indices[
                _approx_isin(row[candidate_indices], flagged_in_row)
            ]
        # All blocks must give a window the same partition key, so this lookup has to be exact.
        is_hot = np.asarray(
            pc.is_in(counters[-1][candidate_indices], pa.array(hot_anchors))
        )
        partition_keys = np.where(
            is_hot,
            windows.hashes[candidate_indices],
            windows.anchors[candidate_indices],
        )
        runs = windows.runs(windows.starts[candidate_indices], partition_keys)
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(runs["start"])), **runs}
        )

    def _counters(self, windows: _Windows) -> np.ndarray:
        """Return each window's counter index per sketch row, with anchor counters in the last row."""
        depth, width = self._settings.depth, self._width
        counters = np.empty((depth + 1, len(windows.starts)), np.int64)
        for row in range(depth):
            counters[row] = row * width + mix_hash(windows.hashes, row) % width
        counters[depth] = depth * width + windows.anchors % self._anchor_width
        return counters


def _increments(counters: np.ndarray) -> np.ndarray:
    """Return a block's sorted counter indices, one per increment and at most two per counter."""
    anchors = counters[-1][run_offsets(counters[-1])[:-1]]
    increments = np.concatenate([*counters[:-1], anchors])
    increments.sort()
    return cap_duplicates(increments, 2)


def _approx_isin(counters: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Test which `counters` are in `members`: no false negatives, false positive rate below 1/64."""
    bitmap = np.zeros(2 ** len(members).bit_length(), np.int64)
    index_mask = len(bitmap) - 1
    np.bitwise_or.at(bitmap, (members >> 6) & index_mask, 1 << (members & 63))
    return (bitmap[(counters >> 6) & index_mask] >> (counters & 63)) & 1 == 1


def _find_repeated_windows(runs: DataFrame, size: int) -> DataFrame:
    """Explode runs into windows; return `block` and `start` of those seen in an earlier document."""
    prefix = call_function("substring_index", "words", lit(" "), col("shift") + size)
    windows = (
        runs.repartition("route")
        .withColumn("shift", explode(sequence(lit(0), col("windows").cast("int") - 1)))
        .withColumn("words", substring_index(prefix, " ", -size))
        .withColumn("start", col("start") + col("shift"))
        .withColumn(
            "first_id", F.min("first_id").over(Window.partitionBy("route", "words"))
        )
    )
    return windows.filter(col("doc_id") > col("first_id")).select("block", "start")


def _remove_repeats(block: pa.Table, repeats: pa.Table, size: int) -> pa.Table:
    rows = _sort_block(block).drop_columns("block")
    words = TokenizedTexts(rows["text"])
    by_text = words.by_text
    text_bytes = words.text_bytes
    is_removed = coverage_mask(repeats["start"].to_numpy(), size, len(words.starts))

    row_indices = by_text.row_numbers()
    run_bounds = run_offsets(is_removed, row_indices)
    is_span = is_removed[run_bounds[:-1]]
    span_starts = run_bounds[:-1][is_span]
    span_ends = run_bounds[1:][is_span]
    span_rows = row_indices[span_starts]
    spans = pa.StructArray.from_arrays(
        [span_starts - by_text.offsets[span_rows], span_ends - span_starts],
        ["start", "length"],
    )

    next_word_starts = np.append(words.starts, len(text_bytes.values))[span_ends]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(next_word_starts, text_bytes.offsets[span_rows + 1])
    keep_mask = np.ones(len(text_bytes.values), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    deduplicated_texts = text_bytes.filter(keep_mask).to_binary().cast(pa.string())
    return pa.table(
        dict(zip(rows.column_names, rows.columns))
        | {
            "text": pc.if_else(rows["text"].is_valid(), deduplicated_texts, None),
            "n_words": by_text.lengths,
            "n_removed": by_text.count(is_removed),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(span_starts, by_text.offsets), spans
            ),
        }
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that every pass and task retry sees the same order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
