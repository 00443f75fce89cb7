"""NumPy views of Arrow columns for vectorized text processing within a task."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `keys` (equal-length arrays) are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives an independent hash function."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN % 2**64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def ngram_hashes(items: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each full window of `ngram_size` consecutive items."""
    num_ngrams = max(len(items) - ngram_size + 1, 0)
    hashes = items[:num_ngrams].astype(np.uint64)
    for shift in range(1, ngram_size):
        hashes *= np.uint64(_GOLDEN)
        hashes += items[shift : shift + num_ngrams]
    return mix_hash(hashes, ngram_size)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row i is `values[offsets[i]:offsets[i + 1]]`, with no unused values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1") -> Self:
        """View the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_characters(cls, texts: pa.Array) -> Self:
        """Build a ragged array with one row of Unicode code points per text."""
        concatenated = cls.of(texts).values.tobytes().decode()
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        return cls(
            np.frombuffer(concatenated.encode("utf-32-le"), "<u4"),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def gram_starts(self, ngram_size: int) -> Self:
        """Return, for each row, the start positions of the n-grams that fit within it."""
        counts = np.maximum(self.lengths - ngram_size + 1, 0)
        return RaggedArray(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def filter(self, mask: np.ndarray) -> Self:
        """Return the same rows with only the values selected by `mask`."""
        return RaggedArray(
            self.values[mask], lengths_to_offsets(self.lengths - self.count(~mask))
        )

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at `indices`, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def merge(self, group_offsets: np.ndarray) -> Self:
        """Concatenate the rows between consecutive `group_offsets` into one row per group."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    `starts` and `ends` hold each word's byte offsets in `text_bytes`, and `by_text` groups the
    start offsets into one row per text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.text_bytes = RaggedArray.of(texts)
        data = self.text_bytes.values
        text_offsets = self.text_bytes.offsets
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        self.by_text = RaggedArray(
            self.starts, np.searchsorted(self.starts, text_offsets)
        )

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `indices`."""
        data = self.text_bytes.values
        words_and_separators = RaggedArray(
            data, np.append(np.c_[self.starts, self.ends], len(data))
        )
        return words_and_separators.to_binary().take(2 * indices)

    def numbered(self) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode the words, returning one row of indices per text and the dictionary."""
        encoded = self.spellings(np.arange(len(self.starts))).dictionary_encode()
        return (
            RaggedArray(encoded.indices.to_numpy(), self.by_text.offsets),
            encoded.dictionary,
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing its 8-byte chunk hashes. Stable across tasks."""
        padded = np.append(self.text_bytes.values, np.zeros(8, np.uint8))
        chunk_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets = lengths_to_offsets(chunk_counts)
        word_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        positions = (self.starts - 8 * offsets[:-1])[word_indices] + np.arange(
            0, 8 * offsets[-1], 8
        )
        remaining_bytes = (self.ends[word_indices] - positions).view(np.uint64)
        chunks = chunk_view[positions] << 64 - 8 * np.minimum(remaining_bytes, 8)
        prefix_sums = np.cumsum(mix_hash(chunks + remaining_bytes * np.uint64(_GOLDEN)))
        return np.diff(prefix_sums[offsets[1:] - 1], prepend=np.uint64(0))


class CharacterTable:
    """Lazy lookup table from code points to integers. Calls `map_char` once per character seen."""

    def __init__(self, map_char: Callable[[str], int]):
        self._describe = map_char
        self._known = np.full(0, -1, np.int32)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        if (pad_width := int(code_points.max(initial=0)) + 1 - len(self._known)) > 0:
            self._known = np.pad(self._known, (0, pad_width), constant_values=-1)
        cached = self._known.take(code_points)
        new_code_points = np.unique(code_points[cached < 0])
        self._known[new_code_points] = [
            self._describe(chr(code_point)) for code_point in new_code_points
        ]
        return self._known.take(code_points) if len(new_code_points) else cached


def coverage_mask(starts: np.ndarray, window_size: int, length: int) -> np.ndarray:
    """Return a boolean mask of `length` that is true for `window_size` positions per start."""
    is_covered = np.zeros(length, bool)
    for shift in range(window_size):
        is_covered[starts + shift] = True
    return is_covered
