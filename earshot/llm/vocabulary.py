"""Vocabulary, merge rules and pre-tokenization for a byte-level BPE tokenizer."""

import json
import re
from dataclasses import dataclass
from itertools import count, pairwise
from math import inf
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from earshot.llm.arrays import CharacterTable, RaggedArray

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One sample per character class: whitespace, letter and digit. All other characters form a fourth
# class. Words are runs of a single class.
_CHARACTER_CLASS_SAMPLES = "\na0"
_WHITESPACE_CLASS = 0


@dataclass(frozen=True)
class Vocabulary:
    """The parsed contents of a tokenizer file.

    `spellings` holds the bytes of each token id, and `merge_ranks` maps id pairs to their rank.
    `ordinary` maps the bytes of each token reachable by merging to its id, and `origins` maps that
    id to (rank, left id, right id). `special` maps special tokens, which are never split, to ids.
    """

    spellings: list[bytes]
    merge_ranks: dict[tuple[int, int], int]
    ordinary: dict[bytes, int]
    origins: dict[int, tuple[int, int, int]]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Read a file in the JSON format of the `tokenizers` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} does not define a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        bytes_by_id = {
            token_id: token.encode() for token, token_id in special.items()
        } | {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in ids.items()
            if token not in special
        }
        vocabulary = cls(
            spellings=[
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            merge_ranks={},
            ordinary={bytes([byte]): ids[token] for token, byte in alphabet.items()},
            origins={ids[token]: (-1, -1, -1) for token in alphabet},
            special=special,
        )
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            vocabulary._add_merge(rank, ids[left], ids[right], ids[left + right])
        return vocabulary

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes their merges in reverse rank order, checking that the pair across the boundary would
        not have merged before the merge just undone. The leftmost merge wins ties.
        """
        rank_limit = inf
        while self.merge_ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _add_merge(self, rank: int, left: int, right: int, merged: int) -> None:
        if (
            left in self.origins
            and right in self.origins
            and self.stay_apart(left, right)
        ):
            self.origins[merged] = (rank, left, right)
            self.ordinary[self.spellings[merged]] = merged
        self.merge_ranks[left, right] = rank


class WordSplitter:
    """Pre-tokenizes texts into words that merges cannot cross; each `special` token is one word."""

    def __init__(self, special: list[str]):
        self._kinds = CharacterTable(_classify_character)
        longest_first = sorted(special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"\A(?!)")

    def split(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return a dictionary array of distinct words as bytes, and each text's indices into it."""
        characters = RaggedArray.of_characters(texts)
        utf8 = RaggedArray.of(texts)
        code_points = characters.values
        joined = utf8.values.tobytes().decode()
        is_boundary, is_inside_special = np.zeros((2, len(code_points) + 1), bool)
        is_boundary[characters.offsets] = True
        for start, end in pairwise(characters.offsets.tolist()):
            for match in self._special.finditer(joined, start, end):
                is_boundary[list(match.span())] = True
                is_inside_special[match.start() + 1 : match.end()] = True

        classes = self._kinds[code_points]
        is_start = is_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        # Split off the last whitespace character before a word; a space becomes the word's prefix.
        is_start[:-2] |= (
            (classes[:-1] == _WHITESPACE_CLASS)
            & (classes[1:] != _WHITESPACE_CLASS)
            & ~is_boundary[1:-1]
        )
        _separate_contractions(code_points, is_boundary, is_start)

        starts = np.flatnonzero(is_start & ~is_inside_special)
        byte_offsets = np.flatnonzero(np.append(utf8.values & 0xC0 != 0x80, True))
        words = (
            RaggedArray(utf8.values, byte_offsets[starts])
            .to_binary()
            .dictionary_encode()
        )
        text_offsets = np.searchsorted(starts, characters.offsets)
        return words.dictionary, RaggedArray(words.indices.to_numpy(), text_offsets)


def _separate_contractions(
    code_points: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


def _classify_character(character: str) -> int:
    """Classify using the library's pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        *(
            len(pre_tokenize(sample + character)) == 1
            for sample in _CHARACTER_CLASS_SAMPLES
        ),
        True,
    ].index(True)


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Visible bytes represent themselves; others start at U+0100."""
    placeholders = map(chr, count(256))
    return {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        ): byte
        for byte in range(256)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
