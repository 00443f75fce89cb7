"""Toxicity scoring using a weighted lexicon that handles obfuscated spellings.

Text is normalized (*folded*) to plain lowercase words, and a single Aho-Corasick pass finds all
terms and exception phrases. Hits inside an exception phrase are ignored. The remaining weights are
summed and normalized by text length, so an isolated hit in a long text has little effect.

Edge cases: null, empty or wordless text has no hits and is scored on the bias alone. Texts of any
length are matched in full, in linear time. Rows are scored independently, even with null or
duplicate ids. A score equal to the threshold counts as toxic. Empty input produces empty output.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from earshot.llm.corpus import sanitize_utf8
from earshot.llm.training import sigmoid

STEM_WILDCARD = "*"

# Map Cyrillic and Greek homoglyphs to Latin letters.
_HOMOGLYPHS = {
    **str.maketrans("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw"),
    **str.maketrans("АВЕКМНОРСТУХЅІЈ", "abekmhopctyxsij"),
    **str.maketrans("αβεικνορτυχ", "abeikvoptux"),
    **str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx"),
}
# Map leetspeak digits and symbols to letters. Since 1 can mean i or l, l is also normalized to i.
_LEET_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")
_LEET_SYMBOLS = "@$!"
_LEET_PATTERN = re.compile(f"[0-9{_LEET_SYMBOLS}][0-9{_LEET_SYMBOLS}]*")

_SMOOTHING_WORDS = 100


class _NormalizationTable(dict):
    """A translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, point: int) -> str:
        decomposed = (
            unicodedata.normalize("NFKD", chr(point)).translate(_HOMOGLYPHS).casefold()
        )
        base_chars = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Mc", "Cf")
        )
        normalized = "".join(
            char if char.isalnum() or char in _LEET_SYMBOLS else " "
            for char in base_chars
        )
        return self.setdefault(point, normalized.replace("l", "i"))


_NORMALIZATION_TABLE = _NormalizationTable()


def fold(text: str | None) -> str:
    """Normalize case, accents, homoglyphs and leetspeak, leaving one space around each word."""
    normalized = _LEET_PATTERN.sub(
        _decode_leetspeak, f" {text or ''} ".translate(_NORMALIZATION_TABLE)
    )
    for symbol in _LEET_SYMBOLS:
        normalized = normalized.replace(symbol, " ")
    return " ".join(["", *normalized.split(), ""])


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter, except symbols at the end of a word."""
    after_letter, before_letter = (
        run.string[index].isalpha() for index in (run.start() - 1, run.end())
    )
    if before_letter:
        return (run[0] if after_letter else run[0].lstrip("!")).translate(
            _LEET_SUBSTITUTIONS
        )
    return (
        run[0].rstrip(_LEET_SYMBOLS).translate(_LEET_SUBSTITUTIONS)
        if after_letter
        else run[0]
    )


def hit_weight(normalized: str) -> float:
    """Return the weight of one hit as a rate per 100 words, smoothed by adding 100 words."""
    return 100 / (normalized.count(" ") - 1 + _SMOOTHING_WORDS)


class Matcher:
    """Finds `terms` in normalized text, ignoring matches inside any of the `exceptions`."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for term_index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            is_stem = term.endswith(STEM_WILDCARD)
            pattern = fold(term).rstrip() if is_stem else fold(term)
            if pattern.strip():
                self._automaton.add_word(pattern, (term_index, len(pattern), is_stem))
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> list[tuple[int, int, int]]:
        """Return each hit's term index and the offsets of the spaces before and after it."""
        hits, exception_hits = [], []
        matches = self._automaton.iter(normalized) if self._automaton else ()
        for end, (term_index, length, is_stem) in matches:
            if not is_stem or normalized[end + 1] != " ":
                target = exception_hits if term_index is None else hits
                target.append(
                    (term_index, end + 1 - length, normalized.index(" ", end))
                )
        exception_hits.sort(key=lambda hit: hit[1])
        starts = [start for _, start, _ in exception_hits]
        max_ends = [-1, *accumulate((end for _, _, end in exception_hits), max)]
        return [hit for hit in hits if max_ends[bisect_right(starts, hit[1])] < hit[2]]


@dataclass(frozen=True)
class Lexicon:
    """Term `weights`, and the allowlisted phrases (`exceptions`) in which terms are ignored.

    Each entry is a word or phrase. A trailing `*` matches any longer word with that prefix.
    The log-odds of toxicity are `bias` plus the summed weights of all hits, scaled by `hit_weight`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic, from 0 to 1."""
        weights = list(self.weights.values())

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = Matcher(list(self.weights), self.exceptions)
            for texts in batches:
                weighted_sums = [
                    hit_weight(normalized)
                    * sum(weights[hit[0]] for hit in matcher.hits(normalized))
                    for normalized in (fold(scalar.as_py()) for scalar in texts)
                ]
                yield pa.array(sigmoid(self.bias + np.array(weighted_sums)))

        return arrow_udf(score_batches, "double")(sanitize_utf8(text))

    def clean(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below `threshold`, unmodified."""
        return documents.filter(self.score(col("text")) < threshold)
