"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are interleaved, with one bit per language in each cell, so ANDing an n-gram's cells gives all
languages that contain it. Hits are counted per language over the whole text and corrected for
each filter's false positive rate. The language with the highest score is predicted.

Edge cases: null text and text without letters get `und` with score 0, as does all text if the
model is empty. Training ignores rows with a null `lang`. Long texts are not truncated. Ties go to
the language with more training text. Each input row produces one output row, even if its id is
null or duplicated. Empty input produces empty output.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from earshot.llm.arrays import CharacterTable, RaggedArray, ngram_hashes
from earshot.llm.corpus import map_texts, slice_batches, select_texts
from earshot.workspace import eager_checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NUM_PROBES = 2


def _fold_character(character: str) -> int:
    """Return the lowercase code point of a letter or mark, or 0 (word separator) otherwise."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


_CASE_FOLD_TABLE = CharacterTable(_fold_character)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all `languages` over n-grams of the given `sizes`.

    `cells` has one row of bytes per cell, where bit i belongs to language i. `false_hits` holds
    each filter's false positive rate.
    """

    languages: tuple[str, ...]
    sizes: tuple[int, ...]
    cells: np.ndarray
    false_hits: np.ndarray

    @classmethod
    def learn(
        cls,
        documents: DataFrame,
        sizes: tuple[int, ...] = (3, 5),
        min_frequency: float = 4e-6,
        max_frequency_ratio: float = 4.0,
        cells_per_gram: float = 16.0,
    ) -> Self:
        """Count the n-grams in `text` by `lang` and build filters from the characteristic ones.

        An n-gram is selected for a language if its relative frequency is at least `min_frequency`
        and it is at most `max_frequency_ratio` times as frequent in any other language, which
        excludes quotations and boilerplate. Each language therefore has at most
        1 / `min_frequency` n-grams, which bounds the filter size.
        """
        texts = select_texts(documents, col("lang").cast("string")).select(
            "lang", "text"
        )
        partial_counts = texts.dropna().mapInArrow(
            lambda batches: _count_ngrams(batches, sizes),
            "lang string, gram bigint, uses bigint",
        )
        counts = eager_checkpoint(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = dict(counts.groupBy("lang").sum("uses").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
        if not totals:
            return cls((), sizes, np.zeros((1, 0), np.uint8), np.zeros(0))

        totals_map = create_map(
            *(lit(item) for entry in totals.items() for item in entry)
        )
        frequencies = counts.withColumn("share", col("uses") / totals_map[col("lang")])
        selected_ngrams = eager_checkpoint(
            frequencies.filter(col("share") >= min_frequency)
            .withColumn("rival", F.max("share").over(Window.partitionBy("gram")))
            .filter(col("rival") <= max_frequency_ratio * col("share"))
            .select("lang", "gram")
        )
        max_ngram_count = (
            selected_ngrams.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
        )
        cell_count = 2 ** int(max_ngram_count * cells_per_gram).bit_length()
        filters = selected_ngrams.groupBy("lang").applyInArrow(
            lambda ngrams: _build_bloom_filter(ngrams, cell_count),
            "lang string, bits binary",
        )
        languages = tuple(sorted(totals, key=lambda lang: (-totals[lang], lang)))
        return cls(
            languages,
            sizes,
            *_interleave_filters(dict(filters.collect()), languages, cell_count),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and `score` (the corrected n-gram hit rate) for each row."""
        return map_texts(documents, self._decide, "lang_pred string, score double")

    def _decide(self, texts: pa.Array) -> dict:
        hits = np.zeros((len(self.languages), len(texts)))
        ngram_counts = np.zeros(len(texts))
        for ngrams in _extract_ngrams(texts, self.sizes):
            probed_cells = [
                self.cells.take(indices, 0)
                for indices in _probe_indices(ngrams.values, len(self.cells))
            ]
            masks = np.bitwise_and.reduce(probed_cells)
            ngram_counts += ngrams.lengths
            for lang_index, lang_hits in enumerate(hits):
                lang_hits += ngrams.count(
                    masks[:, lang_index // 8] & 1 << lang_index % 8 != 0
                )

        false_positive_rates = self.false_hits[:, np.newaxis]
        scores = (hits / ngram_counts.clip(1) - false_positive_rates) / (
            1 - false_positive_rates
        ).clip(1e-9)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        # The last row is the UNDETERMINED fallback, selected only if every language is ruled out.
        scores = np.vstack(
            [np.where(has_letter, scores.clip(0, 1), -1), np.zeros(len(texts))]
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(scores.argmax(axis=0)),
            "score": scores.max(axis=0),
        }


def _extract_ngrams(texts: pa.Array, sizes: tuple[int, ...]) -> Iterator[RaggedArray]:
    """Yield each text's hashed n-grams for each size, with words delimited by single separators."""
    characters = RaggedArray.of_characters(
        pc.binary_join_element_wise(" ", texts, " ", "")
    )
    folded = _CASE_FOLD_TABLE[characters.values]
    keep_mask = np.append(folded != 0, False)
    keep_mask[1:] |= folded != 0
    keep_mask[characters.offsets] = True
    letters = RaggedArray(folded.view(np.uint32), characters.offsets).filter(
        keep_mask[:-1]
    )
    for size in sizes:
        starts = letters.gram_starts(size)
        yield RaggedArray(
            ngram_hashes(letters.values, size)[starts.values], starts.offsets
        )


def _probe_indices(hashes: np.ndarray, cell_count: int) -> np.ndarray:
    """Return two cell indices per n-gram, one from each 32-bit half of its hash."""
    return hashes.view(np.uint32).reshape(-1, _NUM_PROBES).T & (cell_count - 1)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], sizes: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for lang_batch in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                hashes = np.concatenate(
                    [
                        ngrams.values
                        for ngrams in _extract_ngrams(lang_batch["text"], sizes)
                    ]
                )
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "uses": counts})


def _build_bloom_filter(ngrams: pa.Table, cell_count: int) -> pa.Table:
    is_set = np.zeros(cell_count, bool)
    is_set[_probe_indices(ngrams["gram"].to_numpy(), cell_count)] = True
    return pa.table(
        {"lang": ngrams["lang"][:1], "bits": [np.packbits(is_set).tobytes()]}
    )


def _interleave_filters(
    filters: dict[str, bytes], languages: tuple[str, ...], cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    cells = np.zeros((cell_count, (len(languages) + 7) // 8), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for lang_index, lang in enumerate(languages):
        if lang in filters:
            bits = np.unpackbits(
                np.frombuffer(filters[lang], np.uint8), count=cell_count
            )
            cells[:, lang_index // 8] |= bits << lang_index % 8
            false_positive_rates[lang_index] = bits.mean() ** _NUM_PROBES
    return cells, false_positive_rates
