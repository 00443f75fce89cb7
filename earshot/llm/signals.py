"""Character, word and line counts used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from earshot.llm.arrays import (
    CharacterTable,
    RaggedArray,
    TokenizedTexts,
    coverage_mask,
)
from earshot.llm.corpus import map_texts

SYMBOLS = "#*$%&|<>"

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has more than once",
    "n_lines": "lines that have a word",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_stops": "full stops and question marks",
    "n_exclamations": "exclamation marks",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most frequent word",
    "n_echoes": "words that equal the word before",
    "n_plain_words": "words of letters, with at most a bracket or quote and one punctuation mark",
    "n_short_words": "words of up to three small letters, as articles and prepositions are",
    "n_shouted_words": "words with two capitals in a row and no small letter",
}

_WORD_SHAPES = {
    "n_plain_words": r"""^[("'“‘«¿¡]?[\pL\pM]+([-'’][\pL\pM]+)*[)"'”’»]?[.,;:!?]?[)"'”’»]?$""",
    "n_short_words": r"^\p{Ll}{1,3}$",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
}
_CHARACTER_PREDICATES = {
    "spaces": lambda character: character in " \t\n\v\f\r",
    "n_symbols": lambda character: character in SYMBOLS,
    "n_capitals": lambda character: character.isalpha() and character.isupper(),
    "other_letters": lambda character: character.isalpha(),
    "n_digits": lambda character: character.isdigit(),
    "n_stops": lambda character: character in ".?。？",
    "n_exclamations": lambda character: character in "!！",
    "rest": lambda character: True,
}
_CHARACTER_CLASSES = CharacterTable(
    lambda character: [
        predicate(character) for predicate in _CHARACTER_PREDICATES.values()
    ].index(True)
)
_REPEAT_WINDOW = 3


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and exact `SIGNALS` for each row's full text. Null text counts as empty."""
    return map_texts(
        documents, _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    signals = (
        _character_signals(texts)
        | _word_signals(TokenizedTexts(texts))
        | _line_signals(texts)
    )
    return {name: signals[name] for name in SIGNALS}


def _character_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    characters = RaggedArray.of_characters(texts)
    class_count = len(_CHARACTER_PREDICATES)
    bins = (
        characters.row_numbers() * class_count + _CHARACTER_CLASSES[characters.values]
    )
    histogram = np.bincount(bins, minlength=len(texts) * class_count).reshape(
        -1, class_count
    )
    counts = dict(zip(_CHARACTER_PREDICATES, histogram.T))
    return counts | {
        "word_chars": characters.lengths - counts["spaces"],
        "n_letters": counts["n_capitals"] + counts["other_letters"],
    }


def _word_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    word_ids, vocabulary = words.numbered()
    row_indices = word_ids.row_numbers()
    total_words = len(words.starts)
    # Scope word ids to their document so that words never match across documents.
    scoped_ids = _factorize(row_indices * total_words + word_ids.values)
    frequencies = np.bincount(scoped_ids)
    row_by_id = np.zeros(len(frequencies), np.int64)
    row_by_id[scoped_ids] = row_indices
    max_frequencies = np.zeros(len(word_ids), np.int64)
    np.maximum.at(max_frequencies, row_by_id, frequencies)

    starts = word_ids.gram_starts(_REPEAT_WINDOW).values
    ngram_ids = scoped_ids[starts]
    for shift in range(1, _REPEAT_WINDOW):
        ngram_ids = _factorize(ngram_ids * total_words + scoped_ids[starts + shift])
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]

    vocab_strings = vocabulary.cast(pa.string())
    return {
        "n_words": word_ids.lengths,
        "n_repeat_words": word_ids.count(
            coverage_mask(repeat_starts, _REPEAT_WINDOW, total_words)
        ),
        "n_distinct_words": np.bincount(row_by_id, minlength=len(word_ids)),
        "n_top_word": max_frequencies,
        "n_echoes": word_ids.count(np.diff(scoped_ids, prepend=-1) == 0),
    } | {
        name: word_ids.count(
            np.asarray(pc.match_substring_regex(vocab_strings, pattern))[
                word_ids.values
            ]
        )
        for name, pattern in _WORD_SHAPES.items()
    }


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    lines = pa.table({"row": pc.list_parent_indices(split), "line": split.flatten()})
    lines = lines.filter(pc.match_substring_regex(lines["line"], r"[^\x20\x09-\x0D]"))
    distinct_lines = lines.group_by(["row", "line"], use_threads=False).aggregate([])
    line_counts, distinct_counts = (
        np.bincount(table["row"], minlength=len(texts))
        for table in (lines, distinct_lines)
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode `keys` as dense integer ids."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
