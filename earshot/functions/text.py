"""Normalization and tokenization of post texts and product names."""

import operator
from collections.abc import Collection
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    contains,
    expr,
    length,
    levenshtein,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    trim,
)

# Use explicit character classes because the meaning of \w and \b varies between Java versions.
WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
OTHER_CHARACTER = r"[^\p{L}\p{Nd}_]"

LINE_BREAKS = "\n\r\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def strip_punctuation(text: Column | str) -> Column:
    """Remove the 32 ASCII punctuation marks, preserving spaces, accents and other symbols."""
    return regexp_replace(text, r"\p{Punct}", "")


def phrase_of(name: Column | str) -> Column:
    """Normalize a name to its search phrase: lowercase, without ASCII punctuation."""
    return strip_punctuation(lower(name))


def has_clean_edges(phrase: Column) -> Column:
    """Return whether a phrase both starts and ends with a word character."""
    first_char = substring(phrase, 1, 1)
    last_char = substring(phrase, -1, 1)
    return first_char.rlike(WORD_CHARACTER) & last_char.rlike(WORD_CHARACTER)


def has_line_break(text: Column | str) -> Column:
    """Return whether a text contains a line break."""
    return reduce(operator.or_, (contains(text, lit(char)) for char in LINE_BREAKS))


def space_tokens(text: Column | str) -> Column:
    """Split a text on spaces into non-empty tokens, leaving punctuation attached."""
    return array_remove(split(text, " "), "")


def exclude_tokens(tokens_col: str, excluded: Collection[str]) -> Column:
    """Filter the `excluded` tokens out of the array column `tokens_col`, preserving duplicates."""
    if not excluded:
        return col(tokens_col)
    # Use SQL because `isin` makes several JVM calls per word. Hex literals need no escaping.
    literals = ", ".join(
        f"string(X'{word.encode().hex()}')" for word in sorted(excluded)
    )
    return expr(f"filter(`{tokens_col}`, token -> token NOT IN ({literals}))")


def words(text: Column | str) -> Column:
    """Extract the runs of word characters from a text, in order."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def hashtags(text: Column | str) -> Column:
    """Extract the hashtags from a text, without the leading '#'."""
    return regexp_extract_all(text, lit(f"#({WORD_CHARACTER}+)"), 1)


def strip_links(text: Column | str) -> Column:
    """Remove HTTP(S) URLs from a lowercased text."""
    return regexp_replace(text, r"https?://\S*", "")


def strip_handles(text: Column | str) -> Column:
    """Remove @handles from a lowercased text, including a leading 'rt' repost marker before one."""
    return regexp_replace(text, f"(^rt )?@{WORD_CHARACTER}+", "")


def fold(text: Column | str) -> Column:
    """Lowercase a text, strip accents and ASCII punctuation, and normalize whitespace."""

    # Spark has no Unicode decomposition. A nested function is pickled by value, so executors
    # do not need this package installed.
    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    stripped = regexp_replace(decompose(lower(text)), r"[\p{Mn}\p{Punct}]", "")
    return trim(regexp_replace(stripped, r"\p{IsWhite_Space}+", " "))


def is_one_edit_from(word: Column, target: str) -> Column:
    """Return whether `word` is exactly one edit away from `target`.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters.
    """
    transpositions = {
        target[:i] + target[i + 1] + target[i] + target[i + 2 :]
        for i in range(len(target) - 1)
    }
    has_similar_length = length(word).between(len(target) - 1, len(target) + 1)
    is_one_edit = levenshtein(word, lit(target)) == 1
    return has_similar_length & (
        is_one_edit | word.isin(sorted(transpositions - {target}))
    )
