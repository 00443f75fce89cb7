"""Match posts against a small list of configured brand terms."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    length,
    lit,
    lower,
    octet_length,
    struct,
    when,
)

from earshot.functions.boundaries import BoundaryMode, contains_term
from earshot.functions.text import has_clean_edges, phrase_of
from earshot.operators.posts import filter_monitored

_MAX_BYTES_PER_CHARACTER = 4


def brand_posts(
    posts: DataFrame, terms: Sequence[str], anywhere: bool = False
) -> DataFrame:
    """Return monitored posts whose text equals a brand term or, with `anywhere`, contains one.

    Terms are lowercased and stripped of ASCII punctuation; post text is only lowercased.
    """
    return filter_monitored(posts).filter(
        mentions_brand(terms) if anywhere else _is_brand_term(terms)
    )


def mentions_brand(terms: Sequence[str]) -> Column:
    """Return whether `text` contains a whole-word match for any brand term."""
    return reduce(operator.or_, map(_contains_phrase, _phrases(terms)))


def longest_brand_term(terms: Sequence[str]) -> Column:
    """Return the longest normalised term found in `text`, or null if none match."""
    matches = [
        when(
            _contains_phrase(phrase),
            struct(length(phrase).alias("length"), phrase.alias("term")),
        )
        for phrase in _phrases(terms)
    ]
    return array_max(array(*matches))["term"]


def _is_brand_term(terms: Sequence[str]) -> Column:
    """Test for an exact match, checking byte length first to avoid lowercasing most texts."""
    phrases = [when(has_clean_edges(phrase), phrase) for phrase in _phrases(terms)]
    max_bytes = _MAX_BYTES_PER_CHARACTER * max(len(term.lower()) for term in terms)
    return (octet_length("text") <= max_bytes) & lower("text").isin(phrases)


def _contains_phrase(phrase: Column) -> Column:
    return contains_term(lower("text"), phrase, BoundaryMode.DETACHED)


def _phrases(terms: Sequence[str]) -> list[Column]:
    if isinstance(terms, str) or not terms:
        raise ValueError("brand terms must be a non-empty list of strings")
    return [phrase_of(lit(term)) for term in terms]
