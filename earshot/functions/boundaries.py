"""Whole-word matching implemented as plain substring search.

A text is *marked* by inserting a boundary marker wherever a match may start or end, and terms are
marked the same way. A term then matches if and only if the marked text contains the marked term.
Splitting a marked text on its markers yields tokens that can serve as join keys for term lookup.
No regex is ever compiled from data.

Terms must not contain ASCII punctuation; phrases and keywords already satisfy this.
"""

from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    when,
)

from earshot.functions.text import OTHER_CHARACTER, WORD_CHARACTER

BOUNDARY_MARKER = "~"
_FILLER = "."


class BoundaryMode(Enum):
    """The boundary condition required at both ends of a match.

    The two modes are equivalent for terms that start and end with a word character.
    """

    BOUNDARY = auto()
    """A word character on exactly one side. The empty term matches any text containing a word."""

    DETACHED = auto()
    """No word character adjacent to the term. The empty term never matches."""


def mark_text(text: Column | str, mode: BoundaryMode) -> Column:
    """Insert a boundary marker into `text` wherever a match may start or end.

    Null is treated as empty. The result is therefore never null, which stops the optimizer from
    adding null checks that would evaluate the marking expression again for every text.
    """
    marked = _insert_boundary_markers(
        replace(text, lit(BOUNDARY_MARKER), lit(_FILLER)), mode
    )
    marked = coalesce(marked, lit(""))
    if mode is BoundaryMode.DETACHED:
        return _wrap_with_markers(marked)
    empty_term_suffix = when(
        marked.contains(BOUNDARY_MARKER), _FILLER + BOUNDARY_MARKER + BOUNDARY_MARKER
    ).otherwise("")
    return concat(marked, empty_term_suffix)


def mark_term(term: Column | str, mode: BoundaryMode) -> Column:
    """Return the marked form of `term`, for substring search in a marked text."""
    marked = _insert_boundary_markers(term, mode)
    if mode is BoundaryMode.DETACHED:
        return _wrap_with_markers(nullif(marked, lit("")))
    return _wrap_with_markers(btrim(marked, lit(BOUNDARY_MARKER)))


def contains_term(text: Column, term: Column, mode: BoundaryMode) -> Column:
    """Return whether `term` occurs in `text`; never null. Use a `TermIndex` for many terms."""
    is_whole_word_match = mark_text(text, mode).contains(mark_term(term, mode))
    return when(text.contains(term), is_whole_word_match).otherwise(False)


def split_on_word_boundaries(term: Column | str) -> Column:
    """Split a term into words, with a possibly empty separator before and after each word."""
    return split(_insert_boundary_markers(term, BoundaryMode.BOUNDARY), BOUNDARY_MARKER)


def _insert_boundary_markers(text: Column | str, mode: BoundaryMode) -> Column:
    pattern = f"{WORD_CHARACTER}+" if mode is BoundaryMode.BOUNDARY else OTHER_CHARACTER
    return regexp_replace(text, pattern, f"{BOUNDARY_MARKER}$0{BOUNDARY_MARKER}")


def _wrap_with_markers(text: Column) -> Column:
    return concat(lit(BOUNDARY_MARKER), text, lit(BOUNDARY_MARKER))
