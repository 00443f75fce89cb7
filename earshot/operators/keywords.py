"""Extract keywords from product names and match posts that contain any of them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    exists,
    explode,
    lower,
    posexplode_outer,
    size,
    sort_array,
    transform,
)

from earshot.functions.boundaries import BoundaryMode, mark_term
from earshot.functions.text import phrase_of, space_tokens, strip_punctuation
from earshot.operators.posts import filter_matchable
from earshot.operators.stop_words import StopWords
from earshot.operators.term_index import TermIndex


@dataclass(frozen=True)
class KeywordOptions:
    """Options that relax keyword extraction and matching. All are disabled by default."""

    ignore_case: bool = False
    """Match case-insensitively, so that 'Milk' in a post matches the keyword 'milk'."""

    multiline: bool = False
    """Also search posts that contain line breaks."""

    clean: bool = False
    """Strip punctuation before removing stop words, so that '&' and 'the,' produce no keyword."""


RELAXED = KeywordOptions(ignore_case=True, multiline=True, clean=True)
STRICT = KeywordOptions()


def with_keywords(
    products: DataFrame, stop_words: StopWords, options: KeywordOptions = STRICT
) -> DataFrame:
    """Add `keywords`: the lowercased tokens of the name, in order, with stop words removed.

    Unless `options.clean` is set, punctuation is stripped last. A standalone '&' then becomes an
    empty keyword, which matches every post that contains a word.
    """
    name = phrase_of("name") if options.clean else lower("name")
    filtered = stop_words.remove(
        products.withColumn("keywords", space_tokens(name)), "keywords"
    )
    return filtered.withColumn("keywords", transform("keywords", strip_punctuation))


class KeywordMatcher:
    """Matches a post to a product if it contains any of the product's keywords.

    `products` is the output of `with_keywords`; its other columns are passed through to the matches.
    """

    def __init__(self, products: DataFrame, options: KeywordOptions = STRICT):
        self._options = options
        boundary_mode = (
            BoundaryMode.DETACHED if options.clean else BoundaryMode.BOUNDARY
        )
        terms = (
            products.withColumn("keywords", sort_array(array_distinct("keywords")))
            .withColumn(
                "siblings",
                transform("keywords", lambda word: mark_term(word, boundary_mode)),
            )
            .select("*", posexplode_outer("keywords").alias("keyword_no", "term"))
            .drop("keywords")
        )
        self._index = TermIndex(terms, boundary_mode)

    def matches(self, posts: DataFrame) -> DataFrame:
        """Return one match per post row and product, with `keywords_found` and `keywords_total`."""
        is_first = ~exists(F.slice("siblings", 1, col("keyword_no")), _is_in_text)
        # A plain filter would be pushed down into the join and copy the text for every occurrence.
        hits = self._hits(posts).withColumn("is_first", explode(array(is_first)))
        return _with_keyword_counts(hits.filter("is_first")).drop("keyword", "is_first")

    def keyword_hits(self, posts: DataFrame) -> DataFrame:
        """Like `matches`, but return a row for each `keyword` found in the post."""
        return _with_keyword_counts(self._hits(posts))

    def _hits(self, posts: DataFrame) -> DataFrame:
        text = lower("text") if self._options.ignore_case else col("text")
        hits = self._index.matches(
            filter_matchable(posts, self._options.multiline), text
        )
        return hits.withColumnRenamed("term", "keyword")


def _is_in_text(marked_keyword: Column) -> Column:
    return col("marked_text").contains(marked_keyword)


def _with_keyword_counts(hits: DataFrame) -> DataFrame:
    counts = {
        "keywords_found": size(F.filter("siblings", _is_in_text)),
        "keywords_total": size("siblings"),
    }
    return hits.withColumns(counts).drop("siblings", "keyword_no", "marked_text")
