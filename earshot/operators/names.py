"""Match posts against the full names of catalogue products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, lower, when

from earshot.functions.boundaries import BoundaryMode
from earshot.functions.text import WORD_CHARACTER, fold, phrase_of
from earshot.operators.joins import join_sparse
from earshot.operators.posts import DELIVERY_KEY, filter_matchable
from earshot.operators.term_index import TermIndex


class NameMatcher:
    """Matches posts to every product whose full name they contain.

    By default, names are lowercased and stripped of ASCII punctuation, post text is only lowercased,
    and multiline posts are skipped. `multiline` includes those posts. `folded` also normalises
    accents, punctuation and whitespace in both names and post text.

    All columns of `products` are passed through to the matches, so select only those needed.
    """

    def __init__(
        self, products: DataFrame, multiline: bool = False, folded: bool = False
    ):
        self._multiline = multiline or folded
        if folded:
            terms = products.withColumn("term", fold("name"))
            valid_term = when(col("term").rlike(WORD_CHARACTER), col("term"))
            self._index = TermIndex(
                terms.withColumn("term", valid_term), BoundaryMode.DETACHED
            )
            self._text = fold("text")
        else:
            self._index = TermIndex(products.withColumn("term", phrase_of("name")))
            self._text = lower("text")

    def matches(self, posts: DataFrame) -> DataFrame:
        """Return one match per post row and product, including duplicate and nested names."""
        hits = self._index.matches(filter_matchable(posts, self._multiline), self._text)
        return hits.drop("term", "marked_text")

    def most_specific_matches(
        self, posts: DataFrame, key: str = "product_id"
    ) -> DataFrame:
        """Like `matches`, but exclude occurrences nested inside a longer matching name.

        Adds the product `key` column, the number of remaining `occurrences`, and `first_pos`, the
        start position of the first one in the searched text.
        """
        posts = filter_matchable(posts, self._multiline)
        end = col("position") + length("term")
        spans = self._index.occurrences(posts, self._text)
        spans = spans.select(
            *DELIVERY_KEY, key, "position", end.alias("end")
        ).distinct()

        by_start = Window.partitionBy(*DELIVERY_KEY).orderBy("position")
        previous_max_end = F.max("end").over(
            by_start.rangeBetween(Window.unboundedPreceding, -1)
        )
        running_max_end = F.max("end").over(
            by_start.rangeBetween(Window.unboundedPreceding, 0)
        )
        is_outermost = (col("end") > coalesce(previous_max_end, lit(0))) & (
            col("end") == running_max_end
        )
        match_stats = (
            spans.withColumn("stands_out", is_outermost)
            .filter("stands_out")
            .groupBy(*DELIVERY_KEY, key)
            .agg(
                count("*").cast("int").alias("occurrences"),
                F.min("position").alias("first_pos"),
            )
        )
        return join_sparse(posts, match_stats, DELIVERY_KEY)


def phrase_groups(products: DataFrame, *group_columns: str) -> DataFrame:
    """Return the product count and lowest product ID per `phrase` and `group_columns`."""
    return (
        products.filter(col("name").isNotNull())
        .groupBy(phrase_of("name").alias("phrase"), *group_columns)
        .agg(count("*").alias("same_phrase"), F.min("product_id").alias("lowest_id"))
    )
