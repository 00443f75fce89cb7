"""Subjects (the brand and watched products) whose mentions are counted for alerts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from earshot.config import MonitorConfig
from earshot.operators.brand import brand_posts
from earshot.operators.keywords import KeywordMatcher, KeywordOptions, with_keywords
from earshot.operators.rules import watched_products
from earshot.operators.stop_words import StopWords
from earshot.operators.trends import (
    BRAND,
    SUBJECT_KEY,
    with_subject,
    with_product_subject,
    single_subject,
)

WATCH_LIST_SCHEMA = "product_id BIGINT, keywords ARRAY<STRING>"


def watch_list(
    products: DataFrame, rules: DataFrame, lexicon: DataFrame, options: KeywordOptions
) -> DataFrame:
    """Return each watched product with the keywords used to match it."""
    product_keywords = with_keywords(
        watched_products(products, rules), StopWords(lexicon), options
    )
    return product_keywords.select("product_id", "keywords")


class Subjects:
    """Matches posts to the brand, watched products, or both. `table` has one row per subject."""

    def __init__(
        self,
        spark: SparkSession,
        config: MonitorConfig,
        brand: bool,
        products: DataFrame | None,
    ):
        if not brand and products is None:
            raise ValueError(
                "there is nothing to count without the brand or a watch list"
            )
        self._config = config
        self._brand = brand
        self._keywords = (
            None if products is None else KeywordMatcher(products, config.keywords)
        )
        subject_dfs = [single_subject(spark, BRAND)] if brand else []
        if products is not None:
            subject_dfs.append(with_product_subject(products).select(*SUBJECT_KEY))
        self.table = reduce(DataFrame.union, subject_dfs)

    def matches(self, posts: DataFrame) -> DataFrame:
        """Return one row per post row and matching subject."""
        match_dfs = []
        if self._brand:
            terms = self._config.brand_terms
            anywhere = self._config.brand_anywhere
            match_dfs.append(with_subject(BRAND, brand_posts(posts, terms, anywhere)))
        if self._keywords is not None:
            match_dfs.append(with_product_subject(self._keywords.matches(posts)))
        return reduce(
            DataFrame.union,
            (df.select(*SUBJECT_KEY, *posts.columns) for df in match_dfs),
        )
