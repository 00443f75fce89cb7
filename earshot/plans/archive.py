"""Shared inputs for batch jobs: matches, trend series and rule firings over all stored posts."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import DAY
from earshot.functions.text import phrase_of
from earshot.operators.brand import brand_posts
from earshot.operators.changelog import apply_edits
from earshot.operators.joins import repartition_small_scan
from earshot.operators.keywords import KeywordMatcher
from earshot.operators.names import NameMatcher, phrase_groups
from earshot.operators.rules import firings
from earshot.operators.subjects import Subjects, watch_list
from earshot.operators.trends import BucketSpan, trend_series
from earshot.sources.tables import Tables
from earshot.workspace import eager_checkpoint


class Archive(Tables):
    """The tables in a data directory, plus datasets derived from them using the monitor config."""

    def __init__(
        self, spark: SparkSession, folder: str, config: MonitorConfig = DEFAULT_CONFIG
    ):
        super().__init__(spark, folder)
        self.config = config

    @cached_property
    def posts(self) -> DataFrame:
        """All post deliveries, in any language."""
        return self.read("posts")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue, with each product's match `phrase`."""
        return self.read("products").withColumn("phrase", phrase_of("name"))

    @property
    def catalogue(self) -> DataFrame:
        """The products used to build both the name matcher and the watch list."""
        return self.read("products")

    @cached_property
    def watch_list(self) -> DataFrame:
        """The watched products with their keywords."""
        products = self.catalogue
        rules = self.read("alert_rules")
        return eager_checkpoint(
            watch_list(products, rules, self.lexicon(), self.config.keywords)
        )

    @cached_property
    def span(self) -> BucketSpan:
        """The bucket range from the earliest post arrival to the latest."""
        return BucketSpan.of(self.posts, self.config.bucket_seconds)

    @property
    def days(self) -> list[date]:
        """The UTC dates from the earliest post arrival to the latest."""
        first_day, last_day = (
            bucket * self.span.seconds // DAY
            for bucket in (self.span.first, self.span.last)
        )
        return [
            date(1970, 1, 1) + timedelta(days=day)
            for day in range(first_day, last_day + 1)
        ]

    def brand_mentions(self) -> DataFrame:
        """Return the posts that count as brand mentions under the monitor config."""
        return brand_posts(
            self.posts, self.config.brand_terms, self.config.brand_anywhere
        )

    def brand_talk(self) -> DataFrame:
        """Return the posts that mention the brand anywhere."""
        return brand_posts(self.posts, self.config.brand_terms, anywhere=True)

    def name_matcher(self) -> NameMatcher:
        """Build a product name matcher for the whole catalogue."""
        products = repartition_small_scan(self.catalogue).select("product_id", "name")
        return NameMatcher(
            products, self.config.multiline_names, self.config.folded_names
        )

    def product_mentions(self) -> DataFrame:
        """Return one row per post row and product matched by its full name."""
        return self.name_matcher().matches(repartition_small_scan(self.posts))

    def phrase_mentions(self, *group_columns: str) -> DataFrame:
        """Return one row per post row and matching `phrase`; see `phrase_groups`.

        Any number of products can share a phrase. Reports therefore aggregate by phrase before
        joining `products`, to avoid fanning out each mention to every product with that phrase.
        """
        groups = phrase_groups(
            repartition_small_scan(self.read("products")), *group_columns
        )
        matcher = NameMatcher(groups.withColumnRenamed("phrase", "name"))
        return matcher.matches(repartition_small_scan(self.posts)).withColumnRenamed(
            "name", "phrase"
        )

    def keyword_matches(self) -> DataFrame:
        """Return one row per post row and watched product matched by keyword."""
        return KeywordMatcher(self.watch_list, self.config.keywords).matches(
            repartition_small_scan(self.posts)
        )

    def series(self, brand: bool = True, products: bool = True) -> DataFrame:
        """Return per-bucket counts, running averages and rates for brand and watched products."""
        subjects = Subjects(
            self.spark, self.config, brand, self.watch_list if products else None
        )
        matches = subjects.matches(
            repartition_small_scan(self.posts) if products else self.posts
        )
        return trend_series(
            matches, subjects.table, self.span, self.config.relative_rates
        )

    def firings(self, brand: bool = True, products: bool = True) -> DataFrame:
        """Join each row of `series` to every alert rule it triggers."""
        series = self.series(brand, products)
        return firings(series, self.read("alert_rules"), self.config.own_rules_only)


class EditedArchive(Archive):
    """An archive with all product edits applied to its catalogue."""

    def read(self, name: str) -> DataFrame:
        if name != "products":
            return super().read(name)
        return apply_edits(super().read(name), self.read("product_edits"), "product_id")

    @cached_property
    def catalogue(self) -> DataFrame:
        """The edited catalogue, checkpointed once because applying edits shuffles every product."""
        return eager_checkpoint(super().catalogue.select("product_id", "name"))
