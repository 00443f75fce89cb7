"""Streaming jobs that detect and store brand and product mentions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.operators.brand import brand_posts
from earshot.operators.changelog import latest_versions, null_if_deleted
from earshot.operators.joins import (
    materialize_lookup,
    join_summary,
    repartition_small_scan,
)
from earshot.operators.names import NameMatcher
from earshot.operators.windows import as_of_join
from earshot.sinks.monitor_tables import MonitorTables
from earshot.sources.tables import RefreshingCache, Tables
from earshot.streaming.job import StreamJob
from earshot.workspace import eager_checkpoint


class LiveCatalogue:
    """Matches batches of posts against a catalogue that changes while the stream runs.

    The products and their change log are indexed separately, and each index is rebuilt only when
    its own files change. An edit therefore never triggers a full scan of the catalogue.
    """

    def __init__(self, tables: Tables, config: MonitorConfig):
        self._config = config
        self._base = RefreshingCache(self._index_products, tables, "products")
        self._edits = RefreshingCache(
            lambda edits: _EditIndex(edits, config), tables, "product_edits"
        )

    def matches(self, posts: DataFrame) -> DataFrame:
        """Return one row per input row and mentioned product, including the product's `name`."""
        posts = repartition_small_scan(posts)
        matches = self._base.get().matches(posts)
        return (
            self._edits.get().correct(matches, posts)
            if self._config.follow_edit_logs
            else matches
        )

    def _index_products(self, products: DataFrame) -> NameMatcher:
        return _build_name_matcher(
            repartition_small_scan(products).select("product_id", "name"), self._config
        )


class _EditIndex:
    """Indexes the product names in the change log, with each product's first and last edit time."""

    def __init__(self, edits: DataFrame, config: MonitorConfig):
        versions = latest_versions(edits, "product_id", "edited_at")
        names = versions.select("product_id", "edited_at", null_if_deleted("name"))
        self._names = eager_checkpoint(
            names.withColumnRenamed("edited_at", "received_at")
        )
        by_product = self._names.groupBy("product_id")
        self._first_edits = materialize_lookup(
            by_product.agg(F.min("received_at").alias("first_edit"))
        )
        last_edits = by_product.agg(
            F.max(struct("received_at", "name")).alias("last_edit")
        )
        distinct_names = self._names.select("product_id", "name").distinct()
        self._matcher = _build_name_matcher(
            join_summary(distinct_names, last_edits, "product_id"), config
        )

    def correct(self, base_matches: DataFrame, posts: DataFrame) -> DataFrame:
        """Update matches against the base catalogue to reflect edits as of each post's arrival."""
        arrival = col("received_at")
        valid_base = base_matches.join(self._first_edits, "product_id", "left").filter(
            col("first_edit").isNull() | (arrival < col("first_edit"))
        )
        candidates = eager_checkpoint(self._matcher.matches(posts))
        is_current = arrival >= col("last_edit.received_at")
        valid_edited = candidates.filter(
            is_current & (col("name") == col("last_edit.name"))
        )
        # Only posts received before the product's last edit need an as-of join with its history.
        if not (historical := candidates.filter(~is_current)).isEmpty():
            as_of = as_of_join(
                historical, self._names, key="product_id", time="received_at"
            )
            as_of = as_of.select("product_id", "received_at", "event.name")
            valid_edited = valid_edited.unionByName(
                historical.join(as_of, as_of.columns, "left_semi")
            )
        return valid_base.drop("first_edit").unionByName(valid_edited.drop("last_edit"))


def _build_name_matcher(products: DataFrame, config: MonitorConfig) -> NameMatcher:
    return NameMatcher(products, config.multiline_names, config.folded_names)


class BrandMentionJob(StreamJob):
    """Appends the posts that match a brand term to `mentions`."""

    def __init__(
        self,
        spark: SparkSession,
        config: MonitorConfig = DEFAULT_CONFIG,
        folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self.mentions = MonitorTables(spark, self.folder).brand_mentions
        self._config = config

    def process(self, batch: DataFrame, batch_id: int) -> None:
        matches = brand_posts(
            batch, self._config.brand_terms, self._config.brand_anywhere
        )
        self.mentions.append_batch(matches, batch_id)


class ProductMentionJob(StreamJob):
    """Appends one row to `mentions` per post and mentioned catalogue product."""

    def __init__(
        self,
        tables: Tables,
        config: MonitorConfig = DEFAULT_CONFIG,
        folder: str | None = None,
    ):
        super().__init__(tables.spark, folder)
        self.mentions = MonitorTables(self.spark, self.folder).product_mentions
        self._catalogue = LiveCatalogue(tables, config)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.mentions.append_batch(self._catalogue.matches(batch), batch_id)


def brand_mentions_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream posts and store those that match a brand term, by default as their entire text."""
    job = BrandMentionJob(spark, config, output_dir)
    job.catch_up(Tables(spark, data_dir).stream("posts"))
    return job.mentions.read().drop("received_at")


def product_mentions_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream posts and store a mention for each product whose full name appears in a post."""
    mentions = _replay_product_mentions(Tables(spark, data_dir), config, output_dir)
    return mentions.drop("product_name")


def product_mentions_live_catalogue_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream posts and match each against the catalogue as of its arrival time."""
    config = replace(config, follow_edit_logs=True)
    return _replay_product_mentions(Tables(spark, data_dir), config, output_dir)


def _replay_product_mentions(
    tables: Tables, config: MonitorConfig, folder: str | None
) -> DataFrame:
    job = ProductMentionJob(tables, config, folder)
    job.catch_up(tables.stream("posts"))
    return job.mentions.read().drop("received_at")
