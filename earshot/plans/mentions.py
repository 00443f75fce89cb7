"""Jobs that apply each of the monitor's matching strategies to archived posts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.operators.brand import longest_brand_term
from earshot.operators.joins import repartition_small_scan
from earshot.operators.keywords import RELAXED
from earshot.operators.posts import as_mentions, filter_monitored
from earshot.plans.archive import Archive


def monitored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and timestamps of posts in the monitored languages (English and Spanish)."""
    posts = filter_monitored(Archive(spark, data_dir).posts)
    return posts.select("post_id", "text", "created_at", "lang", "received_at")


def brand_mentions_in_text(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return posts that mention the brand anywhere in the text, with the longest matching term."""
    brand_posts = Archive(spark, data_dir, config).brand_talk()
    matches = brand_posts.withColumn("term", longest_brand_term(config.brand_terms))
    return as_mentions(matches).select("post_id", "term", "date", "description")


def product_keyword_matches(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Match posts to watched products by keyword, using the same logic as product alerts."""
    matches = Archive(spark, data_dir, config).keyword_matches()
    return matches.select("post_id", "product_id", "received_at")


def keyword_matches_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and count watched products' normalized keywords, ignoring case and line breaks."""
    archive = Archive(spark, data_dir, replace(DEFAULT_CONFIG, keywords=RELAXED))
    return archive.keyword_matches().select(
        "post_id", "product_id", "received_at", "keywords_found", "keywords_total"
    )


def product_mentions_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match full product names, ignoring accents, punctuation, spacing and line breaks."""
    archive = Archive(spark, data_dir, replace(DEFAULT_CONFIG, folded_names=True))
    mentions = as_mentions(archive.product_mentions())
    return mentions.select("post_id", "product_id", "date", "description")


def product_mentions_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each mention to the longest matching name, e.g. 'Oat Milk' rather than 'Milk'."""
    archive = Archive(spark, data_dir)
    matches = archive.name_matcher().most_specific_matches(
        repartition_small_scan(archive.posts)
    )
    return matches.select("post_id", "product_id", "occurrences", "first_pos")
