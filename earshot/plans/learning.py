"""Machine learning jobs on the archive: relevance, tone, volume forecasts, topics and aliases."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    count,
    count_if,
    lit,
    lower,
    try_divide,
)

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import MINUTE, bucket_start
from earshot.functions.text import phrase_of, strip_handles, strip_links, words
from earshot.models.aliases import discover_aliases
from earshot.models.classifier import PostClassifier
from earshot.models.forecast import with_forecast
from earshot.models.topics import assign_topics, find_topics
from earshot.operators.brand import mentions_brand
from earshot.operators.joins import broadcast_if_small, repartition_small_scan
from earshot.operators.posts import first_deliveries, filter_matchable
from earshot.operators.stop_words import StopWords
from earshot.plans.archive import Archive
from earshot.sinks.tables import Table
from earshot.workspace import eager_checkpoint, output_path

logger = logging.getLogger(__name__)

TONES = ("neutral", "positive", "negative")

_ACCURACY_SCHEMA = "labels BIGINT, agreed BIGINT, accuracy DOUBLE"


def post_relevance_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on manual labels and score each post's relevance to the shop.

    Holdout accuracy is logged and written to `on_topic_accuracy`.
    """
    scored = _train_and_classify(
        Archive(spark, data_dir), "on_topic", (True, False), output_dir
    )
    score = col("chances")[0]
    return scored.select(
        "post_id", score.alias("score"), (score >= 0.5).alias("on_topic")
    )


def post_tone_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on manual labels and predict each post's tone.

    Holdout accuracy is logged and written to `tone_accuracy`.
    """
    scored = _train_and_classify(Archive(spark, data_dir), "tone", TONES, output_dir)
    return scored.select(
        "post_id",
        "received_at",
        col("predicted").alias("tone"),
        array_max("chances").alias("confidence"),
    )


def mention_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    minutes: int = 90,
) -> DataFrame:
    """Forecast each watched product's matches one minute ahead over the archive's last `minutes`.

    Each row includes the actual count and the running mean for comparison.
    """
    archive = Archive(spark, data_dir, replace(config, bucket_seconds=MINUTE))
    return with_forecast(
        archive.series(brand=False), archive.span.last - minutes + 1
    ).select(
        "product_id",
        bucket_start(col("bucket"), MINUTE).alias("minute_start"),
        col("mentions").alias("actual"),
        col("prev_avg").alias("running_mean"),
        "forecast",
    )


def brand_topic_discovery(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    min_affinity: float = 0.15,
) -> DataFrame:
    """Cluster posts that mention the brand into topics, each described by representative words.

    Returns one row per post; the topic is null if the post has no words typical of brand posts.
    A lower `min_affinity` yields fewer, broader topics. Reposts are assigned a topic but excluded
    from fitting, so that incidental words in one viral post do not form a spurious topic.
    """
    archive = Archive(spark, data_dir)
    brand_tokens = words(phrase_of(lit(" ".join(config.brand_terms))))
    tokens = array_except(
        words(strip_handles(strip_links(lower("text")))), brand_tokens
    )
    posts = _deduplicate_posts(archive.posts, "repost_of_id").withColumns(
        {"words": tokens, "is_chosen": mentions_brand(config.brand_terms)}
    )
    posts = eager_checkpoint(
        StopWords(archive.lexicon()).remove(posts.drop("text"), "words")
    )
    topics = find_topics(posts.filter(col("repost_of_id").isNull()), min_affinity)
    assignments = assign_topics(posts.filter("is_chosen"), topics)
    return assignments.select(
        "post_id", "received_at", "lang", "topic_id", "topic_words"
    )


def product_alias_discovery(
    spark: SparkSession, data_dir: str, min_authors: int = 2
) -> DataFrame:
    """Suggest additional match terms: hashtags, misspellings and nicknames used for products."""
    archive = Archive(spark, data_dir)
    posts = repartition_small_scan(archive.posts)
    products = archive.read("products")
    return discover_aliases(posts, products, archive.lexicon(), min_authors)


def _deduplicate_posts(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the earliest delivery with non-null text for each monitored post."""
    columns = ("post_id", "received_at", "text", "lang", *extra_columns)
    return first_deliveries(
        filter_matchable(deliveries, multiline=True).select(*columns)
    )


def _train_and_classify(
    archive: Archive, label_col: str, classes: Sequence, output_dir: str | None
) -> DataFrame:
    labels = (
        archive.read("post_reviews")
        .filter(col(label_col).isin(*classes))
        .select("post_id", col(label_col).alias("label"), "holdout")
    )
    labelled = archive.posts.join(broadcast_if_small(labels), "post_id")
    labelled = eager_checkpoint(_deduplicate_posts(labelled, "label", "holdout"))
    classifier = PostClassifier(labelled.filter(~col("holdout")), classes)

    correct_count = count_if(col("predicted") == col("label"))
    accuracy = classifier.classify(labelled.filter("holdout")).agg(
        count("*").alias("labels"),
        correct_count.alias("agreed"),
        try_divide(correct_count, count("*")).alias("accuracy"),
    )
    path = output_path(archive.spark, output_dir, f"{label_col}_accuracy")
    metrics = (
        Table(archive.spark, path, _ACCURACY_SCHEMA, "json").overwrite(accuracy).first()
    )
    logger.info(
        "%s agrees with %d of %d holdout labels",
        label_col,
        metrics.agreed,
        metrics.labels,
    )
    return classifier.classify(_deduplicate_posts(archive.posts))
