"""Feed vocabulary reports: tokens, terms that co-occur with the brand, and hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    count,
    desc,
    explode,
    lower,
)

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import HOUR, floor_time
from earshot.functions.text import hashtags, space_tokens, strip_links, words
from earshot.operators.joins import repartition_small_scan
from earshot.operators.posts import filter_monitored
from earshot.operators.stop_words import StopWords
from earshot.operators.windows import top_per_group
from earshot.plans.archive import Archive
from earshot.workspace import eager_checkpoint


def post_stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize monitored posts and remove stop words, both per language and across languages."""
    archive = Archive(spark, data_dir)
    stop_words = StopWords(archive.lexicon())
    posts = filter_monitored(repartition_small_scan(archive.posts)).select(
        "post_id", "lang", space_tokens(lower("text")).alias("own_tokens")
    )
    filtered = stop_words.remove(posts, "own_tokens", col("lang"))
    return stop_words.remove(
        filtered.withColumn("any_tokens", col("own_tokens")), "any_tokens"
    )


def brand_context_terms(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    top: int = 20,
) -> DataFrame:
    """Rank the words that most often co-occur with the brand, per hour and language."""
    archive = Archive(spark, data_dir, config)
    group_cols = ["hour_start", "lang"]
    brand_posts = archive.brand_talk().select(
        floor_time("received_at", HOUR).alias("hour_start"),
        "lang",
        array_distinct(words(strip_links(lower("text")))).alias("words"),
    )
    counts = (
        StopWords(archive.lexicon())
        .remove(brand_posts, "words", col("lang"))
        .select(
            *group_cols, explode(array_remove("words", config.brand_word)).alias("word")
        )
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("row_count"))
    )
    ranked = top_per_group(
        counts, top, keys=group_cols, order=[desc("row_count"), "word"]
    )
    return ranked.select(*group_cols, "place", "word", "row_count")


def frequent_hashtags_approx(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return hashtags that account for at least 1 / `one_in` of hashtag uses in their language.

    Counts are exact, since partial aggregation before the shuffle keeps them cheap to compute.
    """
    posts = filter_monitored(Archive(spark, data_dir).posts).filter(
        col("text").contains("#")
    )
    tag_counts = eager_checkpoint(
        posts.select(
            "lang", explode(array_distinct(hashtags(lower("text")))).alias("tag")
        )
        .groupBy("lang", "tag")
        .agg(count("*").alias("uses"))
    )
    # Safe to broadcast: there is only one row per monitored language.
    totals = broadcast(tag_counts.groupBy("lang").agg(F.sum("uses").alias("tag_total")))
    return tag_counts.join(totals, "lang").filter(
        col("uses") * one_in >= col("tag_total")
    )
