"""Catalogue reports on matcher inputs: watched products, keywords, phrases and stop words."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    posexplode_outer,
    when,
)

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.text import has_clean_edges, phrase_of, space_tokens
from earshot.operators.joins import materialize_lookup, broadcast_if_small
from earshot.operators.keywords import with_keywords
from earshot.operators.names import phrase_groups
from earshot.operators.posts import filter_monitored
from earshot.operators.rules import product_rules, usable_threshold
from earshot.operators.stop_words import StopWords
from earshot.sources.tables import Tables


def watched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that have alert rules, with their rule count and lowest threshold."""
    tables = Tables(spark, data_dir)
    rule_stats = (
        product_rules(tables.read("alert_rules"))
        .groupBy("product_id")
        .agg(
            count("*").alias("rule_count"),
            F.min(usable_threshold()).alias("lowest_threshold"),
        )
    )
    return (
        tables.read("products")
        .select("product_id", "name")
        .join(rule_stats, "product_id")
    )


def product_keywords(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the match keywords of every product, watched or not, with their 1-based positions."""
    tables = Tables(spark, data_dir)
    products = with_keywords(
        tables.read("products"), StopWords(tables.lexicon()), config.keywords
    )
    return (
        products.select(
            "product_id", posexplode_outer("keywords").alias("index", "keyword")
        )
        .filter(col("keyword").isNotNull())
        .select("product_id", (col("index") + 1).alias("pos"), "keyword")
    )


def product_match_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's match phrase, flagging duplicates and word boundary problems.

    A phrase without `clean_edges` matches only when directly adjacent to a word, which is rare.
    """
    products = Tables(spark, data_dir).read("products")
    duplicate_phrases = materialize_lookup(
        phrase_groups(products).filter(col("same_phrase") > 1)
    )
    has_phrase = col("phrase").isNotNull()
    return (
        products.select("product_id", phrase_of("name").alias("phrase"))
        .join(duplicate_phrases, "phrase", "left")
        .select(
            "product_id",
            "phrase",
            coalesce("same_phrase", has_phrase.cast("bigint")).alias("same_phrase"),
            coalesce("lowest_id", when(has_phrase, col("product_id"))).alias(
                "lowest_id"
            ),
            (has_phrase & has_clean_edges(col("phrase"))).alias("clean_edges"),
        )
    )


def stop_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate and malformed stop words, and count the product names containing each word."""
    tables = Tables(spark, data_dir)
    word = col("word")
    lexicon = filter_monitored(tables.lexicon())
    product_counts = (
        tables.read("products")
        .select(explode(array_distinct(space_tokens(lower("name")))).alias("word"))
        .join(broadcast_if_small(lexicon), "word", "left_semi")
        .groupBy("word")
        .agg(count("*").alias("product_count"))
    )
    return (
        lexicon.groupBy("lang", "word")
        .agg(count("*").alias("listed"))
        .join(product_counts, "word", "left")
        .select(
            "lang",
            "word",
            "listed",
            (count("*").over(Window.partitionBy("word")) > 1).alias("in_both"),
            ((word != "") & (word == lower(word)) & ~word.rlike(r"[ \t]")).alias(
                "well_formed"
            ),
            coalesce("product_count", lit(0)).alias("product_count"),
        )
    )
