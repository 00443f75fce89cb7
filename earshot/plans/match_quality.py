"""Match quality reports for diagnosing false negatives and false positives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    lower,
    try_divide,
    xxhash64,
)

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.boundaries import BoundaryMode, mark_term, mark_text
from earshot.functions.text import is_one_edit_from, phrase_of, words
from earshot.operators.joins import repartition_small_scan
from earshot.operators.keywords import KeywordMatcher, with_keywords
from earshot.operators.posts import filter_matchable, filter_monitored, with_text
from earshot.operators.rules import watched_products
from earshot.operators.stop_words import StopWords
from earshot.operators.term_index import TermIndex
from earshot.operators.windows import top_per_group
from earshot.plans.archive import Archive
from earshot.sources.tables import load_builtin_stop_words
from earshot.workspace import eager_checkpoint


def brand_misspellings(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find words at edit distance 1 from the brand name and count the missed mentions.

    `missed_rows` counts the posts that contain the misspelling but not the correct spelling.
    """
    brand_word = config.brand_word
    posts = filter_monitored(repartition_small_scan(Archive(spark, data_dir).posts))
    return (
        posts.withColumn("words", array_distinct(words(lower("text"))))
        .withColumn("is_missed", ~array_contains("words", brand_word))
        .withColumn("word", explode_outer("words"))
        .filter(is_one_edit_from(col("word"), brand_word))
        .groupBy("word")
        .agg(
            count("*").alias("row_count"),
            count_if("is_missed").alias("missed_rows"),
            count_distinct("user_id").alias("authors"),
            F.min("received_at").alias("first_seen"),
        )
    )


def keyword_noise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keywords inflate a watched product's match count.

    `sole_hits` counts the posts matched by this keyword alone. `confirmed` counts the keyword's
    hits that also contain the full product name.
    """
    archive = Archive(spark, data_dir)
    key_cols = ["product_id", "keyword"]
    products = watched_products(archive.read("products"), archive.read("alert_rules"))
    products = eager_checkpoint(
        with_keywords(products, StopWords(archive.lexicon())).select(
            "product_id",
            "keywords",
            mark_term(phrase_of("name"), BoundaryMode.BOUNDARY).alias("phrase"),
        )
    )
    posts = repartition_small_scan(archive.posts).withColumn(
        "lowered", mark_text(lower("text"), BoundaryMode.BOUNDARY)
    )
    hit_counts = (
        KeywordMatcher(products)
        .keyword_hits(posts)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("hits"),
            count_if(col("keywords_found") == 1).alias("sole_hits"),
            count_if(col("lowered").contains(col("phrase"))).alias("confirmed"),
        )
    )
    return (
        products.select(
            "product_id", explode(array_distinct("keywords")).alias("keyword")
        )
        .join(hit_counts, key_cols, "left")
        .fillna(0, ["hits", "sole_hits", "confirmed"])
        .withColumn("confirmed_share", try_divide("confirmed", "hits"))
    )


def catalogue_keyword_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalogue keyword, count the products that share it and the posts it matches."""
    archive = Archive(spark, data_dir)
    return _compute_keyword_selectivity(_catalogue_keywords(archive), archive.posts)


def missing_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that appear in Spark's built-in stop word lists and count their matches.

    Such a word is either missing from the lexicon or, if `is_listed`, bypasses stop word removal
    because of attached punctuation, as in 'my,'.
    """
    archive = Archive(spark, data_dir)
    builtin_words = load_builtin_stop_words(spark).select(col("word").alias("term"))
    lexicon_words = filter_monitored(archive.lexicon()).select(
        col("word").alias("keyword"), lit(True).alias("is_listed")
    )
    return (
        _compute_keyword_selectivity(
            _catalogue_keywords(archive).join(builtin_words, "term", "left_semi"),
            archive.posts,
        )
        .join(lexicon_words.distinct(), "keyword", "left")
        .fillna({"is_listed": False})
    )


def mention_review_sample(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    size: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return a reproducible random sample of each watched product's matches for manual review.

    Posts are ordered by a seeded hash, so each is equally likely regardless of duplicate
    deliveries. `weight` is the number of matches that each sampled post represents.
    """
    archive = Archive(spark, data_dir, config)
    matches = eager_checkpoint(
        archive.keyword_matches()
        .groupBy("product_id", "post_id")
        .agg(F.min("received_at").alias("received_at"))
    )
    sample_hash = xxhash64(lit(seed), "product_id", "post_id")
    sample = top_per_group(
        matches, size, keys=["product_id"], order=[sample_hash, "post_id"]
    )
    population_sizes = matches.groupBy("product_id").agg(count("*").alias("population"))
    return with_text(sample.join(population_sizes, "product_id"), archive.posts).select(
        "product_id",
        "post_id",
        col("text").alias("description"),
        "population",
        (col("population") / least("population", lit(size))).alias("weight"),
    )


def _catalogue_keywords(archive: Archive) -> DataFrame:
    """Return one `term` row for each distinct, non-empty keyword of each product."""
    products = with_keywords(
        repartition_small_scan(archive.read("products")), StopWords(archive.lexicon())
    )
    terms = products.select(explode(array_distinct("keywords")).alias("term"))
    return terms.filter(col("term") != "")


def _compute_keyword_selectivity(terms: DataFrame, posts: DataFrame) -> DataFrame:
    keywords = eager_checkpoint(
        terms.groupBy("term").agg(count("*").alias("product_count"))
    )
    hit_counts = (
        TermIndex(keywords.select("term"))
        .matches(filter_matchable(repartition_small_scan(posts)), col("text"))
        .groupBy("term")
        .agg(count("*").alias("hits"))
    )
    matchable_count = filter_matchable(posts).agg(count("*")).scalar()
    return (
        keywords.join(hit_counts, "term", "left")
        .fillna(0, ["hits"])
        .withColumn("hit_share", try_divide("hits", matchable_count))
        .withColumnRenamed("term", "keyword")
    )
