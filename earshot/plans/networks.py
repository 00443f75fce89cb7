"""Graph analysis of product co-mentions, conversation threads and reposts between authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.operators.graphs import connected_components, nearest_sources, page_rank
from earshot.operators.joins import fan_out, join_summary
from earshot.operators.pairs import ITEMS_PER_SALT, count_repeated_pairs
from earshot.operators.posts import filter_monitored
from earshot.plans.archive import Archive
from earshot.workspace import eager_checkpoint

_ITEM_COLUMNS = ("item", "phrase", "same_phrase")


class _CooccurrenceCounts:
    """Post counts for individual phrases and co-occurring phrase pairs.

    Products that share a phrase always co-occur, so they are counted as one `item` and only
    expanded to individual products in the results.
    """

    def __init__(self, archive: Archive):
        mentions = archive.phrase_mentions().withColumnsRenamed(
            {"post_id": "basket", "lowest_id": "item"}
        )
        basket_items = eager_checkpoint(
            mentions.select("basket", *_ITEM_COLUMNS).distinct()
        )
        post_counts = basket_items.groupBy(*_ITEM_COLUMNS).agg(
            count("*").alias("posts")
        )

        self.all_posts = basket_items.agg(count_distinct("basket")).scalar()
        self.items = eager_checkpoint(post_counts.filter(col("posts") >= 2))
        self.pairs = count_repeated_pairs(basket_items.select("basket", "item"))
        self.products = archive.products.join(self.items, "phrase").select(
            "item", col("product_id").alias("product"), "posts", "same_phrase"
        )


def product_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least two posts, with their lift."""
    counts = _CooccurrenceCounts(Archive(spark, data_dir))
    self_pairs = counts.items.filter(col("same_phrase") > 1).select(
        "item", "item", "posts"
    )
    item_pairs = _symmetrize_pairs(counts.pairs).union(self_pairs)
    marginal_product = col("posts_a").cast("double") * col("posts_b")
    lift = col("together").cast("double") * counts.all_posts / marginal_product
    return (
        _expand_to_product_pairs(item_pairs, counts)
        .filter(col("product_a") < col("product_b"))
        .select(
            "product_a",
            "product_b",
            "together",
            "posts_a",
            "posts_b",
            lift.alias("lift"),
        )
    )


def co_mention_clusters(
    spark: SparkSession, data_dir: str, one_in: int = 20
) -> DataFrame:
    """Cluster frequently co-mentioned products so that they can be watched as a group.

    Two products share an edge if they co-occur in at least two posts and their Jaccard
    similarity is at least 1 / `one_in`. Each cluster is a connected component of that graph.
    """
    counts = _CooccurrenceCounts(Archive(spark, data_dir))
    pair_count = col("together")
    union_count = col("posts_a") + col("posts_b") - pair_count
    edges = eager_checkpoint(
        _join_item_attributes(
            _symmetrize_pairs(counts.pairs), counts.items.drop("phrase")
        )
        .filter(pair_count * one_in >= union_count)
        .select(col("item_a").alias("src"), col("item_b").alias("dst"), "same_phrase_b")
    )
    degrees = edges.groupBy(col("src").alias("item")).agg(
        F.sum("same_phrase_b").alias("links")
    )
    components = connected_components(edges.filter(col("src") < col("dst")))
    connected_items = eager_checkpoint(
        counts.items.join(degrees, "item", "left")
        .join(components.withColumnRenamed("node", "item"), "item", "left")
        .withColumn("links", coalesce("links", lit(0)) + col("same_phrase") - 1)
        .withColumn("component", coalesce("component", "item"))
        .filter(col("links") > 0)
    )
    clusters = connected_items.groupBy("component").agg(
        F.min("item").alias("cluster_id"), F.sum("same_phrase").alias("cluster_size")
    )
    return (
        join_summary(connected_items, clusters, "component")
        .join(counts.products.select("item", "product"), "item")
        .select(
            col("product").alias("product_id"), "cluster_id", "cluster_size", "links"
        )
    )


def brand_conversation_spread(
    spark: SparkSession, data_dir: str, config: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find all posts connected to a brand post through replies and reposts, at any depth.

    `source_id` is the nearest brand post and `hops` is the distance to it.
    """
    archive = Archive(spark, data_dir, config)
    parent_ids = array("reply_to_id", "repost_of_id")
    edges = archive.posts.select(
        col("post_id").alias("src"), explode(parent_ids).alias("dst")
    )
    reachable_posts = nearest_sources(edges, archive.brand_talk().select("post_id"))
    return reachable_posts.toDF("post_id", "source_id", "hops")


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the repost graph to identify authors whose mentions are likely to spread."""
    edges = eager_checkpoint(
        filter_monitored(Archive(spark, data_dir).posts)
        .filter(col("user_id") != col("repost_of_user_id"))
        .groupBy(col("user_id").alias("src"), col("repost_of_user_id").alias("dst"))
        .agg(count_distinct("post_id").alias("weight"))
    )
    repost_counts = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("reposts")
    )
    ranked = page_rank(edges).join(repost_counts, "node", "left").fillna(0, ["reposts"])
    return ranked.toDF("user_id", "score", "reposts_received")


def _expand_to_product_pairs(
    item_pairs: DataFrame, counts: _CooccurrenceCounts
) -> DataFrame:
    """Expand item pairs to all product pairs, partitioning by salt pair to limit skew."""
    num_salts = ceil(col("same_phrase") / ITEMS_PER_SALT)
    salt = pmod(xxhash64("product"), num_salts).alias("lane")
    salted_items = counts.products.groupBy("item", salt, "posts").agg(
        collect_list("product")
    )
    salted_pairs = _join_item_attributes(
        item_pairs, salted_items.toDF("item", "lane", "posts", "products")
    )
    return (
        fan_out(salted_pairs, "item_a", "lane_a", "item_b", "lane_b")
        .withColumn("product_a", explode("products_a"))
        .withColumn("product_b", explode("products_b"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each item pair as both (a, b) and (b, a)."""
    swapped = struct(col("item_b").alias("item_a"), col("item_a").alias("item_b"))
    return pairs.select(inline(array(struct("item_a", "item_b"), swapped)), "together")


def _join_item_attributes(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join the columns of `items` to both sides of the pairs, with suffixes _a and _b."""
    for side in "ab":
        suffixed_items = items.toDF(*(f"{name}_{side}" for name in items.columns))
        pairs = pairs.join(suffixed_items, f"item_{side}")
    return pairs
