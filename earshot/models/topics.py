"""Unsupervised topic detection for posts.

Posts are short, and most of their words carry no topic signal, so only words that are
over-represented in the selected posts relative to the rest of the feed are used. Words that
frequently co-occur form a word cluster (the `wording` column). Clusters that surge in the same time
buckets are merged into one topic, regardless of language. Each post is assigned the topic that
matches most of its words. The number of topics is data-driven, and every step is distributed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    mode,
    size,
    sqrt,
    struct,
)

from earshot.functions.clock import MINUTE, bucket_number
from earshot.operators.graphs import connected_components
from earshot.operators.joins import materialize_lookup, join_summary
from earshot.operators.pairs import count_repeated_pairs
from earshot.operators.windows import accumulate, top_per_group
from earshot.workspace import eager_checkpoint

WORDS_PER_TOPIC = 6

_MIN_LIFT = 4.0
_SURGE_SECONDS = 5 * MINUTE
_SURGE_FACTOR = 1.3
_SURGE_DEVIATIONS = 2
_MIN_SURGE_AFFINITY = 0.5


def find_topics(posts: DataFrame, min_affinity: float) -> DataFrame:
    """Return each topic `word` with its `topic_id` (1 is the largest topic) and `topic_words`.

    `posts` must have `post_id`, `received_at`, distinct `words` and an `is_chosen` flag. Two words
    are linked if the cosine similarity of their sets of selected posts is at least `min_affinity`.
    Single-word topics are dropped.
    """
    distinctive_words = materialize_lookup(_find_distinctive_words(posts))
    slot = bucket_number("received_at", _SURGE_SECONDS).alias("slot")
    post_words = posts.filter("is_chosen").select(
        "post_id", slot, explode("words").alias("word")
    )
    post_words = eager_checkpoint(
        post_words.join(distinctive_words, "word", "left_semi")
    )

    word_clusters = materialize_lookup(
        _cluster_items(post_words.select("post_id", "word"), min_affinity, "wording")
    )
    dominant_cluster = mode("wording", deterministic=True).alias("wording")
    surges = _find_surges(
        post_words.join(word_clusters, "word")
        .groupBy("post_id", "slot")
        .agg(dominant_cluster)
    )
    topics = _cluster_items(eager_checkpoint(surges), _MIN_SURGE_AFFINITY, "topic")
    words = distinctive_words.join(word_clusters, "word").join(
        topics, "wording", "left"
    )
    return _rank_and_label_topics(
        eager_checkpoint(words.withColumn("topic", coalesce("topic", "wording")))
    )


def assign_topics(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Add `topic_id` and `topic_words`, or nulls if no word matches. The larger topic wins ties."""
    match_counts = (
        posts.select("post_id", explode("words").alias("word"))
        .join(materialize_lookup(topics), "word")
        .groupBy("post_id", "topic_id", "topic_words")
        .count()
    )
    best_topic = F.min(struct(-col("count"), "topic_id", "topic_words")).alias("best")
    labeled_posts = posts.join(
        match_counts.groupBy("post_id").agg(best_topic), "post_id", "left"
    )
    return labeled_posts.select(*posts.columns, "best.topic_id", "best.topic_words")


def _find_distinctive_words(posts: DataFrame) -> DataFrame:
    """Return each `word` with high lift in the selected posts, along with its `posts` count."""
    counts = count_if("is_chosen").alias("posts"), count_if(~col("is_chosen")).alias(
        "rest"
    )
    selected_total, background_total = posts.agg(*counts).first()
    word_counts = (
        posts.select("is_chosen", explode("words").alias("word"))
        .groupBy("word")
        .agg(*counts)
    )
    has_min_lift = col("posts") * float(background_total) >= col("rest") * (
        _MIN_LIFT * selected_total
    )
    return word_counts.filter(has_min_lift & (col("posts") > 1)).select("word", "posts")


def _cluster_items(
    basket_items: DataFrame, min_affinity: float, cluster_column: str
) -> DataFrame:
    """Cluster the items of distinct (basket, item) rows, with the label in `cluster_column`.

    Each item is first grouped with its nearest neighbour. Two groups then merge only if multiple
    items on each side link them, so that a single ambiguous item cannot chain them together.
    """
    item_column = basket_items.columns[1]
    basket_items = basket_items.toDF("basket", "item")
    item_counts = eager_checkpoint(basket_items.groupBy("item").count())
    edges = eager_checkpoint(
        _compute_affinities(basket_items, item_counts).filter(
            col("affinity") >= min_affinity
        )
    )
    nearest_neighbour = F.min(struct(-col("affinity"), "dst"))["dst"].alias("dst")
    groups = connected_components(edges.groupBy("src").agg(nearest_neighbour)).toDF(
        "item", "group"
    )

    cross_edges = _join_endpoint_attributes(edges, groups).filter(
        col("src_group") < col("dst_group")
    )
    should_merge = (F.min("src") < F.max("src")) & (F.min("dst") < F.max("dst"))
    merge_pairs = (
        cross_edges.groupBy("src_group", "dst_group")
        .agg(should_merge.alias("broad"))
        .filter("broad")
    )
    clusters = connected_components(merge_pairs.drop("broad").toDF("src", "dst")).toDF(
        "group", "cluster"
    )
    assignments = item_counts.join(
        groups.join(clusters, "group", "left"), "item", "left"
    )
    return assignments.select("item", coalesce("cluster", "group", "item")).toDF(
        item_column, cluster_column
    )


def _compute_affinities(basket_items: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Return the cosine similarity of item pairs that share multiple baskets, in both directions."""
    reversed_pair = struct(col("item_b").alias("item_a"), col("item_a").alias("item_b"))
    both_directions = inline(array(struct("item_a", "item_b"), reversed_pair))
    pairs = (
        count_repeated_pairs(basket_items)
        .select(both_directions, "together")
        .toDF("src", "dst", "together")
    )
    affinity = col("together") / sqrt(
        col("src_count").cast("double") * col("dst_count")
    )
    return _join_endpoint_attributes(pairs, item_counts).select(
        "src", "dst", affinity.alias("affinity")
    )


def _join_endpoint_attributes(edges: DataFrame, items: DataFrame) -> DataFrame:
    """Join the second column of `items` to both edge endpoints, prefixed with src_ and dst_."""
    for endpoint in ("src", "dst"):
        edges = join_summary(
            edges, items.toDF(endpoint, f"{endpoint}_{items.columns[1]}"), endpoint
        )
    return edges


def _find_surges(post_clusters: DataFrame) -> DataFrame:
    """Return the (`slot`, `wording`) pairs whose post count is significantly above expected."""
    counts = eager_checkpoint(post_clusters.groupBy("slot", "wording").count())
    expected = 1 / counts.agg(F.sum("count")).scalar()
    with_totals = counts
    for key in ("slot", "wording"):
        with_totals = join_summary(
            with_totals, counts.groupBy(key).agg(F.sum("count").alias(f"in_{key}")), key
        )
        expected *= col(f"in_{key}")
    # The square root of a Poisson count has a standard deviation of about 0.5, whatever its mean.
    threshold = greatest(
        _SURGE_FACTOR * expected, (sqrt(expected) + _SURGE_DEVIATIONS / 2) ** 2
    )
    return with_totals.filter(col("count") >= threshold).select("slot", "wording")


def _rank_and_label_topics(words: DataFrame) -> DataFrame:
    """Rank topics of at least two words by size, and label each with its most frequent words."""
    top_words = top_per_group(
        words, WORDS_PER_TOPIC, keys=["topic"], order=[desc("posts"), "word"]
    )
    topic_words = array_sort(collect_list(struct("place", "word")))["word"].alias(
        "topic_words"
    )
    topics = eager_checkpoint(
        top_words.groupBy("topic")
        .agg(struct((-F.sum("posts")).alias("size"), topic_words).alias("rank"))
        .filter(size("rank.topic_words") > 1)
    )
    ranked_topics = accumulate(
        topics,
        F.sum,
        lit(1),
        into="larger",
        keys=[],
        order="rank",
        block=col("rank.size"),
    )
    topic_id = (coalesce("larger", lit(0)) + 1).cast("int").alias("topic_id")
    return words.join(ranked_topics, "topic").select(
        "word", topic_id, "rank.topic_words"
    )
