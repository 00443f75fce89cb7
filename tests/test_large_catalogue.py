"""Shuffle size tests for catalogues too large to broadcast. Posts and products are synthetic."""

import random
from time import monotonic

import pytest
from pyspark.sql.functions import col, concat_ws, lit, posexplode

from earshot.cli import JOBS
from earshot.functions.boundaries import split_on_word_boundaries
from earshot.models import aliases
from earshot.operators import joins
from earshot.operators.names import NameMatcher
from earshot.operators.term_index import TermIndex
from earshot.sources import schemas
from tests import brute_force
from tests.support import (
    timestamp_at,
    to_multiset,
    make_df,
    make_post,
    rows,
    settings,
    measure_shuffle_bytes,
    write_tables,
)

# The names below take about 80 kB; their anchor patterns and Bloom filter take about 2 kB each.
LOW_BROADCAST_LIMITS = {
    joins.BROADCAST_LIMIT_SETTING: "20000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NAMES = [f"velmora{i % 20} tea {i}" for i in range(500)]
UNMATCHED_TEXT_BYTES = 4_000_000

# Each name has a distinct anchor (its longest word), so the anchor patterns take about 45 kB.
VARIED_NAMES = [
    f"{'oat ' * (i % 3)}velmora{i}{' tea' * (i % 4)} jar" for i in range(1_000)
]

MATCHING_JOBS = [
    "product_mentions_backfill",
    "product_mentions_normalized",
    "monitor_tables_repair",
    "mention_rematch_after_edits",
    "product_mentions_stream",
    "product_mentions_live_catalogue_stream",
    "mention_deletion_purge",
    "product_mention_summary",
    "product_co_mentions",
    "co_mention_clusters",
    "product_alias_discovery",
    "monitor_audit_log",
    "monitor_restart_resume",
    "unwatched_rising_products",
    "product_reach_approx",
    "share_of_voice",
    "product_buzz_sessions_stream",
    "top_products_hourly",
    "mention_monitor_stream",
    "product_spikes_trailing",
]


def chatter(number: int) -> str:
    """Return text that nearly matches a product name, padded with an incompressible fake URL."""
    padding = random.Random(number).randbytes(UNMATCHED_TEXT_BYTES // 2_000).hex()
    return f"velmora{number % 20} tea time https://lnk.example/{padding}"


@pytest.fixture(scope="module")
def chatty_dir(tmp_path_factory) -> str:
    texts = [*map(chatter, range(1_000)), *[f"{NAMES[1]} or {NAMES[2]}"] * 5]
    return write_tables(
        tmp_path_factory.mktemp("chatty"),
        posts=[make_post(i, text, i // 100) for i, text in enumerate(texts)],
        products=[(i, name, "drinks") for i, name in enumerate(NAMES)],
        product_edits=[
            (i, i, timestamp_at(5), "upsert", name, "drinks")
            for i, name in enumerate(reversed(NAMES))
        ],
        post_deletions=[(1_000, timestamp_at(20))],
    )


@pytest.mark.parametrize("job", MATCHING_JOBS)
def test_unmatched_posts_are_not_shuffled(spark, chatty_dir, job):
    with settings(spark, LOW_BROADCAST_LIMITS):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: JOBS[job](spark, chatty_dir).collect()
        )
    assert 0 < shuffle_bytes < UNMATCHED_TEXT_BYTES / 4


def test_unmatched_posts_are_not_shuffled_when_patterns_exceed_broadcast_limit(
    spark, tmp_path
):
    texts = [*map(chatter, range(1_000)), f"{VARIED_NAMES[1]} or {VARIED_NAMES[2]}"]
    data_dir = write_tables(
        tmp_path,
        posts=[make_post(i, text) for i, text in enumerate(texts)],
        products=[(i, name, "drinks") for i, name in enumerate(VARIED_NAMES)],
    )
    with settings(spark, LOW_BROADCAST_LIMITS):
        mentions_df = JOBS["product_mentions_normalized"](spark, data_dir)
        assert (
            measure_shuffle_bytes(spark, mentions_df.collect) < UNMATCHED_TEXT_BYTES / 4
        )
        assert rows(mentions_df, "post_id", "product_id") == to_multiset(
            (1_000, 1), (1_000, 2)
        )


def test_term_index_with_merged_patterns_matches_brute_force(spark):
    rng = random.Random(1)
    parts = [*VARIED_NAMES[:30], *NAMES[:10], *["oat", "tea", "jar", "jar,"] * 5]
    texts = [" ".join(rng.choices(parts, k=8)) for _ in range(40)] * 2
    terms = [*VARIED_NAMES, "tea", "tea tea", "oat tea", "tea jar"]
    texts_df = make_df(spark, "text STRING", [(text,) for text in texts])
    expected = [
        (text, term, start + 1)
        for text in texts
        for term in terms
        for start in brute_force.starts_between_boundaries(text, term)
    ]
    with settings(spark, LOW_BROADCAST_LIMITS):
        index = TermIndex(make_df(spark, "term STRING", [(term,) for term in terms]))
        assert rows(index.occurrences(texts_df, col("text"))) == to_multiset(*expected)
        actual = rows(index.matches(texts_df, col("text")), "text", "term")
    assert actual == {(text, term): 2 for text, term, _ in expected}


def test_most_specific_matches_does_not_shuffle_unmatched_posts(spark):
    texts = [*map(chatter, range(1_000)), *["oat milk"] * 1_000]
    posts_df = make_df(
        spark, schemas.POSTS, [make_post(i, text) for i, text in enumerate(texts)]
    )
    products_df = make_df(
        spark, "product_id BIGINT, name STRING", [(1, "Milk"), (2, "Oat Milk")]
    )
    with settings(spark, LOW_BROADCAST_LIMITS):
        matches_df = NameMatcher(products_df).most_specific_matches(posts_df)
        assert (
            measure_shuffle_bytes(spark, matches_df.collect) < UNMATCHED_TEXT_BYTES / 4
        )
        assert rows(matches_df, "text", "product_id") == {("oat milk", 2): 1_000}


def test_find_misspellings_does_not_shuffle_unmatched_names(spark):
    names = [(chatter(i), "brindlo tea") for i in range(1_000)]
    name_words_df = (
        make_df(spark, "name STRING, phrase STRING", [*names, ("Oat Milk", "oat milk")])
        .withColumn("pieces", split_on_word_boundaries("phrase"))
        .select("*", posexplode("pieces").alias("at", "word"))
        .filter(col("at") % 2 == 1)
    )
    unknown_words_df = make_df(spark, "used STRING, name_cue DOUBLE", [("mlk", 1.0)])
    bigrams_df = make_df(spark, "before STRING, word STRING", [("oat", "mlk")])
    with settings(spark, LOW_BROADCAST_LIMITS):
        result_df = aliases._find_misspellings(
            name_words_df, unknown_words_df, bigrams_df
        ).select("name", "alias")
        assert (
            measure_shuffle_bytes(spark, result_df.collect) < UNMATCHED_TEXT_BYTES / 4
        )
        assert rows(result_df) == to_multiset(("Oat Milk", "oat mlk"))


def test_repeated_occurrences_within_a_text_are_not_shuffled(spark):
    near_misses = " ".join(f"velmora1 tea x{i}" for i in range(30_000))
    text = f"{near_misses} " + f"{NAMES[1]}, " * 30_000
    texts_df = spark.range(2).select(concat_ws(" ", lit(text), "id").alias("text"))
    texts_df = texts_df.union(spark.range(10_000).select(col("id").cast("string")))
    with settings(spark, LOW_BROADCAST_LIMITS):
        index = TermIndex(make_df(spark, "term STRING", [(name,) for name in NAMES]))
        matches_df = index.matches(texts_df, col("text"))
        start_time = monotonic()
        assert (
            measure_shuffle_bytes(spark, matches_df.select("term").collect)
            < len(text) / 10
        )
        assert monotonic() - start_time < 20
        assert rows(matches_df.select("term")) == to_multiset(NAMES[1], NAMES[1])


@pytest.mark.parametrize(
    ("limit", "most_others"), [(10**6, 300), (15_000, 5_000), (-1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size_limit(
    spark, limit, most_others
):
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: str(limit)}):
        filtered_df = joins.KeyBloomFilter(spark.range(10_000)).sift(
            spark.range(110_000)
        )
    assert filtered_df.filter("id < 10000").count() == 10_000
    assert filtered_df.filter("id >= 10000").count() <= most_others
