"""Test reports on small boundary-value inputs against hand-calculated results."""

from itertools import count

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from earshot.cli import JOBS
from earshot.operators import cooldown
from earshot.operators.term_index import TermIndex
from earshot.operators.windows import STEPS_PER_BLOCK
from tests.support import (
    timestamp_at,
    to_multiset,
    make_df,
    make_post,
    rows,
    write_tables,
)

HOUR, MIDNIGHT = 3_600, 12 * 3_600


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables."""
    return lambda name, **tables: JOBS[name](spark, write_tables(tmp_path, **tables))


def make_posts(*groups: tuple[int, str, float]) -> list[dict]:
    """Build `count` posts per (count, text, second) group, each with a distinct author."""
    ids = count(1)
    return [
        make_post(next(ids), text, second)
        for size, text, second in groups
        for _ in range(size)
    ]


def test_stop_word_audit(run):
    stop_words = [
        ("en", "the"),
        ("en", "the"),
        ("en", "a"),
        ("es", "a"),
        ("es", "De"),
        ("fr", "the"),
    ]
    products = [(1, "The Tea of the Day"), (2, "The, Rice"), (3, "Pan De A"), (4, None)]
    assert rows(
        run("stop_word_audit", stop_words=[*stop_words, ("en", "")], products=products)
    ) == to_multiset(
        ("en", "the", 2, False, True, 1),
        ("en", "a", 1, True, True, 1),
        ("es", "a", 1, True, True, 1),
        ("es", "De", 1, False, False, 0),
        ("en", "", 1, False, False, 0),
    )


def test_language_coverage(run):
    posts = [
        make_post(1, "a\nb"),
        make_post(1, "a\nb", 9),
        make_post(2, None, lang="EN"),
    ]
    posts += [
        make_post(3, "a", HOUR - 0.001, lang=None),
        make_post(4, "a ", HOUR, lang="es"),
    ]
    assert rows(run("language_coverage", posts=posts)) == to_multiset(
        (timestamp_at(0), "en", True, 2, 1, 0, 2, 0.5),
        (timestamp_at(0), "EN", False, 1, 1, 1, 0, 0.25),
        (timestamp_at(0), None, False, 1, 1, 0, 0, 0.25),
        (timestamp_at(HOUR), "es", True, 1, 1, 0, 1, 1.0),
    )


def test_feed_gap_requires_six_empty_buckets(run):
    seconds = [4.9, 30, 65, 65, 95, 124.9, 125]
    posts = [make_post(1, None, second, lang="fr") for second in seconds]
    assert rows(run("feed_gaps", posts=posts)) == to_multiset(
        (timestamp_at(35), timestamp_at(65), 6, 4)
    )


def test_outage_report_counts_only_alerts_during_recovery_burst(run):
    # The brand's mean rises at 35 s (during the recovery burst) and at 95 s (just after it).
    posts = make_posts(
        (1, "Zenda", 0), (7, "Zenda", 35), (1, "rain", 65), (9, "Zenda", 95)
    )
    rules = [
        ("low", "BrandRule", 1.0),
        ("fair", "BrandRule", 85.0),
        ("high", "BrandRule", 86.0),
    ]
    report_df = run("outage_alert_report", posts=posts, alert_rules=rules)
    assert rows(report_df) == to_multiset((timestamp_at(5), timestamp_at(35), 8, 2, 0))


def test_brand_context_terms(run):
    posts = make_posts(
        (2, "The ZENDA van van https://x.example/y", 0), (1, "zenda app la", 1)
    )
    posts += [make_post(8, "zendas van"), make_post(9, "la zenda the", HOUR, lang="es")]
    terms_df = run(
        "brand_context_terms", posts=posts, stop_words=[("en", "the"), ("es", "la")]
    )
    assert rows(terms_df) == to_multiset(
        (timestamp_at(0), "en", 1, "van", 2),
        (timestamp_at(0), "en", 2, "app", 1),
        (timestamp_at(0), "en", 3, "la", 1),
        (timestamp_at(HOUR), "es", 1, "the", 1),
    )


def test_hashtag_with_exactly_one_use_in_500_is_frequent(run):
    posts = make_posts(
        (1_995, "#Deals #deals", 0), (4, "a#edge", 0), (1, "#rare # x", 0)
    )
    assert rows(run("frequent_hashtags_approx", posts=posts)) == to_multiset(
        ("en", "deals", 1_995, 2_000), ("en", "edge", 4, 2_000)
    )


def test_ties_at_the_99th_percentile_all_fire(run):
    # One mention in each of 99 buckets keeps the mean at 1; 101 in the last bucket raise it to 2.
    posts = make_posts(
        *((1, "Zenda", 5 * bucket) for bucket in range(99)), (101, "Zenda", 495)
    )
    tables = {"products": [(7, "Milk")], "alert_rules": [("r", "ProductRule", 1.0, 7)]}
    assert rows(run("threshold_calibration", posts=posts, **tables)) == to_multiset(
        ("brand", None, 100, 0.0, 0.0, 100.0, 100),
        ("product", 7, 100, 0.0, 0.0, 0.0, 100),
    )


def test_unwatched_rising_products(run):
    posts = make_posts(
        (1, "tea rice", 0), (1, "milk tea rice", HOUR), (2, "tea oats", HOUR)
    )
    posts += [
        make_post(post_id, "oats", 3 * HOUR, user_id=[0, None][post_id % 2])
        for post_id in range(9)
    ]
    rising_df = run(
        "unwatched_rising_products",
        posts=posts,
        products=[(1, "Milk"), (2, "Tea"), (3, "Rice"), (4, "Oats")],
        alert_rules=[
            ("a", "ProductRule", 1, 1),
            ("b", "BrandRule", 1, 2),
            ("c", "ProductRule"),
        ],
    )
    assert rows(rising_df) == to_multiset(
        (timestamp_at(HOUR), 1, 2, 3, 1, 2),
        (timestamp_at(HOUR), 2, 4, 2, 0, 2),
        (timestamp_at(3 * HOUR), 1, 4, 1, 0, 1),
    )


def test_exactly_three_times_the_baseline_is_a_spike(run):
    posts = make_posts((40, "milk tea", 0), (1, "tea", 60), (4, "milk tea", 1_800))
    posts += make_posts((3, "oats", 1_799), (2, "rice", 1_801), (3, "oats", 3_600))
    products = [(1, "Milk"), (2, "Tea"), (3, "Rice"), (4, "Oats")]
    assert rows(
        run("product_spikes_trailing", posts=posts, products=products)
    ) == to_multiset(
        (1, timestamp_at(1_800), 4, 40 / 30), (4, timestamp_at(3_600), 3, 0.0)
    )


def test_keyword_noise_report(run):
    texts = ["oat milk", "Oat milk", "milk milk", "milk, oat", "oat milk\n", "goat"]
    report_df = run(
        "keyword_noise_report",
        posts=[make_post(post_id, text) for post_id, text in enumerate(texts)],
        products=[(1, "Oat Milk"), (2, "Tea &")],
        alert_rules=[("a", "ProductRule", 1.0, 1), ("b", "ProductRule", 1.0, 2)],
    )
    assert rows(report_df) == to_multiset(
        (1, "oat", 2, 0, 1, 0.5),
        (1, "milk", 4, 2, 2, 0.5),
        (2, "tea", 0, 0, 0, None),
        (2, "", 5, 5, 0, 0.0),
    )


def test_alert_evidence_posts(run):
    followers_by_post = {2: None, 3: 10, 4: 70, 5: 10, 6: 9}
    posts = [
        make_post(post_id, "milk", 5, followers=followers)
        for post_id, followers in followers_by_post.items()
    ]
    posts += [
        posts[2],
        make_post(1, "milk", 4.9, followers=99),
        make_post(7, "milk", 10, followers=99),
    ]
    rules = [("a", "ProductRule", 1.0, 7), ("b", "ProductRule", 2.0, 7)]
    evidence_df = run(
        "alert_evidence_posts", posts=posts, products=[(7, "Milk")], alert_rules=rules
    )
    assert rows(evidence_df) == to_multiset(
        (7, timestamp_at(10), 1, 4, 70, "milk"),
        (7, timestamp_at(10), 2, 3, 10, "milk"),
        (7, timestamp_at(10), 3, 5, 10, "milk"),
    )


def test_rule_firing_report(run):
    # Both products have the rates 0 and 100, and the brand has 0 and 0.
    report_df = run(
        "rule_firing_report",
        posts=make_posts((1, "milk tea", 0), (3, "milk tea", 5)),
        products=[(1, "Milk"), (2, "Tea")],
        alert_rules=[
            ("exact", "ProductRule", 100.0, 1),
            ("above", "ProductRule", 100.5, 2),
            ("lost", "ProductRule", 0.0, 404),
            ("brand", "BrandRule", 0.0),
            ("blank", "BrandRule", float("nan")),
            ("miscased", "brandrule", None),
        ],
    )
    assert rows(report_df) == to_multiset(
        ("exact", "ok", 2, 1, 1, timestamp_at(10), timestamp_at(10)),
        ("above", "ok", 0, 0, 0, None, None),
        ("lost", "no_product", 4, 0, 2, timestamp_at(5), timestamp_at(10)),
        ("brand", "ok", 2, 2, 2, timestamp_at(5), timestamp_at(10)),
        ("blank", "no_threshold", 0, 0, 0, None, None),
        ("miscased", "unknown_type", 0, 0, 0, None, None),
    )


def test_co_mention_share_of_exactly_five_percent_links_products(run):
    posts = make_posts(
        (2, "milk tea", 0), (38, "milk", 0), (2, "rice oats", 0), (39, "rice", 0)
    )
    products = [(1, "Milk"), (2, "Tea"), (3, "Rice"), (4, "Oats"), (5, "TEA!")]
    clusters_df = run("co_mention_clusters", posts=posts, products=products)
    assert rows(clusters_df) == to_multiset((1, 1, 3, 2), (2, 1, 3, 2), (5, 1, 3, 2))


def test_post_at_midnight_counts_in_the_new_run(run):
    counts_by_offset = {-10: 1, -0.001: 3, 0: 5, 5: 1}
    posts = make_posts(
        *(
            (size, "Zenda", MIDNIGHT + offset)
            for offset, size in counts_by_offset.items()
        )
    )
    alerts_df = run(
        "monitor_restart_fresh", posts=posts, alert_rules=[("r", "BrandRule", -999.0)]
    )
    assert rows(alerts_df, "moment", "percentage_exceeded") == to_multiset(
        (timestamp_at(MIDNIGHT - 5), 0),
        (timestamp_at(MIDNIGHT), 100),
        (timestamp_at(MIDNIGHT + 5), 0),
        (timestamp_at(MIDNIGHT + 10), -200),
    )


def test_pairs_of_same_name_products_are_distributed_across_partitions(run):
    products = [(product_id, "Milk") for product_id in range(2_000)]
    pairs_df = run(
        "product_co_mentions", posts=make_posts((2, "milk", 0)), products=products
    )
    with_partition_id_df = pairs_df.select(
        spark_partition_id().alias("task"), "product_a", "product_b"
    )
    partition_sizes = [
        row["count"]
        for row in with_partition_id_df.distinct().groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2_000 * 1_999 // 2
    assert max(partition_sizes) < 0.7 * sum(partition_sizes)


def test_missing_stop_words_indexes_only_stop_words(run, monkeypatch):
    indexed_terms = []
    original_init = TermIndex.__init__

    def spy_init(self, terms):
        indexed_terms.append(rows(terms))
        original_init(self, terms)

    monkeypatch.setattr(TermIndex, "__init__", spy_init)
    tables = {"products": [(1, "Oh My, Pie with Tea")], "stop_words": [("en", "my")]}
    missing_df = run(
        "missing_stop_words",
        posts=[make_post(1, "my pie"), make_post(2, "tea")],
        **tables,
    )
    assert rows(missing_df) == to_multiset(
        ("my", 1, 1, 0.5, True), ("with", 1, 0, 0.0, False)
    )
    assert indexed_terms == [to_multiset("my", "with")]


def test_cooldown_evaluates_each_firing_once_and_throttles_across_blocks(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    rate_udf = udf(lambda: udf_calls.add(1) or 1.0, "double")
    buckets = [STEPS_PER_BLOCK + offset for offset in (-1, 0, 58, 59)] + [
        3 * STEPS_PER_BLOCK
    ]
    schema = "rule_id STRING, bucket BIGINT, moment TIMESTAMP, product_id BIGINT"
    firings_df = make_df(
        spark, schema, [("r", bucket, timestamp_at(5 * bucket)) for bucket in buckets]
    )
    empty_state_df = make_df(spark, cooldown.COOLDOWN_STATE_SCHEMA, [])
    sent_df, _ = cooldown.throttle_firings(
        firings_df.withColumn("rate", rate_udf()), empty_state_df, seconds=300
    )
    expected = [
        (timestamp_at(5 * buckets[index]), suppressed)
        for index, suppressed in ((0, 0), (3, 2), (4, 0))
    ]
    assert rows(sent_df, "moment", "held_back") == to_multiset(*expected)
    assert udf_calls.value == len(buckets)
