import random
from collections import Counter

import pytest
from pyspark.sql.functions import inline

from earshot.operators import cooldown
from earshot.operators.rules import RuleEvaluator, firings, watched_products
from earshot.operators.trends import BucketSpan, running_totals, with_rates
from earshot.operators.windows import STEPS_PER_BLOCK
from earshot.sources import schemas
from tests import brute_force
from tests.support import (
    START,
    timestamp_at,
    to_multiset,
    make_df,
    collect_as_dict,
    make_post,
    rows,
)

FIRST_BUCKET = int(START.timestamp()) // 5
SUBJECTS_SCHEMA = "subject STRING, product_id BIGINT"


def make_series(spark, counts: dict, relative: bool = False):
    """Build a rate time series from per-bucket counts keyed by product ID (None for the brand)."""
    subjects = [
        ("brand" if product_id is None else "product", product_id)
        for product_id in counts
    ]
    nonzero_counts = [
        (*subject, FIRST_BUCKET + index, count)
        for subject in subjects
        for index, count in enumerate(counts[subject[1]])
        if count
    ]
    totals = running_totals(
        make_df(
            spark, f"{SUBJECTS_SCHEMA}, bucket BIGINT, mentions BIGINT", nonzero_counts
        ),
        make_df(spark, SUBJECTS_SCHEMA, subjects),
        BucketSpan(FIRST_BUCKET, FIRST_BUCKET + max(map(len, counts.values())) - 1),
    )
    return with_rates(totals, FIRST_BUCKET, relative=relative)


def rates_in_order(series) -> list[float]:
    return [
        rate for _, rate in sorted(collect_as_dict(series, "bucket_no", "rate").items())
    ]


def test_span_covers_posts_of_any_language(spark):
    posts = make_df(
        spark, schemas.POSTS, [make_post(1, None, 4, lang="fr"), make_post(2, "hi", 10)]
    )
    assert BucketSpan.of(posts) == BucketSpan(FIRST_BUCKET, FIRST_BUCKET + 2)
    assert len(BucketSpan.of(posts.limit(0))) == 0


def test_rate_is_the_change_in_running_mean(spark):
    assert rates_in_order(make_series(spark, {None: [0, 2, 4, 0, 9]})) == [
        0,
        0,
        100,
        -50,
        150,
    ]


def test_relative_rate_is_a_percentage(spark):
    series = make_series(spark, {None: [0, 2, 4, 0, 9]}, relative=True)
    assert rates_in_order(series) == [0, 0, 100, -25, 100]


def test_multi_block_series_agrees_with_brute_force(spark):
    counts = [0] * (3 * STEPS_PER_BLOCK + 7)
    for index in (
        3,
        4,
        STEPS_PER_BLOCK - 1,
        2 * STEPS_PER_BLOCK,
        3 * STEPS_PER_BLOCK + 2,
    ):
        counts[index] = index % 11 + 1
    assert rates_in_order(make_series(spark, {5: counts})) == brute_force.compute_rates(
        counts
    )


def test_only_product_rules_define_watched_products(spark):
    products = make_df(spark, schemas.PRODUCTS, [(1,), (2,), (3,), (4,)])
    rule_specs = [
        ("ProductRule", 1),
        ("ProductRule", 1),
        ("BrandRule", 2),
        ("productrule", 3),
    ]
    rules = [
        (f"r{index}", rule_type, None, product_id)
        for index, (rule_type, product_id) in enumerate(rule_specs)
    ]
    assert rows(
        watched_products(products, make_df(spark, schemas.ALERT_RULES, rules)),
        "product_id",
    ) == to_multiset(1)


@pytest.mark.usefixtures("either_join")
def test_firings_agree_with_brute_force_threshold_comparison(spark):
    rng = random.Random(6)
    rates = [0.0] + [
        rng.choice([-1, 1]) * 10 ** rng.uniform(-12, 14) for _ in range(80)
    ]
    thresholds = [*rates[:30], -0.0, float("inf"), float("-inf"), float("nan"), None]
    series = make_df(
        spark,
        f"{SUBJECTS_SCHEMA}, rate DOUBLE",
        [("brand", None, rate) for rate in rates],
    )
    rules = [(str(index), "BrandRule", value) for index, value in enumerate(thresholds)]
    alerts_df = firings(series, make_df(spark, schemas.ALERT_RULES, rules))
    expected = Counter(
        (rule_id, rate)
        for rule_id, _, threshold in rules
        for rate in rates
        if threshold is not None and threshold <= rate
    )
    assert rows(alerts_df, "rule_id", "rate") == expected


@pytest.mark.parametrize("own_only, rule_ids", [(False, "abc"), (True, "a")])
def test_product_spike_fires_all_product_rules_unless_scoped_to_product(
    spark, own_only, rule_ids
):
    series = make_series(spark, {0: [0, 2, 4, 0, 9], 2: [0], None: [0]})
    rules = [
        (name, "ProductRule", 100.0, product_id)
        for name, product_id in (("a", 0), ("b", 2), ("c", None))
    ]
    rules.append(("d", "BrandRule", 100.0, 0))
    alerts_df = firings(series, make_df(spark, schemas.ALERT_RULES, rules), own_only)
    expected = Counter(
        (rule_id, 0, timestamp_at(end)) for rule_id in rule_ids for end in (15, 25)
    )
    assert rows(alerts_df, "rule_id", "product_id", "moment") == expected


def test_rule_edit_applies_to_buckets_ending_after_it(spark):
    rules = make_df(spark, schemas.ALERT_RULES, [("old", "BrandRule", 0.0)])
    edits = [
        (1, "old", timestamp_at(10), "delete"),
        (3, "new", timestamp_at(14.999), "upsert", "BrandRule", 0.0),
        (2, "new", timestamp_at(14.999), "delete"),
        (4, "new", timestamp_at(20), "upsert", "BrandRule", 1.0),
    ]
    span = BucketSpan(FIRST_BUCKET, FIRST_BUCKET + 4)
    series = make_series(spark, {None: [0] * 5})
    evaluator = RuleEvaluator.under_edits(
        rules, make_df(spark, schemas.RULE_EDITS, edits * 2), span.seconds
    )
    alerts_df = evaluator.firings(series, span)
    expected = to_multiset(("old", 1), ("old", 2), ("new", 3), ("new", 4))
    assert rows(alerts_df, "rule_id", "bucket_no") == expected


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    alerts = [
        ("steady", timestamp_at(second), None, 1.0) for second in range(0, 700, 5)
    ]
    alerts += [("waiting", timestamp_at(second), None, 1.0) for second in (195, 200)]
    initial_state = [
        ("waiting", timestamp_at(-100), 7),
        ("silent", timestamp_at(-100), 2),
    ]
    result = cooldown.apply_cooldown(
        make_df(
            spark,
            "rule_id STRING, moment TIMESTAMP, product_id BIGINT, rate DOUBLE",
            alerts,
        ),
        make_df(spark, cooldown.COOLDOWN_STATE_SCHEMA, initial_state),
        seconds=300,
    )
    assert rows(
        result.select("rule_id", inline("sent")), "rule_id", "moment", "held_back"
    ) == to_multiset(
        ("steady", timestamp_at(0), 0),
        ("steady", timestamp_at(300), 59),
        ("steady", timestamp_at(600), 59),
        ("waiting", timestamp_at(200), 8),
    )
    assert collect_as_dict(result, "rule_id", "held_back") == {
        "steady": 19,
        "waiting": 0,
        "silent": 2,
    }
