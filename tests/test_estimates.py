"""Tests that sampling and approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from earshot import plans
from earshot.definitions import sql_definition
from tests.support import make_post, rows, run_sql, write_tables

MILK_TABLES = {"products": [(1, "Milk")], "alert_rules": [("r", "ProductRule", 1.0, 1)]}


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, samples):
    data_dir = str(samples / "sf0.01")
    delays_query = """
        SELECT date_trunc('hour', received_at) AS hour_start, lang,
               list_sort(list((epoch_us(received_at) - epoch_us(created_at)) / 1e6)) AS delays
        FROM posts WHERE lang IN ('en', 'es') AND created_at IS NOT NULL GROUP BY ALL
    """
    delays_by_group = {row[:2]: row[2] for row in rows(run_sql(data_dir, delays_query))}
    report = {
        row[:2]: row[2:]
        for row in rows(plans.feed_delay_quantiles_approx(spark, data_dir))
    }
    assert report.keys() == delays_by_group.keys()
    for group, (count, late_count, max_delay, *estimates) in report.items():
        delays = delays_by_group[group]
        assert (count, late_count, max_delay) == (
            len(delays),
            sum(d > 600 for d in delays),
            delays[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, floor((quantile - 0.005) * count))
            max_rank = min(count, ceil((quantile + 0.005) * count))
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_total_reach_deduplicates_authors_across_hours(spark, tmp_path):
    posts = [make_post(author, "milk", 0) for author in range(30_000)]
    posts += [make_post(author, "milk", 3_600) for author in range(20_000, 40_000)]
    posts += [make_post(1, "tea", 0, user_id=None)] * 2
    data_dir = write_tables(tmp_path, posts=posts, products=[(1, "Milk"), (2, "Tea")])
    reach_df = plans.product_reach_approx(spark, data_dir)
    actual = {
        row[:3]: row[3]
        for row in rows(reach_df, "product_id", "grain", "mentions", "authors")
    }
    expected = {
        (1, "hour", 30_000): 30_000,
        (1, "hour", 20_000): 20_000,
        (1, "total", 50_000): 40_000,
        (2, "hour", 2): 0,
        (2, "total", 2): 0,
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_sample_has_exact_stratum_sizes_and_only_valid_matches(spark, awkward_dir):
    matches = run_sql(awkward_dir, sql_definition("keyword_matches"))
    posts_by_product = defaultdict(dict)
    for match in sorted(matches.to_pylist(), key=lambda match: match["received_at"]):
        posts_by_product[match["product_id"]].setdefault(
            match["post_id"], match["text"]
        )

    sample = rows(plans.mention_review_sample(spark, awkward_dir))
    sizes = Counter(row[0] for row in sample.elements())
    assert sizes == {
        product: min(20, len(posts)) for product, posts in posts_by_product.items()
    }
    assert len({row[:2] for row in sample}) == sample.total()
    for product, post_id, description, population, weight in sample:
        assert description == posts_by_product[product][post_id]
        assert (population, weight) == (
            len(posts_by_product[product]),
            population / sizes[product],
        )


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, tmp_path):
    posts = [make_post(i, "milk", i) for i in range(2_000)]
    redelivered = [make_post(i % 500, "milk", 2_000 + i) for i in range(5_000)]
    baseline_dir = write_tables(tmp_path / "plain", posts=posts, **MILK_TABLES)
    noisy_dir = write_tables(
        tmp_path / "noisy", posts=redelivered + posts[::-1], **MILK_TABLES
    )

    def sample_post_ids(data_dir, seed):
        sample_df = plans.mention_review_sample(spark, data_dir, size=400, seed=seed)
        return {post_id for (post_id,) in rows(sample_df, "post_id")}

    first_ids = sample_post_ids(baseline_dir, 1)
    second_ids = sample_post_ids(baseline_dir, 2)
    assert sample_post_ids(noisy_dir, 1) == first_ids
    assert 50 <= len(first_ids & second_ids) <= 110
    assert all(
        70 <= count <= 130
        for count in Counter(post_id // 500 for post_id in first_ids).values()
    )
