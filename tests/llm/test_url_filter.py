"""Test URL filtering by rules and host reputation. All hosts are fictitious."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from earshot.llm.jobs import URL_RULES
from earshot.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlFilter,
    UrlRule,
    _prior_weight,
    beta_lower_bound,
)
from tests.support import to_multiset, make_df, rows

PAGES_SCHEMA = "page_id bigint, url string, is_bad boolean"


def make_pages_df(spark, label_counts: dict[str, tuple[int, int]]):
    """Build a DataFrame with one unlabelled page per host, plus its counts of bad and good pages."""
    records = [
        (None, f"https://{host}/", is_bad)
        for host, (n_bad, n_good) in label_counts.items()
        for is_bad in [None, *[True] * n_bad, *[False] * n_good]
    ]
    return make_df(spark, PAGES_SCHEMA, records)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://a.NET/x?y#z": ("a.net", "/x", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://a.net?q=/": ("a.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "https://m.example.net/en/1": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://example.com/de/b://c": (
            "example.com",
            "/de/b://c",
            "example.com/de/",
            BLOCK,
        ),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", ALLOW),
        "http://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = make_df(spark, PAGES_SCHEMA, [(7, url) for url in [*cases, *cases]])
    pages = pages.withColumns(
        {name: lit(1) for name in ("host", "rule", "fit", "bad_share")}
    )
    actual = rows(UrlFilter(URL_RULES).judge(pages), "host", "path", "rule", "verdict")
    assert actual == to_multiset(*cases.values(), *cases.values())


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/x/")]
    pages = make_df(spark, PAGES_SCHEMA, [(1, "http://a.test/x/")])
    assert rows(UrlFilter(rules).judge(pages), "verdict") == to_multiset(BLOCK)


@pytest.mark.parametrize(
    "expected",
    [
        {
            "unlucky.site1.test": ((2, 0), ALLOW),
            "me@new.farm.co.uk.:8080": ((0, 0), BLOCK),
            "new.shop.co.uk": ((0, 0), ALLOW),
            "unheard.junk": ((0, 0), BLOCK),
            "unheard.example": ((0, 0), ALLOW),
            "192.0.2.1": ((1, 0), ALLOW),
        },
        {
            "rogue.site0.test": ((900, 10), BLOCK),
            "honest.farm.co.uk": ((5, 900), ALLOW),
        },
    ],
    ids=["little evidence follows the parents", "much evidence outweighs them"],
)
def test_reputation_propagates_from_suffix_to_domain_to_host(
    spark, either_join, expected
):
    label_counts = {
        f"h{host}.site{site}.test": (2, 38) for site in range(9) for host in range(3)
    }
    label_counts |= {f"h{host}.farm.co.uk": (38, 2) for host in range(6)}
    label_counts |= {f"h{host}.shop.co.uk": (2, 38) for host in range(6)}
    label_counts |= {f"site{site}.junk": (39, 1) for site in range(20)}
    label_counts |= {host: counts for host, (counts, _) in expected.items()}
    verdicts = dict(
        list(
            rows(
                UrlFilter().judge(make_pages_df(spark, label_counts)), "host", "verdict"
            )
        )
    )
    assert {host: verdicts[host] for host in expected} == {
        host: verdict for host, (_, verdict) in expected.items()
    }


def test_allow_rule_overrides_bad_reputation(spark):
    verdicts = UrlFilter([UrlRule(ALLOW, "a.test")]).judge(
        make_pages_df(spark, {"a.test": (99, 0)})
    )
    assert rows(verdicts.filter("lower_bound > 0.9"), "verdict") == {(ALLOW,): 100}


@pytest.mark.parametrize("weight", [3, 30])
def test_prior_weight_is_estimated_from_host_counts(spark, weight):
    rng = random.Random(1)
    means = [rng.uniform(0.2, 0.8) for _ in range(40)]
    hosts = [
        (
            domain,
            n_pages,
            rng.binomialvariate(n_pages, rng.betavariate(alpha, weight - alpha)),
        )
        for domain, alpha in enumerate(weight * mean for mean in means)
        for n_pages in rng.choices([1, 5, 40, 200], k=50)
    ]
    host_counts = make_df(spark, "domain int, host_pages int, host_bad int", hosts)
    assert _prior_weight(host_counts, "host", "domain") == pytest.approx(
        weight, rel=0.15
    )


@pytest.mark.parametrize(("bad", "good"), [(6, 5), (30, 10), (3, 50), (900, 100)])
def test_lower_bound_approximates_beta_quantile(spark, bad, good):
    bound = beta_lower_bound(lit(bad / (bad + good)), lit(bad + good), 0.95)
    quantile = np.quantile(np.random.default_rng(0).beta(bad, good, 10**5), 0.05)
    assert spark.range(1).select(bound).first()[0] == pytest.approx(quantile, abs=0.025)


def test_empty_table(spark):
    assert UrlFilter(URL_RULES).judge(make_df(spark, PAGES_SCHEMA, [])).count() == 0
