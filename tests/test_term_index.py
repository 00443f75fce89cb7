import random
from collections import Counter
from time import monotonic

import pytest
from pyspark.sql.functions import col

from earshot.functions.boundaries import BoundaryMode, contains_term
from earshot.operators.joins import BROADCAST_LIMIT_SETTING
from earshot.operators.keywords import KeywordMatcher
from earshot.operators.names import NameMatcher
from earshot.operators.term_index import TermIndex
from earshot.sources import schemas
from tests import brute_force
from tests.support import (
    to_multiset,
    get_executed_plan,
    make_df,
    make_post,
    rows,
    settings,
)

START_FINDERS = {
    BoundaryMode.BOUNDARY: brute_force.starts_between_boundaries,
    BoundaryMode.DETACHED: brute_force.detached_starts,
}
TERM_CHARACTERS = "aaabé1   ¡☕\N{COMBINING ACUTE ACCENT}\N{MATHEMATICAL BOLD SMALL A}"
TEXT_CHARACTERS = TERM_CHARACTERS + "_.~\n"

# The terms below take about 25 kB, and their outlines (candidate filter keys) about 9 kB.
BROADCAST_LIMITS = {
    "all broadcast": 10**6,
    "outlines broadcast": 15_000,
    "nothing broadcast": -1,
}


def random_strings(
    seed: int, characters: str, count: int, max_length: int
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(characters, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


TERMS = sorted(set(random_strings(1, TERM_CHARACTERS, 600, 5)))
TEXTS = random_strings(2, TEXT_CHARACTERS, 500, 25)


def make_term_index(spark, terms, boundary_mode=BoundaryMode.BOUNDARY) -> TermIndex:
    return TermIndex(
        make_df(spark, "term STRING", [(term,) for term in [*terms, None]]),
        boundary_mode,
    )


def make_texts_df(spark, texts):
    return make_df(spark, "text STRING", [(text,) for text in [*texts, None]])


@pytest.mark.parametrize("edges", BoundaryMode)
@pytest.mark.parametrize("limit", BROADCAST_LIMITS.values(), ids=BROADCAST_LIMITS)
def test_matches_agree_with_brute_force(spark, edges, limit):
    texts = TEXTS + TEXTS[:50]
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        matches_df = make_term_index(spark, TERMS, edges).matches(
            make_texts_df(spark, texts), col("text")
        )
    expected = [
        (text, term)
        for text in texts
        for term in TERMS
        if START_FINDERS[edges](text, term)
    ]
    assert rows(matches_df, "text", "term") == Counter(expected)


@pytest.mark.parametrize("edges", BoundaryMode)
@pytest.mark.usefixtures("either_join")
def test_occurrences_include_overlapping_matches(spark, edges):
    occurrences_df = make_term_index(spark, TERMS, edges).occurrences(
        make_texts_df(spark, TEXTS), col("text")
    )
    expected = Counter(
        (text, term, start + 1)
        for text in TEXTS
        for term in filter(None, TERMS)
        for start in START_FINDERS[edges](text, term)
    )
    assert rows(occurrences_df) == expected


@pytest.mark.parametrize("edges", BoundaryMode)
def test_contains_term_agrees_with_brute_force(spark, edges):
    pairs = [(text, term) for text in TEXTS[:60] for term in TERMS]
    matches_df = make_df(spark, "text STRING, term STRING", pairs).filter(
        contains_term(col("text"), col("term"), edges)
    )
    assert rows(matches_df) == Counter(
        pair for pair in pairs if START_FINDERS[edges](*pair)
    )


def test_terms_sharing_first_or_last_token_match_once(spark):
    index = make_term_index(spark, ["velmora muffins", "velmora pie", "hot muffins"])
    matches_df = index.matches(make_texts_df(spark, ["velmora muffins"]), col("text"))
    assert rows(matches_df, "term") == to_multiset("velmora muffins")


def test_matches_long_term_at_end_of_long_text(spark):
    long_term = " ".join(f"flavour{i}" for i in range(150))
    texts = ["milk and " * 5_000 + long_term, long_term.removesuffix("9")]
    index = make_term_index(spark, ["milk", long_term])
    texts_df = make_texts_df(spark, texts)
    assert rows(index.matches(texts_df, col("text")), "term") == to_multiset(
        "milk", long_term
    )
    positions_df = index.occurrences(texts_df, col("text")).select("position")
    assert rows(positions_df) == to_multiset(*range(1, 9 * 5_000 + 2, 9))


@pytest.mark.usefixtures("either_join")
def test_large_repetitive_text_matches_within_time_limit(spark):
    posts = make_df(
        spark, schemas.POSTS, [make_post(1, "rain " * 100_000 + "milk " * 100_000)]
    )
    name_matcher = NameMatcher(
        make_df(spark, "product_id BIGINT, name STRING", [(7, "Milk")])
    )
    keywords = make_df(
        spark, "product_id BIGINT, keywords ARRAY<STRING>", [(7, ["milk", "rain"])]
    )
    for matcher in (name_matcher, KeywordMatcher(keywords)):
        start_time = monotonic()
        assert rows(matcher.matches(posts), "post_id", "product_id") == to_multiset(
            (1, 7)
        )
        assert monotonic() - start_time < 20


def test_repeated_term_matches_once_regardless_of_distance(spark):
    gaps = [
        count // 2 + offset for count in (2**7, 2**11, 2**15) for offset in range(-4, 2)
    ]
    texts = [
        f"oat milk {'x ' * gap}oat milk{' x' * padding}"
        for gap in gaps
        for padding in (0, 99)
    ]
    matches_df = make_term_index(spark, ["oat milk"]).matches(
        make_texts_df(spark, texts), col("text")
    )
    assert rows(matches_df, "text") == to_multiset(*texts)


def test_candidate_count_is_independent_of_broadcast_limit(spark):
    counts = set()
    for limit in BROADCAST_LIMITS.values():
        with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            index = make_term_index(spark, TERMS)
        counts.add(
            index._runs(index._cut(make_texts_df(spark, TEXTS), col("text"))).count()
        )
    assert len(counts) == 1


def test_small_input_does_not_shuffle_large_term_index(spark):
    limits = {
        BROADCAST_LIMIT_SETTING: "15000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, limits):
        matches_df = make_term_index(spark, TERMS).matches(
            make_texts_df(spark, ["b"]), col("text")
        )
        assert "hashpartitioning(run" not in get_executed_plan(matches_df)
    assert rows(matches_df, "term") == to_multiset("", "b")
