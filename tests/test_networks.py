import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from earshot import plans
from earshot.operators.graphs import connected_components, nearest_sources, page_rank
from earshot.operators.pairs import ITEMS_PER_SALT, count_repeated_pairs
from tests.support import to_multiset, make_df, collect_as_dict, rows, run_sql

EDGES_SCHEMA = "src BIGINT, dst BIGINT"
WEIGHTED_EDGES_SCHEMA = "src BIGINT, dst BIGINT, weight BIGINT"


def collect_repeated_pairs(spark, baskets):
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return rows(
        count_repeated_pairs(make_df(spark, "basket BIGINT, item BIGINT", basket_items))
    )


def breadth_first_search(edges, sources) -> Counter:
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        visited |= {node: (source, hops) for node, source in frontier.items()}
        candidates = defaultdict(list)
        for src, dst in edges:
            if dst in frontier and src not in visited:
                candidates[src].append(frontier[dst])
        frontier, hops = {
            node: min(source_ids) for node, source_ids in candidates.items()
        }, hops + 1
    return Counter(
        (node, *source_and_hops) for node, source_and_hops in visited.items()
    )


def exact_page_rank(edges) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[nodes.index(dst), nodes.index(src)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_repeated_pair_counts_match_brute_force(spark):
    rng = random.Random(7)
    baskets = [rng.sample(range(40), rng.randint(1, 6)) for _ in range(150)]
    baskets += [[50, 51]] * 2 + [[52, 53, 3]] * 5 + [[54, 55]]
    baskets += [range(start, start + ITEMS_PER_SALT + 20) for start in (0, 30, 250)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = Counter((*pair, count) for pair, count in counts.items() if count >= 2)
    assert collect_repeated_pairs(spark, baskets) == expected


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    assert collect_repeated_pairs(spark, [range(100_000), [7, 99_999]]) == to_multiset(
        (7, 99_999, 2)
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(8).sample(range(200), 200)
    expected = [chain, list(range(300, 340)), [400, 401, 402]]
    edges = [*pairwise(chain), *((300, leaf) for leaf in expected[1][1:])]
    edges += [(400, 401), (401, 402), (402, 400), (401, 400)]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_nearest_sources_matches_breadth_first_search(spark):
    rng = random.Random(9)
    edges = [(rng.randrange(150), rng.randrange(170)) for _ in range(260)]
    edges += [(node + 1, node) for node in range(1_000, 1_500)]
    edges += [
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (5, 5),
        (6, None),
        (1_000, 1_400),
    ]
    sources = [3, 3, 40, 77, 1_000, 9_999]
    result_df = nearest_sources(
        make_df(spark, EDGES_SCHEMA, edges), make_df(spark, "id BIGINT", zip(sources))
    )
    assert rows(result_df) == breadth_first_search(edges, sources)


def test_page_rank_with_rank_sink(spark):
    edges = [(src, 0, 1) for src in range(2, 6)] + [(0, 1, 3), (1, 0, 1), (2, 9, 2)]
    scores = collect_as_dict(
        page_rank(make_df(spark, WEIGHTED_EDGES_SCHEMA, edges)), "node", "score"
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=0.01)


@pytest.mark.usefixtures("nothing_broadcast")
def test_page_rank_with_shuffle_joins(spark):
    edges = [(1, 2, 1), (1, 3, 4), (2, 3, 1), (3, 4, 1)]
    scores = collect_as_dict(
        page_rank(make_df(spark, WEIGHTED_EDGES_SCHEMA, edges)), "node", "score"
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=0.01)


def test_graphs_without_edges(spark):
    edges_df = make_df(spark, WEIGHTED_EDGES_SCHEMA, [])
    assert not rows(page_rank(edges_df))
    assert not rows(connected_components(edges_df))
    assert rows(
        nearest_sources(edges_df, make_df(spark, "id BIGINT", [(1,)]))
    ) == to_multiset((1, 1, 0))


def test_author_influence_deduplicates_reposts(spark, awkward_dir):
    reposts_query = """
        SELECT user_id, repost_of_user_id, count(DISTINCT post_id) FROM posts
        WHERE lang IN ('en', 'es') AND user_id <> repost_of_user_id GROUP BY ALL
    """
    edges = list(rows(run_sql(awkward_dir, reposts_query)))
    ranked_df = plans.author_influence_rank(spark, awkward_dir)
    exact_scores = exact_page_rank(edges)
    scores = collect_as_dict(ranked_df, "user_id", "score")
    assert scores == pytest.approx(exact_scores, rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)
    repost_counts = {
        user: sum(weight for _, dst, weight in edges if dst == user)
        for user in exact_scores
    }
    assert collect_as_dict(ranked_df, "user_id", "reposts_received") == repost_counts
