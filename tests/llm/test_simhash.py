import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from earshot.llm.simhash import (
    SimHashDedup,
    _select_grids,
    _encode_segment_counts,
    _shifted_grids,
    _assign_tiles,
)
from tests.llm.corpora import (
    CLASHING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df, collect_as_dict, rows

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def brute_force_components(
    fingerprints: list[int], max_distance: int
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in range(len(fingerprints))}
    for left_id, right_id in combinations(components, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= max_distance:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "ÉA b c d",
        "a a a a b",
        generate_text(rng, 40),
        generate_text(rng, 70_000),
    ]
    result = SimHashDedup().fingerprints(
        with_clashing_columns(make_corpus(spark, enumerate(texts)))
    )
    assert collect_as_dict(result, "doc_id", "fingerprint") == dict(
        enumerate(map(plain_fingerprint, texts))
    )


@pytest.mark.parametrize(
    "dedup",
    [SimHashDedup(), SimHashDedup(max_distance=5, segment_bits=8, lane_size=16)],
    ids=["default", "wide segments in lanes"],
)
def test_connected_components_match_brute_force(spark, dedup):
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(range(64), rng.randint(0, dedup.max_distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(fingerprints)
    result = dedup.components(
        make_df(spark, FINGERPRINTS_SCHEMA, enumerate(map(signed, fingerprints)))
    )
    expected = brute_force_components(fingerprints, dedup.max_distance)
    assert collect_as_dict(result, "doc_id", "component_id") == expected


def test_points_encode_bit_count_per_segment(spark):
    fingerprints = make_df(
        spark, FINGERPRINTS_SCHEMA, [(1, signed(0xF00000000000A84E))]
    )
    assert fingerprints.select(_encode_segment_counts(4)).first()[0] == signed(
        0xF000000000003117
    )


@pytest.mark.parametrize("period", [4, 6])
def test_any_three_boundaries_are_absent_from_at_least_one_grid(period):
    grids = _shifted_grids(period, 3)
    for boundaries in combinations(range(64), 3):
        assert any(
            not grid & sum(1 << boundary for boundary in boundaries) for grid in grids
        )


def test_grid_count_increases_with_corpus_size():
    grid_counts = [
        len(_select_grids(n_points, 3, 2)) for n_points in (10**3, 10**7, 10**10)
    ]
    assert grid_counts[0] == 4 < grid_counts[1] < grid_counts[2] < 100


def test_dense_group_is_tiled_and_avoids_quadratic_edge_count(spark):
    fingerprints = spark.range(2**12).toDF("fingerprint")
    single_cell = fingerprints.withColumns({"cell": lit(0), "point": lit(0)})
    tile_sizes = _assign_tiles(single_cell, lane_size=256).groupBy("tile").count()
    assert tile_sizes.agg(F.max("count")).first()[0] < 3 * 256
    n_grids = 4
    n_lanes = 4
    n_near_pairs = 2**12 * (12 + 66 + 220) // 2
    assert (
        SimHashDedup().links(fingerprints).count()
        < n_grids * n_lanes * 2**12
        < n_near_pairs / 9
    )


def test_groups_blank_texts_together_and_preserves_null_and_duplicate_ids(spark):
    documents = make_corpus(
        spark, [(3, None), (2, " "), (None, ""), (7, "a b"), (7, "A  B")]
    )
    actual = rows(SimHashDedup().groups(documents), "doc_id", "component_id")
    assert actual == to_multiset((3, 2), (2, 2), (None, 2), (7, 7), (7, 7))


def test_deduplicate_keeps_lowest_id_near_duplicate_and_all_columns(spark):
    rng = random.Random(3)
    text = generate_text(rng, 5_000)
    other_text = generate_text(rng, 5_000)
    records = [(2, text), (1, text + " more"), (3, other_text), (None, other_text)]
    deduplicated = SimHashDedup().deduplicate(
        with_clashing_columns(make_corpus(spark, records))
    )
    assert rows(deduplicated) == to_multiset(
        *((*record, *CLASHING_COLUMN_NAMES) for record in records[1:])
    )


def test_empty_table(spark):
    assert SimHashDedup().groups(make_corpus(spark, [])).count() == 0
