import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from earshot.llm.exact_dedup import ExactDedup, _compute_digests
from tests.llm.corpora import (
    CLASHING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus,
    with_clashing_columns,
)
from tests.support import to_multiset, rows


def brute_force_dedup(records) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    "dedup",
    [
        ExactDedup(),
        ExactDedup(false_suspects=20, fingerprints_per_task=50),
        ExactDedup(fingerprints_per_task=50, fan_out=4),
    ],
    ids=["default", "colliding fingerprints", "relayed"],
)
def test_matches_brute_force(spark, either_join, dedup):
    rng = random.Random(1)
    parts = ["a", "A", "b", " ", "\n", "\t\x0b", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 10**6 + "a",
        "x  " * 10**6 + "a",
        "x " * 10**6 + "b",
    ]
    records = list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    assert rows(
        dedup.groups(make_corpus(spark, records, partitions=5))
    ) == brute_force_dedup(records)


def test_duplicate_candidates_have_low_false_positive_rate(spark):
    text = when(col("id") < 1_000, "copy").otherwise(col("id").cast("string"))
    documents = spark.range(20_000, numPartitions=6).select(
        col("id").alias("doc_id"), text
    )
    candidate_ids = rows(
        ExactDedup()._suspect_ids(_compute_digests(documents.toDF("doc_id", "text")))
    )
    assert to_multiset(*range(1_000)) <= candidate_ids
    assert len(candidate_ids) < 1_000 + 0.01 * 19_000


def test_null_ids_rank_last_and_duplicate_rows_get_same_result(spark):
    documents = make_corpus(
        spark, [(None, "a"), (4, "a"), (4, "a"), (None, "b"), (4, "c")]
    )
    actual = rows(
        ExactDedup().groups(documents), "doc_id", "keep_id", "group_size", "kept"
    )
    assert actual == to_multiset(
        (None, 4, 3, False),
        *[(4, 4, 3, True)] * 2,
        (None, None, 1, True),
        (4, 4, 1, True),
    )
    assert rows(ExactDedup().deduplicate(documents)) == to_multiset(
        (4, "a"), (None, "b"), (4, "c")
    )


def test_deduplicate_keeps_lowest_id_row_unchanged(spark):
    records = [(2, "a b"), (1, "a\n b"), (3, None), (4, ""), (5, " ")]
    documents = with_clashing_columns(make_corpus(spark, records))
    deduplicated = ExactDedup().deduplicate(documents)
    assert deduplicated.columns == documents.columns
    expected = [(1, "a\n b"), (3, None), (5, " ")]
    assert rows(deduplicated) == to_multiset(
        *((*record, *CLASHING_COLUMN_NAMES) for record in expected)
    )


def test_empty_table(spark):
    assert ExactDedup().groups(make_corpus(spark, [])).count() == 0
