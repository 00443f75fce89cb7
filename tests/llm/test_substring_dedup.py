import random
from collections import Counter

import pyarrow as pa
import pytest

from earshot.llm.exchange import _pack_bits
from earshot.llm.substring_dedup import SubstringDedup, _CountMinSketch
from tests.llm.corpora import (
    CLASHING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_executed_plan, collect_as_dict, rows

THREE_WORD_DEDUP = SubstringDedup(window_words=3)


def brute_force_dedup(records, window_size: int) -> Counter:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in records]
    min_id_by_window = {}
    for doc_id, words in sorted(tokenized):
        for start in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    expected = Counter()
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if min_id_by_window[tuple(words[start : start + window_size])] < doc_id:
                removed_positions.update(range(start, start + window_size))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return expected


def run_dedup(spark, records, dedup: SubstringDedup) -> Counter:
    result = rows(
        dedup.cuts(make_corpus(spark, records)),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    return Counter(
        (*row[:3], tuple((row[3] or "").encode().split())) for row in result.elements()
    )


def generate_overlapping_texts(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    passages = [generate_text(rng, rng.randint(3, 70)) for _ in range(8)] + ["la " * 90]
    texts = [
        rng.choice([" ", "\t", " \r\n"]).join(
            rng.choice(
                [*passages, generate_text(rng, 20), generate_text(rng, 20, "a b")]
            )
            for _ in range(3)
        )
        for _ in range(90)
    ] + list(EDGE_CASE_TEXTS)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(),
        SubstringDedup(block_bytes=4_000),
        SubstringDedup(block_bytes=4_000, crowd=3),
        SubstringDedup(block_bytes=4_000, counters_per_byte=0.001, depth=3),
        SubstringDedup(window_words=1, block_bytes=9_000),
        SubstringDedup(window_words=50, block_bytes=9_000),
    ],
    ids=[
        "one block",
        "many blocks",
        "crowded",
        "full sketch",
        "single words",
        "long windows",
    ],
)
def test_matches_brute_force(spark, dedup):
    records = generate_overlapping_texts(seed=1)
    assert run_dedup(spark, records, dedup) == brute_force_dedup(
        records, dedup.window_words
    )


def test_sketch_merged_through_relays_matches_brute_force(spark):
    records = generate_overlapping_texts(seed=2)
    dedup = SubstringDedup(block_bytes=4_000, counters_per_byte=200, crowd=3, fan_out=2)
    assert run_dedup(spark, records, dedup) == brute_force_dedup(
        records, dedup.window_words
    )


def test_matches_windows_against_original_text_and_preserves_whitespace(spark):
    records = [
        (1, "a b c"),
        (2, " x\ta b  c\ny z"),
        (3, "c y z w a b c "),
        (4, "x y z"),
    ]
    result = THREE_WORD_DEDUP.cuts(make_corpus(spark, records))
    assert collect_as_dict(result, "doc_id", "text") == {
        1: "a b c",
        2: " x\ty z",
        3: "w ",
        4: "x y z",
    }
    spans = {
        row.doc_id: [tuple(span) for span in row.spans] for row in result.collect()
    }
    assert spans == {1: [], 2: [(1, 3)], 3: [(0, 3), (4, 3)], 4: []}


def test_preserves_text_for_equal_ids_null_ids_and_intra_document_repeats(spark):
    records = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "a b c"),
        (None, "d e f"),
        (7, "d e f d e f"),
    ]
    records += [(8, None), (9, "a b c")]
    result = THREE_WORD_DEDUP.cuts(make_corpus(spark, records))
    assert rows(result, "doc_id", "text") == to_multiset(*records[:-1], (9, ""))


def test_processes_very_long_text_without_truncation(spark):
    long_text = generate_text(random.Random(2), 300_000)
    records = [
        (1, long_text[-500:]),
        (2, long_text),
        (3, "la " * 50_000),
        (4, "la " * 50_000),
    ]
    assert run_dedup(
        spark, records, SubstringDedup(block_bytes=10**5)
    ) == brute_force_dedup(records, 13)


def test_deduplicate_keeps_all_columns_and_drops_only_emptied_documents(spark):
    records = [(1, "a b c"), (2, "a b c"), (3, "a b c d"), (4, ""), (5, None)]
    documents = with_clashing_columns(make_corpus(spark, records))
    deduplicated = THREE_WORD_DEDUP.deduplicate(documents)
    assert deduplicated.columns == documents.columns
    expected = [(1, "a b c"), (3, "d"), (4, ""), (5, None)]
    assert rows(deduplicated) == to_multiset(
        *((*record, *CLASHING_COLUMN_NAMES) for record in expected)
    )


def test_preserves_nested_and_temporal_columns_when_corpus_has_no_windows(spark):
    extra_columns = [
        "timestamp'2024-03-08'",
        "map(1, 2.5)",
        "struct(array(current_date()))",
        "null",
    ]
    extra_columns += ["interval 2 days", "1 AS twin", "2 AS twin"]
    documents = make_corpus(spark, [(1, "a b"), (2, "a b")]).selectExpr(
        "*", *extra_columns
    )
    deduplicated = THREE_WORD_DEDUP.deduplicate(documents)
    assert deduplicated.dtypes == documents.dtypes
    row_as_string = "string(struct(*))"
    assert rows(deduplicated.selectExpr(row_as_string)) == rows(
        documents.selectExpr(row_as_string)
    )


def test_empty_table(spark):
    assert THREE_WORD_DEDUP.cuts(make_corpus(spark, [])).count() == 0


def test_texts_are_shuffled_once(spark):
    plan = get_executed_plan(
        THREE_WORD_DEDUP.cuts(make_corpus(spark, [(1, "a b c"), (2, "a b c")]))
    )
    assert plan.count("ReusedExchange") == 2


def get_shuffled_runs(texts: list[str]):
    """Return the candidate runs that a single-block corpus shuffles for exact grouping."""
    block = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "block": [0] * len(texts)}
    )
    sketch = _CountMinSketch(
        SubstringDedup(), width=2 * sum(map(len, texts)), block_count=1
    )
    messages = sketch.of_block(block)
    bitmap = _pack_bits(
        sketch.merge(sketch.exchange.keys(messages)), messages["size"].to_numpy()
    )
    return sketch.candidates(
        block, messages.append_column("bitmap", bitmap)
    ).to_pandas()


def test_sketch_has_no_false_negatives_and_few_false_positives():
    rng = random.Random(3)
    texts = [generate_text(rng, 112) for _ in range(200)]
    runs = get_shuffled_runs([*texts, texts[0]])
    candidate_counts = runs.groupby(runs.doc_id.isin([0, 200])).windows.sum()
    assert candidate_counts[True] == 200
    assert candidate_counts[False] < 0.01 * 199 * 100


def test_frequent_passage_is_shuffled_once_per_block_without_skew():
    passage = generate_text(random.Random(4), 60)
    runs = get_shuffled_runs([passage] * 500)
    assert runs.windows.sum() == 500 * 48
    assert runs.dropna().windows.sum() == 48
    assert runs.route.is_unique
