import random
from collections import Counter
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.bpe import ID_TYPE
from earshot.llm.packing import Packer, best_fit, assemble_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
EOS_TOKEN_ID = 2


def pack_sequentially(lengths, capacity, weights) -> list[tuple[int, int]]:
    residuals, placements = [], []
    for length in lengths:
        demand = np.minimum([length, 1, length**2], capacity)
        feasible_bins = [
            i for i, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        if not feasible_bins:
            feasible_bins = [len(residuals)]
            residuals.append(capacity.copy())
        best_bin = min(
            feasible_bins,
            key=lambda i: ((residuals[i] - demand) / capacity) ** 2 @ weights,
        )
        placements.append((best_bin, capacity[0] - residuals[best_bin][0]))
        residuals[best_bin] -= demand
    return placements


@settings(deadline=None, database=None)
@given(
    lengths=st.lists(st.integers(1, 16), max_size=60),
    documents=st.sampled_from([1, 2, 4, 16]),
    attention=st.sampled_from([32, 64, 256]),
    weights=st.tuples(*[st.sampled_from([0.0, 0.25, 1.0])] * 3),
)
def test_bulk_placement_matches_sequential_best_fit(
    lengths, documents, attention, weights
):
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    capacity = np.array([16, documents, attention])
    weights = np.array(weights)
    placements = list(zip(*best_fit(lengths, capacity, weights)))
    assert placements == pack_sequentially(lengths, capacity, weights)


def test_sequences_respect_capacity_limits_and_have_no_gaps(spark):
    rng = random.Random(1)
    pieces = make_df(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, rng.randint(1, 40)) for doc_id in range(3_000)],
    )
    packer = Packer(
        max_tokens=64, max_documents=5, max_attention=1_700, pieces_per_shard=500
    )
    placements = packer.place(pieces).toPandas().sort_values(["sequence_id", "offset"])
    lengths = placements.groupby("sequence_id").length
    assert sorted(placements.doc_id) == list(range(3_000))
    assert (placements.offset == lengths.cumsum() - placements.length).all()
    assert (lengths.sum().max(), lengths.size().max()) == (64, 5)
    assert 1_600 < lengths.apply(lambda values: (values**2).sum()).max() <= 1_700


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    records = [
        (doc_id, 0, int(rng.lognormvariate(6, 1)) % 1024 + 1)
        for doc_id in range(20_000)
    ]
    packer = Packer(pieces_per_shard=5_000)
    pieces = make_df(spark, PIECES_SCHEMA, records)
    placements = rows(packer.place(pieces), "sequence_id", "offset", "doc_id")
    assert (
        len({row[0] for row in placements})
        <= 1.005 * sum(row[2] for row in records) / 1024
    )
    assert (
        rows(packer.place(pieces.repartition(7)), "sequence_id", "offset", "doc_id")
        == placements
    )


def test_sequences_contain_every_piece_of_edge_case_rows(
    spark, vocabulary, library_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(random.Random(3), 30_000),
    ]
    records = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    expected = Counter()
    for doc_id, text in records:
        token_ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        for piece, end in enumerate(range(len(token_ids), 0, -16)[::-1]):
            start = max(end - 16, 0)
            token_bytes = np.array(token_ids[start:end], ID_TYPE).tobytes()
            expected[doc_id, piece, start, end - start, token_bytes] += 1

    packer = Packer(max_tokens=16)
    pieces = packer.pieces(
        with_clashing_columns(make_corpus(spark, records)), vocabulary, EOS_TOKEN_ID
    )
    assert rows(pieces) == expected
    packed = assemble_sequences(packer.place(pieces)).collect()
    unpacked = Counter()
    for row in packed:
        parts = np.split(np.frombuffer(row.ids, ID_TYPE), np.cumsum(row.lengths)[:-1])
        unpacked.update(
            (doc_id, part.tobytes()) for doc_id, part in zip(row.doc_ids, parts)
        )
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected.elements())
    assert len(packed) == ceil(sum(piece[3] for piece in expected.elements()) / 16)


def test_rejects_oversized_pieces_and_zero_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        best_fit(np.array([9]), np.array([8, 8, 64]), np.ones(3))
    with pytest.raises(ValueError, match="positive"):
        Packer(max_documents=0)


def test_empty_table(spark, vocabulary):
    assert (
        Packer()
        .place(Packer().pieces(make_corpus(spark, []), vocabulary, EOS_TOKEN_ID))
        .count()
        == 0
    )
