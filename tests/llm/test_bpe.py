import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from earshot.llm import bpe
from earshot.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_executed_plan, make_df, collect_as_dict, rows

EDGE_CASE_FRAGMENTS = [
    *"'s 'll 've ' s t re ll a aaaa The 1 23 ² . !! é 日本 😀 ́ <|endoftext|> <| |>".split(),
    *" \n\t\x1c\x85  　",
]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, bpe.ID_TYPE).tobytes()


def encode_locally(encoder: bpe.Encoder, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return [
        ids.values[start:end].tolist()
        for _, ids in encoder.encode([batch])
        for start, end in pairwise(ids.offsets)
    ]


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(
    encoder, library_tokenizer, texts
):
    assert encode_locally(encoder, texts) == encode_with_reference(
        library_tokenizer, texts
    )


def test_encoding_matches_reference_across_unicode(encoder, library_tokenizer):
    code_points = [cp for cp in range(0, 0x33000, 7) if not 0xD800 <= cp < 0xE000]
    texts = [f"a{chr(cp)}1{chr(cp)}'s {chr(cp)} ." for cp in code_points]
    assert encode_locally(encoder, texts) == encode_with_reference(
        library_tokenizer, texts
    )


def test_unreachable_merges_do_not_affect_encoding(tmp_path, library_tokenizer):
    definition = json.loads(library_tokenizer.to_str()) | {"added_tokens": []}
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["a", "aa"],
        ["aa", "aa"],
    ]
    tokens = [token for token in definition["model"]["vocab"] if len(token) == 1]
    tokens += map("".join, merges)
    definition["model"] |= {
        "merges": merges,
        "vocab": dict(zip(tokens, range(len(tokens)))),
    }
    path = tmp_path / "tiny.json"
    path.write_text(json.dumps(definition))
    texts = ["".join(letters) for letters in product("abc", repeat=7)]
    actual = encode_locally(bpe.Encoder(Vocabulary.load(path)), texts)
    assert actual == encode_with_reference(Tokenizer.from_file(str(path)), texts)


def test_trie_has_one_node_for_each_distinct_prefix():
    trie = bpe.Trie(pa.array([b"a", b"te", b"tea", b"ten", b"to"]))
    assert bytes(trie.labels) == b"ateano"
    assert trie.depths.tolist() == [1, 1, 2, 3, 3, 2]
    assert trie.word_nodes.tolist() == [1, 3, 4, 5, 6]


def test_edge_case_rows_round_trip_without_shuffle(
    spark, vocabulary, library_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        " " * 5_000,
        generate_text(random.Random(1), 200_000),
    ]
    records = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    documents = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", records)
    )
    encoded = bpe.encode(documents, vocabulary)
    expected = encode_with_reference(library_tokenizer, [text for _, text in records])
    assert rows(encoded) == to_multiset(
        *((row[0], packed(ids)) for row, ids in zip(records, expected))
    )
    decoded = bpe.decode(encoded, vocabulary)
    assert rows(decoded) == to_multiset(
        *((doc_id, text or "") for doc_id, text in records)
    )
    assert "Exchange" not in get_executed_plan(decoded)
    round_trip = bpe.encode_and_decode(documents, vocabulary).toArrow()
    assert rows(round_trip, "doc_id", "ids") == rows(encoded)
    assert rows(round_trip, "doc_id", "text") == rows(decoded)


def test_decoding_matches_reference_for_arbitrary_ids(
    spark, vocabulary, library_tokenizer
):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(94, 256), 50_256, 99_999], k=6) for _ in range(300)]
    encoded = make_df(
        spark,
        "doc_id bigint, ids binary",
        enumerate([None, *map(packed, id_lists)], -1),
    )
    expected = {-1: ""} | dict(
        enumerate(library_tokenizer.decode_batch(id_lists, False))
    )
    assert (
        collect_as_dict(bpe.decode(encoded, vocabulary), "doc_id", "text") == expected
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    malformed = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xffb").cast("string"))
    )
    assert rows(
        bpe.decode(bpe.encode(malformed, vocabulary), vocabulary)
    ) == to_multiset((0, "a�b"))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(make_corpus(spark, []), vocabulary), vocabulary).count()
        == 0
    )
