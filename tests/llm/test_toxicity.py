"""Test toxicity filtering with made-up insults and obfuscated spellings."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from earshot.llm.lexicon import Lexicon, Matcher, fold
from earshot.llm.toxicity import learn_lexicon
from tests.llm.corpora import (
    CLASHING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df, collect_as_dict, rows

LABELS_SCHEMA = "doc_id bigint, label int"
LEXICON = Lexicon(
    {"slug": 4, "toad*": 4, "rotten egg": 4}, ["sea slug", "toadstool*"], bias=-3
)


def score_texts(spark, lexicon: Lexicon, texts) -> list[float]:
    scored = make_corpus(spark, enumerate(texts)).withColumn(
        "score", lexicon.score(col("text"))
    )
    return [
        score for _, score in sorted(collect_as_dict(scored, "doc_id", "score").items())
    ]


@pytest.mark.parametrize(
    "disguised",
    [
        "SLIME",
        "sl1m3",
        "s1ime",
        "$l!me",
        "ѕlіmе",
        "ｓｌｉｍｅ",
        "slí\u200bme",
        "!slime$$$",
        "(slime)",
    ],
)
def test_fold_normalizes_obfuscated_spellings(disguised):
    assert fold(disguised) == fold("slime")


def test_fold_preserves_numbers_and_word_boundaries():
    assert fold("Pay $455, now!\n") == " pay 455 now "


WORDS = st.sampled_from(["a", "b", "ab", "abb"])
PHRASES = st.lists(WORDS, min_size=1, max_size=3).map(tuple)


@settings(deadline=None, database=None)
@given(st.lists(WORDS), st.lists(PHRASES, unique=True), st.lists(PHRASES))
def test_matcher_hits_match_brute_force(words, terms, exceptions):
    def find_spans(phrase):
        spans = ((start, start + len(phrase)) for start in range(len(words)))
        return [
            (start, end) for start, end in spans if tuple(words[start:end]) == phrase
        ]

    exempt_spans = [span for phrase in exceptions for span in find_spans(phrase)]
    expected = [
        term_index
        for term_index, term in enumerate(terms)
        for start, end in find_spans(term)
        if not any(
            exempt_start <= start and end <= exempt_end
            for exempt_start, exempt_end in exempt_spans
        )
    ]
    matcher = Matcher([" ".join(term) for term in terms], map(" ".join, exceptions))
    assert sorted(hit[0] for hit in matcher.hits(fold(" ".join(words)))) == expected


def test_score_accounts_for_stems_phrases_exceptions_and_length(spark):
    toxic = [
        "you 5lug",
        "TOADFACE!",
        "rotten\negg",
        "sea slug, you slug",
        "x slug " * 300_000,
    ]
    clean = [
        "sluggish",
        "toad",
        "a sea slug",
        "toadstools",
        "egg rotten",
        "x " * 500 + "slug",
    ]
    assert [score >= 0.5 for score in score_texts(spark, LEXICON, toxic + clean)] == [
        text in toxic for text in toxic + clean
    ]


def test_clean_preserves_edge_case_rows_and_all_columns(spark):
    records = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (None, "fine")]
    cleaned = LEXICON.clean(
        with_clashing_columns(make_corpus(spark, [*records, (None, "slug")]))
    )
    assert rows(cleaned) == to_multiset(
        *((*record, *CLASHING_COLUMN_NAMES) for record in records)
    )


def test_score_at_threshold_is_toxic(spark):
    assert Lexicon({}, bias=0).clean(make_corpus(spark, [(1, "any")])).count() == 0


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    insults = ["slug", "toadface", "toadbrain", "toadbreath", "wormlike"]

    def make_text(is_toxic: int) -> str:
        benign_phrases = ["sea slug"] * 3 * (rng.random() < 0.03)
        inserted_phrases = rng.choices(insults, k=3) if is_toxic else benign_phrases
        return " ".join(
            [generate_text(rng, 60), *inserted_phrases, generate_text(rng, 20)]
        )

    return [(make_text(label), label) for label in [0, 0, 0, 1] * (count // 4)]


def test_learned_lexicon_generalizes_to_unseen_texts(spark):
    texts, labels = zip(*generate_labelled_texts(1, 600))
    edge_case_labels = [(0, None), (None, 1), (9_999, 1), (3, 1)]
    lexicon = learn_lexicon(
        with_clashing_columns(make_corpus(spark, [*enumerate(texts), (600, None)])),
        make_df(
            spark, LABELS_SCHEMA, [*enumerate(labels), (600, 0), *edge_case_labels]
        ),
        max_examples=400,
    )
    assert fold("sea slug").strip() in lexicon.exceptions
    held_out = generate_labelled_texts(2, 400)
    held_out += [("t0adnose toadfoot toadeye", 1), ("wormhole wormwood", 0), ("", 0)]
    scores = score_texts(spark, lexicon, [text for text, _ in held_out])
    assert [int(score >= 0.5) for score in scores] == [label for _, label in held_out]


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "one kind"])
def test_keeps_all_documents_when_labels_are_empty_or_single_class(spark, labels):
    documents = make_corpus(spark, [(1, "slug")])
    lexicon = learn_lexicon(documents, make_df(spark, LABELS_SCHEMA, labels))
    assert lexicon.clean(documents).count() == 1
    assert lexicon.clean(make_corpus(spark, [])).count() == 0
