import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from earshot.llm.language_id import UNDETERMINED, LanguageFilters
from tests.llm.corpora import make_corpus, generate_text, with_clashing_columns
from tests.support import to_multiset, get_executed_plan, make_df, collect_as_dict, rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Ten synthetic languages, so a filter cell needs more than one byte. Adjacent ones share syllables.
SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgkłmnñprsštvжθ"
    for vowel in ("a", "é", "or", "un")
]
LANGUAGES = {f"l{i}": " ".join(SYLLABLES[6 * i :][:10]) for i in range(10)}


def generate_multilingual_texts(
    seed: int, count: int, words: int
) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    langs = list(LANGUAGES) * count
    return [
        (doc_id, generate_text(rng, words, LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [(None, None, "l0"), (-1, "qqq xxx", None), (-2, "123", "digits")]
    return make_df(
        spark,
        LABELLED_SCHEMA,
        generate_multilingual_texts(1, count=20, words=100) + edge_cases,
    )


@pytest.fixture(scope="module")
def filters(training):
    return LanguageFilters.learn(with_clashing_columns(training))


def measure_accuracy(spark, filters: LanguageFilters, words: int) -> float:
    held_out = generate_multilingual_texts(2, count=20, words=words)
    predictions = collect_as_dict(
        filters.identify(make_df(spark, LABELLED_SCHEMA, held_out)),
        "doc_id",
        "lang_pred",
    )
    return sum(predictions[doc_id] == lang for doc_id, _, lang in held_out) / len(
        held_out
    )


def test_identifies_short_unseen_texts(spark, filters):
    assert sorted(filters.languages) == sorted(LANGUAGES)
    assert measure_accuracy(spark, filters, words=6) >= 0.98


def test_scores_correct_for_false_positives_in_undersized_filters(spark, training):
    undersized_filters = LanguageFilters.learn(training, cells_per_gram=1)
    assert undersized_filters.false_hits.min() > 0.25
    assert measure_accuracy(spark, undersized_filters, words=100) >= 0.98
    unknown_lang_text = generate_text(
        random.Random(3), 5_000, "qi xy wu ch jy zi hh cy"
    )
    assert (
        undersized_filters.identify(make_corpus(spark, [(1, unknown_lang_text)]))
        .first()
        .score
        < 0.15
    )


def test_identify_handles_edge_case_rows(spark, filters):
    long_text = generate_text(random.Random(4), 20_000, LANGUAGES["l0"])
    long_text += " " + generate_text(random.Random(5), 200_000, LANGUAGES["l9"]).upper()
    short_text = generate_text(random.Random(6), 9, LANGUAGES["l3"])
    records = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, long_text),
        *[(5, short_text)] * 2,
    ]
    predictions = filters.identify(with_clashing_columns(make_corpus(spark, records)))
    assert rows(predictions, "doc_id", "lang_pred") == to_multiset(
        *((doc_id, UNDETERMINED) for doc_id in (1, 2, 3)),
        (None, "l9"),
        *[(5, "l3")] * 2,
    )
    assert rows(predictions.filter("doc_id < 5"), "score") == {(0.0,): 3}


def test_tie_break_prefers_language_with_more_training_text(spark):
    documents = make_df(
        spark, LABELLED_SCHEMA, [(1, "same words", "a"), *[(2, "same words", "b")] * 2]
    )
    assert rows(
        LanguageFilters.learn(documents).identify(documents), "lang_pred", "score"
    ) == {("b", 1): 3}


def test_identify_does_not_shuffle(training, filters):
    assert "Exchange" not in get_executed_plan(filters.identify(training))


def test_filters_unpickle_without_package_installed(filters):
    script = "import pickle, sys; sys.modules['earshot'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(filters), check=True
    )


def test_empty_tables(spark, filters):
    assert filters.identify(make_corpus(spark, [])).count() == 0
    empty_filters = LanguageFilters.learn(make_df(spark, LABELLED_SCHEMA, []))
    assert rows(
        empty_filters.identify(make_corpus(spark, [(1, "word")]))
    ) == to_multiset((1, UNDETERMINED, 0.0))
