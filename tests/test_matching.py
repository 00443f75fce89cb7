import pytest
from pyspark.sql.functions import col

from earshot import plans
from earshot.operators.brand import brand_posts, longest_brand_term
from earshot.operators.keywords import (
    RELAXED,
    KeywordMatcher,
    KeywordOptions,
    with_keywords,
)
from earshot.operators.names import NameMatcher
from earshot.operators.posts import filter_monitored
from earshot.operators.stop_words import StopWords
from earshot.sources import schemas
from earshot.sources.tables import load_builtin_stop_words
from tests.support import (
    to_multiset,
    make_df,
    collect_as_dict,
    make_post,
    rows,
    write_tables,
)

TERMS = ["Zenda", "Zenda Go!"]
STOP_WORDS = [
    ("en", "the"),
    ("en", "only"),
    ("en", "it's"),
    ("es", "de"),
    ("fr", "milk"),
]


def make_posts_df(spark, texts):
    return make_df(
        spark, schemas.POSTS, [make_post(i, text) for i, text in enumerate(texts)]
    )


def make_products_df(spark, names):
    return make_df(spark, "product_id BIGINT, name STRING", list(enumerate(names)))


def match_cases(spark, make_matcher, cases) -> dict:
    """Map each (product name, post text) pair to whether the text matches that product."""
    names, texts = zip(*cases)
    matches_df = make_matcher(make_products_df(spark, names)).matches(
        make_posts_df(spark, texts)
    )
    pairs = rows(matches_df, "product_id", "post_id")
    assert set(pairs.values()) <= {1}
    return {case: (i, i) in pairs for i, case in enumerate(cases)}


def match_keyword_cases(spark, options, cases) -> dict:
    stop_words = StopWords(make_df(spark, schemas.STOP_WORDS, STOP_WORDS))

    def make_matcher(products_df):
        return KeywordMatcher(with_keywords(products_df, stop_words, options), options)

    return match_cases(spark, make_matcher, cases)


def test_only_exact_language_codes_are_monitored(spark):
    languages = ["en", "es", "EN", "en-gb", "es ", "", None]
    posts_df = make_df(
        spark, schemas.POSTS, [make_post(1, "hi", lang=lang) for lang in languages]
    )
    assert rows(filter_monitored(posts_df), "lang") == to_multiset("en", "es")


def test_brand_posts_requires_whole_text_match(spark):
    texts = [
        "ZENDA",
        "ZENDA",
        "zenda GO",
        "I love Zenda",
        "Zenda!",
        "zenda\n",
        "zenda  go",
        None,
    ]
    assert rows(brand_posts(make_posts_df(spark, texts), TERMS), "text") == to_multiset(
        *texts[:3]
    )


def test_whole_text_brand_match_requires_word_characters_at_both_ends(spark):
    assert not rows(brand_posts(make_posts_df(spark, ["", "zenda "]), ["!!", "Zenda "]))


def test_brand_anywhere_reports_the_longest_term(spark):
    expected = {"#Zenda": "zenda", "zenda-go": "zenda", "a\nZenda Go.": "zenda go"}
    texts = [
        *expected,
        "zendaña",
        "zenda_fan",
        "Zenda2",
        "\N{MATHEMATICAL BOLD SMALL A}zenda",
    ]
    matches_df = brand_posts(make_posts_df(spark, texts), TERMS, anywhere=True)
    assert (
        collect_as_dict(
            matches_df.withColumn("term", longest_brand_term(TERMS)), "text", "term"
        )
        == expected
    )


@pytest.mark.parametrize("terms", [[], "Zenda"])
def test_brand_terms_must_be_a_non_empty_list(spark, terms):
    with pytest.raises(ValueError):
        brand_posts(make_posts_df(spark, []), terms)


def test_full_name_matching(spark):
    cases = {
        ("Leche de Soja", "#LECHE DE SOJA!"): True,
        ("Leche de Soja", "leche soja"): False,
        ("Choco-Bar", "a chocobar, another chocobar"): True,
        ("Choco-Bar", "a choco-bar"): False,
        ("Salt & Pepper", "salt & pepper"): False,
        ("Salt & Pepper", "salt  pepper"): True,
        ("Café", "un café solo"): True,
        ("Pi", "una piña"): False,
        ("Milk", "milk_shake"): False,
        ("Milk", "milk\ntoday"): False,
        ("Krunzelo™", "krunzelo™ today"): False,
        ("Krunzelo™", "krunzelo™x"): True,
        ("&", "anything"): True,
        ("&", "!!!"): False,
        (None, "none"): False,
        ("", None): False,
    }
    assert match_cases(spark, NameMatcher, cases) == cases


def test_full_name_matching_in_multiline_posts(spark):
    cases = {("Milk", "milk\ntoday"): True, ("Oat Milk", "oat\nmilk"): False}
    assert (
        match_cases(spark, lambda df: NameMatcher(df, multiline=True), cases) == cases
    )


def test_normalized_name_matching(spark):
    cases = {
        ("Choco-Bar", "a choco-bar"): True,
        ("Salt & Pepper", "SALT\n& pepper"): True,
        ("Café", "un cafe"): True,
        ("Krunzelo™", "krunzelo™ today"): True,
        ("Krunzelo™", "krunzelo™x"): False,
        ("Milk", "milk_shake"): False,
        ("☕", "a ☕ please"): False,
    }
    assert match_cases(spark, lambda df: NameMatcher(df, folded=True), cases) == cases


def test_most_specific_matches_excludes_nested_occurrences(spark):
    products_df = make_products_df(spark, ["Milk", "Oat Milk", "OAT MILK", "Milk Bar"])
    posts_df = make_posts_df(spark, ["¡oat milk bar, milk and milk!"])
    matches_df = NameMatcher(products_df).most_specific_matches(posts_df)
    expected = to_multiset((0, 2, 16), (1, 1, 2), (2, 1, 2), (3, 1, 6))
    assert rows(matches_df, "product_id", "occurrences", "first_pos") == expected


def test_keyword_matching_with_default_options(spark):
    cases = {
        ("Leche de Soja", "quiero soja"): True,
        ("Leche de Soja", "leche y soja y leche"): True,
        ("Leche de Soja", "Leche fresca"): False,
        ("Leche de Soja", "de nada"): False,
        ("Leche de Soja", "soja\nhoy"): False,
        ("Salt & Pepper", "hello"): True,
        ("Salt & Pepper", "!!!"): False,
        ("The, Best", "in the park"): True,
        ("The Only", "the only"): False,
        (None, "none"): False,
    }
    assert match_keyword_cases(spark, KeywordOptions(), cases) == cases


@pytest.mark.parametrize("option", ["ignore_case", "multiline", "clean"])
def test_each_keyword_option_changes_one_matching_rule(spark, option):
    cases = {
        ("Oat Milk", "Milk"): option == "ignore_case",
        ("Oat Milk", "milk\n"): option == "multiline",
        ("The, Salt & Pepper", "in the park"): option != "clean",
    }
    assert match_keyword_cases(spark, KeywordOptions(**{option: True}), cases) == cases


def test_keyword_counts_ignore_duplicates(spark):
    stop_words = StopWords(make_df(spark, schemas.STOP_WORDS, STOP_WORDS))
    products_df = with_keywords(
        make_products_df(spark, ["Bon Bon & the Mix XL"]), stop_words, RELAXED
    )
    matches_df = KeywordMatcher(products_df, RELAXED).matches(
        make_posts_df(spark, ["MIX bon\nbon"])
    )
    assert rows(matches_df, "keywords_found", "keywords_total") == to_multiset((2, 3))


def test_large_post_with_repeated_keywords_fits_in_memory(spark):
    products_df = make_df(
        spark, "product_id BIGINT, keywords ARRAY<STRING>", [(1, ["oat", "milk"])]
    )
    matches_df = KeywordMatcher(products_df).matches(
        make_posts_df(spark, ["oat milk " * 100_000])
    )
    assert rows(matches_df, "product_id", "keywords_found") == to_multiset((1, 2))


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["inline", "join"])
def test_removes_stop_words_for_one_or_both_languages(spark, inline_limit):
    tokens = ["the", "de", "milk", "it's", "milk", "The"]
    records = [(language, tokens) for language in ("en", "es", "any")] + [
        ("en", []),
        ("es", None),
    ]
    stop_words = StopWords(
        make_df(spark, schemas.STOP_WORDS, STOP_WORDS * 2), inline_limit
    )
    input_df = make_df(spark, "language STRING, tokens ARRAY<STRING>", records)
    assert rows(stop_words.remove(input_df, "tokens", col("language"))) == to_multiset(
        ("en", ("de", "milk", "milk", "The")),
        ("es", ("the", "milk", "it's", "milk", "The")),
        ("any", ("milk", "milk", "The")),
        ("en", ()),
        ("es", None),
    )


def test_builtin_stop_words(spark):
    products_df = make_products_df(spark, ["The Leche de la Casa"])
    keywords_df = with_keywords(products_df, StopWords(load_builtin_stop_words(spark)))
    assert collect_as_dict(keywords_df, "product_id", "keywords") == {
        0: ("leche", "casa")
    }


def test_missing_stop_words_reports_unlisted_and_punctuated_words(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        posts=[make_post(1, "the pan y the sal"), make_post(2, "the end")],
        products=[(1, "Pan y Sal de Mar"), (2, "The, Best"), (3, "Only Rice")],
        stop_words=STOP_WORDS,
    )
    actual = rows(
        plans.missing_stop_words(spark, data_dir), "keyword", "hits", "is_listed"
    )
    assert actual == to_multiset(("y", 1, False), ("the", 2, True))
