import string
from datetime import UTC, date, datetime
from itertools import pairwise

from pyspark.sql.functions import col

from earshot.functions import clock, text
from earshot.functions.numbers import magnitude_band
from tests.support import timestamp_at, make_df, collect_as_dict


def apply(spark, column_fn, cases, input_type="STRING") -> dict:
    input_df = make_df(spark, f"given {input_type}", [(case,) for case in cases])
    return collect_as_dict(
        input_df.withColumn("result", column_fn(col("given"))), "given", "result"
    )


def test_phrase_of_lowercases_and_strips_only_ascii_punctuation(spark):
    cases = {
        "Nubi-Crunch": "nubicrunch",
        "Salt & Pepper": "salt  pepper",
        " ¿Piña_Colada™? ": " ¿piñacolada™ ",
        string.punctuation: "",
        None: None,
    }
    assert apply(spark, text.phrase_of, cases) == cases


def test_has_clean_edges_requires_word_characters_at_both_ends(spark):
    cases = {"a": True, "é b_": True, "a ": False, "¡a": False, "a\n": False, "": False}
    assert apply(spark, text.has_clean_edges, cases) == cases


def test_has_line_break_detects_all_five_line_terminators(spark):
    cases = {f"a{chr(code)}b": True for code in (0x0A, 0x0D, 0x85, 0x2028, 0x2029)}
    cases |= {"a\tb\vc\fd": False, "…Å": False, None: None}
    assert apply(spark, text.has_line_break, cases) == cases


def test_space_tokens_splits_on_spaces_only(spark):
    cases = {" a,  b\tc ": ("a,", "b\tc"), "": (), None: None}
    assert apply(spark, text.space_tokens, cases) == cases


def test_extracts_hashtags(spark):
    cases = {"#a_1 x#piña ##b # c": ("a_1", "piña", "b"), "none": ()}
    assert apply(spark, text.hashtags, cases) == cases


def test_fold_normalizes_case_accents_punctuation_and_whitespace(spark):
    cases = {
        " CAFÉ\N{NO-BREAK SPACE}\n Nubi-Crunch ": "cafe nubicrunch",
        "cafe\N{COMBINING ACUTE ACCENT}": "cafe",
        "a & b™": "a b™",
        "\N{HANGUL SYLLABLE GA}": "\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}",
        None: None,
    }
    assert apply(spark, text.fold, cases) == cases


def test_fold_handles_all_null_input(spark):
    assert apply(spark, text.fold, [None]) == {None: None}


def test_is_one_edit_from_matches_exactly_one_edit(spark):
    cases = dict.fromkeys(["zemda", "zendá", "znda", "zneda", "zendaa", "eznda"], True)
    cases |= dict.fromkeys(["zenda", "zdnea", "zen", "zendaña", ""], False)
    assert (
        apply(spark, lambda word: text.is_one_edit_from(word, "zenda"), cases) == cases
    )


def test_time_buckets_are_start_inclusive_and_end_exclusive(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    cases = {
        timestamp_at(0): timestamp_at(0),
        timestamp_at(4.999999): timestamp_at(0),
        timestamp_at(5): timestamp_at(5),
        before_epoch: before_epoch.replace(second=55, microsecond=0),
    }
    floored = apply(
        spark, lambda time: clock.floor_time(time, clock.BUCKET), cases, "TIMESTAMP"
    )
    assert floored == cases


def test_utc_date_and_utc_text_ignore_session_time_zone(spark):
    day_end = datetime(2024, 3, 8, 23, 59, 59, 900_000, UTC)
    assert apply(spark, clock.utc_date, [day_end], "TIMESTAMP") == {
        day_end: date(2024, 3, 8)
    }
    assert apply(spark, clock.utc_text, [day_end], "TIMESTAMP") == {
        day_end: "2024-03-08 23:59:59"
    }


def test_magnitude_band_is_non_decreasing(spark):
    positive = [5e-324, 1e-12, 1e-3, 0.5, 1.0, 1e9, 1e300, float("inf")]
    values = sorted([0.0, *positive, *(-value for value in positive)])
    bands = apply(spark, magnitude_band, values, "DOUBLE")
    assert all(bands[low] <= bands[high] for low, high in pairwise(values))
    assert bands[-1e-12] < bands[0.0] < bands[1e-12] < bands[0.5] < bands[1e9]
