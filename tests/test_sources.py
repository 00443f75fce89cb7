"""Source parsing and loading tests. Payloads are synthetic, and many are deliberately malformed."""

from datetime import UTC, datetime

import pytest

from earshot.sources import schemas
from earshot.sources.documents import judge_product_documents, judge_rule_documents
from earshot.sources.feed import parse_lines
from earshot.sources.tables import Tables
from tests.support import (
    add_rows,
    timestamp_at,
    make_df,
    collect_as_dict,
    make_post,
    rows,
)


def parse_payloads(spark, payloads, column):
    lines = [
        (line_id, timestamp_at(0), payload) for line_id, payload in enumerate(payloads)
    ]
    return collect_as_dict(
        parse_lines(make_df(spark, schemas.FEED_LINES, lines)), "payload", column
    )


def validate_payloads(spark, validator, collection, payloads, *columns):
    documents = [(index, collection, payload) for index, payload in enumerate(payloads)]
    validated_df = validator(make_df(spark, schemas.STORE_DOCUMENTS, documents))
    return {
        row[0]: row[1:] for row in rows(validated_df, "payload", "verdict", *columns)
    }


def test_classifies_feed_lines(spark):
    payloads_by_kind = {
        "blank": [None, "", " \t\r\n"],
        "post": [
            ' {"id": 1, "text": ""} ',
            '{"id": -9223372036854775808, "text": "a", "user": 5, "limit": 1}',
            '{"id": "x", "id": 2, "text": "a"}',
        ],
        "delete": ['{"delete": {}}', '{"delete": false, "limit": 1}', '{"delete": ""}'],
        "limit": ['{"delete": null, "limit": 0}'],
        "unusable": [
            "{}",
            '{"id": 1.0, "text": "a"}',
            '{"id": 1e0, "text": "a"}',
            '{"id": "1", "text": "a"}',
            '{"id": 9223372036854775808, "text": "a"}',
            '{"id": 1, "text": 5}',
            '{"ID": 1, "text": "a"}',
        ],
        "malformed": [
            "null",
            "7",
            '""',
            "[]",
            "[{}]",
            '{"id": 1, "text": "a"',
            '{"id": 1, "text": "a",}',
            '{"id": 1, "text": "a"} junk',
            '{"id": 1, "text": "a"}]',
            '{"id": 1, "text": "a"}}',
            '{"id": 1, "text": "a"},{}',
            '{"id": 1, "text": "a\tb"}',
            '{"id": 1, "text": "\\x"}',
            '{"id": 01, "text": "a"}',
            '{"id": 1, "text": "a", "lang": NaN}',
            "{'id': 1, 'text': 'a'}",
        ],
    }
    expected = {
        payload: kind
        for kind, payloads in payloads_by_kind.items()
        for payload in payloads
    }
    assert parse_payloads(spark, expected, "line_kind") == expected


def test_type_mismatch_does_not_affect_later_fields(spark):
    payloads = [
        f'{{"user": {user}, "id": 1, "text": "a", "retweeted_status": {{"user": 3, "id": 8}}}}'
        for user in ('"x"', '""', "[1, {}]", "true", '{"id": {"id": 4}}')
    ]
    assert set(parse_payloads(spark, payloads, "repost_of_id").values()) == {8}
    assert set(parse_payloads(spark, payloads, "user_id").values()) == {None}


def test_parses_feed_timestamps(spark):
    created_at = datetime(2024, 3, 8, 21, 5, 6, tzinfo=UTC)
    cases = {
        "Fri Mar 08 21:05:06 +0000 2024": created_at,
        "Mon Mar 08 21:05:06 +0000 2024": created_at,
        "Fri Mar 08 22:05:06 +0100 2024": created_at,
        "Fri Feb 30 21:05:06 +0000 2024": None,
        "Fri Mar 08 24:05:06 +0000 2024": None,
        "Fri Mar 8 21:05:06 +0000 2024": None,
        "2024-03-08 21:05:06": None,
        "": None,
    }
    expected = {
        f'{{"created_at": "{text}"}}': timestamp for text, timestamp in cases.items()
    }
    assert parse_payloads(spark, expected, "created_at") == expected


def test_validates_product_documents(spark):
    expected = {
        '{"_id": 7, "name": "First"}': ("superseded", 7, "First"),
        '{"_id": "+007", "name": " Caf\\u00e9 "}': ("accepted", 7, " Café "),
        '{"_id": 7, "name": 2.0}': ("bad_name", None, None),
        '{"_id": 8, "name": 1965}': ("accepted", 8, "1965"),
        f'{{"_id": 9, "name": {10**45}}}': ("accepted", 9, str(10**45)),
        '{"_id": "-1", "name": ""}': ("accepted", -1, ""),
        '{"_id": 7.0, "name": "a"}': ("bad_id", None, None),
        '{"_id": " 7", "name": "a"}': ("bad_id", None, None),
        '{"_id": "7\\n", "name": "a"}': ("bad_id", None, None),
        '{"_id": "99999999999999999999"}': ("bad_id", None, None),
        '{"_id": 7, "name": "cut': ("malformed", None, None),
    }
    actual = validate_payloads(
        spark, judge_product_documents, "products", expected, "product_id", "name"
    )
    assert actual == expected


def test_validates_rule_documents(spark):
    product = '"_type": "ProductRule"'
    brand = '"_type": "BrandRule"'
    expected = {
        f'{{"_id": "a", {product}, "increaseRate": 2, "product_id": "7"}}': (
            "superseded",
            2.0,
            7,
        ),
        f'{{"_id": {{"$oid": "a"}}, {brand}, "product_id": 7}}': (
            "accepted",
            None,
            None,
        ),
        f'{{"_id": "b", {product}, "increaseRate": "5"}}': ("accepted", None, None),
        f'{{"_id": "c", {product}, "increaseRate": 1e-1}}': ("accepted", 0.1, None),
        f'{{"_id": 5, {brand}, "increaseRate": 1}}': ("bad_id", None, None),
        '{"_id": "a", "_type": "brandrule", "increaseRate": 1}': (
            "unknown_type",
            None,
            None,
        ),
    }
    actual = validate_payloads(
        spark, judge_rule_documents, "rules", expected, "threshold", "product_id"
    )
    assert actual == expected


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_tables_read_each_format_with_the_declared_schema(spark, tmp_path, file_format):
    posts = make_df(
        spark,
        schemas.POSTS,
        [make_post(1, "a\nb ☕", 1.5), make_post(2, None, created_at=None)],
    )
    posts.write.save(f"{tmp_path}/posts.{file_format}", file_format)
    assert rows(Tables(spark, str(tmp_path)).read("posts")) == rows(posts)


def test_missing_table_raises_but_stop_words_have_a_default(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="posts"):
        tables.read("posts")
    assert {("en", "the"), ("es", "de")} <= set(rows(tables.lexicon()))


def test_table_version_changes_when_files_are_added(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    add_rows(tmp_path, "products", [(1, "Milk")])
    initial_version = tables.version("products")
    assert tables.version("products") == initial_version
    add_rows(tmp_path, "products", [(2, "Tea")])
    assert tables.version("products") != initial_version
